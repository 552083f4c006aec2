"""Exact duplicates by progressive refinement.

Rows are grouped by the length of their normalised text, the groups that hold
more than one row by a hash of the first characters, and only rows that still
share a group have their full text read and hashed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import one_space, stored


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 96, carry: Sequence[str] = ()) -> DataFrame:
    """Per row: the id, keep_id (smallest id among equal texts), group_size,
    kept, and the columns named in ``carry``.

    Texts are equal when identical after every run of white space became one
    space. A null text counts as empty, so null and empty texts are equal.
    Exactly one row of each group is kept, also when ids are null or repeated;
    a row with an id goes before one without. An empty table gives an empty
    result.
    """
    text = one_space(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), *carry).select(
        "_id", F.octet_length("_text").alias("_size"), F.xxhash64(F.substring("_text", 1, prefix_chars)).alias("_head"),
        "_text", *carry)
    heads = stored(rows.drop("_text"), "text-heads")
    sizes = heads.groupBy("_size").count().where("count > 1").select("_size")
    shared = stored(heads.join(sizes, "_size", "left_semi").groupBy("_size", "_head").count()
                    .where("count > 1").select("_size", "_head"), "shared-heads")
    # Row numbers are fixed once written.
    full = stored(rows.join(shared, ["_size", "_head"], "left_semi")
                  .select("_id", F.sha2("_text", 256).alias("_hash"), F.monotonically_increasing_id().alias("_row"), *carry),
                  "text-hashes")
    first = F.min(F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_row").alias("row")))
    groups = full.groupBy("_hash").agg(first.alias("_first"), F.count("*").alias("_n"))
    alone = heads.join(shared, ["_size", "_head"], "left_anti").select(
        F.col("_id").alias(id_col), F.col("_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), *carry)
    return alone.unionByName(full.join(groups, "_hash").select(
        F.col("_id").alias(id_col), F.col("_first.id").alias("keep_id"), F.col("_n").alias("group_size"),
        (F.col("_row") == F.col("_first.row")).alias("kept"), *carry))
