"""From raw documents to packed training sequences, stage by stage.

Every stage is written as Parquet and read again by the next, so a failed run
can go on from the last finished stage and no lineage spans two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import exact_dedup, jobs, language, mixing, simhash
from shelfwise.llm.shared import first_words, small_batches, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language (no text or no letter).
    When no language can be learned, none is dropped."""
    small_batches(spark)
    profiles = language.language_profiles(docs)
    found = language.identify_language(F.col("text"), profiles)["lang_pred"]
    return docs.where(found != language.UNDETERMINED) if profiles else docs


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a stored number per row, by which a stage decides and
    joins: ids can be missing or repeated."""
    return stored(docs.withColumn("_number", F.monotonically_increasing_id()), "numbered-documents")


def without(rows: DataFrame, gone: DataFrame, name: str) -> DataFrame:
    """The rows but for those whose numbers are in ``gone``. These are far fewer
    than the rows that stay: stored first, their size is known, and while it is
    small Spark sends them to the texts instead of shuffling all texts."""
    return rows.join(stored(gone.select("_number"), name), "_number", "left_anti")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = numbered(docs)
    copies = exact_dedup.duplicate_groups(rows, carry=["_number"]).where("not kept")
    return without(rows, copies, "copies").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of similar texts: the one with the
    smallest id, if any has an id."""
    small_batches(spark)
    rows = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col("_number").alias("number"))
    groups = simhash.near_duplicates(rows.withColumn("_key", key), shingle_words=3, reach=2, id_col="_key")
    copies = groups.where("_key.number <> component_id.number").select(F.col("_key.number").alias("_number"))
    return without(rows, copies, "near-copies").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents as the mix of their sources asks. Of a
    document that the mix takes in part, the words from its start are kept."""
    rows = numbered(docs)
    _, taken = mixing.mix_sources(rows, id_col="_number", shuffle_by=["doc_id", "text"])
    # One copy for every time that the mix starts the document; only the last can be cut short.
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("taken") - 1, F.col("size"))
    copies = taken.where("taken > 0").select("_number", "size", "taken", F.explode(starts).alias("_before"))
    copies = copies.select("_number", F.col("size").alias("_size"), (F.col("taken") - F.col("_before")).alias("_left"))
    text = F.when(F.col("_left") < F.col("_size"), first_words(F.col("text"), F.col("_left"))).otherwise(F.col("text"))
    return rows.join(stored(copies, "mixed-documents"), "_number").withColumn("text", text).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the token ids of what is left into training sequences."""
    small_batches(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
