"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end on a line of words,
which is cut into blocks of equal length. The mix is a row of slots. Slot i
looks at the i-th golden-ratio point in [0, 1), which falls into one source's
share of the cumulative weights; the r-th slot of a source takes its r-th
block. Any stretch of the mix therefore holds the sources near their weights.

Everything here is DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored, word_count

# Golden-ratio points in whole numbers: i * STEP mod CIRCLE, STEP next to CIRCLE / 1.618...
CIRCLE = 1 << 31
STEP = 1327217885
CELLS = 1024              # cells of [0, 1) by which slots meet source shares
ROWS_PER_RUN = 50_000     # rows ranked or summed together in one window group


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source: its number k in code-point order (null last), source_size,
    target and its share [low, high) of the circle.

    Sources take the weights in turn and share ``share`` times all words. A
    target stops at ``most`` times its source; the excess goes to the others by
    weight until none is above.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = W.orderBy(F.col("source").asc_nulls_last())        # one row per source
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("k") % len(weights)) + 1).cast("int"))
    s = (sizes.withColumn("k", F.row_number().over(order) - 1).withColumn("w", weight)
         .withColumn("cap", F.col("source_size") * F.lit(float(most)))
         .withColumn("all", F.sum("source_size").over(W.partitionBy()) * F.lit(float(share))))
    # Fill level: sources that reach their cap first leave the rest to the others.
    filling = W.orderBy(F.col("cap") / F.col("w"), "k")
    level = (F.col("all") - F.sum("cap").over(filling) + F.col("cap")) / F.sum("w").over(
        W.orderBy((F.col("cap") / F.col("w")).desc(), F.col("k").desc()))
    s = s.withColumn("level", level)
    s = s.withColumn("target", F.least("cap", F.max("level").over(W.partitionBy()) * F.col("w")))
    total = F.sum("target").over(W.partitionBy())
    upto = F.sum("target").over(W.orderBy("k"))
    point = lambda x: F.coalesce(F.round(F.try_divide(x, total) * CIRCLE).cast("bigint"), F.lit(0))
    return s.select("source", "k", "source_size", "target", point(upto - F.col("target")).alias("low"),
                    point(upto).alias("high"))


def _running(df: DataFrame, key: str, run: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the running sum of ``value`` before each row, per key in run and
    order. Runs are summed apart, so a key that holds most rows is no single
    task."""
    df = df.withColumn("_run", run)
    runs = df.groupBy(key, "_run").agg(F.sum(value).alias("_sum"))
    runs = runs.select(key, "_run", (F.sum("_sum").over(W.partitionBy(key).orderBy("_run")) - F.col("_sum")).alias("_before"))
    inside = F.sum(value).over(W.partitionBy(key, "_run").orderBy(*order).rowsBetween(W.unboundedPreceding, 0))
    return (df.withColumn(name, inside - value).join(runs, [key, "_run"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_run", "_before"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block: int = 256, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", shuffle_by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The mix, and its per-document sums.

    First frame, one row per stretch of words: slot (position in the mix), the
    id column, source, start (words of the document before it), n_words.
    Second frame, one row per document: the id column, size, source_size,
    target (its source's), taken.

    A null text has size 0 and a null source is a source of its own. A mix
    without any words is empty. Rows repeating an id are summed with it in the
    first frame's terms and each shows the joint ``taken``; ids should be unique.
    Documents are shuffled by a hash of the columns ``shuffle_by``, or of the id.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"),
                               F.xxhash64(F.lit(seed), *(shuffle_by or [id_col])).alias("_h")), "document-sizes")
    sources = stored(source_targets(sized, weights, share, most), "source-targets")
    rows = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    n_docs, (total, n_sources) = sized.count(), sources.agg(F.sum("target"), F.count("*")).first()
    n_slots = math.ceil((total or 0) / block)

    # Slots: whose share holds the point, and which slot of that source it is.
    cell = CIRCLE // CELLS
    shares = sources.where("high > low").select(
        "k", "low", "high", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor((F.col("high") - 1) / cell))).alias("cell"))
    slots = (docs.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
             .withColumn("point", (F.col("slot") % CIRCLE) * STEP % CIRCLE)
             .withColumn("cell", F.floor(F.col("point") / cell)))
    slots = slots.join(shares, "cell").where("point >= low and point < high").select("k", "slot")
    slots = _running(slots, "k", F.floor(F.col("slot") / ROWS_PER_RUN), ["slot"], F.lit(1), "rank")
    # A source short of slots at the end of the schedule gets its last blocks after it.
    blocks = F.ceil(F.round("target") / block)
    had = slots.groupBy("k").count()
    late = (sources.join(had, "k", "left").withColumn("count", F.coalesce("count", F.lit(0)))
            .where(blocks > F.col("count"))
            .select("k", F.explode(F.sequence(F.col("count"), blocks - 1)).alias("rank"))
            .select("k", (F.lit(n_slots) + F.col("rank") * n_sources + F.col("k")).alias("slot"), "rank"))
    slots = slots.unionByName(late)

    # Documents on their source's line, once per lap, cut at block borders.
    shuffled = rows.where("size > 0")
    line = _running(shuffled, "k", F.pmod(F.col("_h"), F.lit(n_docs // ROWS_PER_RUN + 1)), ["_h", "id"], F.col("size"), "at")
    laps = (line.withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
            .withColumn("at", F.col("at") + F.col("lap") * F.col("source_size"))
            .withColumn("end", F.least(F.col("at") + F.col("size"), F.round("target").cast("bigint")))
            .where("end > at"))
    cut = laps.withColumn("rank", F.explode(F.sequence(F.floor(F.col("at") / block), F.floor((F.col("end") - 1) / block))))
    first = F.greatest(F.col("at"), F.col("rank") * block)
    last = F.least(F.col("end"), (F.col("rank") + 1) * block)
    mix = cut.join(slots, ["k", "rank"]).select(
        "slot", F.col("id").alias(id_col), "source", (first - F.col("at")).alias("start"), (last - first).alias("n_words"))
    taken = mix.groupBy(F.col(id_col).alias("_id")).agg(F.sum("n_words").alias("taken"))
    per_doc = rows.join(taken, F.col("id").eqNullSafe(F.col("_id")), "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return mix, per_doc
