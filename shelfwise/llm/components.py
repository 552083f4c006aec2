"""Connected groups of linked records, and links reduced to stars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import stored


def stars(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the rows and columns of a table of links.

    ``close[i, j]`` links visitor i with resident j. Returns for every visitor
    and resident the smallest resident of its group; visitors without a link
    get the number of residents. One link to that resident each keeps a group
    together, however many pairs it has.
    """
    none = close.shape[1]
    residents = np.arange(none)
    while True:
        visitors = np.where(close, residents, none).min(axis=1, initial=none)
        new = np.minimum(residents, np.where(close, visitors[:, None], none).min(axis=0, initial=none))
        if (new == residents).all():
            return visitors, residents
        residents = new


def connected(links: DataFrame) -> DataFrame:
    """Links (a, b) -> (id, root): every linked id with the smallest id that it
    reaches. Null ids and links of an id with itself are left out.

    Two steps alternate: each id hands its larger neighbours to its smallest
    one, then its smaller ones. Groups shrink to stars in a number of rounds
    that grows with the logarithm of their size. Only aggregates and joins are
    used, so no neighbour list is ever held whole.
    """
    def step(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        joined = pairs.join(least, "a")
        moved = (joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if larger
                 else joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
                     least.select("a", F.col("m").alias("b"))))
        return moved.where("a > b").distinct()

    now = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = stored(step(step(now, True), False), "links")
    roots = now.select("b").distinct()
    return now.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        roots.select(F.col("b").alias("id"), F.col("b").alias("root")))
