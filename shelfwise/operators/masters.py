"""Master records that were probably entered twice under nearly the same name."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.star import Star
from shelfwise.session import run_folder


def _without_accents() -> tuple[str, str]:
    """Characters to replace and their replacements, for ``translate``: accented
    lower-case Latin letters by their base letter; combining marks have none."""
    accented, plain = [], []
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)):
        base, *marks = unicodedata.normalize("NFD", chr(code))
        if chr(code).islower() and marks and base.isascii():
            accented.append(chr(code))
            plain.append(base)
    return "".join(accented + [chr(c) for c in range(0x300, 0x370)]), "".join(plain)


def comparable_name(name: Column) -> Column:
    """The name in lower case, without accents, white space as single spaces."""
    return F.trim(F.regexp_replace(F.translate(F.lower(name), *_without_accents()), r"(?U)\s+", " "))


def name_hubs(names: DataFrame) -> DataFrame:
    """Rows (kind, digits, at, rest, node) of distinct names (kind, node, name).

    Names in one hub hold the same digits and differ by one character, directly
    or through a name that exists: ``at`` is the place of a replaced character
    and ``rest`` the name without it; place 0 holds a name and those that are one
    character longer. So no two names are ever compared.
    """
    names = names.withColumn("digits", F.regexp_replace("name", r"\P{Nd}", ""))
    cuts = names.withColumn("at", F.explode(F.sequence(F.lit(1), F.char_length("name"))))
    cuts = cuts.withColumn("rest", F.expr("concat(substring(name, 1, at - 1), substring(name, at + 1))"))
    hub = ["kind", "digits", "at", "rest", "node"]
    itself = names.select("kind", "digits", F.lit(0).alias("at"), F.col("name").alias("rest"), "node")
    longer = cuts.withColumn("at", F.lit(0)).join(itself.drop("node"), hub[:-1], "left_semi")
    return cuts.select(hub).unionByName(itself).unionByName(longer.select(hub).distinct())


def duplicate_master_groups(star: Star) -> DataFrame:
    """Stores and products whose names are equal or one character apart (case,
    accents and white space aside) and hold the same digits, directly or through
    other records of the group: one row per record of a group of two or more.
    Records without a name are in no group.
    """
    spark = star.dim_store.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = run_folder(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    records = star.dim_store.select(F.lit("store").alias("kind"), F.col("store_id").alias("id"), F.col("store_name").alias("name"))
    records = records.unionByName(star.dim_product.select(
        F.lit("product").alias("kind"), F.col("product_id").alias("id"), F.col("product_name").alias("name")))
    records = stored(records.withColumn("plain", comparable_name(F.col("name"))).where("plain <> ''"), "master-records")
    # Equal names are one node, named by their lowest id.
    names = records.groupBy("kind", F.col("plain").alias("name")).agg(F.min("id").alias("node"))
    hub = ["kind", "digits", "at", "rest"]
    hubs = name_hubs(names)
    hubs = stored(hubs.join(hubs.groupBy(hub).count().where("count > 1").drop("count"), hub, "left_semi"), "name-hubs")
    # Every name takes the lowest node of its hubs, then the one which that node has
    # itself, until none changes.
    groups = stored(names.select("kind", "name", "node", F.col("node").alias("lowest")), "name-groups")
    while True:
        least = hubs.join(groups.drop("name"), ["kind", "node"]).withColumn(
            "near", F.min("lowest").over(Window.partitionBy(hub))).groupBy("kind", "node").agg(F.min("near").alias("near"))
        near = groups.join(least, ["kind", "node"], "left").withColumn("near", F.coalesce("near", "lowest"))
        onward = groups.select("kind", F.col("node").alias("near"), F.col("lowest").alias("far"))
        moved = near.join(onward, ["kind", "near"]).select(
            "kind", "name", "node", F.least("near", "far").alias("lowest"), (F.least("near", "far") < F.col("lowest")).alias("moved"))
        moved = stored(moved, "name-groups")
        groups = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    found = records.join(groups.select("kind", F.col("name").alias("plain"), F.col("lowest").alias("group_id")), ["kind", "plain"])
    sizes = found.groupBy("kind", "group_id").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return found.join(sizes, ["kind", "group_id"]).select("kind", "id", "name", "group_id", "group_size")
