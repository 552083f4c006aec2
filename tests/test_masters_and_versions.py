"""Near-equal master names, compared Gold versions and stored sketches. All rows
are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import approx, masters
from shelfwise.operators.star import Star
from shelfwise.sources.bronze import Bronze


def _groups(spark, stores, products=()):
    star = Star(None, spark.createDataFrame(list(products), "product_id bigint, product_name string"),
                spark.createDataFrame(list(stores), "store_id bigint, store_name string"), None, None)
    return {(r["kind"], r["id"]): (r["group_id"], r["group_size"]) for r in masters.duplicate_master_groups(star).collect()}


def test_names_one_character_apart(spark):
    names = [(9, "Café  Norte"), (3, "café\nnorte "), (4, "CAFE NORT"), (5, "Mall 1"), (6, "Mall 2"), (7, "Mall  1x"), (8, None),
             (10, " "), (11, ""), (12, "ab"), (13, "ba"), (14, "xyzb"), (15, "xyz1b")]
    assert _groups(spark, names, [(5, "Mall 1"), (6, "Mal 1"), (8, "Ball 1")]) == {
        **{("store", i): (3, 3) for i in (3, 4, 9)}, **{("store", i): (5, 2) for i in (5, 7)},
        **{("product", i): (5, 3) for i in (5, 6, 8)}}
    assert _groups(spark, []) == {}


def test_name_groups_equal_all_pairs(spark):
    rng = random.Random(4)
    names = {i: "".join(rng.choice("ab1") for _ in range(rng.randint(3, 9))) for i in range(150)}

    def alike(a, b):
        if [c for c in a if c == "1"] != [c for c in b if c == "1"]:
            return False
        a, b = sorted((a, b), key=len)
        return a == b or any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))

    group = {i: i for i in names}
    for a in names:
        for b in names:
            if alike(names[a], names[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    sizes = [*group.values()]
    expected = {("store", i): (g, sizes.count(g)) for i, g in group.items() if sizes.count(g) > 1}
    assert _groups(spark, names.items()) == expected


def _star(spark, prices, sales, stock):
    return Star(spark.createDataFrame([(20240101,)], "date_key int"),
                spark.createDataFrame(prices, "product_id bigint, product_price int, product_name string"),
                spark.createDataFrame([], "store_id bigint"),
                spark.createDataFrame(sales, "sale_id bigint, units int"),
                spark.createDataFrame(stock, "store_id bigint, product_id bigint, stock_on_hand int"))


def test_stored_sketches_answer_any_days(spark, data_dir):
    star = Star.from_bronze(Bronze(spark, f"{data_dir}/sf0.01"))
    sold = star.sales().where("sale_date is not null and store_id is not null").join(star.dim_product, "product_id")
    summaries = approx.daily_positions(star).cache()
    estimates = {tuple(r)[:3]: r[3] for r in approx.active_positions_by_period(summaries).collect()}
    exact = {}
    for period in ("month", "quarter", "year"):
        rows = sold.groupBy(F.trunc("sale_date", period), "product_category").agg(F.count_distinct("store_id", "product_id"))
        exact.update({(period, r[0], r[1]): r[2] for r in rows.collect()})
    assert estimates.keys() == exact.keys()
    assert all(abs(estimates[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    days = F.col("sale_date").between("2024-02-10", "2024-05-03")
    got = {r[0]: r[1] for r in approx.active_positions(summaries.where(days), ["product_category"]).collect()}
    for category, n in sold.where(days).groupBy("product_category").agg(F.count_distinct("store_id", "product_id")).collect():
        assert abs(got[category] - n) <= 0.05 * n
