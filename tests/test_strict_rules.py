"""Rules that well-formed extracts never touch. All rows are made up."""

import datetime as dt
from types import SimpleNamespace

import pytest

from shelfwise import session
from shelfwise.functions.parse import iso_date
from shelfwise.operators.reports import top_n_with_ties
from shelfwise.operators.star import Filters

LOADED = "2024-02-0{}T00:00:00.000000Z"


def test_date_with_a_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2024-01-01\n",)], "d string")
    assert [r[0] for r in df.select(iso_date("d")).collect()] == [dt.date(2024, 1, 1), None]


def test_null_attribute_passes_exclude_and_fails_include(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "product_id int, product_category string")
    kept = lambda f: {r[0] for r in f.members(dim, ["product_category"]).collect()}
    assert kept(Filters(exclude={"product_category": ["A"]})) == {2, 3}
    assert kept(Filters(include={"product_category": ["A"]})) == {1}


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("a", 5), ("b", 4), ("c", 4), ("d", 1), ("e", None)], "k string, v int")
    assert {r[0] for r in top_n_with_ties(df, "v", 2).collect()} == {"a", "b", "c"}


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    spark = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(spark)
