"""Refreshes driven by what changed or what is valid: quarantine, priced facts
and the landing ledger. All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from bronze_rows import us, write_bronze
from shelfwise.operators import conform
from shelfwise.operators.star import  build_dim_product, build_fact_sales
from shelfwise.plans import quarantine
from shelfwise.sources.bronze import BRONZE_SCHEMAS

EARLY, LATE = "2024-02-01T00:00:00.000000Z", "2024-03-01T00:00:00.000000Z"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def dirty(spark, tmp_path):
    return write_bronze(
        spark, str(tmp_path / "bronze"),
        products=[(1, "Alpha", "A", "$6.00", "$10.00"), (1, "Alpha", "A", "$6.00", "$10.00"), (2, "Beta", "B", "n/a", "$5.00"),
                  (None, "None", "A", "$1.00", "$2.00"), (3, "Gamma", "B", "$1.00", "$2.00")],
        stores=[(1, "North", "X", "Mall", "2020-01-01"), (2, "", "X", "Mall", "2020-01-01"), (3, "South", "X", "Mall", "1/1/2020")],
        inventory=[(1, 1, 4), (1, 1, 9), (1, 2, 1), (1, 3, -1), (3, 1, 1), (1, None, 1), (1, 3, None)],
        calendar=[(us("2024-01-02"),), (us("2024-01-02"),), ("2/30/2024",)],
        sales=[(1, "2024-01-02", 1, 1, 2), (2, "2024-01-02", 1, 2, 2), (3, "2024-01-02", 2, 1, 2), (4, "2024-01-02", 1, 1, 0),
               (5, "1/2/2024", 1, 1, 1), (None, "2024-01-02", 1, 1, 1), (7, "2024-01-02", 9, 1, None), (8, "2024-01-02", 1, 3, 1)])


def test_rows_without_shared_keys_are_written_once(spark, monkeypatch):
    written, folder = [], quarantine.run_folder
    monkeypatch.setattr(quarantine, "run_folder", lambda s, name: written.append(name) or folder(s, name))
    rules = quarantine.RULES["silver_calendar"]
    columns = "calendar_date date, ingested_at timestamp, source_file string"
    for days, outcomes, times in ((["2024-01-01", "2024-01-02", None, None], ["accepted", "accepted", "unparsed", "unparsed"], 1),
                                  (["2024-01-01", "2024-01-01", None], ["accepted", "duplicate", "unparsed"], 2)):
        rows = spark.createDataFrame([(d, None, "c.csv") for d in days], columns.replace("date date", "date string"))
        rows = rows.withColumn("calendar_date", F.to_date("calendar_date"))
        written.clear()
        assert sorted(r["outcome"] for r in quarantine.judge(rows, rules, {}).collect()) == outcomes
        assert written.count("judged-rows") == times


def _products(spark, rows):
    rows = [(i, f"P{i}", "A", cost, price, EARLY, "products.csv") for i, cost, price in rows]
    return build_dim_product(conform.conform_products(spark.createDataFrame(rows, BRONZE_SCHEMAS["bronze_products"])))
