"""Jobs without an exact statement: approximate aggregates against exact
brute force, and the demand forecast against held-out days."""

import json
import math

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators import approx, conform, forecast, profile
from shelfwise.operators.star import Star
from shelfwise.sources.bronze import Bronze


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_sales_close_to_exact(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = conform.conform_sales(Bronze(spark, path).sales)
    est = {(r[0], r[1]): r[2] for r in approx.approx_distinct_sales_by_store_month(rows).collect()}
    exact = {(r[0], r[1]): r[2] for r in
             rows.where(F.col("sale_id").isNotNull() & F.col("sale_date").isNotNull())
             .groupBy("store_id", F.date_format("sale_date", "yyyy-MM"))
             .agg(F.count_distinct("sale_id")).collect()}
    assert set(est) == set(exact)
    far = [k for k in exact if abs(est[k] - exact[k]) > 0.05 * exact[k] + 1]
    assert len(far) <= max(1, len(exact) // 100)


def test_daily_revenue_quantiles_within_rank_tolerance(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    star = Star.from_bronze(Bronze(spark, path))
    got = {r["store_id"]: r for r in approx.approx_daily_revenue_quantiles(star).collect()}
    daily = (star.fact_sales.where(F.col("date_key").isNotNull())
             .groupBy("store_id", "date_key").agg(F.sum("sales_amount").alias("rev"))
             .groupBy("store_id").agg(F.sort_array(F.collect_list(F.col("rev").cast("double"))).alias("v"))
             .collect())
    for r in daily:
        values = [x for x in r["v"] if x is not None]
        g = got[r["store_id"]]
        assert g["days"] == len(r["v"])
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert g[col] == pytest.approx(exact, rel=0.05)


def test_forecast_beats_naive_on_held_out_days(spark, data_dir):
    star = Star.from_bronze(Bronze(spark, f"{data_dir}/sf0.01"))
    score = forecast.forecast_backtest(star, "2025-08-31", 30).collect()[0]
    assert score["positions"] > 0 and score["actual_units"] > 0
    assert score["mae_forecast"] < score["mae_naive"]


def test_forecast_covers_every_position(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    fc = jobs.forecast_position_demand(spark, path)
    positions = Star.from_bronze(Bronze(spark, path)).fact_inventory_position \
        .select("store_id", "product_id").distinct().count()
    assert fc.count() == positions
    assert fc.where(F.col("forecast_units") < 0).count() == 0


def test_backtest_job_holds_out_the_last_days(spark, data_dir):
    row = jobs.forecast_backtest(spark, f"{data_dir}/sf0.01").collect()[0]
    assert row["positions"] > 0 and row["actual_units"] > 0
    assert row["mae_forecast"] < row["mae_naive"]


def test_profile_report_is_written_as_one_json_document(spark, data_dir, tmp_path):
    path = f"{data_dir}/sf0.001"
    out = str(tmp_path / "profile")
    rows = jobs.source_profile_report(spark, path, json_path=out)
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert len(lines) == 1
    doc = json.loads(lines[0])
    expected = {}
    for r in rows.collect():
        expected.setdefault(r["section"], {})[r["metric"]] = r["value"]
    assert doc == expected
    assert set(doc) == {"files", "sales", "products", "inventory", "inventory_coverage",
                        "orphans", "calendar"}
    assert profile.PROFILED_TABLES[0] + ".row_count" in doc["files"]
