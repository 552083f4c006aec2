"""Each job with a DuckDB statement of its result must agree with it, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from compare import differences, duckdb_rows
from shelfwise import jobs
from shelfwise.operators.reference_sql import reference_sql

STATEMENTS = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    _, expected = duckdb_rows(STATEMENTS[name], path)
    got = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    assert differences(got, expected) == []


DEFAULT_PARAMS = "params AS (SELECT CAST(NULL AS DATE) AS given_date, 7 AS n)"
PERIOD_JOBS = ["resolve_period_windows", "period_comparison_total", "period_comparison_by_store",
               "stores_requiring_attention_count", "stores_requiring_attention",
               "best_selling_products", "revenue_change_by_category", "products_driving_decline",
               "store_growth_vs_margin", "change_bands", "store_scorecard",
               "comparison_window_trend", "weekday_revenue_trend", "revenue_by_weekday"]
TREND_JOBS = ["weekly_trend_by_store", "revenue_trend_12w"]


@pytest.mark.parametrize("days", [1, 30])
def test_attention_history_for_other_period_lengths(spark, data_dir, days):
    path = f"{data_dir}/sf0.01"
    sql = STATEMENTS["attention_history"].replace(
        DEFAULT_PARAMS, f"params AS (SELECT CAST(NULL AS DATE) AS given_date, {days} AS n)")
    _, expected = duckdb_rows(sql, path)
    got = [tuple(r) for r in jobs.attention_history(spark, path, days=days).collect()]
    assert differences(got, expected) == []
