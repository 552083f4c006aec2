"""Approximate aggregates for large histories.

HyperLogLog++ (``approx_count_distinct``) and the Greenwald-Khanna based
``percentile_approx`` keep a bounded sketch per group and merge map-side, so
neither needs the raw values of a group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import calendar as cal
from shelfwise.operators.star import Star

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10000
# Registers of a stored distinct-count sketch, as a power of two: a standard
# error below 1%, so 5% is out of reach for chance. A full sketch takes 16 KB.
SKETCH_SIZE = 14


def approx_distinct_sales_by_store_month(conformed_sales: DataFrame) -> DataFrame:
    """Estimated distinct sale ids per store and month over delivered rows
    (replays and repeats counted once; a NULL store is its own group)."""
    rows = conformed_sales.where(F.col("sale_id").isNotNull() & F.col("sale_date").isNotNull())
    return (rows.groupBy("store_id", cal.year_month("sale_date").alias("year_month"))
            .agg(F.approx_count_distinct("sale_id", DISTINCT_RSD).cast("double")
                 .alias("approx_sales")))


def approx_daily_revenue_quantiles(star: Star) -> DataFrame:
    """Median and 90th percentile of daily revenue per store over days with
    sales, with the exact day count."""
    daily = (star.fact_sales.where(F.col("date_key").isNotNull())
             .groupBy("store_id", "date_key").agg(F.sum("sales_amount").alias("rev")))
    q = F.percentile_approx(F.col("rev").cast("double"), [0.5, 0.9], PERCENTILE_ACCURACY)
    return (daily.groupBy("store_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("days"), q.alias("q"))
            .select("store_id", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def daily_positions(star: Star) -> DataFrame:
    """One mergeable sketch per day and product category of the positions (store
    and product) with a sale: the summary to store, from which any range of days
    is answered without the sales."""
    sales = star.sales().where("sale_date is not null and store_id is not null")
    return (sales.join(star.dim_product.select("product_id", "product_category"), "product_id")
            .groupBy("sale_date", "product_category")
            .agg(F.hll_sketch_agg(F.xxhash64("store_id", "product_id"), SKETCH_SIZE).alias("positions")))


def active_positions(summaries: DataFrame, by: list[str]) -> DataFrame:
    """Estimated number of distinct positions sold, over the stored summaries of
    each group."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("positions"))
    return summaries.groupBy(*by).agg(merged.cast("double").alias("active_positions"))


def active_positions_by_period(summaries: DataFrame) -> DataFrame:
    """The same for every calendar month, quarter and year and each category."""
    periods = F.array(*[F.struct(F.lit(p).alias("period_type"), F.trunc("sale_date", p).alias("period_start"))
                        for p in ("month", "quarter", "year")])
    rows = summaries.select(F.inline(periods), "product_category", "positions")
    return active_positions(rows, ["period_type", "period_start", "product_category"])
