"""Job entry points: each takes a session and the folder holding the Bronze
tables (``bronze_sales.parquet`` and friends) and returns a DataFrame.

Parameters have the report's defaults: report date = latest sale date,
period = 7 days, top 10 products, top 7 and top 10 stores, 12 weeks.
Jobs that write (refreshes, splits) put their output in a new folder under the
session's shared checkpoint folder unless an output folder is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import (approx, attributes, conform, explain, forecast, history, inventory, masters, periods,
                                 profile, quality, reports, transfers)
from shelfwise.operators.star import Filters, Silver, Star, restricted, date_spine as _date_spine
from shelfwise.operators.star import dimension_values as _dimension_values
from shelfwise.plans import publish, quarantine, refresh
from shelfwise.session import run_folder
from shelfwise.sources import landing
from shelfwise.sources.bronze import Bronze
from shelfwise.sources.tables import LayerStore


def _bronze(spark: SparkSession, bronze_dir: str) -> Bronze:
    return Bronze(spark, bronze_dir)


def _silver(spark: SparkSession, bronze_dir: str) -> Silver:
    return Silver.from_bronze(_bronze(spark, bronze_dir))


def _star(spark: SparkSession, bronze_dir: str) -> Star:
    return Star.from_bronze(_bronze(spark, bronze_dir))


# -- Bronze -> Silver ---------------------------------------------------------

def conform_products(spark, bronze_dir):
    return conform.conform_products(_bronze(spark, bronze_dir).products)


def conform_stores(spark, bronze_dir):
    return conform.conform_stores(_bronze(spark, bronze_dir).stores)


def conform_inventory(spark, bronze_dir):
    return conform.conform_inventory(_bronze(spark, bronze_dir).inventory)


def conform_calendar(spark, bronze_dir):
    return conform.conform_calendar(_bronze(spark, bronze_dir).calendar)


def conform_sales(spark, bronze_dir):
    return conform.conform_sales(_bronze(spark, bronze_dir).sales)


def dedup_sales(spark, bronze_dir):
    return _silver(spark, bronze_dir).sales


def duplicate_sales_count(spark, bronze_dir):
    return conform.duplicate_sales_count(conform_sales(spark, bronze_dir))


def silver_sales_summary(spark, bronze_dir):
    return conform.silver_sales_summary(dedup_sales(spark, bronze_dir))


def sales_batch_counts(spark, bronze_dir):
    return conform.sales_batch_counts(_bronze(spark, bronze_dir).sales)


# -- gates and reconciliation ---------------------------------------------------

def check_products(spark, bronze_dir):
    return quality.check_products(_silver(spark, bronze_dir).products)


def check_stores(spark, bronze_dir):
    return quality.check_stores(_silver(spark, bronze_dir).stores)


def check_inventory(spark, bronze_dir):
    s = _silver(spark, bronze_dir)
    return quality.check_inventory(s.inventory, s.stores, s.products)


def check_calendar(spark, bronze_dir):
    return quality.check_calendar(_silver(spark, bronze_dir).calendar)


def check_sales(spark, bronze_dir):
    s = _silver(spark, bronze_dir)
    return quality.check_sales(s.sales, s.stores, s.products)


def reference_orphans(spark, bronze_dir):
    return quality.reference_orphans(_silver(spark, bronze_dir))


def inventory_coverage(spark, bronze_dir):
    return quality.inventory_coverage(_silver(spark, bronze_dir))


def gold_key_checks(spark, bronze_dir):
    return quality.gold_key_checks(_star(spark, bronze_dir))


def gold_conservation(spark, bronze_dir):
    s = _silver(spark, bronze_dir)
    return quality.gold_conservation(s, Star.from_silver(s))


def gold_amount_nulls(spark, bronze_dir):
    return quality.gold_amount_nulls(_star(spark, bronze_dir))


def layer_table_counts(spark, bronze_dir):
    s = _silver(spark, bronze_dir)
    return quality.layer_table_counts(s, Star.from_silver(s))


def reconcile_gold(spark, bronze_dir):
    return quality.reconcile_gold(_star(spark, bronze_dir))


def sales_fk_coverage(spark, bronze_dir):
    return quality.sales_fk_coverage(_star(spark, bronze_dir))


def inventory_fk_coverage(spark, bronze_dir):
    return quality.inventory_fk_coverage(_star(spark, bronze_dir))


# -- Gold build -------------------------------------------------------------------

def build_dim_date(spark, bronze_dir):
    return _star(spark, bronze_dir).dim_date


def build_dim_product(spark, bronze_dir):
    return _star(spark, bronze_dir).dim_product


def build_dim_store(spark, bronze_dir):
    return _star(spark, bronze_dir).dim_store


def build_fact_sales(spark, bronze_dir):
    return _star(spark, bronze_dir).fact_sales


def build_fact_inventory_position(spark, bronze_dir):
    return _star(spark, bronze_dir).fact_inventory_position


def date_spine(spark, bronze_dir, start=None, end=None, pad_years: bool = False):
    """Dates between two dates (default: the calendar's range)."""
    cal = _silver(spark, bronze_dir).calendar
    if start is not None and end is not None:
        return _date_spine(spark, str(start), str(end), pad_years)
    bounds = cal.agg(F.min("calendar_date").alias("_s"), F.max("calendar_date").alias("_e"))
    s = F.to_date(F.lit(str(start))) if start is not None else F.col("_s")
    e = F.to_date(F.lit(str(end))) if end is not None else F.col("_e")
    return _date_spine(spark, s, e, pad_years, bounds=bounds)


def dimension_values(spark, bronze_dir, attribute: str = "store_city"):
    return _dimension_values(_star(spark, bronze_dir), attribute)


# -- sales measures ---------------------------------------------------------------

def resolve_period_windows(spark, bronze_dir, report_date=None, days: int = 7):
    return periods.resolve_period_windows(_star(spark, bronze_dir), report_date, days)


def period_comparison_total(spark, bronze_dir, report_date=None, days: int = 7):
    return periods.period_comparison_total(_star(spark, bronze_dir), None, report_date, days)


def period_comparison_by_store(spark, bronze_dir, report_date=None, days: int = 7):
    return periods.period_comparison_by_store(_star(spark, bronze_dir), None, report_date, days)


def stores_requiring_attention_count(spark, bronze_dir, report_date=None, days: int = 7):
    return periods.stores_requiring_attention_count(_star(spark, bronze_dir), None,
                                                    report_date, days)


def sales_kpis_by_store_month(spark, bronze_dir):
    return periods.sales_kpis_by_store_month(_star(spark, bronze_dir))


def sliced_sales_kpis(spark, bronze_dir, include=None, exclude=None):
    return periods.sliced_sales_kpis(_star(spark, bronze_dir), Filters(include, exclude))


def daily_store_product_sales(spark, bronze_dir):
    return periods.daily_store_product_sales(_star(spark, bronze_dir))


def latest_sales_date_by_store(spark, bronze_dir):
    return periods.latest_sales_date_by_store(_star(spark, bronze_dir))


def weekly_trend_by_store(spark, bronze_dir, report_date=None, weeks: int = 12):
    return periods.weekly_trend_by_store(_star(spark, bronze_dir), report_date, weeks)


def selected_store_trend(spark, bronze_dir, include=None, exclude=None, report_date=None):
    return periods.selected_store_trend(_star(spark, bronze_dir), Filters(include, exclude),
                                        report_date)


def comparison_window_trend(spark, bronze_dir, report_date=None, days: int = 7,
                            day_names=None):
    return periods.comparison_window_trend(_star(spark, bronze_dir), report_date, days, day_names)


def revenue_trend_12w(spark, bronze_dir, report_date=None):
    return periods.revenue_trend_12w(_star(spark, bronze_dir), report_date)


def revenue_by_weekday(spark, bronze_dir, report_date=None, days: int = 7):
    return periods.revenue_by_weekday(_star(spark, bronze_dir), report_date, days)


def weekday_revenue_trend(spark, bronze_dir, report_date=None, days: int = 7, day_name=None):
    return periods.weekday_revenue_trend(_star(spark, bronze_dir), report_date, days, day_name)


def store_trend(spark, bronze_dir, store_id: int | None = None, report_date=None):
    """One store's trend; without a store id, the lowest store id is shown."""
    star = _star(spark, bronze_dir)
    if store_id is None:
        first = star.dim_store.agg(F.min("store_id").alias("m")).collect()[0]["m"]
        store_id = -1 if first is None else int(first)
    return periods.store_trend(star, store_id=store_id, report_date=report_date)


# -- reports ------------------------------------------------------------------------

def stores_requiring_attention(spark, bronze_dir, report_date=None, days: int = 7):
    return reports.stores_requiring_attention(_star(spark, bronze_dir), None, report_date, days)


def best_selling_products(spark, bronze_dir, report_date=None, days: int = 7, n: int = 10):
    return reports.best_selling_products(_star(spark, bronze_dir), None, report_date, days, n)


def revenue_change_by_category(spark, bronze_dir, report_date=None, days: int = 7):
    return reports.revenue_change_by_category(_star(spark, bronze_dir), None, report_date, days)


def products_driving_decline(spark, bronze_dir, report_date=None, days: int = 7, n: int = 10):
    return reports.products_driving_decline(_star(spark, bronze_dir), None, report_date, days, n)


def store_growth_vs_margin(spark, bronze_dir, report_date=None, days: int = 7):
    return reports.store_growth_vs_margin(_star(spark, bronze_dir), None, report_date, days)


def change_bands(spark, bronze_dir, report_date=None, days: int = 7):
    return reports.change_bands(_star(spark, bronze_dir), None, report_date, days)


def store_scorecard(spark, bronze_dir, report_date=None, days: int = 7):
    return reports.store_scorecard(_star(spark, bronze_dir), report_date, days)


def attention_history(spark, bronze_dir, days: int = 7):
    return reports.attention_history(_star(spark, bronze_dir), days)


# -- stock: include and exclude lists on store and product attributes --------------

def _filtered_star(spark: SparkSession, bronze_dir: str, include=None, exclude=None) -> Star:
    return restricted(_star(spark, bronze_dir), Filters(include, exclude))


def inventory_positions(spark, bronze_dir, include=None, exclude=None):
    return inventory.inventory_positions(_filtered_star(spark, bronze_dir, include, exclude), "group")


def inventory_positions_global(spark, bronze_dir, include=None, exclude=None):
    return inventory.inventory_positions(_filtered_star(spark, bronze_dir, include, exclude), "global")


def supply_status_counts(spark, bronze_dir, include=None, exclude=None):
    return inventory.supply_status_counts(_filtered_star(spark, bronze_dir, include, exclude))


def inventory_values_by_store(spark, bronze_dir, include=None, exclude=None):
    return inventory.inventory_values_by_store(_filtered_star(spark, bronze_dir, include, exclude))


def replenishment_risk_by_store(spark, bronze_dir, include=None, exclude=None):
    return inventory.replenishment_risk_by_store(_filtered_star(spark, bronze_dir, include, exclude))


def days_of_supply_by_category(spark, bronze_dir, include=None, exclude=None):
    return inventory.days_of_supply_by_category(_filtered_star(spark, bronze_dir, include, exclude))


def inventory_summary(spark, bronze_dir, include=None, exclude=None):
    return inventory.inventory_summary(_filtered_star(spark, bronze_dir, include, exclude))


def replenishment_alerts(spark, bronze_dir, include=None, exclude=None):
    return reports.replenishment_alerts(_filtered_star(spark, bronze_dir, include, exclude))


def replenishment_priorities(spark, bronze_dir, include=None, exclude=None):
    return reports.replenishment_priorities(_filtered_star(spark, bronze_dir, include, exclude))


def overstock_positions(spark, bronze_dir, include=None, exclude=None):
    return reports.overstock_positions(_filtered_star(spark, bronze_dir, include, exclude))


def inventory_exposure_by_store(spark, bronze_dir, n: int = 7, include=None, exclude=None):
    return reports.inventory_exposure_by_store(_filtered_star(spark, bronze_dir, include, exclude), n)


def inventory_exposure_by_category(spark, bronze_dir, top_stores: int = 10, include=None, exclude=None):
    return reports.inventory_exposure_by_category(_filtered_star(spark, bronze_dir, include, exclude), top_stores)


def forecast_position_demand(spark, bronze_dir, as_of=None, horizon: int = 30):
    return forecast.forecast_position_demand(_star(spark, bronze_dir), as_of, horizon)


def forecast_backtest(spark, bronze_dir, as_of=None, horizon: int = 30):
    """Accuracy of the demand forecast on held-out days: forecasts made
    ``horizon`` days before the latest sale (unless ``as_of`` is given) are
    scored against the units sold since, beside a naive forecast."""
    star = _star(spark, bronze_dir)
    if as_of is None:
        last = star.fact_sales.agg(F.max("date_key").alias("k")).collect()[0]["k"]
        if last is None:
            raise ValueError("no dated sales to hold out")
        end = F.to_date(F.lit(str(last)), "yyyyMMdd")
        as_of = spark.range(1).select(F.date_sub(end, horizon)).collect()[0][0].isoformat()
    return forecast.forecast_backtest(star, as_of, horizon)


def stock_transfer_plan(spark, bronze_dir):
    return transfers.stock_transfer_plan(_star(spark, bronze_dir))


# -- any mix of attributes ----------------------------------------------------------

def period_comparison_by_attributes(spark, bronze_dir, by=("store_city", "product_category"), include=None,
                                    exclude=None, report_date=None, days: int = 7):
    return attributes.period_comparison_by_attributes(_star(spark, bronze_dir), by, Filters(include, exclude),
                                                      report_date, days)


def sales_kpis_by_attributes(spark, bronze_dir, by=("product_category", "year_month"), include=None, exclude=None):
    return attributes.sales_kpis_by_attributes(_star(spark, bronze_dir), by, Filters(include, exclude))


def stock_by_attributes(spark, bronze_dir, by=("store_city", "product_category"), include=None, exclude=None):
    return attributes.stock_by_attributes(_star(spark, bronze_dir), by, Filters(include, exclude))


def available_filter_values(spark, bronze_dir, include=None, exclude=None):
    """Without filters, the city of the lowest store id that has one is selected."""
    star = _star(spark, bronze_dir)
    if include is None and exclude is None:
        city = star.dim_store.where("store_city is not null").agg(F.min_by("store_city", "store_id")).first()[0]
        include = {} if city is None else {"store_city": [city]}
    return attributes.available_filter_values(star, Filters(include, exclude))


# -- explaining the figures ----------------------------------------------------------

def regional_scorecard(spark, bronze_dir, report_date=None, days: int = 7):
    return explain.regional_scorecard(_star(spark, bronze_dir), report_date, days)


def margin_change_drivers(spark, bronze_dir, include=None, exclude=None, report_date=None, days: int = 7):
    return explain.margin_change_drivers(periods.stored_sales(_star(spark, bronze_dir)), Filters(include, exclude), report_date, days)


def sales_gaps(spark, bronze_dir):
    return explain.sales_gaps(_star(spark, bronze_dir))


def duplicate_master_groups(spark, bronze_dir):
    return masters.duplicate_master_groups(_star(spark, bronze_dir))


# -- looking back -------------------------------------------------------------------

def comparable_store_growth(spark, bronze_dir):
    return history.comparable_store_growth(_star(spark, bronze_dir))


def revenue_restatements(spark, bronze_dir):
    return history.revenue_restatements(conform_sales(spark, bronze_dir), build_dim_product(spark, bronze_dir))


# -- approximate --------------------------------------------------------------------

def approx_distinct_sales_by_store_month(spark, bronze_dir):
    return approx.approx_distinct_sales_by_store_month(conform_sales(spark, bronze_dir))


def active_positions_by_period(spark, bronze_dir, summaries_root: str | None = None):
    """The daily summaries are stored first; the periods are answered from them."""
    store = LayerStore(spark, summaries_root or run_folder(spark, "position-summaries"))
    store.write_tables({"daily_positions": approx.daily_positions(_star(spark, bronze_dir))})
    return approx.active_positions_by_period(store.read("daily_positions"))


def approx_daily_revenue_quantiles(spark, bronze_dir):
    return approx.approx_daily_revenue_quantiles(_star(spark, bronze_dir))


# -- profiling ----------------------------------------------------------------------

def profile_tables(spark, bronze_dir):
    return profile.profile_tables(_bronze(spark, bronze_dir))


def profile_sales(spark, bronze_dir):
    return profile.profile_sales(_bronze(spark, bronze_dir).sales)


def profile_products(spark, bronze_dir):
    return profile.profile_products(_bronze(spark, bronze_dir).products)


def profile_inventory(spark, bronze_dir):
    return profile.profile_inventory(_bronze(spark, bronze_dir).inventory)


def sale_dates_missing_from_calendar(spark, bronze_dir):
    b = _bronze(spark, bronze_dir)
    return profile.sale_dates_missing_from_calendar(b.sales, b.calendar)


def missing_positions(spark, bronze_dir):
    b = _bronze(spark, bronze_dir)
    return profile.missing_positions(b.stores, b.products, b.inventory)


def source_profile_report(spark, bronze_dir, json_path: str | None = None):
    """The full profile; also written as one JSON document.

    The report has one row per metric (a fixed, small number), so it is
    computed once, kept as those rows, and both written and returned from
    them instead of profiling the sources twice."""
    report = profile.source_profile_report(_bronze(spark, bronze_dir))
    rows = spark.createDataFrame(report.collect(), report.schema)
    profile.write_profile_json(rows, json_path or run_folder(spark, "source-profile"))
    return rows


# -- writing jobs -------------------------------------------------------------------

def split_sales_monthly(spark, bronze_dir, out: str | None = None):
    return landing.split_monthly(_bronze(spark, bronze_dir).sales,
                                 out or run_folder(spark, "sales-batches"))


def silver_refresh(spark, bronze_dir, silver_root: str | None = None) -> DataFrame:
    store = LayerStore(spark, silver_root or run_folder(spark, "silver"))
    return refresh.silver_refresh(_bronze(spark, bronze_dir), store).checks


def gold_refresh(spark, bronze_dir, gold_root: str | None = None) -> DataFrame:
    store = LayerStore(spark, gold_root or run_folder(spark, "gold"))
    return refresh.gold_refresh(_silver(spark, bronze_dir), store).checks


def refresh_all(spark, bronze_dir, silver_root: str | None = None,
                gold_root: str | None = None) -> DataFrame:
    return refresh.refresh_all(_bronze(spark, bronze_dir),
                               LayerStore(spark, silver_root or run_folder(spark, "silver")),
                               LayerStore(spark, gold_root or run_folder(spark, "gold")))


def quarantined_refresh(spark, bronze_dir, silver_root: str | None = None, gold_root: str | None = None,
                        quarantine_root: str | None = None) -> DataFrame:
    return quarantine.quarantined_refresh(_silver(spark, bronze_dir),
                                          LayerStore(spark, silver_root or run_folder(spark, "silver")),
                                          LayerStore(spark, gold_root or run_folder(spark, "gold")),
                                          LayerStore(spark, quarantine_root or run_folder(spark, "quarantine")))


def publish_report_tables(spark, bronze_dir, gold_root: str | None = None, reports_root: str | None = None,
                          report_date=None, days: int = 7) -> DataFrame:
    return publish.publish_report_tables(_star(spark, bronze_dir),
                                         LayerStore(spark, gold_root or run_folder(spark, "gold")),
                                         LayerStore(spark, reports_root or run_folder(spark, "reports")),
                                         report_date, days)
