"""Publish the report: Gold is stored once, and the table behind every visual
is computed from it and stored as well."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shelfwise.operators import inventory, periods, reports
from shelfwise.operators.star import Star
from shelfwise.plans.refresh import write_gold
from shelfwise.sources.tables import LayerStore

PUBLISHED = "page string, report string, row_count bigint, amount_total decimal(28,2)"


def report_tables(star: Star, report_date, days: int = 7) -> dict[str, dict[str, DataFrame]]:
    """Page -> report -> rows, for one report date and period length."""
    period = {"report_date": report_date, "days": days}
    return {
        "Executive Overview": {
            "stores_requiring_attention": reports.stores_requiring_attention(star, **period),
            "best_selling_products": reports.best_selling_products(star, **period),
            "revenue_trend_12w": periods.revenue_trend_12w(star, report_date),
            "replenishment_alerts": reports.replenishment_alerts(star)},
        "Sales Drivers": {
            "revenue_by_weekday": periods.revenue_by_weekday(star, **period),
            "weekday_revenue_trend": periods.weekday_revenue_trend(star, **period),
            "revenue_change_by_category": reports.revenue_change_by_category(star, **period),
            "products_driving_decline": reports.products_driving_decline(star, **period)},
        "Inventory Operations": {
            "inventory_summary": inventory.inventory_summary(star),
            "replenishment_priorities": reports.replenishment_priorities(star),
            "overstock_positions": reports.overstock_positions(star),
            "inventory_exposure_by_store": reports.inventory_exposure_by_store(star),
            "inventory_exposure_by_category": reports.inventory_exposure_by_category(star)},
        "Store Performance": {
            "store_growth_vs_margin": reports.store_growth_vs_margin(star, **period),
            "weekly_trend_by_store": periods.weekly_trend_by_store(star, report_date)},
    }


def publish_report_tables(star: Star, gold: LayerStore, published: LayerStore, report_date=None,
                          days: int = 7) -> DataFrame:
    """Store the star in ``gold`` and every report in ``published``, all reports
    in one commit. Returns one row per report: page, report, row_count and the
    total of its first money column."""
    write_gold(star, gold)
    star = Star.from_store(gold)
    spark = star.fact_sales.sparkSession
    if report_date is None:      # one date for all reports
        report_date = spark.range(1).select(periods.latest_calendar_sale(star)).first()[0]
    pages = report_tables(star, report_date, days)
    published.write_tables({name: df for page in pages.values() for name, df in page.items()})
    rows = []
    for page, tables in pages.items():
        for name in tables:
            stored = published.read(name)
            money = next((f.name for f in stored.schema if isinstance(f.dataType, DecimalType)), None)
            total = F.sum(money) if money else F.lit(None)
            rows.append((page, name, *stored.agg(F.count("*"), total.cast("decimal(28,2)")).first()))
    return spark.createDataFrame(rows, PUBLISHED)
