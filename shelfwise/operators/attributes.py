"""Measures for any mix of store, product and date attributes, under filters.

Facts are first summed per dimension key, then joined to the attributes and
summed again, so the large tables are shuffled once as partial sums. NULL is a
group of its own; a fact without a dimension row has NULL attributes. Ratios come
from each row's own sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import inventory as inv
from shelfwise.operators import periods
from shelfwise.operators.star import (DATE_ATTRIBUTES, PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES, Filters, Star,
                                      dimension_for, dimension_values, restricted, slice_sales)

MEMBER_ATTRIBUTES = STORE_ATTRIBUTES + PRODUCT_ATTRIBUTES
FILTER_LISTS = MEMBER_ATTRIBUTES + ["month_name", "day_name", "year_week"]


def _dimensions(star: Star, by: Sequence[str], allowed: Sequence[str]) -> list[tuple[str, DataFrame]]:
    """(fact key, key with its attributes) of every dimension that ``by`` needs."""
    if unknown := set(by) - set(allowed):
        raise ValueError(f"cannot group by {sorted(unknown)}; choose from {list(allowed)}")
    found = []
    for key, dim, attributes in (("store_id", star.dim_store, STORE_ATTRIBUTES),
                                 ("product_id", star.dim_product, PRODUCT_ATTRIBUTES),
                                 ("date_key", star.dim_date, DATE_ATTRIBUTES)):
        if own := [a for a in by if a in attributes]:
            found.append((key, dim.select(key, *own)))
    return found


def _attach(facts: DataFrame, dimensions: list[tuple[str, DataFrame]]) -> DataFrame:
    for key, dim in dimensions:
        facts = facts.join(dim, key, "left")
    return facts


def period_comparison_by_attributes(star: Star, by: Sequence[str] = ("store_city", "product_category"),
                                    filters: Filters | None = None, report_date=None, days: int = 7) -> DataFrame:
    """Current against previous period per combination of attributes that has
    a sale in either window. R defaults to the latest calendar date with a sale."""
    dimensions = _dimensions(star, by, MEMBER_ATTRIBUTES)
    w = periods.resolve_windows(star, periods.latest_calendar_sale(star) if report_date is None else report_date, days)
    day = F.col("sale_date")
    sales = slice_sales(star, filters).where(day.between(w.current_start, w.current_end)
                                             | day.between(w.previous_start, w.previous_end))
    per_key = periods.period_sums(sales, w, [key for key, _ in dimensions])
    sums = _attach(per_key, dimensions).groupBy(*by).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in periods.MEASURES])
    return periods.with_period_ratios(sums).select(*by, *periods.PERIOD_COLUMNS)


def sales_kpis_by_attributes(star: Star, by: Sequence[str] = ("product_category", "year_month"),
                             filters: Filters | None = None) -> DataFrame:
    """Revenue, units, profit, margin, transactions and averages per combination."""
    dimensions = _dimensions(star, by, MEMBER_ATTRIBUTES + DATE_ATTRIBUTES)
    per_key = slice_sales(star, filters).groupBy(*[key for key, _ in dimensions]).agg(*periods.kpi_aggregates())
    sums = _attach(per_key, dimensions).groupBy(*by).agg(
        *[F.sum(m).alias(m) for m in ("revenue", "units", "gross_profit", "transaction_count")])
    return sums.select(*by, *periods.kpi_columns())


def stock_by_attributes(star: Star, by: Sequence[str] = ("store_city", "product_category"),
                        filters: Filters | None = None) -> DataFrame:
    """Stock, value, demand, days of supply, risk and overstock per combination
    that has stock rows.

    Demand is all units of the combination in the 30 days up to its own last
    sale, so it does not add up across rows; stock, values and counts do.
    """
    star = restricted(star, filters)
    dimensions = _dimensions(star, by, MEMBER_ATTRIBUTES)
    by = list(by)
    stock = _attach(star.fact_inventory_position, dimensions).groupBy(*by).agg(
        F.sum("stock_on_hand").cast("bigint").alias("stock_on_hand"),
        *[F.sum(c).cast(inv.SUM_MONEY).alias(c) for c in ("inventory_cost_value", "inventory_retail_value")])
    demand = inv.recent_demand(_attach(inv.daily_units(star), dimensions), by)
    flags = _attach(inv.inventory_positions(star), dimensions).groupBy(*by).agg(*inv.flag_counts())
    out = inv.null_safe_join(inv.null_safe_join(stock, demand, by, "left"), flags, by, "left")
    return out.select(*by, "stock_on_hand", "inventory_cost_value", "inventory_retail_value", "recent_units",
                      inv.supply_columns(F.col("stock_on_hand"), F.col("recent_units"))[0],
                      "risk_positions", "overstock_positions")


def available_filter_values(star: Star, filters: Filters | None = None) -> DataFrame:
    """For every report filter, the values left by the other filters of the
    same dimension, in display order. A filter does not narrow its own list.
    Stores without a name give no values."""
    filters, lists = filters or Filters(), None
    for attribute in FILTER_LISTS:
        dim = dimension_for(star, attribute)
        if attribute in STORE_ATTRIBUTES:
            dim = dim.where(F.col("store_name").isNotNull())
        others = [a for a in FILTER_LISTS if a != attribute and a in dim.columns]
        left = filters.members(dim, others)
        values = dimension_values(star, attribute, dim if left is None else left).select(
            F.lit(attribute).alias("attribute"), "value", "sort_order")
        lists = values if lists is None else lists.unionByName(values)
    return lists
