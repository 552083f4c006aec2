"""Report queries: the rows behind each chart and table of the sales and
stock report, plus the store scorecard and the attention history.

Visuals group by names (members sharing a name merge, ratios recomputed on
the merged sums); counts iterate over ids. Top-N keeps ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions import calendar as cal
from shelfwise.functions import ratios
from shelfwise.operators import inventory as inv
from shelfwise.operators import periods
from shelfwise.operators.star import Filters, Star

SUM_MONEY = "decimal(28,2)"


def top_n_with_ties(df: DataFrame, value: str, n: int, descending: bool = True) -> DataFrame:
    """Rows whose rank by ``value`` is at most ``n`` (ties kept, so more than
    ``n`` rows may return; NULLs rank last).

    Spark limits each task to its own best ranks before the shuffle, so the
    last step sorts a few rows and the input is computed once.
    """
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return df.withColumn("_rank", F.rank().over(Window.orderBy(order))).where(F.col("_rank") <= n).drop("_rank")


# ---------------------------------------------------------------------------
# Sales report

def stores_requiring_attention(star: Star, filters: Filters | None = None, report_date=None,
                               days: int = 7) -> DataFrame:
    """Store names whose revenue fell at least 10% or margin fell at least
    2 points; most negative revenue change first."""
    df = periods.period_comparison(star, ["store_name"], filters, report_date, days,
                                   member_filter=F.col("store_name").isNotNull())
    return (df.where(F.col("attention_flag") == 1)
            .select("store_name", "revenue_current", "revenue_previous", "revenue_change_pct",
                    "margin_current", "margin_previous", "margin_change_pp")
            .orderBy(F.col("revenue_change_pct").asc_nulls_first(), "store_name"))


def best_selling_products(star: Star, filters: Filters | None = None, report_date=None,
                          days: int = 7, n: int = 10) -> DataFrame:
    """Top products by units sold in the period (ties kept), with previous
    units, unit change and revenue."""
    df = periods.period_comparison(star, ["product_name"], filters, report_date, days)
    df = df.where(F.col("units_current") > 0).select(
        "product_name", "units_current", "units_previous", "units_change_pct", "revenue_current")
    return (top_n_with_ties(df, "units_current", n, descending=True)
            .orderBy(F.col("units_current").desc(), "product_name"))


def revenue_change_by_category(star: Star, filters: Filters | None = None, report_date=None,
                               days: int = 7) -> DataFrame:
    """Revenue, unit and margin change per category (categories without
    sales included), largest fall first."""
    df = periods.period_comparison(star, ["product_category"], filters, report_date, days,
                                   member_filter=F.col("product_category").isNotNull())
    return (df.select("product_category", "revenue_change", "revenue_current",
                      "revenue_previous", "revenue_change_pct", "units_change_pct",
                      "margin_current", "margin_change_pp")
            .orderBy("revenue_change", "product_category"))


def products_driving_decline(star: Star, filters: Filters | None = None, report_date=None,
                             days: int = 7, n: int = 10) -> DataFrame:
    """The n products (ties kept) with the lowest revenue change; products
    that grew can qualify when fewer have fallen."""
    df = periods.period_comparison(
        star, ["product_name"], filters, report_date, days,
        member_filter=F.col("product_category").isNotNull(),
        extra_aggs=[F.min("product_category").alias("product_category")])
    df = df.select("product_name", "product_category", "revenue_change", "revenue_current",
                   "revenue_previous", "revenue_change_pct", "units_current",
                   "units_change_pct", "margin_current", "margin_change_pp")
    return (top_n_with_ties(df, "revenue_change", n, descending=False)
            .orderBy("revenue_change", "product_name"))


def store_growth_vs_margin(star: Star, filters: Filters | None = None, report_date=None,
                           days: int = 7) -> DataFrame:
    """Revenue growth against margin change per store name and location."""
    df = periods.period_comparison(
        star, ["store_name", "store_location"], filters, report_date, days,
        member_filter=F.col("store_name").isNotNull() & F.col("store_location").isNotNull(),
        extra_aggs=[F.min("store_city").alias("store_city")])
    return df.select("store_name", "store_location", "revenue_change_pct", "margin_change_pp",
                     "revenue_current", "margin_current", "units_change_pct", "store_city")


def _band(against_zero: Column, against_floor: Column) -> Column:
    return (F.when(against_zero >= 0, "up").when(against_floor >= 0, "watch")
            .when(against_zero.isNotNull(), "down"))


def _sign(x: Column) -> Column:
    return F.when(x >= 0, "up").when(x < 0, "down")


def with_change_bands(df: DataFrame) -> DataFrame:
    """Add the report's colour bands as labels; NULL stays NULL. Bands are
    judged on the exact sums: a fall of up to 5% of revenue, or up to one point
    of margin, is still ``watch``."""
    revenue = [F.col(c) for c in ("revenue_current", "revenue_previous")]
    margin = [F.col(c) for c in ("profit_current", "revenue_current", "profit_previous", "revenue_previous")]
    return df.select(
        *df.columns,
        _band(*[ratios.revenue_change_against(*revenue, p) for p in (0, -5)]).alias("revenue_change_band"),
        _band(*[ratios.margin_change_against(*margin, p) for p in (0, -1)]).alias("margin_band"),
        _sign(F.col("revenue_change")).alias("revenue_change_sign"),
        _sign(F.col("units_change_pct")).alias("units_change_sign"))


def change_bands(star: Star, filters: Filters | None = None, report_date=None,
                 days: int = 7) -> DataFrame:
    """Colour band labels of each store's period changes."""
    return (with_change_bands(periods.period_comparison_by_store(star, filters, report_date, days))
            .select("store_id", "revenue_change_band", "margin_band", "revenue_change_sign",
                    "units_change_sign"))


# ---------------------------------------------------------------------------
# Stock report

_ASSESS_COLUMNS = ["stock_on_hand", "recent_units", "days_of_supply", "supply_status"]


def replenishment_alerts(star: Star) -> DataFrame:
    """Store and product names with recent demand and under seven days of
    supply, stock-outs included; fewest days first."""
    g = inv.assess_groups(star, ["store_name"], ["product_name"])
    s, u = F.col("stock_on_hand"), F.col("recent_units")
    return (g.where(s.isNotNull() & (u > 0) & (s * inv.DEMAND_DAYS < u * inv.WARNING_DAYS))
            .select("store_name", "product_name", *_ASSESS_COLUMNS)
            .orderBy("days_of_supply", "store_name", "product_name"))


def replenishment_priorities(star: Star) -> DataFrame:
    """The alert list ordered for action: fewest days of supply, then
    highest demand, then names."""
    return (replenishment_alerts(star)
            .orderBy(F.col("days_of_supply").asc(), F.col("recent_units").desc(),
                     "store_name", "product_name"))


def overstock_positions(star: Star) -> DataFrame:
    """Store and product names holding stock with no recent demand or at
    least sixty days of supply; largest cost value first."""
    g = inv.assess_groups(star, ["store_name"], ["product_name"])
    s, u = F.col("stock_on_hand"), F.col("recent_units")
    keep = (s > 0) & (u.isNull() | (u == 0) | (s * inv.DEMAND_DAYS >= u * inv.OVERSTOCK_DAYS))
    return (g.where(keep)
            .select("store_name", "product_name", "stock_on_hand", "recent_units",
                    "days_of_supply", "inventory_cost_value")
            .orderBy(F.col("inventory_cost_value").desc_nulls_last(), "store_name",
                     "product_name"))


def _categorised_positions(star: Star) -> DataFrame:
    return (star.fact_inventory_position
            .join(star.dim_product.select("product_id", "product_category"), "product_id")
            .where(F.col("product_category").isNotNull()))


def _flags_by(star: Star, positions_scope: DataFrame, by_store: list[str],
              by_product: list[str]) -> DataFrame:
    """Risk and overstock counts of id-level positions inside a scope."""
    flags = inv.inventory_positions(star, "group").join(
        positions_scope.select(*inv.POSITION_KEYS).distinct(), inv.POSITION_KEYS, "left_semi")
    flags = inv.with_names(flags, star, by_store, by_product)
    return flags.groupBy(*by_store, *by_product).agg(
        F.nullif(F.sum("replenishment_risk"), F.lit(0)).cast("bigint").alias("risk_positions"),
        F.coalesce(F.sum("overstock_flag"), F.lit(0)).cast("bigint").alias("overstock_positions"))


def _store_exposure(star: Star) -> DataFrame:
    pos = inv.with_names(_categorised_positions(star), star, ["store_name"], [])
    values = pos.groupBy("store_name").agg(
        F.sum("inventory_cost_value").cast(SUM_MONEY).alias("inventory_cost_value"),
        F.sum("stock_on_hand").cast("bigint").alias("stock_on_hand"),
        F.sum("inventory_retail_value").cast(SUM_MONEY).alias("inventory_retail_value"))
    return values


def inventory_exposure_by_store(star: Star, n: int = 7) -> DataFrame:
    """The n store names (ties kept) holding the most inventory at cost,
    with stock, retail value, and risk and overstock position counts."""
    values = _store_exposure(star)
    flags = _flags_by(star, _categorised_positions(star), ["store_name"], [])
    out = inv.null_safe_join(values, flags, ["store_name"], "left").select(
        "store_name", "inventory_cost_value", "stock_on_hand", "inventory_retail_value",
        "risk_positions", F.coalesce("overstock_positions", F.lit(0)).cast("bigint")
        .alias("overstock_positions"))
    return (top_n_with_ties(out, "inventory_cost_value", n, descending=True)
            .orderBy(F.col("inventory_cost_value").desc_nulls_last(), "store_name"))


def inventory_exposure_by_category(star: Star, top_stores: int = 10) -> DataFrame:
    """Inventory value, stock, demand and overstock per category, over only
    the top store names by inventory cost (ties kept)."""
    scope = top_n_with_ties(_store_exposure(star), "inventory_cost_value", top_stores)
    scope_names = scope.select("store_name")
    pos = inv.with_names(_categorised_positions(star), star, ["store_name"], [])
    pos = pos.join(scope_names, "store_name", "left_semi")
    values = pos.groupBy("product_category").agg(
        F.sum("inventory_cost_value").cast(SUM_MONEY).alias("inventory_cost_value"),
        F.sum("stock_on_hand").cast("bigint").alias("stock_on_hand"),
        F.sum("inventory_retail_value").cast(SUM_MONEY).alias("inventory_retail_value"))
    daily = inv.with_names(inv.daily_units(star), star, ["store_name"], ["product_category"])
    daily = daily.join(scope_names, "store_name", "left_semi")
    demand = inv.recent_demand(daily, ["product_category"], "group")
    flags = (inv.inventory_positions(star, "group")
             .join(pos.select(*inv.POSITION_KEYS).distinct(), inv.POSITION_KEYS, "left_semi"))
    flags = (inv.with_names(flags, star, [], ["product_category"])
             .groupBy("product_category")
             .agg(F.sum("overstock_flag").alias("overstock_positions")))
    out = (values.join(demand, "product_category", "left")
           .join(flags, "product_category", "left"))
    return (out.select("product_category", "inventory_cost_value", "stock_on_hand",
                       "inventory_retail_value", "recent_units",
                       F.coalesce("overstock_positions", F.lit(0)).cast("bigint")
                       .alias("overstock_positions"))
            .orderBy(F.col("inventory_cost_value").desc_nulls_last(), "product_category"))


# ---------------------------------------------------------------------------
# Combined views

def store_scorecard(star: Star, report_date=None, days: int = 7) -> DataFrame:
    """One row per store: period comparison beside stock value, risk and
    overstock. Each fact is aggregated on its own before the join, so stock
    is never multiplied by sales rows."""
    sales = periods.period_comparison_by_store(star, None, report_date, days).select(
        "store_id", "store_name", "revenue_current", "revenue_change_pct", "margin_change_pp",
        "attention_flag")
    values = inv.inventory_values_by_store(star).select(
        "store_id", "stock_on_hand", "inventory_cost_value")
    flags = inv.replenishment_risk_by_store(star)
    return (sales.join(values, "store_id", "left").join(flags, "store_id", "left")
            .select("store_id", "store_name", "revenue_current", "revenue_change_pct",
                    "margin_change_pp", "attention_flag", "stock_on_hand",
                    "inventory_cost_value", "risk_positions", "overstock_positions"))


def attention_history(star: Star, days: int = 7) -> DataFrame:
    """Stores needing attention for every weekly (Sunday) report date.

    Report dates run from the first Sunday at least 2N + 7 days after the
    first sale through the last sale. Instead of one comparison per date,
    daily store sums are expanded to the report dates whose windows contain
    them (a bucketed range join: each day reaches at most a few Sundays),
    then summed per store and report date in one aggregation.
    """
    if days not in periods.ALLOWED_DAYS:
        raise ValueError(f"days must be one of {periods.ALLOWED_DAYS}")
    n = days
    gap = 7 if n == 1 else n  # R - E
    sales = star.sales().where(F.col("sale_date").isNotNull())
    daily = (sales.join(star.dim_store.select("store_id"), "store_id", "left_semi")
             .groupBy("store_id", "sale_date")
             .agg(F.sum("sales_amount").alias("rev"), F.sum("gross_profit").alias("gp")))
    span = sales.agg(F.min("sale_date").alias("_lo"), F.max("sale_date").alias("_hi"))
    # First Sunday on or after lo + 2N + 7; Sunday = week start + 6.
    first_ok = F.date_add(F.col("_lo"), 2 * n + 7)
    span = span.select("*", F.date_add(cal.week_start(first_ok), 6).alias("_first"))
    report_dates = (span.where(F.col("_first") <= F.col("_hi"))
                    .select(F.explode(F.sequence("_first", "_hi", F.expr("INTERVAL 7 DAYS")))
                            .alias("report_date")))
    # A day d is in R's current window when R in [d, d + N - 1], and in its
    # previous window when R in [d + gap, d + gap + N - 1].
    d = F.col("sale_date")

    def sundays(lo: Column, hi: Column) -> Column:
        # Sundays in [lo, hi]: from the Sunday on or after lo, weekly.
        start = F.date_add(cal.week_start(lo), 6)
        return F.filter(F.sequence(start, F.greatest(start, hi), F.expr("INTERVAL 7 DAYS")),
                        lambda x: x <= hi)

    cur = daily.select("store_id", "rev", "gp",
                       F.explode(sundays(d, F.date_add(d, n - 1))).alias("report_date"),
                       F.lit(True).alias("is_cur"))
    prev = daily.select("store_id", "rev", "gp",
                        F.explode(sundays(F.date_add(d, gap), F.date_add(d, gap + n - 1)))
                        .alias("report_date"),
                        F.lit(False).alias("is_cur"))
    expanded = cur.unionByName(prev).crossJoin(F.broadcast(span.select("_first", "_hi")))
    expanded = expanded.where(F.col("report_date").between(F.col("_first"), F.col("_hi")))
    per_store = expanded.groupBy("report_date", "store_id").agg(
        F.coalesce(F.sum(F.when(F.col("is_cur"), F.col("rev"))), F.lit(0)).alias("rc"),
        F.coalesce(F.sum(F.when(~F.col("is_cur"), F.col("rev"))), F.lit(0)).alias("rp"),
        F.coalesce(F.sum(F.when(F.col("is_cur"), F.col("gp"))), F.lit(0)).alias("pc"),
        F.coalesce(F.sum(F.when(~F.col("is_cur"), F.col("gp"))), F.lit(0)).alias("pp"))
    rc, rp, pc, pp = (F.col(c) for c in ("rc", "rp", "pc", "pp"))
    flag = (ratios.revenue_drop_at_least(rc, rp, -10, 100)
            | ratios.margin_drop_at_least(pc, rc, pp, rp, -2, 100))
    flagged = (per_store.where(flag).groupBy("report_date")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("rp").alias("rev_prev")))
    return (report_dates.join(flagged, "report_date", "left")
            .select("report_date",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("stores_requiring_attention"),
                    F.coalesce("rev_prev", F.lit(0)).cast(SUM_MONEY)
                    .alias("flagged_revenue_previous"))
            .orderBy("report_date"))
