"""Reports that explain the headline figures: a scorecard with subtotals, what
moved the margin, and days on which open stores reported nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import calendar as cal
from shelfwise.operators import inventory, periods
from shelfwise.operators.star import Filters, Star, slice_sales


def regional_scorecard(star: Star, report_date=None, days: int = 7) -> DataFrame:
    """Sales change, margin, stock and risk per store, with a row for each city
    and one for everything. Ratios are taken from the summed amounts of a row.
    R defaults to the latest calendar date with a sale."""
    report_date = periods.latest_calendar_sale(star) if report_date is None else report_date
    stores = periods.period_comparison(star, ["store_id"], None, report_date, days,
                                       extra_aggs=[F.min("store_city").alias("store_city")])
    stock = inventory.inventory_values_by_store(star).join(inventory.replenishment_risk_by_store(star), "store_id", "full")
    sums = (stores.join(stock, "store_id", "left").rollup("store_city", "store_id")
            .agg(F.grouping_id().alias("_level"), F.count("*").alias("stores"),
                 *[F.sum(m).alias(m) for m in periods.MEASURES], F.sum("attention_flag").alias("stores_requiring_attention"),
                 *[F.sum(c).alias(c) for c in ("stock_on_hand", "inventory_cost_value", "risk_positions", "overstock_positions")]))
    # Without any store there is no total either.
    rated = periods.with_period_ratios(sums.where("stores > 0"))
    level = F.when(F.col("_level") == 0, "store").when(F.col("_level") == 1, "city").otherwise("total")
    return rated.select(
        level.alias("level"), "store_city", "store_id", "stores", "revenue_current", "revenue_previous", "revenue_change_pct",
        "margin_current", "margin_change_pp", "stores_requiring_attention", "stock_on_hand",
        F.col("inventory_cost_value").cast(periods.SUM_MONEY), "risk_positions", "overstock_positions")


def margin_change_drivers(star: Star, filters: Filters | None = None, report_date=None, days: int = 7) -> DataFrame:
    """How far every store, category and product moved the chain's margin.

    A member's contribution is split into its mix effect (it sells a larger or
    smaller share at a margin unlike the chain's) and its own margin effect. On
    each level the contributions add up to the chain's margin change in points.
    No rows when a window has no revenue.
    """
    w = periods.resolve_windows(star, periods.latest_calendar_sale(star) if report_date is None else report_date, days)
    day = F.col("sale_date")
    sales = slice_sales(star, filters).where(day.between(w.current_start, w.current_end)
                                             | day.between(w.previous_start, w.previous_end))
    sums = periods.period_sums(sales, w, ["store_id", "product_id"])
    named = sums.join(star.dim_product.select("product_id", "product_category"), "product_id", "left")
    levels = {"store": "store_id", "category": "product_category", "product": "product_id"}
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.col(c).cast("string").alias("member"))
                               for k, c in levels.items()]))
    amounts = {"r1": "revenue_current", "r0": "revenue_previous", "p1": "profit_current", "p0": "profit_previous"}

    def totals(prefix: str = "") -> list:
        return [F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(prefix + k) for k, c in amounts.items()]

    members = named.select(each.alias("_m"), *amounts.values()).groupBy("_m.level", "_m.member").agg(*totals())
    chain = sums.agg(*totals("all_")).where("all_r1 <> 0 and all_r0 <> 0")
    r1, r0, p1, p0, all_r1, all_r0, all_p0 = map(F.col, ("r1", "r0", "p1", "p0", "all_r1", "all_r0", "all_p0"))
    margin = all_p0 / all_r0
    whole = 100 * ((p1 - margin * r1) / all_r1 - (p0 - margin * r0) / all_r0)
    mix = F.when(r0 == 0, whole).otherwise(100 * (r1 / all_r1 - r0 / all_r0) * (F.try_divide(p0, r0) - margin))
    return members.crossJoin(F.broadcast(chain)).select(        # one row of totals
        "level", "member", F.round(whole, 9).alias("contribution_pp"), F.round(mix, 9).alias("mix_effect_pp"),
        F.round(whole - mix, 9).alias("own_margin_effect_pp"))


def sales_gaps(star: Star) -> DataFrame:
    """Runs of days without a sale for every store, from its opening (or first
    sale, if that date is missing) to the chain's latest calendar date with a sale.

    Sales are reduced to one row per store and day; a gap lies between two
    neighbouring days of a store. How many of its days the whole chain was
    closed follows from a running count of the chain's days with sales.
    """
    sold = star.fact_sales.where("date_key is not null").select("store_id", "date_key").distinct()
    span = (sold.join(star.dim_date.select("date_key"), "date_key", "left_semi")
            .agg(F.min("date_key").alias("s"), F.max("date_key").alias("e"))
            .select(cal.date_from_key("s").alias("_from"), cal.date_from_key("e").alias("_to")).where("_to is not null"))
    span = F.broadcast(span)                                                   # one row
    sold = (sold.select("store_id", cal.date_from_key("date_key").alias("day")).crossJoin(span)
            .where("day between _from and _to"))
    first = sold.groupBy("store_id").agg(F.min("day").alias("_first"))
    stores = (star.dim_store.select("store_id", "store_open_date").join(first, "store_id", "left").crossJoin(span)
              .select("store_id", F.coalesce(F.greatest("store_open_date", F.when(F.col("store_open_date").isNotNull(), F.col("_from"))),
                                             "_first").alias("_open"), "_to")
              .where("_open <= _to"))
    # Each store's days with sales, fenced by the day before it opened and the day after the end.
    fences = stores.select("store_id", F.explode(F.array(F.date_sub("_open", 1), F.date_add("_to", 1))).alias("day"))
    days = sold.join(stores.select("store_id", "_open"), "store_id").where("day >= _open").select("store_id", "day").union(fences)
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = (days.withColumn("_next", following).where(F.datediff("_next", "day") > 1)
            .select("store_id", "day", F.date_sub("_next", 1).alias("gap_end")))

    # One row per calendar day of the chain: few, whatever the sales.
    calendar = span.select(F.explode(F.sequence(F.date_sub("_from", 1), "_to")).alias("day"))
    running = F.count("_sold").over(Window.orderBy("day"))
    open_days = calendar.join(sold.select("day", F.lit(1).alias("_sold")).distinct(), "day", "left").select("day", running.alias("n"))
    upto = open_days.select(F.col("day").alias("gap_end"), F.col("n").alias("_upto"))
    return (gaps.join(open_days, "day").join(upto, "gap_end")
            .select("store_id", F.date_add("day", 1).alias("gap_start"), "gap_end",
                    F.datediff("gap_end", "day").cast("bigint").alias("days"),
                    (F.datediff("gap_end", "day") - F.col("_upto") + F.col("n")).cast("bigint").alias("chain_closed_days")))
