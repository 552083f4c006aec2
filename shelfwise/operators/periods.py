"""Sales measures: base KPIs, period comparison, trends and weekday averages.

A report date R and a period length N (1, 7 or 30 days) give two windows,
both ends inclusive:

* current  = [R - N + 1, R]
* previous = [E - N + 1, E] with E = R - 7 when N = 1, else E = R - N.

R defaults to the latest sale date; store comparisons and weekday averages take
the latest date of the calendar that has a sale, so that a few sales dated after
the calendar's end do not move their windows. A derived R is looked up first, from
one column of the sales. From then on it is a plain date, and like a given one it
reaches the fact scan as a filter.

Period sums are aggregated at the dimension-key grain first (store id,
product id) and only then joined to the small dimension to reach names and
categories, so the fact is scanned once and shuffled as partial aggregates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import calendar as cal
from shelfwise.functions import ratios
from shelfwise.operators.star import (DATE_ATTRIBUTES, PRODUCT_ATTRIBUTES, STORE_ATTRIBUTES,
                                      Filters, Star, slice_sales)
from shelfwise.session import run_folder

ALLOWED_DAYS = (1, 7, 30)
SUM_MONEY = "decimal(28,2)"


# ---------------------------------------------------------------------------
# Windows

@dataclass
class Windows:
    """Resolved report date and window bounds as columns."""

    days: int
    report_date: Column
    current_start: Column
    current_end: Column
    previous_start: Column
    previous_end: Column

    def as_row(self, spark_df_source: DataFrame) -> DataFrame:
        """The bounds as one row (report_date, days, four bounds)."""
        return spark_df_source.sparkSession.range(1).select(
            self.report_date.alias("report_date"), F.lit(self.days).cast("int").alias("days"),
            self.current_start.alias("current_start"), self.current_end.alias("current_end"),
            self.previous_start.alias("previous_start"), self.previous_end.alias("previous_end"))


def _bounds(r: Column, days: int) -> tuple[Column, Column, Column, Column]:
    e = F.date_sub(r, 7) if days == 1 else F.date_sub(r, days)
    return F.date_sub(r, days - 1), r, F.date_sub(e, days - 1), e


def latest_sale_date(sales: DataFrame) -> DataFrame:
    """One row: the latest sale date (via the date key, which sorts like the date)."""
    return sales.agg(F.max("date_key").alias("_k")).select(
        cal.date_from_key("_k").alias("_w_r"))


def latest_sale(star: Star) -> Column:
    """The latest sale date as a plain value; null without dated sales."""
    return F.lit(latest_sale_date(star.fact_sales).first()[0]).cast("date")


def latest_calendar_sale(star: Star) -> Column:
    """The latest date of the date dimension that has a sale, as a plain value."""
    days = star.fact_sales.select("date_key").distinct()
    return F.lit(latest_sale_date(days.join(star.dim_date, "date_key", "left_semi")).first()[0]).cast("date")


def resolve_windows(star: Star, report_date: str | dt.date | Column | None = None,
                    days: int = 7) -> Windows:
    """Resolve R (default: latest sale date) and N into window bounds."""
    if days not in ALLOWED_DAYS:
        raise ValueError(f"days must be one of {ALLOWED_DAYS}, got {days}")
    if report_date is None:
        r = latest_sale(star)
    else:
        r = report_date if isinstance(report_date, Column) else F.lit(str(report_date)).cast("date")
    return Windows(days, r, *_bounds(r, days))


def resolve_period_windows(star: Star, report_date=None, days: int = 7) -> DataFrame:
    """One row: report_date, days and the four window bounds."""
    w = resolve_windows(star, report_date, days)
    return w.as_row(star.fact_sales)


def in_date_range(sales: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Sales dated lo..hi. The date-key test lets a literal range reach the
    Parquet scan as a pushed filter."""
    return sales.where(F.col("date_key").between(cal.date_key(lo), cal.date_key(hi))
                       & F.col("sale_date").between(lo, hi))


def _without_date_filters(filters: Filters | None) -> Filters | None:
    if not filters:
        return None
    def keep(lists: dict[str, list[str]] | None) -> dict[str, list[str]]:
        return {k: v for k, v in (lists or {}).items() if k not in DATE_ATTRIBUTES}

    return Filters(keep(filters.include), keep(filters.exclude))


def stored_sales(star: Star) -> Star:
    """The star with what period sums need of its sales, stored.

    For a star built from Bronze: every pass over its sales would deduplicate and
    price all deliveries again, and a report takes several.
    """
    sales = star.fact_sales.select("date_key", "store_id", "product_id", "units", "sales_amount", "gross_profit")
    spark, path = sales.sparkSession, run_folder(sales.sparkSession, "priced-sales")
    sales.write.parquet(path)
    return replace(star, fact_sales=spark.read.parquet(path))


# ---------------------------------------------------------------------------
# Period comparison

MEASURES = ["revenue_current", "revenue_previous", "units_current", "units_previous",
            "profit_current", "profit_previous"]


def period_sums(sales: DataFrame, w: Windows, keys: list[str]) -> DataFrame:
    cur = F.col("sale_date").between(w.current_start, w.current_end)
    prev = F.col("sale_date").between(w.previous_start, w.previous_end)
    ranged = in_date_range(sales, w.previous_start, w.current_end)

    def s(cond: Column, c: str) -> Column:
        return F.sum(F.when(cond, F.col(c)))

    return ranged.groupBy(*keys).agg(
        s(cur, "sales_amount").alias("revenue_current"),
        s(prev, "sales_amount").alias("revenue_previous"),
        s(cur, "units").alias("units_current"),
        s(prev, "units").alias("units_previous"),
        s(cur, "gross_profit").alias("profit_current"),
        s(prev, "gross_profit").alias("profit_previous"))


def _members(star: Star, by: list[str], filters: Filters | None,
             member_filter: Column | None) -> tuple[DataFrame, list[str]]:
    """Dimension members for a grouping, with the fact keys to reach them."""
    store_attrs = [c for c in by if c in STORE_ATTRIBUTES + ["store_id", "store_open_date"]]
    product_attrs = [c for c in by if c in PRODUCT_ATTRIBUTES + ["product_id"]]
    unknown = set(by) - set(store_attrs) - set(product_attrs)
    if unknown:
        raise ValueError(f"period comparison cannot group by {sorted(unknown)}")
    if store_attrs and product_attrs:
        raise ValueError("group by store or product attributes, not both")
    if store_attrs:
        dim, key = star.dim_store, "store_id"
        attrs = STORE_ATTRIBUTES
    else:
        dim, key = star.dim_product, "product_id"
        attrs = PRODUCT_ATTRIBUTES
    if filters:
        members = filters.members(dim, attrs)
        dim = dim if members is None else members
    if member_filter is not None:
        dim = dim.where(member_filter)
    return dim, [key]


def period_figures(star: Star, by: list[str], filters: Filters | None = None,
                   report_date=None, days: int = 7, member_filter: Column | None = None,
                   extra_aggs: list[Column] | None = None) -> DataFrame:
    """The six period sums per group of ``by`` (0 when there are no sales).

    With ``by`` empty, one row over all sales. Otherwise one row per group of
    dimension members (members without sales included), sales of unknown
    members left out. Date filters are ignored; store and product filters
    apply. ``extra_aggs`` are aggregates over the members of each group.
    """
    filters = _without_date_filters(filters)
    w = resolve_windows(star, report_date, days)
    sales = slice_sales(star, filters)
    if not by:
        sums = period_sums(sales, w, [])
        return sums.select(*[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MEASURES])
    members, keys = _members(star, by, filters, member_filter)
    per_key = period_sums(sales, w, keys)
    joined = members.join(per_key, keys, "left")
    grouped = joined.groupBy(*by).agg(*[F.sum(m).alias(m) for m in MEASURES],
                                      *(extra_aggs or []))
    return grouped.select(*by, *[F.coalesce(F.col(m), F.lit(0)).alias(m) for m in MEASURES],
                          *[c for c in grouped.columns if c not in by + MEASURES])


def with_period_ratios(df: DataFrame) -> DataFrame:
    """Add changes, percentages, margins and the attention flag to the sums."""
    rc, rp = F.col("revenue_current"), F.col("revenue_previous")
    uc, up = F.col("units_current"), F.col("units_previous")
    pc, pp = F.col("profit_current"), F.col("profit_previous")
    flag = (ratios.revenue_drop_at_least(rc, rp, -10, 100)
            | ratios.margin_drop_at_least(pc, rc, pp, rp, -2, 100))
    return df.select(
        *[c for c in df.columns if c not in MEASURES],
        rc.cast(SUM_MONEY).alias("revenue_current"),
        rp.cast(SUM_MONEY).alias("revenue_previous"),
        (rc - rp).cast(SUM_MONEY).alias("revenue_change"),
        ratios.change_pct(rc, rp).alias("revenue_change_pct"),
        uc.cast("bigint").alias("units_current"),
        up.cast("bigint").alias("units_previous"),
        ratios.change_pct(uc, up).alias("units_change_pct"),
        pc.cast(SUM_MONEY).alias("profit_current"),
        pp.cast(SUM_MONEY).alias("profit_previous"),
        ratios.change_pct(pc, pp).alias("profit_change_pct"),
        ratios.ratio(pc, rc).alias("margin_current"),
        ratios.ratio(pp, rp).alias("margin_previous"),
        ratios.margin_change_pp(pc, rc, pp, rp).alias("margin_change_pp"),
        F.when(flag, 1).otherwise(0).cast("int").alias("attention_flag"))


def period_comparison(star: Star, by: list[str], filters: Filters | None = None,
                      report_date=None, days: int = 7, member_filter: Column | None = None,
                      extra_aggs: list[Column] | None = None) -> DataFrame:
    """Current against previous period per group, with ratios and flag."""
    return with_period_ratios(period_figures(star, by, filters, report_date, days,
                                             member_filter, extra_aggs))


PERIOD_COLUMNS = ["revenue_current", "revenue_previous", "revenue_change", "revenue_change_pct",
                  "units_current", "units_previous", "units_change_pct", "profit_current",
                  "profit_previous", "profit_change_pct", "margin_current", "margin_previous",
                  "margin_change_pp"]


def period_comparison_total(star: Star, filters: Filters | None = None, report_date=None,
                            days: int = 7) -> DataFrame:
    """Chain-wide comparison of the selected and the previous period."""
    return period_comparison(star, [], filters, report_date, days).select(*PERIOD_COLUMNS)


def period_comparison_by_store(star: Star, filters: Filters | None = None, report_date=None,
                               days: int = 7) -> DataFrame:
    """Per store id (stores without sales included) with the attention flag:
    revenue down at least 10% or margin down at least 2 points. R defaults to
    the latest calendar date with a sale."""
    report_date = latest_calendar_sale(star) if report_date is None else report_date
    df = period_comparison(star, ["store_id"], filters, report_date, days,
                           extra_aggs=[F.min("store_name").alias("store_name")])
    return df.select("store_id", "store_name", *PERIOD_COLUMNS, "attention_flag")


def stores_requiring_attention_count(star: Star, filters: Filters | None = None,
                                     report_date=None, days: int = 7) -> DataFrame:
    """Flagged stores counted by id (stores sharing a name count separately)."""
    if report_date is None:
        report_date = latest_sale(star)
    return (period_comparison_by_store(star, filters, report_date, days)
            .agg(F.count_if(F.col("attention_flag") == 1).cast("bigint")
                 .alias("stores_requiring_attention")))


# ---------------------------------------------------------------------------
# Base KPIs

def kpi_aggregates() -> list[Column]:
    # Sale ids are unique in the sales fact (one row per id after
    # deduplication), so counting ids equals counting distinct ids and needs
    # no distinct aggregation.
    return [F.sum("sales_amount").alias("revenue"), F.sum("units").alias("units"),
            F.sum("gross_profit").alias("gross_profit"),
            F.count("sale_id").alias("transaction_count")]


def kpi_columns() -> list[Column]:
    rev, units, gp, tx = (F.col("revenue"), F.col("units"), F.col("gross_profit"),
                          F.col("transaction_count"))
    return [rev.cast(SUM_MONEY).alias("revenue"), units.cast("bigint").alias("units"),
            gp.cast(SUM_MONEY).alias("gross_profit"),
            ratios.ratio(gp, rev).alias("gross_margin_pct"),
            tx.cast("bigint").alias("transaction_count"),
            ratios.ratio(rev, tx).alias("avg_transaction_value"),
            ratios.ratio(units, tx).alias("avg_units_per_transaction")]


def sliced_sales_kpis(star: Star, filters: Filters | None = None) -> DataFrame:
    """Total revenue, units, profit, margin, transactions and averages under
    include and exclude filters on store, product and date attributes."""
    return slice_sales(star, filters).agg(*kpi_aggregates()).select(*kpi_columns())


def sales_kpis_by_store_month(star: Star) -> DataFrame:
    """KPIs per store id and calendar month (NULL month for dates missing
    from the date dimension). Facts are reduced to (store, date key) before
    the join to the date dimension."""
    per_day = star.fact_sales.groupBy("store_id", "date_key").agg(*kpi_aggregates())
    months = star.dim_date.select("date_key", "year_month")
    joined = per_day.join(months, "date_key", "left")
    agg = joined.groupBy("store_id", "year_month").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"),
        F.sum("gross_profit").alias("gross_profit"),
        F.sum("transaction_count").alias("transaction_count"))
    return agg.select("store_id", "year_month", *kpi_columns())


def daily_store_product_sales(star: Star) -> DataFrame:
    """Daily totals per store and product (NULL keys as their own groups):
    the base aggregate behind the period and demand measures."""
    return (star.sales().groupBy("sale_date", "store_id", "product_id")
            .agg(F.sum("units").cast("bigint").alias("units"),
                 F.sum("sales_amount").cast(SUM_MONEY).alias("revenue"),
                 F.sum("cost_amount").cast(SUM_MONEY).alias("cost"),
                 F.sum("gross_profit").cast(SUM_MONEY).alias("gross_profit"),
                 F.count("sale_id").cast("bigint").alias("transactions")))


def latest_sales_date_by_store(star: Star) -> DataFrame:
    """Each store's latest sale date, over sales with a date."""
    return (star.fact_sales.where(F.col("date_key").isNotNull())
            .groupBy("store_id").agg(F.max("date_key").alias("_k"))
            .select("store_id", cal.date_from_key("_k").alias("latest_sales_date")))


# ---------------------------------------------------------------------------
# Trends

def _week_bounds(w: Windows, weeks: int) -> tuple[Column, Column, Column]:
    monday = cal.week_start(w.report_date)
    return F.date_sub(monday, 7 * (weeks - 1)), monday, F.date_add(monday, 6)


def weekly_trend_by_store(star: Star, report_date=None, weeks: int = 12,
                          filters: Filters | None = None) -> DataFrame:
    """Weekly revenue per store over the weeks up to R's week; the last week
    counts only dates up to R; weeks without sales have no row."""
    w = resolve_windows(star, report_date, 7)
    first, _, _ = _week_bounds(w, weeks)
    sales = in_date_range(slice_sales(star, filters), first, w.report_date)
    d = F.col("sale_date")
    return (sales.groupBy("store_id", cal.week_start(d).alias("week_start_date"))
            .agg(F.sum("sales_amount").cast(SUM_MONEY).alias("revenue"))
            .select("store_id", "week_start_date",
                    cal.iso_year_week("week_start_date").alias("year_week"), "revenue"))


def revenue_trend_12w(star: Star, report_date=None, weeks: int = 12,
                      filters: Filters | None = None) -> DataFrame:
    """Chain revenue per week up to R (the last week cut at R), beside the
    whole week's units and margin; only weeks with revenue."""
    w = resolve_windows(star, report_date, 7)
    first, _, last = _week_bounds(w, weeks)
    sales = in_date_range(slice_sales(star, filters), first, last)
    d = F.col("sale_date")
    agg = (sales.groupBy(cal.week_start(d).alias("week_start_date"))
           .agg(F.sum(F.when(d <= w.report_date, F.col("sales_amount"))).alias("revenue"),
                F.sum("units").alias("units"), F.sum("gross_profit").alias("_gp"),
                F.sum("sales_amount").alias("_amt")))
    return (agg.where(F.col("revenue").isNotNull())
            .select(cal.iso_year_week("week_start_date").alias("year_week"), "week_start_date",
                    F.col("revenue").cast(SUM_MONEY).alias("revenue"),
                    F.col("units").cast("bigint").alias("units"),
                    ratios.ratio(F.col("_gp"), F.col("_amt")).alias("gross_margin_pct"))
            .orderBy("year_week"))


def _single_store(star: Star, filters: Filters | None, store_id: int | None) -> DataFrame:
    """One row with the id of the only store passing the filters, or no row
    when zero or several stores pass."""
    stores = star.dim_store
    if store_id is not None:
        stores = stores.where(F.col("store_id") == F.lit(store_id))
    if filters:
        members = filters.members(stores, STORE_ATTRIBUTES)
        stores = stores if members is None else members
    return (stores.agg(F.count("store_id").alias("_n"), F.min("store_id").alias("_sid"))
            .where(F.col("_n") == 1).select(F.col("_sid").alias("store_id")))


def selected_store_trend(star: Star, filters: Filters | None = None, report_date=None,
                         store_id: int | None = None, weeks: int = 12) -> DataFrame:
    """The weekly store trend, shown only when exactly one store is in scope."""
    only = _single_store(star, filters, store_id)
    trend = weekly_trend_by_store(star, report_date, weeks)
    return (trend.join(F.broadcast(only), "store_id", "left_semi")
            .select("week_start_date", "year_week", "revenue"))


def store_trend(star: Star, store_id: int | None = None, filters: Filters | None = None,
                report_date=None, weeks: int = 12) -> DataFrame:
    """Twelve-week revenue, units and margin of one selected store; no rows
    when the selection leaves zero or several stores."""
    only = _single_store(star, filters, store_id)
    w = resolve_windows(star, report_date, 7)
    first, _, last = _week_bounds(w, weeks)
    sales = star.sales().join(F.broadcast(only), "store_id", "left_semi")
    sales = in_date_range(sales, first, last)
    d = F.col("sale_date")
    agg = (sales.groupBy(cal.week_start(d).alias("week_start_date"))
           .agg(F.sum(F.when(d <= w.report_date, F.col("sales_amount"))).alias("revenue"),
                F.sum("units").alias("units"), F.sum("gross_profit").alias("_gp"),
                F.sum("sales_amount").alias("_amt")))
    return (agg.where(F.col("revenue").isNotNull())
            .select(cal.iso_year_week("week_start_date").alias("year_week"), "week_start_date",
                    F.col("revenue").cast(SUM_MONEY).alias("revenue"),
                    F.col("units").cast("bigint").alias("units"),
                    ratios.ratio(F.col("_gp"), F.col("_amt")).alias("gross_margin_pct"))
            .orderBy("year_week"))


def _comparison_range(w: Windows) -> tuple[Column, Column]:
    if w.days == 1:
        return F.date_sub(w.report_date, 7), w.report_date
    return F.date_sub(w.report_date, 2 * w.days - 1), w.report_date


def _day_filter(day_names: list[str] | None) -> Filters | None:
    return Filters(include={"day_name": list(day_names)}) if day_names else None


def comparison_window_trend(star: Star, report_date=None, days: int = 7,
                            day_names: list[str] | None = None,
                            filters: Filters | None = None) -> DataFrame:
    """Daily revenue across both comparison windows (R-2N+1..R, or the eight
    days R-7..R when N = 1), honouring date filters such as weekdays."""
    w = resolve_windows(star, report_date, days)
    lo, hi = _comparison_range(w)
    sales = slice_sales(star, filters)
    sales = slice_sales(star, _day_filter(day_names), sales)
    sales = in_date_range(sales, lo, hi)
    return (sales.groupBy(F.col("sale_date").alias("calendar_date"))
            .agg(F.sum("sales_amount").cast(SUM_MONEY).alias("revenue")))


def weekday_revenue_trend(star: Star, report_date=None, days: int = 7,
                          day_name: str | None = None,
                          filters: Filters | None = None) -> DataFrame:
    """Daily revenue, units and margin across the comparison window,
    optionally for one weekday, ascending by date."""
    w = resolve_windows(star, report_date, days)
    lo, hi = _comparison_range(w)
    sales = slice_sales(star, filters)
    sales = slice_sales(star, _day_filter([day_name] if day_name else None), sales)
    sales = in_date_range(sales, lo, hi)
    daily = (sales.groupBy("sale_date", "date_key")
             .agg(F.sum("sales_amount").alias("revenue"), F.sum("units").alias("units"),
                  F.sum("gross_profit").alias("_gp")))
    names = star.dim_date.select("date_key", "day_name")
    return (daily.join(names, "date_key", "left")
            .select(F.col("sale_date").alias("calendar_date"), "day_name",
                    F.col("revenue").cast(SUM_MONEY).alias("revenue"),
                    F.col("units").cast("bigint").alias("units"),
                    ratios.ratio(F.col("_gp"), F.col("revenue")).alias("gross_margin_pct"))
            .orderBy("calendar_date"))


def revenue_by_weekday(star: Star, report_date=None, days: int = 7,
                       filters: Filters | None = None) -> DataFrame:
    """Average daily revenue per weekday in the current and previous period,
    over days that have sales (days without sales are skipped, not zero). R
    defaults to the latest calendar date with a sale."""
    report_date = latest_calendar_sale(star) if report_date is None else report_date
    w = resolve_windows(star, report_date, days)
    sales = in_date_range(slice_sales(star, filters), w.previous_start, w.current_end)
    d = F.col("sale_date")
    daily = (sales.groupBy("date_key", "sale_date")
             .agg(F.sum("sales_amount").alias("revenue"),
                  F.max(d.between(w.current_start, w.current_end)).alias("_cur"),
                  F.max(d.between(w.previous_start, w.previous_end)).alias("_prev")))
    names = star.dim_date.select("date_key", "day_name", "day_of_week_number")
    joined = daily.join(names, "date_key", "inner")
    out = (joined.groupBy("day_name", "day_of_week_number")
           .agg(F.avg(F.when(F.col("_cur"), F.col("revenue").cast("double"))).alias("avg_current"),
                F.avg(F.when(F.col("_prev"), F.col("revenue").cast("double"))).alias("avg_previous")))
    return (out.where(F.col("avg_current").isNotNull() | F.col("avg_previous").isNotNull())
            .select("day_name", F.col("day_of_week_number").cast("int"), "avg_current",
                    "avg_previous")
            .orderBy("day_of_week_number"))
