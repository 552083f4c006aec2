"""Measures that look back: growth over the year before, and how a month's
revenue changed after it was first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import calendar as cal
from shelfwise.functions import ratios
from shelfwise.operators.conform import latest_per_key
from shelfwise.operators.periods import SUM_MONEY
from shelfwise.operators.star import MONEY, Star

DELIVERY_ORDER = ["source_file", "store_id", "product_id", "units", "sale_date"]


def comparable_store_growth(star: Star) -> DataFrame:
    """Monthly revenue against the same month a year before, over the stores
    that were already open when the earlier month began.

    Months are those of the calendar that also hold the year before. A store
    without an open date is never comparable; one without sales counts.
    """
    calendar = star.dim_date.select(F.trunc("calendar_date", "month").alias("month")).distinct()
    earlier = calendar.select(F.add_months("month", 12).alias("month"), F.col("month").alias("opened_by"))
    months = F.broadcast(calendar.join(earlier, "month"))        # a row per calendar month
    stores = (star.dim_store.join(months, F.col("store_open_date") <= F.col("opened_by"))
              .select("store_id", "month"))
    monthly = (star.sales().groupBy("store_id", F.trunc("sale_date", "month").alias("m"))
               .agg(F.sum("sales_amount").alias("amount")))
    # Each month's sum is the revenue of that month and the base of the next year's.
    both = (monthly.select("store_id", F.explode(F.array(
        F.struct(F.col("m").alias("month"), F.col("amount").alias("revenue"), F.lit(None).cast("decimal(28,2)").alias("before")),
        F.struct(F.add_months("m", 12).alias("month"), F.lit(None).cast("decimal(28,2)").alias("revenue"),
                 F.col("amount").alias("before")))).alias("x")).select("store_id", "x.*")
        .groupBy("store_id", "month").agg(F.sum("revenue").alias("revenue"), F.sum("before").alias("before")))
    now, before = F.col("revenue"), F.col("revenue_year_before")
    return (stores.join(both, ["store_id", "month"], "left").groupBy("month")
            .agg(F.count("*").alias("stores"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
                 F.coalesce(F.sum("before"), F.lit(0)).cast(SUM_MONEY).alias("revenue_year_before"))
            .select(cal.year_month("month").alias("year_month"), "stores", now, before,
                    ratios.change_pct(now, before).alias("growth_pct")))


def revenue_restatements(conformed: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each sale month as first loaded against the same month now.

    The first state holds the deliveries up to the load that first brought a
    sale of the month. Both states keep the latest delivery of each sale id and
    are priced at current prices; unknown products are left out. NULL sale ids
    count as one id.
    """
    month = F.trunc("sale_date", "month")
    loads = conformed.where("sale_date is not null").groupBy(month.alias("month")).agg(
        F.min("ingested_at").alias("first_loaded_at"))
    prices = dim_product.select("product_id", F.col("product_price").alias("price"), F.lit(True).alias("known"))
    # The latest row of an id within each load is all that any state can keep.
    # Even an id with very many rows has few loads.
    versions = latest_per_key(conformed, ["sale_id", "ingested_at"], DELIVERY_ORDER)
    # Prices follow from the product, so they are looked up once the versions of a sale have met.
    kept = F.struct("ingested_at", month.alias("month"), "store_id", "product_id", "units")
    per_id = versions.groupBy("sale_id").agg(F.collect_list(kept).alias("v"))
    latest = lambda rows: F.array_max(rows)                              # load times differ within an id
    months = F.array_distinct(F.filter(F.transform("v", lambda x: x["month"]), lambda m: m.isNotNull()))
    states = (per_id.select("v", F.explode(months).alias("month")).join(loads, "month")
              .select("month", latest(F.col("v")).alias("now"),
                      latest(F.filter("v", lambda x: x["ingested_at"] <= F.col("first_loaded_at"))).alias("then")))
    for s in ("now", "then"):
        of_state = prices.select(F.col("product_id").alias(f"{s}_product"), F.col("price").alias(f"{s}_price"), F.col("known").alias(f"{s}_known"))
        states = states.join(of_state, F.col(f"{s}.product_id") == F.col(f"{s}_product"), "left")
    there = {s: F.coalesce((F.col(f"{s}.month") == F.col("month")) & F.col(f"{s}_known"), F.lit(False))
             for s in ("now", "then")}
    amount = {s: (F.col(f"{s}.units") * F.col(f"{s}_price")).cast(MONEY) for s in there}
    same = F.lit(True)
    for c in ("store_id", "product_id", "units"):
        same = same & F.col(f"now.{c}").eqNullSafe(F.col(f"then.{c}"))
    sums = states.groupBy("month").agg(
        *[F.sum(F.when(there[s], amount[s])).alias(s) for s in there],
        F.count_if(there["now"] & ~there["then"]).alias("sales_added"),
        F.count_if(there["then"] & ~there["now"]).alias("sales_removed"),
        F.count_if(there["then"] & there["now"] & ~same).alias("sales_changed"))
    first, now = (F.coalesce(F.col(s), F.lit(0)) for s in ("then", "now"))
    return loads.join(sums, "month", "left").select(
        cal.year_month("month").alias("year_month"), "first_loaded_at", first.cast(SUM_MONEY).alias("revenue_first"),
        now.cast(SUM_MONEY).alias("revenue_now"), (now - first).cast(SUM_MONEY).alias("revenue_change"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("sales_added", "sales_removed", "sales_changed")])
