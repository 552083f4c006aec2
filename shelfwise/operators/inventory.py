"""Stock measures: recent demand, days of supply, supply status, risk and
overstock.

Inventory is one undated snapshot of supplied positions; an absent store and
product pair is unknown stock, not zero stock, so nothing here invents rows.
Demand is the units sold over the 30 days ending at an anchor date L:

* ``anchor="group"``: L is the last sale date of the group being assessed
  (a position, a store and product name pair, a category);
* ``anchor="global"``: L is the chain's latest sale date.

All thresholds are tested exactly on integers (stock x 30 against days x
units), never on a rounded days-of-supply double.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import calendar as cal
from shelfwise.operators.star import Star

DEMAND_DAYS = 30
CRITICAL_DAYS = 3
WARNING_DAYS = 7
OVERSTOCK_DAYS = 60
SUM_MONEY = "decimal(28,2)"
POSITION_KEYS = ["store_id", "product_id"]


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where NULL matches NULL, keeping one copy of the keys."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def daily_units(star: Star) -> DataFrame:
    """Units per store, product and dated day: the reduced input of every
    demand figure (at most one row per pair and day)."""
    return (star.fact_sales.where(F.col("date_key").isNotNull())
            .groupBy("store_id", "product_id", "date_key")
            .agg(F.sum("units").alias("units")))


def with_names(daily: DataFrame, star: Star, store_cols: list[str],
               product_cols: list[str]) -> DataFrame:
    """Attach dimension attributes to reduced sales; sales of unknown members
    drop out of attribute groupings."""
    out = daily
    if store_cols:
        out = out.join(star.dim_store.select("store_id", *store_cols), "store_id", "inner")
    if product_cols:
        out = out.join(star.dim_product.select("product_id", *product_cols), "product_id", "inner")
    return out


def recent_demand(daily: DataFrame, by: list[str], anchor: str = "group",
                  window_days: int = DEMAND_DAYS) -> DataFrame:
    """Units over the ``window_days`` days ending at the anchor date, per
    group of ``by`` (NULL keys are their own group). Groups without sales in
    the window have no row, which reads as NULL demand after a left join.

    The input is already reduced to one row per key and day, so the window
    partition of one group holds at most one row per sales day.
    """
    d = daily.groupBy(*by, "date_key").agg(F.sum("units").alias("units"))
    if anchor == "group":
        w = Window.partitionBy(*by)
        last = F.max("date_key").over(w)
        d = d.withColumn("_last", last)
    elif anchor == "global":
        latest = daily.agg(F.max("date_key").alias("_last"))
        d = d.crossJoin(F.broadcast(latest))
    else:
        raise ValueError("anchor must be 'group' or 'global'")
    day = cal.date_from_key("date_key")
    last_day = cal.date_from_key("_last")
    recent = d.where(day.between(F.date_sub(last_day, window_days - 1), last_day))
    return recent.groupBy(*by).agg(F.sum("units").cast("bigint").alias("recent_units"))


def supply_columns(stock: Column, demand: Column) -> list[Column]:
    """Days of supply, status and flags from summed stock and demand."""
    has_demand = demand > 0
    status = (F.when(stock.isNull(), F.lit(None).cast("string"))
              .when((stock == 0) & has_demand, "Out of Stock")
              .when(demand.isNull() | (demand == 0), "No Recent Demand")
              .when(stock * DEMAND_DAYS < demand * CRITICAL_DAYS, "Critical")
              .when(stock * DEMAND_DAYS < demand * WARNING_DAYS, "Warning")
              .otherwise("Normal"))
    risk = F.coalesce(has_demand & (stock * DEMAND_DAYS < demand * WARNING_DAYS), F.lit(False))
    over = F.coalesce((stock > 0) & (demand.isNull() | (demand == 0)
                                     | (stock * DEMAND_DAYS >= demand * OVERSTOCK_DAYS)),
                      F.lit(False))
    return [
        F.when(has_demand, stock.cast("double") * DEMAND_DAYS / demand.cast("double"))
         .alias("days_of_supply"),
        status.alias("supply_status"),
        F.when(risk, 1).otherwise(0).cast("int").alias("replenishment_risk"),
        F.when(over, 1).otherwise(0).cast("int").alias("overstock_flag"),
    ]


def position_stock(star: Star) -> DataFrame:
    """Distinct supplied positions with their summed stock (NULL if all NULL)."""
    return (star.fact_inventory_position.groupBy(*POSITION_KEYS)
            .agg(F.sum("stock_on_hand").cast("bigint").alias("stock_on_hand")))


def inventory_positions(star: Star, anchor: str = "group") -> DataFrame:
    """Every stock position with demand, days of supply, status and flags."""
    demand = recent_demand(daily_units(star), POSITION_KEYS, anchor)
    pos = null_safe_join(position_stock(star), demand, POSITION_KEYS, "left")
    stock, units = F.col("stock_on_hand"), F.col("recent_units")
    return pos.select(*POSITION_KEYS, stock, units,
                      (units.cast("double") / DEMAND_DAYS).alias("avg_daily_units"),
                      *supply_columns(stock, units))


def assess_groups(star: Star, store_cols: list[str], product_cols: list[str],
                  anchor: str = "group", positions: DataFrame | None = None,
                  daily: DataFrame | None = None) -> DataFrame:
    """Stock and demand summed per group of store and product attributes
    (names, categories), with status and flags judged on the sums.

    Demand uses the group's own last sale as anchor, over every sale of the
    group's members.
    """
    by = store_cols + product_cols
    pos = star.fact_inventory_position if positions is None else positions
    pos = with_names(pos, star, store_cols, product_cols)
    stock = pos.groupBy(*by).agg(F.sum("stock_on_hand").cast("bigint").alias("stock_on_hand"),
                                 F.sum("inventory_cost_value").alias("inventory_cost_value"),
                                 F.sum("inventory_retail_value").alias("inventory_retail_value"))
    daily = daily_units(star) if daily is None else daily
    demand = recent_demand(with_names(daily, star, store_cols, product_cols), by, anchor)
    out = null_safe_join(stock, demand, by, "left")
    s, u = F.col("stock_on_hand"), F.col("recent_units")
    return out.select(*by, s, u, F.col("inventory_cost_value").cast(SUM_MONEY),
                      F.col("inventory_retail_value").cast(SUM_MONEY), *supply_columns(s, u))


def supply_status_counts(star: Star) -> DataFrame:
    """Positions per supply status (NULL status included) under both anchors."""
    parts = []
    for anchor in ("group", "global"):
        parts.append(inventory_positions(star, anchor).withColumn("anchor", F.lit(anchor)))
    both = parts[0].unionByName(parts[1])
    return (both.groupBy("anchor", "supply_status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("positions"),
                 F.sum("replenishment_risk").cast("bigint").alias("risk_positions"),
                 F.sum("overstock_flag").cast("bigint").alias("overstock_positions")))


def inventory_values_by_store(star: Star) -> DataFrame:
    """Stock and inventory value at cost and retail per store with positions."""
    return (star.fact_inventory_position.groupBy("store_id")
            .agg(F.sum("stock_on_hand").cast("bigint").alias("stock_on_hand"),
                 F.sum("inventory_cost_value").cast(SUM_MONEY).alias("inventory_cost_value"),
                 F.sum("inventory_retail_value").cast(SUM_MONEY).alias("inventory_retail_value")))


def flag_counts() -> list[Column]:
    return [F.nullif(F.sum("replenishment_risk"), F.lit(0)).cast("bigint").alias("risk_positions"),
            F.coalesce(F.sum("overstock_flag"), F.lit(0)).cast("bigint").alias("overstock_positions")]


def replenishment_risk_by_store(star: Star) -> DataFrame:
    """Positions at risk (NULL when none) and overstocked (0 when none) per
    store, counted by store and product id."""
    return inventory_positions(star, "group").groupBy("store_id").agg(*flag_counts())


def inventory_summary(star: Star) -> DataFrame:
    """Chain-wide stock, cost value, and risk and overstock position counts."""
    values = star.fact_inventory_position.agg(
        F.sum("stock_on_hand").cast("bigint").alias("stock_on_hand"),
        F.sum("inventory_cost_value").cast(SUM_MONEY).alias("inventory_cost_value"))
    flags = inventory_positions(star, "group").agg(*flag_counts())
    return values.crossJoin(flags)


def days_of_supply_by_category(star: Star) -> DataFrame:
    """Stock, recent demand and days of supply per non-NULL category; demand
    is every sale of the category (any store) over the 30 days ending at the
    category's last sale."""
    pos = (star.fact_inventory_position
           .join(star.dim_product.select("product_id", "product_category"), "product_id")
           .where(F.col("product_category").isNotNull()))
    stock = pos.groupBy("product_category").agg(
        F.sum("stock_on_hand").cast("bigint").alias("stock_on_hand"))
    demand = recent_demand(with_names(daily_units(star), star, [], ["product_category"]),
                           ["product_category"], "group")
    out = stock.join(demand, "product_category", "left")
    s, u = F.col("stock_on_hand"), F.col("recent_units")
    return out.select("product_category", s, u,
                      F.when(u > 0, s.cast("double") * DEMAND_DAYS / u.cast("double"))
                       .alias("days_of_supply"))
