"""Stock transfers between stores: surplus stock covers needs elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators import inventory as inv
from shelfwise.operators.star import Star


def stock_transfer_plan(star: Star) -> DataFrame:
    """Which store sends how many units of a product to which store.

    Overstocked positions give what exceeds 60 days of supply; positions at
    risk ask for the fewest units that reach 7 days. Per product, needs are
    served most urgent first, from the largest surplus down.

    Needs and surpluses are laid end to end on one line of units each. Between
    two neighbouring borders of the lines lie the units that one giver sends to
    one store, so each product takes one sort and no pairs are tried.
    """
    positions = inv.inventory_positions(star).join(star.dim_store.select("store_id"), "store_id", "left_semi")
    stock, demand = F.col("stock_on_hand"), F.col("recent_units")
    spare = F.when(demand > 0, stock - demand * (inv.OVERSTOCK_DAYS // inv.DEMAND_DAYS)).otherwise(stock)
    lacking = demand * inv.WARNING_DAYS - stock * inv.DEMAND_DAYS         # in thirtieths of a unit
    needed = F.floor((lacking + (inv.DEMAND_DAYS - 1)) / inv.DEMAND_DAYS)

    def line(rows: DataFrame, units, order: list, store: str) -> DataFrame:
        rows = rows.withColumn("units", units).where("units > 0")
        end = F.sum("units").over(Window.partitionBy("product_id").orderBy(*order)
                                  .rowsBetween(Window.unboundedPreceding, 0))
        return rows.select("product_id", end.alias("end"), F.col("store_id").alias(store))

    givers = line(positions.where("overstock_flag = 1"), spare, [F.desc("units"), "store_id"], "from_store_id")
    takers = line(positions.where("replenishment_risk = 1"), needed,
                  ["days_of_supply", F.desc("recent_units"), "store_id"], "to_store_id")
    borders = (givers.unionByName(takers, allowMissingColumns=True).groupBy("product_id", "end")
               .agg(F.max("from_store_id").alias("from_store_id"), F.max("to_store_id").alias("to_store_id")))
    by_end = Window.partitionBy("product_id").orderBy("end")
    # The nearest border at or after each: read from the far end, so that the frame only grows.
    onward = Window.partitionBy("product_id").orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    return (borders.select("product_id", *[F.last(c, ignorenulls=True).over(onward).alias(c)
                                           for c in ("from_store_id", "to_store_id")],
                           (F.col("end") - F.lag("end", 1, 0).over(by_end)).cast("bigint").alias("units"))
            .where("from_store_id is not null and to_store_id is not null"))
