"""Hand-made Bronze tables for tests."""

from shelfwise.sources.bronze import BRONZE_SCHEMAS, CALENDAR, INVENTORY, PRODUCTS, SALES, STORES

LOAD = "2025-10-02T06:00:00.000000Z"


def write_bronze(spark, folder, sales=(), products=(), stores=(), inventory=(), calendar=()):
    """Write hand-made Bronze tables; lineage defaults to one load."""
    def lineage(rows, n, file):
        out = []
        for r in rows:
            r = tuple(r)
            out.append(r + (LOAD, file) if len(r) == n else r)
        return out

    for name, rows, n, file in ((SALES, sales, 5, "sales_2024_01.csv"),
                                (PRODUCTS, products, 5, "products.csv"),
                                (STORES, stores, 5, "stores.csv"),
                                (INVENTORY, inventory, 3, "inventory.csv"),
                                (CALENDAR, calendar, 1, "calendar.csv")):
        spark.createDataFrame(lineage(rows, n, file), BRONZE_SCHEMAS[name]) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def us(d):
    """A date as the calendar extract writes it (M/d/yyyy)."""
    y, m, dd = d.split("-")
    return f"{int(m)}/{int(dd)}/{y}"
