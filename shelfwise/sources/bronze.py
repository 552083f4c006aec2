"""The Bronze layer: raw extracts as their loads delivered them.

Sales arrive as appended monthly files; products, stores, inventory and the
calendar are full extracts. Ids were converted from text on load (a failed
conversion is NULL); every other source value is text exactly as delivered,
plus the lineage columns ``_ingested_at`` and ``_source_file``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import bounded_tasks

SALES = "bronze_sales"
PRODUCTS = "bronze_products"
STORES = "bronze_stores"
INVENTORY = "bronze_inventory"
CALENDAR = "bronze_calendar"
DICTIONARY = "data_dictionary"

# Source columns of each extract, without lineage, in delivery order.
SOURCE_COLUMNS = {
    SALES: ["Sale_ID", "Date", "Store_ID", "Product_ID", "Units"],
    PRODUCTS: ["Product_ID", "Product_Name", "Product_Category", "Product_Cost", "Product_Price"],
    STORES: ["Store_ID", "Store_Name", "Store_City", "Store_Location", "Store_Open_Date"],
    INVENTORY: ["Store_ID", "Product_ID", "Stock_On_Hand"],
    CALENDAR: ["Date"],
    DICTIONARY: ["Table", "Field", "Description"],
}

# Natural keys of each extract.
NATURAL_KEYS = {
    SALES: ["Sale_ID"],
    PRODUCTS: ["Product_ID"],
    STORES: ["Store_ID"],
    INVENTORY: ["Store_ID", "Product_ID"],
    CALENDAR: ["Date"],
    DICTIONARY: ["Table", "Field"],
}

# Bronze schemas as the loads write them.
BRONZE_SCHEMAS = {
    SALES: "Sale_ID bigint, Date string, Store_ID bigint, Product_ID bigint, Units int, "
           "_ingested_at string, _source_file string",
    PRODUCTS: "Product_ID bigint, Product_Name string, Product_Category string, "
              "Product_Cost string, Product_Price string, _ingested_at string, _source_file string",
    STORES: "Store_ID bigint, Store_Name string, Store_City string, Store_Location string, "
            "Store_Open_Date string, _ingested_at string, _source_file string",
    INVENTORY: "Store_ID bigint, Product_ID bigint, Stock_On_Hand int, "
               "_ingested_at string, _source_file string",
    CALENDAR: "Date string, _ingested_at string, _source_file string",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Bronze table stored as Parquet under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Bronze:
    """Lazy handles on the Bronze tables of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_bronze(self.spark, self.folder, name)

    @property
    def sales(self) -> DataFrame:
        sales = self.table(SALES)
        bounded_tasks(self.spark, table_path(self.folder, SALES))
        return sales

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def stores(self) -> DataFrame:
        return self.table(STORES)

    @property
    def inventory(self) -> DataFrame:
        return self.table(INVENTORY)

    @property
    def calendar(self) -> DataFrame:
        return self.table(CALENDAR)

    @property
    def dictionary(self) -> DataFrame:
        return self.table(DICTIONARY)
