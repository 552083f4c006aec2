"""Bronze -> Silver conforming: typing, tidying and sales deduplication.

Conforming never drops a row: bad values become NULL and the quality gates in
``quality`` count them. Deduplication keeps the latest delivery of each sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parse import iso_date, load_time, money, trim_spaces, us_date

SILVER_SALES_COLUMNS = ["sale_id", "sale_date", "store_id", "product_id", "units",
                        "ingested_at", "source_file"]


def _lineage() -> list:
    return [load_time("_ingested_at").alias("ingested_at"), F.col("_source_file").alias("source_file")]


def conform_products(bronze: DataFrame) -> DataFrame:
    """Typed products: trimmed name and category, money as decimal(10,2)."""
    return bronze.select(
        F.col("Product_ID").cast("bigint").alias("product_id"),
        trim_spaces("Product_Name").alias("product_name"),
        trim_spaces("Product_Category").alias("product_category"),
        money("Product_Cost").alias("product_cost"),
        money("Product_Price").alias("product_price"),
        *_lineage())


def conform_stores(bronze: DataFrame) -> DataFrame:
    """Typed stores: trimmed text, ISO opening date (other shapes are NULL)."""
    return bronze.select(
        F.col("Store_ID").cast("bigint").alias("store_id"),
        trim_spaces("Store_Name").alias("store_name"),
        trim_spaces("Store_City").alias("store_city"),
        trim_spaces("Store_Location").alias("store_location"),
        iso_date("Store_Open_Date").alias("store_open_date"),
        *_lineage())


def conform_inventory(bronze: DataFrame) -> DataFrame:
    """Typed stock positions; absent pairs stay absent, never zero-filled."""
    return bronze.select(
        F.col("Store_ID").cast("bigint").alias("store_id"),
        F.col("Product_ID").cast("bigint").alias("product_id"),
        F.col("Stock_On_Hand").cast("int").alias("stock_on_hand"),
        *_lineage())


def conform_calendar(bronze: DataFrame) -> DataFrame:
    """Calendar dates read as M/d/yyyy; impossible dates are NULL."""
    return bronze.select(us_date("Date").alias("calendar_date"), *_lineage())


def conform_sales(bronze: DataFrame) -> DataFrame:
    """Every delivered sales row in the Silver shape, before deduplication."""
    return bronze.select(
        F.col("Sale_ID").cast("bigint").alias("sale_id"),
        iso_date("Date").alias("sale_date"),
        F.col("Store_ID").cast("bigint").alias("store_id"),
        F.col("Product_ID").cast("bigint").alias("product_id"),
        F.col("Units").cast("int").alias("units"),
        *_lineage())


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest row by ``order`` (descending, NULLs last),
    remaining columns as further tie-breakers.

    Written as a hash aggregate of ``max(struct(...))`` instead of a
    ``row_number`` window: the aggregate combines map-side, so a hot key (or
    the NULL key) is reduced before the shuffle instead of being sorted in one
    task. Struct ordering compares field by field with NULL smallest, which is
    exactly "descending, NULLs last" for a maximum.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_latest")
    return (df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
              .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in order + rest])
              .select(*df.columns))


def dedup_sales(conformed: DataFrame) -> DataFrame:
    """Silver sales: one row per sale_id (all NULL ids form one group), the
    latest delivery by load time, then file name, store, product, units and
    date, all descending. Bad values are kept for the gates to judge."""
    return latest_per_key(conformed, ["sale_id"],
                          ["ingested_at", "source_file", "store_id", "product_id", "units",
                           "sale_date"])


def duplicate_sales_count(conformed: DataFrame) -> DataFrame:
    """How many delivered rows the deduplication removes, in one pass.

    Deduplication returns one row per distinct non-NULL id plus one row when
    any id is NULL, so the removed count follows from the same aggregate.
    """
    agg = conformed.agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_distinct("sale_id").alias("distinct_sale_ids"),
        F.count_if(F.col("sale_id").isNull()).alias("null_id_rows"))
    kept = F.col("distinct_sale_ids") + F.when(F.col("null_id_rows") > 0, 1).otherwise(0)
    return agg.select(
        F.col("delivered_rows").cast("bigint"), F.col("distinct_sale_ids").cast("bigint"),
        F.col("null_id_rows").cast("bigint"),
        (F.col("delivered_rows") - kept).cast("bigint").alias("duplicates_removed"))


def silver_sales_summary(silver_sales: DataFrame) -> DataFrame:
    """Rows, ids, date range and units of the Silver sales table.

    Ids are unique after deduplication, so counting non-NULL ids equals
    counting distinct ids without a distinct aggregation.
    """
    return silver_sales.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count("sale_id").cast("bigint").alias("distinct_sale_ids"),
        F.min("sale_date").alias("min_sale_date"),
        F.max("sale_date").alias("max_sale_date"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_units"))


def sales_batch_counts(bronze_sales: DataFrame) -> DataFrame:
    """Per delivered sales file: load times, rows, units, late and undated rows.

    A row is late when its date falls in a month before the file's month
    (``sales_YYYY_MM.csv``); replays show up as more than one load time.
    """
    file_month = F.try_to_date(
        F.regexp_replace(F.regexp_extract("_source_file", r"(\d{4}_\d{2})", 1), "_", "-"),
        "yyyy-MM")
    sale_date = iso_date("Date")
    return (bronze_sales
            .select("_source_file", "_ingested_at", "Units",
                    sale_date.alias("d"), file_month.alias("m"))
            .groupBy(F.col("_source_file").alias("source_file"))
            .agg(F.count_distinct("_ingested_at").cast("bigint").alias("deliveries"),
                 F.count(F.lit(1)).cast("bigint").alias("row_count"),
                 F.sum("Units").cast("bigint").alias("total_units"),
                 F.count_if(F.col("d") < F.col("m")).cast("bigint").alias("late_rows"),
                 F.count_if(F.col("d").isNull()).cast("bigint").alias("undated_rows")))
