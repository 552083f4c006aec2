"""Profiling of the raw source extracts, as Spark aggregations.

Source columns are read as the text the extract carried (numbers as plain
digits, NULL as empty text); lineage columns are not profiled. Each profile is
a single aggregation pass; the full report is a long list of
``(section, metric, value)`` text rows that can be written as one JSON
document.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType

from shelfwise.functions.parse import (as_text, is_blank, is_blank_number, iso_date, money_loose,
                                        us_date)
from shelfwise.sources.bronze import (CALENDAR, DICTIONARY, INVENTORY, NATURAL_KEYS, PRODUCTS,
                                      SALES, SOURCE_COLUMNS, STORES, Bronze)

PROFILED_TABLES = [SALES, PRODUCTS, STORES, INVENTORY, CALENDAR, DICTIONARY]


def _blank(df: DataFrame, c: str):
    """Blank cells of one column; numeric text is never white space."""
    numeric = not isinstance(df.schema[c].dataType, StringType)
    return is_blank_number(c) if numeric else is_blank(c)


def _distinct_text_keys(df: DataFrame, keys: list[str]):
    """Distinct keys compared as text, NULL read as empty text. A single
    numeric key needs no text: distinct values, plus one if any is NULL."""
    if len(keys) == 1 and not isinstance(df.schema[keys[0]].dataType, StringType):
        k = F.col(keys[0])
        return F.count_distinct(k) + F.max(F.when(k.isNull(), 1).otherwise(0))
    texts = [as_text(k) for k in keys]
    return F.count_distinct(texts[0] if len(texts) == 1 else F.struct(*texts))


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, columns, duplicate natural-key rows and blank cells per column.

    Duplicate key rows are the rows beyond the first of each key, keys
    compared as exact text with empty equal to empty.
    """
    cols = SOURCE_COLUMNS[table]
    aggs = [F.count(F.lit(1)).alias("row_count"),
            (F.count(F.lit(1)) - _distinct_text_keys(df, NATURAL_KEYS[table]))
            .alias("duplicate_key_rows")]
    aggs += [F.count_if(_blank(df, c)).alias(f"blank_{c}") for c in cols]
    agg = df.agg(*aggs)
    metrics = ["row_count", "column_count", "duplicate_key_rows"] + [f"blank_{c}" for c in cols]
    values = {"column_count": F.lit(len(cols))}
    rows = [F.struct(F.lit(m).alias("metric"),
                     (values.get(m, F.col(m))).cast("bigint").alias("value")) for m in metrics]
    return agg.select(F.lit(table).alias("table_name"),
                      F.explode(F.array(*rows)).alias("r")).select("table_name", "r.*")


def profile_tables(bronze: Bronze) -> DataFrame:
    out = None
    for t in PROFILED_TABLES:
        p = profile_table(bronze.table(t), t)
        out = p if out is None else out.unionByName(p)
    return out


def profile_sales(sales: DataFrame) -> DataFrame:
    """Date range, distinct and unreadable dates, units totals and range."""
    d = iso_date("Date")
    u = as_text("Units").try_cast("bigint")
    return sales.select(d.alias("d"), u.alias("u")).agg(
        F.min("d").alias("min_date"), F.max("d").alias("max_date"),
        F.count_distinct("d").cast("bigint").alias("distinct_dates"),
        F.count_if(F.col("d").isNull()).cast("bigint").alias("invalid_dates"),
        F.sum("u").cast("bigint").alias("total_units"),
        F.min("u").cast("int").alias("min_units"), F.max("u").cast("int").alias("max_units"),
        F.count_if(F.col("u") <= 0).cast("bigint").alias("non_positive_units"),
        F.count_if(F.col("u").isNull()).cast("bigint").alias("invalid_units"))


def profile_products(products: DataFrame) -> DataFrame:
    """Unreadable money, cost and price ranges, and prices below cost."""
    cost, price = money_loose("Product_Cost"), money_loose("Product_Price")
    return products.select(cost.alias("c"), price.alias("p")).agg(
        F.count_if(F.col("c").isNull()).cast("bigint").alias("invalid_cost"),
        F.count_if(F.col("p").isNull()).cast("bigint").alias("invalid_price"),
        F.min("c").alias("min_cost"), F.max("c").alias("max_cost"),
        F.min("p").alias("min_price"), F.max("p").alias("max_price"),
        F.count_if(F.col("p") < F.col("c")).cast("bigint").alias("price_below_cost"))


def profile_inventory(inventory: DataFrame) -> DataFrame:
    """Zero, negative and unreadable stock rows, and total stock."""
    s = as_text("Stock_On_Hand").try_cast("bigint")
    return inventory.select(s.alias("s")).agg(
        F.count_if(F.col("s") == 0).cast("bigint").alias("zero_stock_rows"),
        F.count_if(F.col("s") < 0).cast("bigint").alias("negative_stock_rows"),
        F.count_if(F.col("s").isNull()).cast("bigint").alias("invalid_stock_rows"),
        F.sum("s").cast("bigint").alias("total_stock"))


def sale_dates_missing_from_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Readable sale dates the calendar does not contain, with their rows.
    Sales are reduced to one row per date before the anti join."""
    per_date = (sales.select(iso_date("Date").alias("sale_date"))
                .where(F.col("sale_date").isNotNull())
                .groupBy("sale_date").agg(F.count(F.lit(1)).cast("bigint").alias("sales_rows")))
    known = calendar.select(us_date("Date").alias("sale_date")).where(
        F.col("sale_date").isNotNull()).distinct()
    return per_date.join(known, "sale_date", "left_anti")


def missing_positions(stores: DataFrame, products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Store and product pairs with no inventory row (an absent pair is not
    zero stock).

    Rather than building every store x product pair, each store's supplied
    products are collected (at most one entry per product) and subtracted
    from the product list, so only the missing pairs are ever emitted. The
    product list is the product master, one small row.
    """
    product_ids = (products.where(F.col("Product_ID").isNotNull())
                   .agg(F.collect_set(as_text("Product_ID")).alias("_all")))
    store_ids = (stores.where(F.col("Store_ID").isNotNull())
                 .select(as_text("Store_ID").alias("store_id")).distinct())
    supplied = (inventory.select(as_text("Store_ID").alias("store_id"),
                                 as_text("Product_ID").alias("product_id"))
                .groupBy("store_id").agg(F.collect_set("product_id").alias("_have")))
    per_store = store_ids.join(supplied, "store_id", "left").crossJoin(F.broadcast(product_ids))
    missing = F.array_except("_all", F.coalesce("_have", F.array().cast("array<string>")))
    return (per_store.select("store_id", F.explode(missing).alias("product_id"))
            .select(F.col("store_id").cast("bigint"), F.col("product_id").cast("bigint")))


def _text_orphans(child: DataFrame, parent: DataFrame, col: str) -> DataFrame:
    return child.select(as_text(col).alias("k")).join(
        parent.select(as_text(col).alias("k")).distinct(), "k", "left_anti")


def _long(section: str, df: DataFrame) -> DataFrame:
    """A one-row profile as (section, metric, value) text rows: dates as
    yyyy-MM-dd, decimals with two places, numbers as plain digits."""
    cells = []
    for field in df.schema.fields:
        v = F.col(field.name)
        t = field.dataType.simpleString()
        if t == "date":
            v = F.date_format(v, "yyyy-MM-dd")
        elif t.startswith("decimal"):
            v = v.cast("decimal(38,2)")
        cells.append(F.struct(F.lit(field.name).alias("metric"), v.cast("string").alias("value")))
    return df.select(F.explode(F.array(*cells)).alias("r")).select(
        F.lit(section).alias("section"), "r.metric", "r.value")


def _sales_pass(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """The sales-table metrics of the report in one aggregation: the table
    profile, the units profile and the two orphan counts (ids compared as
    text with the parents' ids)."""
    store_ids = stores.select(as_text("Store_ID").alias("_sk")).distinct() \
        .withColumn("_store_known", F.lit(True))
    product_ids = products.select(as_text("Product_ID").alias("_pk")).distinct() \
        .withColumn("_product_known", F.lit(True))
    cols = SOURCE_COLUMNS[SALES]
    rows = (sales.select(*cols, as_text("Units").try_cast("bigint").alias("_u"),
                         as_text("Store_ID").alias("_sk"), as_text("Product_ID").alias("_pk"))
            .join(store_ids, "_sk", "left").join(product_ids, "_pk", "left"))
    u = F.col("_u")
    return rows.agg(
        F.count(F.lit(1)).alias("row_count"),
        _distinct_text_keys(sales, NATURAL_KEYS[SALES]).alias("_keys"),
        *[F.count_if(_blank(sales, c)).alias(f"blank_{c}") for c in cols],
        F.sum(u).cast("bigint").alias("total_units"),
        F.min(u).cast("int").alias("min_units"), F.max(u).cast("int").alias("max_units"),
        F.count_if(u <= 0).cast("bigint").alias("non_positive_units"),
        F.count_if(u.isNull()).cast("bigint").alias("invalid_units"),
        F.count_if(F.col("_store_known").isNull()).alias("sales_store"),
        F.count_if(F.col("_product_known").isNull()).alias("sales_product"))


def _sale_dates(sales: DataFrame) -> DataFrame:
    """Rows per readable sale date (NULL for unreadable dates): one small
    row per date, the base of the date metrics and of the calendar check."""
    return (sales.select(iso_date("Date").alias("sale_date")).groupBy("sale_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("sales_rows")))


def source_profile_report(bronze: Bronze) -> DataFrame:
    """The full profile as (section, metric, value) text rows.

    The sales table, the large one, is read twice: once for its table,
    units and orphan metrics, once grouped by sale date for the date metrics
    and the dates the calendar lacks. The other extracts are small."""
    sales, products, stores, inventory = bronze.sales, bronze.products, bronze.stores, bronze.inventory
    s = _sales_pass(sales, stores, products)
    cols = SOURCE_COLUMNS[SALES]
    sales_files = s.select(F.explode(F.array(
        *[F.struct(F.lit(f"{SALES}.{m}").alias("metric"), v.cast("bigint").cast("string").alias("value"))
          for m, v in [("row_count", F.col("row_count")), ("column_count", F.lit(len(cols))),
                       ("duplicate_key_rows", F.col("row_count") - F.col("_keys"))]
          + [(f"blank_{c}", F.col(f"blank_{c}")) for c in cols]])).alias("r")).select(
        F.lit("files").alias("section"), "r.metric", "r.value")
    other_files = None
    for t in PROFILED_TABLES:
        if t == SALES:
            continue
        p = profile_table(bronze.table(t), t)
        other_files = p if other_files is None else other_files.unionByName(p)
    other_files = other_files.select(F.lit("files").alias("section"),
                                     F.concat_ws(".", "table_name", "metric").alias("metric"),
                                     F.col("value").cast("string").alias("value"))
    dates = _sale_dates(sales)
    date_metrics = dates.agg(
        F.min("sale_date").alias("min_date"), F.max("sale_date").alias("max_date"),
        F.count("sale_date").cast("bigint").alias("distinct_dates"),
        F.coalesce(F.sum(F.when(F.col("sale_date").isNull(), F.col("sales_rows"))), F.lit(0))
        .cast("bigint").alias("invalid_dates"))
    sales_section = _long("sales", date_metrics.crossJoin(s).select(
        "min_date", "max_date", "distinct_dates", "invalid_dates", "total_units", "min_units",
        "max_units", "non_positive_units", "invalid_units"))
    n_stores = stores.where(F.col("Store_ID").isNotNull()).agg(
        F.count_distinct(as_text("Store_ID")).alias("s"))
    n_products = products.where(F.col("Product_ID").isNotNull()).agg(
        F.count_distinct(as_text("Product_ID")).alias("p"))
    available = inventory.agg(F.count(F.lit(1)).alias("a"))
    missing = missing_positions(stores, products, inventory).agg(F.count(F.lit(1)).alias("m"))
    coverage = (n_stores.crossJoin(n_products).crossJoin(available).crossJoin(missing)
                .select((F.col("s") * F.col("p")).cast("bigint").alias("expected"),
                        F.col("a").cast("bigint").alias("available"),
                        F.col("m").cast("bigint").alias("missing")))
    orphans = s.select(F.explode(F.array(
        F.struct(F.lit("sales_store").alias("metric"), F.col("sales_store").cast("string").alias("value")),
        F.struct(F.lit("sales_product").alias("metric"),
                 F.col("sales_product").cast("string").alias("value")))).alias("r")).select(
        F.lit("orphans").alias("section"), "r.metric", "r.value")
    for name, parent, col in (("inventory_store", stores, "Store_ID"),
                              ("inventory_product", products, "Product_ID")):
        c = _text_orphans(inventory, parent, col).agg(
            F.count(F.lit(1)).cast("string").alias("value")).select(
            F.lit("orphans").alias("section"), F.lit(name).alias("metric"), "value")
        orphans = orphans.unionByName(c)
    known = bronze.calendar.select(us_date("Date").alias("sale_date")).where(
        F.col("sale_date").isNotNull()).distinct()
    calendar_gap = dates.where(F.col("sale_date").isNotNull()).join(known, "sale_date", "left_anti").agg(
        F.count(F.lit(1)).cast("string").alias("value")).select(
        F.lit("calendar").alias("section"), F.lit("sale_dates_missing").alias("metric"), "value")
    return (sales_files.unionByName(other_files).unionByName(sales_section)
            .unionByName(_long("products", profile_products(products)))
            .unionByName(_long("inventory", profile_inventory(inventory)))
            .unionByName(_long("inventory_coverage", coverage))
            .unionByName(orphans)
            .unionByName(calendar_gap))


def write_profile_json(report: DataFrame, path: str) -> None:
    """Write the report as one JSON document: {section: {metric: value}}.

    The report has a fixed, small number of rows (one per metric), so its
    rows are folded into the document directly and written as one text row.
    """
    doc: dict[str, dict[str, str | None]] = {}
    for r in report.collect():
        doc.setdefault(r["section"], {})[r["metric"]] = r["value"]
    spark = report.sparkSession
    (spark.createDataFrame([(json.dumps(doc, ensure_ascii=False, sort_keys=True),)], "value string")
     .coalesce(1).write.mode("overwrite").text(path))
