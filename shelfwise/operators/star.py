"""Silver -> Gold: the star schema of three dimensions and two facts.

Business keys are used directly as dimension keys. Store and product filter
both facts; the date dimension filters sales only. The fact tables are priced
at the current product price and cost, so a rebuild reprices all history.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import calendar as cal
from shelfwise.operators import conform
from shelfwise.operators.conform import latest_per_key
from shelfwise.sources.bronze import Bronze

DIM_DATE_COLUMNS = ["date_key", "calendar_date", "year", "quarter_number", "month_number",
                    "month_name", "year_month", "day_of_month", "day_of_week_number",
                    "day_name", "is_weekend", "week_start_date", "year_week"]
FACT_SALES_COLUMNS = ["sale_id", "date_key", "product_id", "store_id", "units", "unit_price",
                      "unit_cost", "sales_amount", "cost_amount", "gross_profit"]
FACT_INVENTORY_COLUMNS = ["store_id", "product_id", "stock_on_hand", "inventory_cost_value",
                          "inventory_retail_value", "source_ingested_at"]

MONEY = "decimal(18,2)"


def dim_date_columns(d: Column) -> list[Column]:
    """The attributes of one calendar date, in dimension order."""
    dow = cal.day_of_week_number(d)
    return [
        cal.date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter_number"),
        F.month(d).alias("month_number"),
        cal.month_name(d).alias("month_name"),
        cal.year_month(d).alias("year_month"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week_number"),
        cal.day_name(d).alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        cal.week_start(d).alias("week_start_date"),
        cal.iso_year_week(d).alias("year_week"),
    ]


def build_dim_date(silver_calendar: DataFrame) -> DataFrame:
    """One row per distinct readable calendar date with ISO week attributes."""
    dates = (silver_calendar.select("calendar_date").where(F.col("calendar_date").isNotNull())
             .distinct())
    return dates.select(*dim_date_columns(F.col("calendar_date")))


def build_dim_product(silver_products: DataFrame) -> DataFrame:
    """One row per product id (latest delivery wins) with unit margin and
    margin percentage (rounded half up to 4 places, NULL on a zero price)."""
    latest = latest_per_key(
        silver_products.where(F.col("product_id").isNotNull()),
        ["product_id"],
        ["ingested_at", "source_file", "product_name", "product_category", "product_cost",
         "product_price"])
    cost = F.col("product_cost").cast(MONEY)
    price = F.col("product_price").cast(MONEY)
    margin = (price - cost).cast(MONEY)
    pct = F.when(price != 0, F.round(margin / price, 4)).cast("decimal(18,4)")
    return latest.select("product_id", "product_name", "product_category",
                         cost.alias("product_cost"), price.alias("product_price"),
                         margin.alias("unit_margin"), pct.alias("unit_margin_pct"))


def build_dim_store(silver_stores: DataFrame) -> DataFrame:
    """One row per store id (latest delivery wins), without lineage. Stores
    that share a name stay separate rows."""
    latest = latest_per_key(
        silver_stores.where(F.col("store_id").isNotNull()),
        ["store_id"],
        ["ingested_at", "source_file", "store_name", "store_city", "store_location",
         "store_open_date"])
    return latest.select("store_id", "store_name", "store_city", "store_location",
                         "store_open_date")


def build_fact_sales(silver_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each Silver sale of a known product, priced at today's price and cost.

    The product dimension is a small master table; Spark broadcasts it when
    its measured size is under the broadcast threshold and shuffles otherwise.
    """
    prices = dim_product.select("product_id", F.col("product_price").alias("unit_price"),
                                F.col("product_cost").alias("unit_cost"))
    joined = silver_sales.join(prices, "product_id", "inner")
    sales_amount = (F.col("units") * F.col("unit_price")).cast(MONEY)
    cost_amount = (F.col("units") * F.col("unit_cost")).cast(MONEY)
    return joined.select(
        "sale_id", cal.date_key("sale_date").alias("date_key"), "product_id", "store_id",
        "units", F.col("unit_price").cast(MONEY).alias("unit_price"),
        F.col("unit_cost").cast(MONEY).alias("unit_cost"),
        sales_amount.alias("sales_amount"), cost_amount.alias("cost_amount"),
        (sales_amount - cost_amount).cast(MONEY).alias("gross_profit"))


def build_fact_inventory_position(silver_inventory: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Supplied stock positions of known products valued at cost and retail.
    Duplicates stay as delivered; absent pairs are never added."""
    prices = dim_product.select("product_id", "product_cost", "product_price")
    joined = silver_inventory.join(prices, "product_id", "inner")
    return joined.select(
        "store_id", "product_id", "stock_on_hand",
        (F.col("stock_on_hand") * F.col("product_cost")).cast(MONEY).alias("inventory_cost_value"),
        (F.col("stock_on_hand") * F.col("product_price")).cast(MONEY).alias("inventory_retail_value"),
        F.col("ingested_at").alias("source_ingested_at"))


@dataclass
class Silver:
    """The five Silver tables."""

    products: DataFrame
    stores: DataFrame
    inventory: DataFrame
    calendar: DataFrame
    sales: DataFrame

    @classmethod
    def from_bronze(cls, bronze: Bronze) -> "Silver":
        return cls(
            products=conform.conform_products(bronze.products),
            stores=conform.conform_stores(bronze.stores),
            inventory=conform.conform_inventory(bronze.inventory),
            calendar=conform.conform_calendar(bronze.calendar),
            sales=conform.dedup_sales(conform.conform_sales(bronze.sales)),
        )

    def tables(self) -> dict[str, DataFrame]:
        return {"silver_products": self.products, "silver_stores": self.stores,
                "silver_inventory_position": self.inventory, "silver_calendar": self.calendar,
                "silver_sales": self.sales}


@dataclass
class Star:
    """The Gold star schema: three dimensions and two facts."""

    dim_date: DataFrame
    dim_product: DataFrame
    dim_store: DataFrame
    fact_sales: DataFrame
    fact_inventory_position: DataFrame

    @classmethod
    def from_silver(cls, silver: Silver) -> "Star":
        dim_product = build_dim_product(silver.products)
        return cls(
            dim_date=build_dim_date(silver.calendar),
            dim_product=dim_product,
            dim_store=build_dim_store(silver.stores),
            fact_sales=build_fact_sales(silver.sales, dim_product),
            fact_inventory_position=build_fact_inventory_position(silver.inventory, dim_product),
        )

    @classmethod
    def from_bronze(cls, bronze: Bronze) -> "Star":
        return cls.from_silver(Silver.from_bronze(bronze))

    @classmethod
    def from_store(cls, store) -> "Star":
        """The committed Gold tables of a layer store (see ``sources.tables``),
        so measures scan stored facts and date filters reach the scan."""
        return cls(**{name: store.read(name) for name in GOLD_TABLES})

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in GOLD_TABLES}

    def sales(self) -> DataFrame:
        """Sales facts with their date (from the date key) for window filters."""
        return self.fact_sales.withColumn("sale_date", cal.date_from_key("date_key"))


GOLD_TABLES = ["dim_date", "dim_product", "dim_store", "fact_sales", "fact_inventory_position"]
GOLD_KEYS = {"dim_date": ["date_key"], "dim_product": ["product_id"], "dim_store": ["store_id"],
             "fact_sales": ["sale_id"], "fact_inventory_position": ["store_id", "product_id"]}


# ---------------------------------------------------------------------------
# Date spine and filter values

def date_spine(spark: SparkSession, start: Column | str, end: Column | str,
               pad_years: bool = False, bounds: DataFrame | None = None) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive; with ``pad_years`` from
    January 1 of the start's year to December 31 of the end's year.

    ``start`` and ``end`` are date literals or columns of the one-row
    ``bounds`` frame (for example the calendar's range). The sequence is
    generated on the executors from that single row.
    """
    base = bounds if bounds is not None else spark.range(1)
    s = F.to_date(F.lit(start)) if isinstance(start, str) else start
    e = F.to_date(F.lit(end)) if isinstance(end, str) else end
    if pad_years:
        s = F.make_date(F.year(s), F.lit(1), F.lit(1))
        e = F.make_date(F.year(e), F.lit(12), F.lit(31))
    d = F.col("date")
    return (base.select(F.explode(F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).alias("date"))
            .select("date", F.year(d).alias("year"), F.month(d).alias("month_number"),
                    cal.month_name(d).alias("month_name"), F.quarter(d).alias("quarter_number"),
                    F.concat(F.lit("Qtr "), F.quarter(d).cast("string")).alias("quarter_label"),
                    F.dayofmonth(d).alias("day_of_month")))


# Attributes a report can filter on, by dimension.
STORE_ATTRIBUTES = ["store_city", "store_name", "store_location"]
PRODUCT_ATTRIBUTES = ["product_category", "product_name"]
DATE_ATTRIBUTES = ["month_name", "day_name", "year_week", "year_month"]


def dimension_for(star: Star, attribute: str) -> DataFrame:
    if attribute in STORE_ATTRIBUTES:
        return star.dim_store
    if attribute in PRODUCT_ATTRIBUTES:
        return star.dim_product
    if attribute in DATE_ATTRIBUTES:
        return star.dim_date
    raise ValueError(f"unknown attribute {attribute!r}")


def dimension_values(star: Star, attribute: str, dim: DataFrame | None = None) -> DataFrame:
    """Distinct non-NULL values of one attribute in display order: months by
    month number, weekdays Monday first, anything else by code point. ``dim``
    restricts the dimension rows that are looked at."""
    dim = dimension_for(star, attribute) if dim is None else dim
    if attribute == "month_name":
        ordered = dim.groupBy("month_name").agg(F.min("month_number").alias("_o"))
        sort_key = [F.col("_o"), F.col("month_name")]
    elif attribute == "day_name":
        ordered = dim.groupBy("day_name").agg(F.min("day_of_week_number").alias("_o"))
        sort_key = [F.col("_o"), F.col("day_name")]
    else:
        ordered = dim.select(attribute).distinct()
        # Binary string comparison is UTF-8 byte order, which is code-point order.
        sort_key = [F.col(attribute)]
    ordered = ordered.where(F.col(attribute).isNotNull())
    # The value list is bounded by the dimension's size (one row per member).
    w = Window.orderBy(*sort_key)
    return ordered.select(F.col(attribute).alias("value"),
                          F.row_number().over(w).cast("int").alias("sort_order"))


# ---------------------------------------------------------------------------
# Slicing

@dataclass
class Filters:
    """Include and exclude lists per dimension attribute (exact text match).
    A NULL attribute is on no list: it fails an include and passes an exclude."""

    include: dict[str, list[str]] | None = None
    exclude: dict[str, list[str]] | None = None

    def attributes(self) -> set[str]:
        return set((self.include or {}).keys()) | set((self.exclude or {}).keys())

    def condition(self, attributes: list[str]) -> Column | None:
        cond = None
        for attr in attributes:
            parts = []
            if self.include and attr in self.include:
                parts.append(F.coalesce(F.col(attr).isin(list(self.include[attr])), F.lit(False)))
            if self.exclude and attr in self.exclude:
                parts.append(F.coalesce(~F.col(attr).isin(list(self.exclude[attr])), F.lit(True)))
            for p in parts:
                cond = p if cond is None else cond & p
        return cond

    def members(self, dim: DataFrame, attributes: list[str]) -> DataFrame | None:
        """Dimension rows passing the filters on ``attributes``, or None when
        nothing filters this dimension."""
        cond = self.condition([a for a in attributes if a in self.attributes()])
        return None if cond is None else dim.where(cond)


def slice_sales(star: Star, filters: Filters | None, sales: DataFrame | None = None) -> DataFrame:
    """Sales facts restricted by store, product and date filters.

    Filters are applied to the dimensions first and reach the fact through a
    semi join, so the fact keeps its own columns. A sale whose key has no
    dimension row fails any filter on that dimension.
    """
    sales = star.sales() if sales is None else sales
    if not filters:
        return sales
    for attrs, dim, key in ((STORE_ATTRIBUTES, star.dim_store, "store_id"),
                            (PRODUCT_ATTRIBUTES, star.dim_product, "product_id"),
                            (DATE_ATTRIBUTES, star.dim_date, "date_key")):
        members = filters.members(dim, attrs)
        if members is not None:
            sales = sales.join(members.select(key), key, "left_semi")
    return sales


def slice_members(star: Star, filters: Filters, facts: DataFrame) -> DataFrame:
    """Facts of the stores and products that pass the filters; date filters
    are not looked at."""
    for attrs, dim, key in ((STORE_ATTRIBUTES, star.dim_store, "store_id"),
                            (PRODUCT_ATTRIBUTES, star.dim_product, "product_id")):
        members = filters.members(dim, attrs)
        if members is not None:
            facts = facts.join(members.select(key), key, "left_semi")
    return facts


def restricted(star: Star, filters: Filters | None) -> Star:
    """The star with both facts restricted by store and product filters: what
    stock measures run on when a report is filtered."""
    if not filters:
        return star
    return replace(star, fact_sales=slice_members(star, filters, star.fact_sales),
                   fact_inventory_position=slice_members(star, filters, star.fact_inventory_position))
