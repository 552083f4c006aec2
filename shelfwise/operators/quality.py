"""Quality gates and reconciliation for the Silver and Gold layers.

A gate is a DataFrame of ``(check, observed, blocking, passed)`` rows built
from one aggregation pass over its input. Blocking checks pass when the
observed count is 0, except ``row_count``, which passes when above 0.
``enforce`` turns a gate into an exception before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.star import GOLD_KEYS, Silver, Star


@dataclass(frozen=True)
class Check:
    name: str
    observed: Column
    blocking: bool = True
    rule: str = "zero"  # zero: passes at 0; positive: passes above 0; info: always


def _passed(c: Check) -> Column:
    v = F.col(c.name)
    if c.rule == "info":
        return F.lit(True)
    if c.rule == "positive":
        return F.coalesce(v > 0, F.lit(False))
    return F.coalesce(v == 0, F.lit(False))


def gate(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate all checks in one aggregation and unpivot to one row each."""
    agg = df.agg(*[c.observed.cast("bigint").alias(c.name) for c in checks])
    rows = [F.struct(F.lit(c.name).alias("check"), F.col(c.name).alias("observed"),
                     F.lit(c.blocking).alias("blocking"), _passed(c).alias("passed"))
            for c in checks]
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


class GateFailed(ValueError):
    """A blocking check failed; nothing was written."""


def enforce(checks: DataFrame, table: str = "") -> list:
    """Collect the (few) check rows and raise on the first blocking failure."""
    rows = checks.collect()
    for r in rows:
        if r["blocking"] and not r["passed"]:
            where = f"{table}: " if table else ""
            raise GateFailed(f"{where}check {r['check']} failed (observed {r['observed']})")
    return rows


def _rows() -> Column:
    return F.count(F.lit(1))


def _dup(*keys: str) -> Column:
    """Rows with a complete key minus distinct complete keys."""
    complete = None
    for k in keys:
        c = F.col(k).isNotNull()
        complete = c if complete is None else complete & c
    return F.count_if(complete) - F.count_distinct(*[F.col(k) for k in keys])


def _with_parent_flags(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Mark each child row with whether its key exists among the parent ids
    (distinct, non-NULL). Parent id lists are master data; Spark broadcasts
    them when they measure small."""
    out = child
    for key, parent in parents.items():
        ids = (parent.select(key).where(F.col(key).isNotNull()).distinct()
               .withColumn(f"_has_{key}", F.lit(True)))
        out = out.join(ids, key, "left")
    return out


def _orphan(key: str) -> Column:
    return F.count_if(F.col(f"_has_{key}").isNull())


# ---------------------------------------------------------------------------
# Silver gates

def check_products(products: DataFrame) -> DataFrame:
    return gate(products, [
        Check("row_count", _rows(), True, "positive"),
        Check("null_product_id", F.count_if(F.col("product_id").isNull())),
        Check("duplicate_product_id", _dup("product_id")),
        Check("unparsed_cost", F.count_if(F.col("product_cost").isNull())),
        Check("unparsed_price", F.count_if(F.col("product_price").isNull())),
        Check("price_below_cost", F.count_if(F.col("product_price") < F.col("product_cost")),
              blocking=False),
    ])


def check_stores(stores: DataFrame) -> DataFrame:
    name = F.col("store_name")
    return gate(stores, [
        Check("row_count", _rows(), True, "positive"),
        Check("null_store_id", F.count_if(F.col("store_id").isNull())),
        Check("duplicate_store_id", _dup("store_id")),
        Check("missing_store_name", F.count_if(name.isNull() | (F.length(F.trim(name)) == 0))),
        Check("unparsed_open_date", F.count_if(F.col("store_open_date").isNull())),
    ])


def check_inventory(inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    flagged = _with_parent_flags(inventory, {"store_id": stores, "product_id": products})
    stock = F.col("stock_on_hand")
    return gate(flagged, [
        Check("row_count", _rows(), True, "positive"),
        Check("null_key", F.count_if(F.col("store_id").isNull() | F.col("product_id").isNull())),
        Check("duplicate_position", _dup("store_id", "product_id")),
        Check("unparsed_stock", F.count_if(stock.isNull())),
        Check("negative_stock", F.count_if(stock < 0)),
        Check("orphan_store", _orphan("store_id")),
        Check("orphan_product", _orphan("product_id")),
        Check("zero_stock", F.count_if(stock == 0), blocking=False, rule="info"),
    ])


def _key_of(c: str) -> Column:
    d = F.col(c)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def check_calendar(calendar: DataFrame) -> DataFrame:
    d = F.col("calendar_date")
    return gate(calendar, [
        Check("row_count", _rows(), True, "positive"),
        Check("unparsed_date", F.count_if(d.isNull())),
        Check("duplicate_date", _dup("calendar_date")),
        Check("min_date", F.min(_key_of("calendar_date")), blocking=False, rule="info"),
        Check("max_date", F.max(_key_of("calendar_date")), blocking=False, rule="info"),
    ])


def check_sales(sales: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    flagged = _with_parent_flags(sales, {"store_id": stores, "product_id": products})
    return gate(flagged, [
        Check("row_count", _rows(), True, "positive"),
        Check("null_sale_id", F.count_if(F.col("sale_id").isNull())),
        Check("duplicate_sale_id", _dup("sale_id")),
        Check("unparsed_date", F.count_if(F.col("sale_date").isNull())),
        Check("null_units", F.count_if(F.col("units").isNull())),
        Check("null_store_id", F.count_if(F.col("store_id").isNull())),
        Check("null_product_id", F.count_if(F.col("product_id").isNull())),
        Check("non_positive_units", F.count_if(F.col("units") <= 0)),
        Check("orphan_store", _orphan("store_id")),
        Check("orphan_product", _orphan("product_id")),
    ])


SILVER_GATES = ["silver_products", "silver_stores", "silver_inventory_position",
                "silver_calendar", "silver_sales"]


def silver_checks(silver: Silver) -> DataFrame:
    """All Silver gates, each tagged with its table."""
    parts = {
        "silver_products": check_products(silver.products),
        "silver_stores": check_stores(silver.stores),
        "silver_inventory_position": check_inventory(silver.inventory, silver.stores,
                                                     silver.products),
        "silver_calendar": check_calendar(silver.calendar),
        "silver_sales": check_sales(silver.sales, silver.stores, silver.products),
    }
    out = None
    for table, df in parts.items():
        tagged = df.select(F.lit(table).alias("table_name"), "*")
        out = tagged if out is None else out.unionByName(tagged)
    return out


# ---------------------------------------------------------------------------
# Referential reports

def reference_orphans(silver: Silver) -> DataFrame:
    """Child rows (and distinct keys) of sales and inventory with an unknown
    or NULL store or product."""
    parents = {"store_id": silver.stores, "product_id": silver.products}

    def counts(child: DataFrame, relation_prefix: str) -> DataFrame:
        flagged = _with_parent_flags(child.select("store_id", "product_id"), parents)
        miss_s = F.col("_has_store_id").isNull()
        miss_p = F.col("_has_product_id").isNull()
        agg = flagged.agg(
            F.count_if(miss_s).alias("s_rows"),
            F.count_distinct(F.when(miss_s, F.col("store_id"))).alias("s_keys"),
            F.count_if(miss_p).alias("p_rows"),
            F.count_distinct(F.when(miss_p, F.col("product_id"))).alias("p_keys"))
        return agg.select(F.explode(F.array(
            F.struct(F.lit(f"{relation_prefix}_store").alias("relation"),
                     F.col("s_rows").alias("orphan_rows"), F.col("s_keys").alias("orphan_keys")),
            F.struct(F.lit(f"{relation_prefix}_product").alias("relation"),
                     F.col("p_rows").alias("orphan_rows"), F.col("p_keys").alias("orphan_keys")),
        )).alias("r")).select("r.relation",
                              F.col("r.orphan_rows").cast("bigint").alias("orphan_rows"),
                              F.col("r.orphan_keys").cast("bigint").alias("orphan_keys"))

    return counts(silver.sales, "sales").unionByName(counts(silver.inventory, "inventory"))


def inventory_coverage(silver: Silver) -> DataFrame:
    """Supplied positions against every possible store and product pair.

    The three counts come from one pass over a tagged union of the id
    columns instead of joining one-row aggregates.
    """
    ids = (silver.stores.select(F.lit("s").alias("t"), F.col("store_id").alias("a"),
                                F.lit(None).cast("bigint").alias("b"))
           .unionByName(silver.products.select(F.lit("p").alias("t"), F.col("product_id").alias("a"),
                                               F.lit(None).cast("bigint").alias("b")))
           .unionByName(silver.inventory.select(F.lit("i").alias("t"), F.col("store_id").alias("a"),
                                                F.col("product_id").alias("b"))))
    agg = ids.agg(
        F.count_distinct(F.when(F.col("t") == "s", F.col("a"))).alias("store_count"),
        F.count_distinct(F.when(F.col("t") == "p", F.col("a"))).alias("product_count"),
        F.count_distinct(F.when(F.col("t") == "i", F.col("a")),
                         F.when(F.col("t") == "i", F.col("b"))).alias("available_positions"))
    expected = F.col("store_count") * F.col("product_count")
    return agg.select(F.col("store_count").cast("bigint"), F.col("product_count").cast("bigint"),
                      expected.cast("bigint").alias("expected_positions"),
                      F.col("available_positions").cast("bigint"),
                      (expected - F.col("available_positions")).cast("bigint")
                      .alias("missing_positions"))


# ---------------------------------------------------------------------------
# Gold gates

def gold_key_checks(star: Star) -> DataFrame:
    """Non-empty, complete and unique keys for all five Gold tables."""
    out = None
    for table, keys in GOLD_KEYS.items():
        df = star.tables()[table]
        any_null = None
        for k in keys:
            c = F.col(k).isNull()
            any_null = c if any_null is None else any_null | c
        g = gate(df, [Check("row_count", _rows(), True, "positive"),
                      Check("null_key", F.count_if(any_null)),
                      Check("duplicate_key", _dup(*keys))])
        g = g.select(F.lit(table).alias("table_name"), "*")
        out = g if out is None else out.unionByName(g)
    return out


def gold_conservation(silver: Silver, star: Star) -> DataFrame:
    """Both facts keep their Silver row counts, and sales keep total units."""
    s = silver.sales.agg(_rows().alias("rows"), F.sum("units").alias("units"))
    g = star.fact_sales.agg(_rows().alias("g_rows"), F.sum("units").alias("g_units"))
    si = silver.inventory.agg(_rows().alias("i_rows"))
    gi = star.fact_inventory_position.agg(_rows().alias("gi_rows"))
    one = s.crossJoin(g).crossJoin(si).crossJoin(gi)

    def row(name: str, a: str, b: str) -> Column:
        av, bv = F.col(a).cast("bigint"), F.col(b).cast("bigint")
        return F.struct(F.lit(name).alias("check"), av.alias("silver_value"),
                        bv.alias("gold_value"),
                        F.coalesce(av.eqNullSafe(bv), F.lit(False)).alias("passed"))

    return one.select(F.explode(F.array(
        row("sales_rows", "rows", "g_rows"), row("inventory_rows", "i_rows", "gi_rows"),
        row("sales_units", "units", "g_units"))).alias("r")).select("r.*")


def gold_amount_nulls(star: Star) -> DataFrame:
    """Fact rows with a missing computed amount (must be none)."""
    amounts = ["unit_price", "unit_cost", "sales_amount", "cost_amount", "gross_profit"]
    any_sales = None
    for a in amounts:
        c = F.col(a).isNull()
        any_sales = c if any_sales is None else any_sales | c
    s = star.fact_sales.agg(F.count_if(any_sales).cast("bigint").alias("n")).select(
        F.lit("fact_sales").alias("table_name"), F.col("n").alias("null_amount_rows"))
    i = star.fact_inventory_position.agg(
        F.count_if(F.col("inventory_cost_value").isNull()
                   | F.col("inventory_retail_value").isNull()).cast("bigint").alias("n")).select(
        F.lit("fact_inventory_position").alias("table_name"), F.col("n").alias("null_amount_rows"))
    return s.unionByName(i).withColumn("passed", F.col("null_amount_rows") == 0)


def layer_table_counts(silver: Silver, star: Star) -> DataFrame:
    """Row counts of every Silver and Gold table."""
    out = None
    for layer, tables in (("silver", silver.tables()), ("gold", star.tables())):
        for name, df in tables.items():
            c = df.agg(_rows().cast("bigint").alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count")
            out = c if out is None else out.unionByName(c)
    return out


def reconcile_gold(star: Star) -> DataFrame:
    """The Gold reconciliation figures as text rows."""
    counts = None
    for name in ("dim_date", "dim_product", "dim_store", "fact_sales", "fact_inventory_position"):
        c = star.tables()[name].agg(_rows().cast("string").alias("actual_result")).select(
            F.lit(f"{name}_rows").alias("validation_check"), "actual_result")
        counts = c if counts is None else counts.unionByName(c)
    f = star.fact_sales
    facts = f.agg(F.count("sale_id").alias("n"), F.count_distinct("sale_id").alias("d"),
                  F.sum("units").alias("u"))
    dated = (f.select("date_key").join(star.dim_date.select("date_key", "calendar_date"),
                                       "date_key", "inner")
             .agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi")))
    one = facts.crossJoin(dated)
    extra = one.select(F.explode(F.array(
        F.struct(F.lit("distinct_sale_ids").alias("validation_check"),
                 F.col("d").cast("string").alias("actual_result")),
        F.struct(F.lit("total_units").alias("validation_check"),
                 F.col("u").cast("string").alias("actual_result")),
        F.struct(F.lit("first_sale_date").alias("validation_check"),
                 F.date_format("lo", "yyyy-MM-dd").alias("actual_result")),
        F.struct(F.lit("last_sale_date").alias("validation_check"),
                 F.date_format("hi", "yyyy-MM-dd").alias("actual_result")),
    )).alias("r")).select("r.*")
    return counts.unionByName(extra)


def _missing(fact: DataFrame, key: str, dim: DataFrame) -> tuple[DataFrame, Column]:
    ids = dim.select(key).distinct().withColumn(f"_in_{key}", F.lit(True))
    return fact.join(ids, key, "left"), F.count_if(F.col(f"_in_{key}").isNull())


def sales_fk_coverage(star: Star) -> DataFrame:
    """Sales rows lacking a product, a store or a calendar date."""
    f = star.fact_sales.select("product_id", "store_id", "date_key")
    f, mp = _missing(f, "product_id", star.dim_product)
    f, ms = _missing(f, "store_id", star.dim_store)
    f, md = _missing(f, "date_key", star.dim_date)
    return f.agg(mp.cast("bigint").alias("missing_product"), ms.cast("bigint").alias("missing_store"),
                 md.cast("bigint").alias("missing_date"))


def inventory_fk_coverage(star: Star) -> DataFrame:
    """Inventory positions lacking a product or a store."""
    f = star.fact_inventory_position.select("product_id", "store_id")
    f, mp = _missing(f, "product_id", star.dim_product)
    f, ms = _missing(f, "store_id", star.dim_store)
    return f.agg(mp.cast("bigint").alias("missing_product"), ms.cast("bigint").alias("missing_store"))
