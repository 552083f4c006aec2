"""A refresh that sets invalid rows aside instead of stopping.

Every Silver row gets the first outcome that applies: ``null_key``,
``unparsed``, ``out_of_range``, ``orphan`` (its store or product has no
accepted row), ``duplicate`` (another row with its key stays) or ``accepted``.
Accepted rows make up Silver, and Gold is built from them; all others go to the
quarantine layer with their outcome.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.star import Silver, Star
from shelfwise.plans.refresh import SALE_ID_RANGE, dealt_by_date, read_silver, write_gold
from shelfwise.session import run_folder
from shelfwise.sources.tables import LayerStore, write_ranges

COUNTS = "table_name string, outcome string, row_count bigint"
PARENTS = {"store_id": "silver_stores", "product_id": "silver_products"}


@dataclass(frozen=True)
class Rules:
    """What makes a row of one table valid."""

    key: list[str]
    ids: list[str]                # ids that a row cannot do without
    values: list[str]             # values that must have been readable
    least: dict[str, int]         # column -> smallest valid value
    child: bool = False           # its store and product must be accepted


# Parents come before the tables that refer to them.
RULES = {
    "silver_products": Rules(["product_id"], ["product_id"], ["product_cost", "product_price"], {}),
    "silver_stores": Rules(["store_id"], ["store_id"], ["store_open_date", "store_name"], {}),
    "silver_calendar": Rules(["calendar_date"], [], ["calendar_date"], {}),
    "silver_inventory_position": Rules(["store_id", "product_id"], ["store_id", "product_id"], ["stock_on_hand"],
                                       {"stock_on_hand": 0}, True),
    "silver_sales": Rules(["sale_id"], ["sale_id", "store_id", "product_id"], ["sale_date", "units"], {"units": 1}, True),
}


def _any(conditions: list[Column]) -> Column:
    found = F.lit(False)
    for c in conditions:
        found = found | c
    return found


def fault(rules: Rules) -> Column:
    """The first fault that a row shows by itself; null if there is none."""
    unreadable = [F.col(c).isNull() for c in rules.values]
    if "store_name" in rules.values:
        unreadable.append(F.col("store_name") == "")
    return (F.when(_any([F.col(c).isNull() for c in rules.ids]), "null_key")
             .when(_any(unreadable), "unparsed")
             .when(_any([F.col(c) < least for c, least in rules.least.items()]), "out_of_range"))


def judge(rows: DataFrame, rules: Rules, accepted: dict[str, DataFrame]) -> DataFrame:
    """The rows with their ``outcome``, as stored files.

    Of rows sharing a key the latest load stays, then the greatest file name and
    other columns in order. Equal rows are told apart by a stored row number.
    """
    columns = rows.columns
    judged = rows.withColumn("outcome", fault(rules))
    if rules.child:
        for key, parent in PARENTS.items():
            known = accepted[parent].select(F.col(key), F.lit(True).alias("_known"))
            judged = (judged.join(known, key, "left")
                      .withColumn("outcome", F.coalesce("outcome", F.when(F.col("_known").isNull(), "orphan")))
                      .select(*columns, "outcome"))
    spark = rows.sparkSession
    path = run_folder(spark, "judged-rows")
    judged.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    judged = spark.read.parquet(path)
    # Keys that several rows share are found by the keys alone; only their rows are compared.
    left = judged.where("outcome is null")
    path = run_folder(spark, "shared-keys")
    left.groupBy(*rules.key).count().where("count > 1").select(*rules.key).write.parquet(path)
    shared = spark.read.parquet(path)
    if shared.isEmpty():
        return judged.select(*columns, F.coalesce("outcome", F.lit("accepted")).alias("outcome"))
    left = left.join(shared, rules.key, "left_semi")
    order = ["ingested_at", "source_file", *[c for c in columns if c not in ("ingested_at", "source_file")], "_row"]
    stays = left.groupBy(*rules.key).agg(F.max(F.struct(*order))["_row"].alias("_row"))
    gone = left.join(stays, "_row", "left_anti").select("_row", F.lit("duplicate").alias("_gone"))
    path = run_folder(spark, "judged-rows")
    (judged.join(gone, "_row", "left")
     .select(*columns, F.coalesce("outcome", "_gone", F.lit("accepted")).alias("outcome")).write.parquet(path))
    return spark.read.parquet(path)


def quarantined_refresh(silver: Silver, silver_store: LayerStore, gold_store: LayerStore,
                        quarantine_store: LayerStore) -> DataFrame:
    """Judge every row, then replace the quarantine, Silver and Gold layers.

    Returns one row per table and outcome that occurs with its ``row_count``; a
    table's counts sum to its input rows. The quarantine is written first, so
    that a stop midway never leaves rows in neither place; running again on the
    same input leaves all tables the same.
    """
    judged: dict[str, DataFrame] = {}
    accepted: dict[str, DataFrame] = {}
    tables = silver.tables()
    for name, rules in RULES.items():
        judged[name] = judge(tables[name], rules, accepted)
        accepted[name] = judged[name].where("outcome = 'accepted'").drop("outcome")
    quarantine_store.write_tables({name: rows.where("outcome <> 'accepted'") for name, rows in judged.items()})

    commit = silver_store.next_commit()
    reference = [name for name in RULES if name != "silver_sales"]
    for name in reference:
        silver_store.stage(name, accepted[name], commit)
    ranges = _ranges(accepted["silver_sales"])
    write_ranges(silver_store, "silver_sales", accepted["silver_sales"], "sale_id", SALE_ID_RANGE, commit, ranges)
    silver_store.commit(commit, [*reference, "silver_sales"], staged_ranges={"silver_sales": ranges})
    write_gold(Star.from_silver(dealt_by_date(read_silver(silver_store))), gold_store, dealt=True)

    counts = [(name, r["outcome"], r["count"]) for name, rows in judged.items() for r in rows.groupBy("outcome").count().collect()]
    return silver.sales.sparkSession.createDataFrame(counts, COUNTS)


def _ranges(sales: DataFrame) -> list[int]:
    """The sale-id ranges in use; the first one for an empty table."""
    found = sales.select(F.floor(F.col("sale_id") / SALE_ID_RANGE)).distinct().collect()
    return sorted(r[0] for r in found) or [0]
