"""Layer writes: gates before writes, one commit per layer, upsert rules,
idempotent reruns and the incremental watermark."""

import datetime as dt

from bronze_rows import us, write_bronze
from shelfwise import session
from shelfwise.sources.bronze import  Bronze

PRODUCTS = [(1, "Alpha", "Cat A", "$6.00 ", "$10.00 "), (2, "Beta", "Cat B", "$2.00 ", "$5.00 ")]
STORES = [(1, "North", "City X", "Mall", "2020-01-01")]
CALENDAR = [(us(str(dt.date(2024, 1, 1) + dt.timedelta(days=i))),) for i in range(31)]
INVENTORY = [(1, 1, 4), (1, 2, 0)]


def clean_sales():
    return [(1, "2024-01-02", 1, 1, 2, "2024-02-01T00:00:00.000000Z", "sales_2024_01.csv"),
            (2, "2024-01-03", 1, 2, 1, "2024-02-01T00:00:00.000000Z", "sales_2024_01.csv"),
            (2, "2024-01-03", 1, 2, 3, "2024-02-05T00:00:00.000000Z", "sales_2024_01.csv")]


def test_large_tables_are_read_in_more_tasks(spark, tmp_path, monkeypatch):
    folder = write_bronze(spark, str(tmp_path / "bronze"), sales=clean_sales())
    monkeypatch.setattr(session, "TASK_BYTES", 16)
    names = ["spark.sql.adaptive.coalescePartitions.initialPartitionNum", "spark.sql.adaptive.advisoryPartitionSizeInBytes",
             "spark.sql.files.maxPartitionBytes"]
    before = {name: spark.conf.get(name, None) for name in names}
    try:
        assert Bronze(spark, folder).sales.count() == 3
        assert int(spark.conf.get(names[0])) > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert spark.conf.get(names[2]) == "16"
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
