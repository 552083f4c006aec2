import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions import calendar as cal
from shelfwise.functions.parse import is_blank, iso_date, load_time, money, money_loose, us_date


def test_money_reads_dollars_and_commas(spark):
    df = spark.createDataFrame([(" $1,234.50 ",), ("n/a",), ("TBD",), ("",), (None,), ("$0.00 ",)], "m string")
    got = [r[0] for r in df.select(money("m")).collect()]
    assert [None if g is None else float(g) for g in got] == [1234.5, None, None, None, None, 0.0]


def test_money_loose_strips_any_white_space(spark):
    df = spark.createDataFrame([("\t$3.10\n",), ("abc",)], "m string")
    got = [r[0] for r in df.select(money_loose("m")).collect()]
    assert [None if g is None else float(g) for g in got] == [3.1, None]


def test_iso_date_is_strict(spark):
    rows = [("2024-02-29",), ("2025-02-30",), (" 2024-01-01",), ("2024-01-01T10:00:00",),
            ("2024/01/01",), ("1/2/2024",), ("",), (None,)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(iso_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 7


def test_us_date(spark):
    df = spark.createDataFrame([("1/2/2022",), ("12/31/2024",), ("2/30/2025",), ("2022-01-02",)], "d string")
    got = [r[0] for r in df.select(us_date("d")).collect()]
    assert got == [dt.date(2022, 1, 2), dt.date(2024, 12, 31), None, None]


def test_load_time_is_utc(spark):
    df = spark.createDataFrame([("2024-02-04T05:47:41.279309Z",), ("garbage",)], "t string")
    got = df.select(F.date_format(load_time("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()
    assert [r[0] for r in got] == ["2024-02-04 05:47:41.279309", None]


def test_blank_cells(spark):
    df = spark.createDataFrame([("",), ("\t",), (None,), (" x",), ("a",)], "c string")
    got = [r[0] for r in df.select(is_blank("c")).collect()]
    assert got == [True, True, True, False, False]


def test_iso_week_labels(spark):
    df = spark.createDataFrame([("2022-01-01",), ("2023-01-01",), ("2023-01-02",), ("2024-12-30",)], "d string")
    got = [r[0] for r in df.select(cal.iso_year_week(F.to_date("d"))).collect()]
    assert got == ["2021-W52", "2022-W52", "2023-W01", "2025-W01"]


def test_date_key_round_trip(spark):
    df = spark.createDataFrame([("2024-02-29",), ("1999-12-31",)], "d string").select(F.to_date("d").alias("d"))
    got = df.select(cal.date_key("d").alias("k")).select("k", cal.date_from_key("k")).collect()
    assert [(r[0], r[1]) for r in got] == [(20240229, dt.date(2024, 2, 29)), (19991231, dt.date(1999, 12, 31))]
