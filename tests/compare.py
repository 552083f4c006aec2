"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

BRONZE_TABLES = ["bronze_sales", "bronze_products", "bronze_stores", "bronze_inventory",
                 "bronze_calendar", "data_dictionary"]


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in BRONZE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6) if abs(f) < 1e6 else float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def differences(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Describe how two results differ; empty when they match."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} duckdb {len(b)}"]
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y):
            return [f"column counts differ: {len(x)} vs {len(y)}"]
        for u, v in zip(x, y):
            same = u == v or (isinstance(u, float) and isinstance(v, float)
                              and math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6))
            if not same:
                out.append(f"spark {x} | duckdb {y}")
                break
        if len(out) >= limit:
            break
    return out
