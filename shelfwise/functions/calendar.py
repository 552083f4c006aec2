"""Calendar expressions: date keys, ISO weeks and week starts.

Weeks start on Monday. An ISO week belongs to the year of its Thursday, so
2022-01-01 is in 2021-W52 and 2024-12-30 is in 2025-W01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """yyyyMMdd as an int; NULL for a NULL date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(c: str | Column) -> Column:
    """Inverse of ``date_key`` using integer arithmetic only."""
    k = _col(c)
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def day_of_week_number(c: str | Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def week_start(c: str | Column) -> Column:
    """The Monday on or before the date."""
    d = _col(c)
    return F.date_sub(d, F.weekday(d))


def iso_year_week(c: str | Column) -> Column:
    """ISO week label YYYY-Www, with YYYY the year of the week's Thursday."""
    d = _col(c)
    thursday = F.date_add(week_start(d), 3)
    return F.concat(F.year(thursday).cast("string"), F.lit("-W"),
                    F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def month_name(c: str | Column) -> Column:
    return F.date_format(_col(c), "MMMM")


def day_name(c: str | Column) -> Column:
    return F.date_format(_col(c), "EEEE")


def year_month(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM")
