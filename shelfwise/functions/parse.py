"""Column expressions that read raw extract text into typed values.

Bad text always becomes NULL (never an error), so quality gates can count it.
All of these are JVM built-ins and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text; $ would also match before a last line break.
ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
US_DATE_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}\z"
# A plain decimal number, optionally signed.
DECIMAL_SHAPE = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# Cells that are empty or hold only white space, Unicode white space included.
BLANK_SHAPE = r"(?U)^\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: str | Column) -> Column:
    """Text read strictly as yyyy-MM-dd: exactly that shape and a real date.

    The shape test rules out everything the lenient native cast would also
    accept (outer spaces, time suffixes, one-digit fields); the cast then
    rejects impossible dates without a pattern formatter per row.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), c.try_cast("date"))


def us_date(c: str | Column) -> Column:
    """Text read as M/d/yyyy (one or two digit month and day, real date)."""
    c = _col(c)
    return F.when(c.rlike(US_DATE_SHAPE), F.try_to_date(c, "M/d/yyyy"))


def load_time(c: str | Column) -> Column:
    """A lineage load time (ISO 8601 such as 2024-02-04T05:47:41.279309Z) read
    as a UTC timestamp; NULL if it does not parse. Spark's native ISO cast is
    used instead of a pattern formatter: same values, several times faster."""
    return _col(c).try_cast("timestamp")


def trim_spaces(c: str | Column) -> Column:
    """Remove outer U+0020 spaces only; tabs, newlines and inner spaces stay."""
    return F.trim(_col(c))


def money(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Money text such as ' $1,249.50 ' as a decimal; unreadable text is NULL.

    Outer spaces are trimmed and every '$' and ',' is deleted before the cast.
    """
    cleaned = F.regexp_replace(trim_spaces(c), r"[$,]", "")
    return cleaned.try_cast(f"decimal({precision},{scale})")


def money_loose(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Money as the source profiler reads it: outer white space of any kind
    removed, then '$' and ',' deleted; only a plain decimal number reads."""
    stripped = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    cleaned = F.regexp_replace(stripped, r"[$,]", "")
    return F.when(cleaned.rlike(DECIMAL_SHAPE), cleaned.try_cast(f"decimal({precision},{scale})"))


def as_text(c: str | Column) -> Column:
    """A source cell as the text the extract carried: numbers as plain digits,
    null as empty text."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


# Characters with the Unicode White_Space property.
WHITE_SPACE = ["\t", "\n", "\x0b", "\x0c", "\r", " ", "\x85", "\xa0", "\u1680",
               "\u2000", "\u2001", "\u2002", "\u2003", "\u2004", "\u2005", "\u2006",
               "\u2007", "\u2008", "\u2009", "\u200a", "\u2028", "\u2029", "\u202f",
               "\u205f", "\u3000"]


def is_blank(c: str | Column) -> Column:
    """True when the cell is null, empty or only white space.

    The pattern test runs only for cells that start with a white-space
    character; any other non-empty cell is not blank."""
    t = as_text(c)
    return (t == "") | (F.substring(t, 1, 1).isin(WHITE_SPACE) & t.rlike(BLANK_SHAPE))


def is_blank_number(c: str | Column) -> Column:
    """Blank test for a numeric cell: its text is digits, so only NULL is blank."""
    return _col(c).isNull()
