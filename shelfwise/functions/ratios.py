"""Ratio and threshold expressions with the report's blank rules.

Ratios are doubles and NULL on a zero or NULL divisor. Threshold tests are
done exactly on the decimal sums by cross-multiplying, so a value sitting on a
boundary (a drop of exactly 10%, exactly 60 days of supply) is judged the same
way every time, whatever double rounding would do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def change_pct(current: Column, previous: Column) -> Column:
    """(current - previous) / previous; NULL when previous is 0."""
    return ratio(current - previous, previous)


def margin_change_pp(profit_cur: Column, revenue_cur: Column,
                     profit_prev: Column, revenue_prev: Column) -> Column:
    """(margin_current - margin_previous) x 100 where one missing margin counts
    as 0 and two missing margins give NULL."""
    m_cur = ratio(profit_cur, revenue_cur)
    m_prev = ratio(profit_prev, revenue_prev)
    return F.when(m_cur.isNotNull() | m_prev.isNotNull(),
                  (F.coalesce(m_cur, F.lit(0.0)) - F.coalesce(m_prev, F.lit(0.0))) * 100.0)


def _against(num: Column, den: Column, p: int, q: int) -> Column:
    """The exact sign of num / den - p / q (q > 0); NULL when den is 0."""
    return F.when(den != 0, F.signum(num * q - den * p) * F.signum(den))


def revenue_change_against(current: Column, previous: Column, p: int, q: int = 100) -> Column:
    """-1, 0 or 1: the relative change lies below, on or above p / q; NULL
    when previous is 0."""
    return _against(current - previous, previous, p, q)


def margin_change_against(profit_cur: Column, revenue_cur: Column,
                          profit_prev: Column, revenue_prev: Column, p: int, q: int = 100) -> Column:
    """-1, 0 or 1: margin_current - margin_previous lies below, on or above
    p / q. One missing margin counts as 0; NULL when both are missing."""
    cur_ok, prev_ok = revenue_cur != 0, revenue_prev != 0
    return (F.when(cur_ok & prev_ok, _against(profit_cur * revenue_prev - profit_prev * revenue_cur,
                                              revenue_cur * revenue_prev, p, q))
             .when(cur_ok, _against(profit_cur, revenue_cur, p, q))
             .when(prev_ok, _against(-profit_prev, revenue_prev, p, q)))


def revenue_drop_at_least(current: Column, previous: Column, p: int = -10, q: int = 100) -> Column:
    """Exactly (current - previous) / previous <= p / q; false when previous is 0."""
    return F.coalesce(revenue_change_against(current, previous, p, q) <= 0, F.lit(False))


def margin_drop_at_least(profit_cur: Column, revenue_cur: Column,
                         profit_prev: Column, revenue_prev: Column,
                         p: int = -2, q: int = 100) -> Column:
    """Exactly margin_current - margin_previous <= p / q, false when both are missing."""
    return F.coalesce(margin_change_against(profit_cur, revenue_cur, profit_prev, revenue_prev, p, q) <= 0,
                      F.lit(False))
