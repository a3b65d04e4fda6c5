"""Scalar column expressions used across the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round a double half to even on the scaled value.

    ``rint(x * 10^d) / 10^d`` rounds the way spreadsheet-style analysis
    tools round doubles (ties go to the even neighbour of the scaled
    value), which Spark's ``round`` and ``bround`` do not reproduce on
    binary doubles.
    """
    c = F.col(col) if isinstance(col, str) else col
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clip_score(col: Column, low: float = 0.0, high: float = 100.0) -> Column:
    """Limit a score to [low, high] while keeping a null score null."""
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.lit(low), F.least(F.lit(high), col))
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or null when den is zero or null."""
    return F.try_divide(num, den)


def day_diff(end: Column | str, start: Column | str) -> Column:
    """Whole days from start to end (negative when end precedes start)."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(e, s)


PERIODS = ("month", "quarter", "year")


def period_label(date_col: Column | str, period: str) -> Column:
    """Text label of the calendar period holding a date.

    month gives '2024-01', quarter '2024Q1' and year '2024'.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    p = period.lower()
    if p in ("m", "month"):
        return F.date_format(d, "yyyy-MM")
    if p in ("q", "quarter"):
        return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))
    if p in ("a", "y", "year"):
        return F.year(d).cast("string")
    raise ValueError(f"unknown period {period!r}; use month, quarter or year")


def fixed_point_sum(col: Column | str, places: int) -> Column:
    """Sum of values that carry ``places`` decimals, added as exact integers.

    Adding doubles in a partition-dependent order makes the last bits (and
    hence a half-way rounding later) depend on the partitioning.  Summing
    the scaled integers is exact, and the single division at the end is
    correctly rounded, so the result is the same in any engine and layout.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = 10**places
    return F.sum(F.rint(c * F.lit(float(scale))).cast("long")) / F.lit(float(scale))


def fixed_point_mean(col: Column | str, places: int) -> Column:
    """Mean of values with ``places`` decimals, as one exact ratio."""
    c = F.col(col) if isinstance(col, str) else col
    scale = 10**places
    return F.sum(F.rint(c * F.lit(float(scale))).cast("long")) / (F.count(c) * F.lit(scale))
