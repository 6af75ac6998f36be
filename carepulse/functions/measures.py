"""Exact money sums, averages and percentages.

Money stays decimal through every sum.  Averages and percentages are computed from exact
sums and counts; a rounded figure rounds the exact quotient half away from zero using
integer arithmetic (no intermediate rounding), and only the final value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of decimal(10,2) money are reported as decimal(20,2).
MONEY_TOTAL = "decimal(20,2)"
_UNSCALED = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column, NULLs ignored, NULL when every value is NULL."""
    return F.sum(_col(c)).cast(MONEY_TOTAL)


def exact_mean(total: Column, count: Column) -> Column:
    """Unrounded mean as a double: the exact sum as a double divided by the count.

    NULL when the count is zero.
    """
    return F.when(count != 0, total.cast("double") / count.cast("double"))


def rounded_quotient(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places, as a double.

    Both inputs may carry at most two decimals (money sums or counts).  They are scaled to
    integers a and b, and ``(2 |a| 10^scale + |b|) div (2 |b|)`` is then the exact rounded
    magnitude in units of 10^-scale.  NULL when the denominator is zero or either is NULL.
    """
    a = (numerator.cast("decimal(38,2)") * F.lit(100)).cast(_UNSCALED)
    b = (denominator.cast("decimal(38,2)") * F.lit(100)).cast(_UNSCALED)
    factor = F.lit(10**scale).cast(_UNSCALED)
    twice_b = (F.lit(2) * F.abs(b)).cast(_UNSCALED)
    magnitude = (F.lit(2) * F.abs(a) * factor + F.abs(b)).cast(_UNSCALED)
    steps = F.call_function("div", magnitude, twice_b)
    negative = ((a < 0) & (b > 0)) | ((a > 0) & (b < 0))
    value = steps.cast("double") / F.lit(float(10**scale))
    return F.when(b != 0, F.when(negative, -value).otherwise(value))


def rounded_percentage(part: Column, whole: Column, scale: int = 2) -> Column:
    """100 * part / whole, rounded half away from zero from the exact quotient, as a double."""
    return rounded_quotient(part.cast("decimal(38,2)") * F.lit(100), whole, scale)


def count_where(condition: Column) -> Column:
    """Rows where the condition is true, as a bigint; NULL counts as false."""
    return F.count_if(condition).cast("long")
