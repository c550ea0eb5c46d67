"""Percentages rounded to one decimal, ties to even on the exact ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_decimal(numerator: Column, denominator: Column) -> Column:
    """100 * n / d as an exactly rounded DECIMAL(38,1); NULL when d is 0 or NULL.

    The ratio is taken in decimal arithmetic, so a tie such as 6.25 is an
    exact tie and rounds to 6.2; rounding a double would see 6.2500000001.
    """
    hundred_n = (numerator.cast("decimal(20,0)") * F.lit(100)).cast("decimal(22,0)")
    ratio = F.try_divide(hundred_n, denominator.cast("decimal(20,0)"))
    return F.bround(ratio, 1).cast("decimal(38,1)")


def pct(numerator: Column, denominator: Column) -> Column:
    """``pct_decimal`` as a double."""
    return pct_decimal(numerator, denominator).cast("double")
