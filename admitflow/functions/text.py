"""Rendering values into message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"


def number_text(value: Column) -> Column:
    """Plain decimal text without a trailing '.0'; 'n/a' for NULL.

    Doubles go through DECIMAL(38,1) so that no exponent notation appears.
    """
    as_text = F.regexp_replace(value.cast("decimal(38,1)").cast("string"), r"\.0$", "")
    return F.coalesce(as_text, F.lit(MISSING))


def integer_text(value: Column) -> Column:
    return F.coalesce(value.cast("bigint").cast("string"), F.lit(MISSING))


def text_or_missing(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(MISSING))
