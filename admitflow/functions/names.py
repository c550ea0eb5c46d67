"""Cohort-name rules: test products, generation numbers and predecessors."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ONE_DIGIT_RUN = r"^[^0-9]*[0-9]+[^0-9]*$"


def name_key(name: Column) -> Column:
    """Key under which names count as equal: case folded, nothing trimmed."""
    return F.lower(name)


def is_test_name(name: Column, words: Iterable[str]) -> Column:
    lowered = F.lower(name)
    hit = F.lit(False)
    for w in words:
        hit = hit | lowered.contains(w.lower())
    return hit


def generation_number(name: Column) -> Column:
    """All ASCII digits of the name concatenated, read as a number; NULL without digits."""
    return F.regexp_replace(name, "[^0-9]", "").try_cast("bigint")


def is_first_generation(name: Column) -> Column:
    return F.coalesce(generation_number(name) == 1, F.lit(False))


def previous_generation_name(name: Column) -> Column:
    """The name with its only digit run replaced by the number minus one.

    NULL for a first generation, a name without digits, or a name with more
    than one digit run.
    """
    number = generation_number(name)
    single_run = name.rlike(_ONE_DIGIT_RUN)
    return F.when(
        single_run & number.isNotNull() & (number != 1),
        F.regexp_replace(name, "[0-9]+", (number - 1).cast("string")),
    )
