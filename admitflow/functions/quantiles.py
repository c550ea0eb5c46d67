"""Exact quantiles per group without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, fractions: dict[str, float], widths: tuple[int, ...]) -> DataFrame:
    """``keys`` and one double per name in ``fractions``, interpolated linearly between the two nearest values.

    ``value`` holds whole numbers without NULLs, and no key is NULL. Values are counted in ranges of
    the first width, then only the ranges that hold a wanted rank are counted in the next, finer
    width, down to 1. All counts aggregate map-side, so a window sees at most one row per range,
    however many values a group has. ``rows`` is read once per width and should be stored.
    """
    position = {name: F.lit(p) * (F.col("__n") - 1) for name, p in fractions.items()}
    ranks = F.array_distinct(F.array(*[f(p).cast("bigint") for p in position.values() for f in (F.floor, F.ceil)]))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    places = sizes.select(*keys, "__n", F.explode(ranks).alias("__rank"), F.lit(0).cast("bigint").alias("__range")).withColumn("__rest", F.col("__rank"))
    within = F.lit(0).cast("bigint")
    for width in widths:
        finer = F.col(value) - F.pmod(F.col(value), F.lit(width))
        held = rows.withColumn("__range", within).join(places.select(*keys, "__range").distinct(), [*keys, "__range"], "left_semi")
        counts = held.groupBy(*keys, "__range", finer.alias("__finer")).agg(F.count(F.lit(1)).alias("__held"))
        upto = F.sum("__held").over(Window.partitionBy(*keys, "__range").orderBy("__finer"))
        places = (
            places.join(counts.withColumn("__upto", upto), [*keys, "__range"])
            .where((F.col("__rest") < F.col("__upto")) & (F.col("__rest") >= F.col("__upto") - F.col("__held")))
            .select(*keys, "__n", "__rank", F.col("__finer").alias("__range"), (F.col("__rest") - F.col("__upto") + F.col("__held")).alias("__rest"))
        )
        within = finer

    at = {name: (F.max(F.when(F.col("__rank") == F.floor(p), F.col("__range"))), F.max(F.when(F.col("__rank") == F.ceil(p), F.col("__range"))), F.max(p - F.floor(p))) for name, p in position.items()}
    return places.groupBy(*keys).agg(*[(low + part * (high - low)).cast("double").alias(name) for name, (low, high, part) in at.items()])
