"""Traffic lights for completed users against target, capacity and conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitflow.config import LightThresholds

RED, YELLOW, GREEN = "red", "yellow", "green"


def target_red_limit(target: Column, lights: LightThresholds) -> Column:
    """``target / divisor`` rounded to the nearest integer, ties to even."""
    return F.bround(F.try_divide(target.cast("decimal(20,0)"), F.lit(lights.target_red_divisor).cast("decimal(10,4)")), 0)


def target_status(completed: Column, target: Column, lights: LightThresholds) -> Column:
    return (
        F.when(target.isNull(), F.lit(None).cast("string"))
        .when(completed < target_red_limit(target, lights), RED)
        .when(completed < target, YELLOW)
        .otherwise(GREEN)
    )


def capacity_status(fill_pct: Column, lights: LightThresholds) -> Column:
    return (
        F.when(fill_pct.isNull(), F.lit(None).cast("string"))
        .when(fill_pct < lights.fill_red_below, RED)
        .when(fill_pct < lights.fill_green_from, YELLOW)
        .otherwise(GREEN)
    )


def conversion_status(conversion_pct: Column, lights: LightThresholds) -> Column:
    return (
        F.when(conversion_pct.isNull(), F.lit(None).cast("string"))
        .when(conversion_pct < lights.conversion_red_below, RED)
        .when(conversion_pct <= lights.conversion_yellow_to, YELLOW)
        .otherwise(GREEN)
    )
