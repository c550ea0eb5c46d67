"""Days on which unusually few or many applications arrived."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.clock import ts_lit
from admitflow.operators.eligibility import eligible_applications
from admitflow.operators.lineage import programme_cohorts
from admitflow.sources.tables import AdmissionsTables


def daily_arrivals(tables: AdmissionsTables, as_of: datetime, config: ReportConfig) -> DataFrame:
    """programme, day, open_cohorts, arrived: counted applications on every whole local day on which a cohort was open."""
    tagged = programme_cohorts(tables.cohorts, tables.programmes, config)
    local = lambda column: F.to_date(F.col(column) + F.make_dt_interval(F.lit(0), F.lit(config.utc_offset_hours)))
    last = F.date_sub(F.to_date(ts_lit(as_of) + F.make_dt_interval(F.lit(0), F.lit(config.utc_offset_hours))), 1)
    windows = tables.cohorts.join(tagged, "cohort_id").select("cohort_id", "programme", local("apply_start").alias("opens"), F.least(local("apply_end"), last).alias("closes"))
    windows = windows.where("opens <= closes").select("cohort_id", "programme", F.explode(F.sequence("opens", "closes")).alias("day"))
    arrived = eligible_applications(tables.applications, tables.applicants, config).groupBy("cohort_id", local("created_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    joined = windows.join(arrived, ["cohort_id", "day"], "left")
    return joined.groupBy("programme", "day").agg(F.count(F.lit(1)).alias("open_cohorts"), F.coalesce(F.sum("n"), F.lit(0)).alias("arrived"))


def arrival_anomalies(tables: AdmissionsTables, as_of: datetime, config: ReportConfig | None = None, weeks: int = 8, least_days: int = 14, limit: float = 4.0) -> DataFrame:
    """programme, day, open_cohorts, arrived, expected, deviation, kind ('few' or 'many') of unusual days before ``as_of``.

    A day is held against the ``weeks`` before it: the median arrivals per open cohort,
    times the cohorts open on the day. The median is not moved by earlier anomalies.
    ``deviation`` is the distance in standard deviations, of which there are two parts:
    chance, as for any count, and how much the programme's days usually differ (their
    median absolute deviation). Days with fewer than ``least_days`` days to compare
    with are left out. Arrivals outside a cohort's window don't count.
    """
    config = config or ReportConfig()
    rated = daily_arrivals(tables, as_of, config).withColumn("rate", F.col("arrived") / F.col("open_cohorts"))
    # One row a day and programme, so these windows are short at any size.
    number = F.datediff("day", F.lit("2000-01-01").cast("date"))
    before = Window.partitionBy("programme").orderBy(number).rangeBetween(-7 * weeks, -1)
    compared = rated.select("*", F.collect_list("rate").over(before).alias("rates")).where(F.size("rates") >= least_days)
    middle = lambda values: (F.get(F.array_sort(values), F.floor((F.size(values) - 1) / 2).cast("int")) + F.get(F.array_sort(values), F.floor(F.size(values) / 2).cast("int"))) / 2
    compared = compared.withColumn("usual", middle(F.col("rates")))
    compared = compared.withColumn("spread", 1.4826 * middle(F.transform("rates", lambda x: F.abs(x - F.col("usual")))))
    expected = F.col("usual") * F.col("open_cohorts")
    deviation = (F.col("arrived") - expected) / F.sqrt(F.greatest(expected, F.lit(1.0)) + F.pow(F.col("spread") * F.col("open_cohorts"), 2))
    found = compared.select("programme", "day", "open_cohorts", "arrived", expected.alias("expected"), deviation.alias("deviation"))
    return found.where(F.abs("deviation") >= limit).withColumn("kind", F.when(F.col("deviation") < 0, "few").otherwise("many"))
