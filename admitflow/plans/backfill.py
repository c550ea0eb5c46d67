"""Daily reports for a range of dates in one pass, resumable after a stop.

Instead of one report per date, every fact is given the first report date on
which it counts: an application the first date whose cutoff follows its
creation, a user's completion the first date after their first save to the
last step, a stalled user the first date their latest form is old enough.
Counting those arrivals per (cohort, date) and summing them cumulatively over
each cohort's open dates gives every date's figures at once. The date axis is
generated per cohort from its own window, so no fact is paired with every
date and nothing is cross-joined.

Completed dates are recorded in a ledger after their partitions commit, so a
rerun skips them; the pending dates of one run commit together.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.clock import first_day_before_cutoff, parse_date
from admitflow.functions.names import is_test_name, name_key
from admitflow.functions.rounding import pct
from admitflow.functions.storage import read_written
from admitflow.operators.cohorts import funded_cohorts
from admitflow.operators.eligibility import is_cancelled, is_submitted
from admitflow.operators.programmes import keyword_matches
from admitflow.operators.steps import final_step
from admitflow.plans.report import FunnelInputs, write_partitions
from admitflow.sources.tables import AdmissionsTables

BACKFILL_COLUMNS = ("report_date", "cohort_id", "cohort_name", "started", "completed", "cancelled", "stalled", "conversion_pct")
_SCHEMA = (
    "report_date date, cohort_id bigint, cohort_name string, started bigint, completed bigint, "
    "cancelled bigint, stalled bigint, conversion_pct double"
)
_LEDGER = "report_date date, finished_at timestamp_ntz"


def date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def _done_dates(spark, ledger_path: str) -> set[date]:
    rows = read_written(spark, ledger_path, _LEDGER).select("report_date").distinct().collect()
    return {r["report_date"] for r in rows}


def open_axis(cohorts: DataFrame, funded: DataFrame, start: date, end: date, run_time: time, config: ReportConfig) -> DataFrame:
    """(cohort_id, cohort_name, report_date) for every date in [start, end] on which the cohort is open.

    ``funded`` holds the cohort_id of the cohorts with a funded application and the
    date from which that counts, NULL for always.

    With the report at ``run_time`` on date d: the window has opened when
    date(apply_start) < d, or <= d when run_time is after midnight; it has not
    closed while d <= date(apply_end) - k, where k is 1 when run_time plus the
    UTC offset passes midnight; service has not started while
    d < date(service_start). Duplicate names keep their lowest id per date.
    """
    opened_shift = 0 if run_time > time(0) else 1
    local_shift = (datetime.combine(date(2000, 1, 1), run_time) + timedelta(hours=config.utc_offset_hours)).date() - date(2000, 1, 1)
    lo = F.greatest(F.date_add(F.to_date("apply_start"), opened_shift), F.lit(start.isoformat()).cast("date"), F.col("funded_on"))
    hi = F.least(
        F.date_sub(F.to_date("apply_end"), local_shift.days),
        F.date_sub(F.to_date("service_start"), 1),
        F.lit(end.isoformat()).cast("date"),
    )
    # ``least`` skips NULLs, so a missing date must be excluded explicitly.
    dated = F.col("apply_start").isNotNull() & F.col("apply_end").isNotNull() & F.col("service_start").isNotNull()
    windows = (
        cohorts.filter(dated & ~is_test_name(F.col("cohort_name"), config.test_name_words))
        .join(funded, "cohort_id")
        .select("cohort_id", "cohort_name", lo.alias("__lo"), hi.alias("__hi"))
        .filter(F.col("__lo") <= F.col("__hi"))
    )
    axis = windows.select("cohort_id", "cohort_name", F.explode(F.sequence("__lo", "__hi")).alias("report_date"))
    first = axis.groupBy("report_date", name_key(F.col("cohort_name")).alias("__key")).agg(F.min("cohort_id").alias("cohort_id"))
    return axis.join(first.select("report_date", "cohort_id"), ["report_date", "cohort_id"], "left_semi")


def running_totals(axis: DataFrame, changes: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """``axis(keys, report_date)`` with the sums of the ``changes(keys, report_date, names)`` up to each date.

    A change on a date that the axis lacks counts from the next date it has. Changes
    are added up per date first, so a window holds two rows per date at most.
    """
    daily = changes.groupBy(*keys, "report_date").agg(*[F.sum(n).cast("long").alias(n) for n in names])
    shown = axis.select(*keys, "report_date", *[F.lit(0).cast("long").alias(n) for n in names], F.lit(True).alias("shown"))
    both = shown.unionByName(daily.withColumn("shown", F.lit(False)))
    upto = Window.partitionBy(*keys).orderBy("report_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.coalesce(F.sum(n).over(upto), F.lit(0)).cast("long").alias(n) for n in names]
    return both.select(*keys, "report_date", "shown", *totals).where("shown").drop("shown")


def _running_count(axis: DataFrame, arrivals: DataFrame, keys: list[str], day: Column, name: str) -> DataFrame:
    """Per axis row, how many ``arrivals`` have arrived by its report_date."""
    return running_totals(axis, arrivals.select(*keys, day.alias("report_date"), F.lit(1).alias(name)), keys, [name])


def backfill_rows(tables: AdmissionsTables, start: date, end: date, run_time: time, config: ReportConfig, inputs: FunnelInputs | None = None) -> DataFrame:
    """The backfill columns of the daily report for every date in [start, end], in one plan."""
    funded = funded_cohorts(tables.applications, config).select("cohort_id", F.lit(None).cast("date").alias("funded_on"))
    opened = open_axis(tables.cohorts, funded, start, end, run_time, config).select("cohort_id", "report_date")
    inputs = inputs or FunnelInputs.build(tables, config, opened.select("cohort_id").distinct())
    facts = inputs.facts

    # Reportable name per date: smallest name copy already present by that date's cutoff.
    name_days = (
        inputs.eligible.filter(F.col("cohort_name").isNotNull())
        .groupBy("cohort_id", "cohort_name")
        .agg(F.min(first_day_before_cutoff(F.col("created_at"), config)).alias("__day"))
    )
    named = (
        opened.join(name_days, "cohort_id")
        .filter(F.col("__day") <= F.col("report_date"))
        .groupBy("cohort_id", "report_date")
        .agg(F.min("cohort_name").alias("cohort_name"))
    )

    # Stall step per (cohort, date), from the name of that date.
    distinct_names = named.select("cohort_id", "cohort_name").distinct()
    offsets = (
        keyword_matches(distinct_names, tables.programmes, how="left")
        .groupBy("cohort_id", "cohort_name")
        .agg(F.coalesce(F.max("stall_offset"), F.lit(0)).alias("__offset"))
        .join(final_step(tables.cohort_steps), "cohort_id", "left")
        .select("cohort_id", "cohort_name", (F.col("last_step") - F.col("__offset")).cast("int").alias("stall_step"))
    )
    axis = named.join(offsets, ["cohort_id", "cohort_name"], "left")

    cohort_axis = axis.select("cohort_id", "report_date")
    started = _running_count(
        cohort_axis, facts.select("cohort_id", "created_at"), ["cohort_id"],
        first_day_before_cutoff(F.col("created_at"), config), "started",
    )
    done = (
        facts.filter(is_submitted(F.col("status"), config) & F.col("final_at").isNotNull())
        .groupBy("cohort_id", "user_id")
        .agg(F.min("final_at").alias("__at"))
    )
    completed = _running_count(
        cohort_axis, done, ["cohort_id"], first_day_before_cutoff(F.col("__at"), config), "completed"
    )
    cancelled = (
        facts.groupBy("cohort_id", "user_id")
        .agg(F.bool_or(is_cancelled(F.col("status"), config)).alias("__c"))
        .groupBy("cohort_id")
        .agg(F.count_if("__c").alias("cancelled"))
    )
    # A user counts as stalled from the day after their qualifying form turned idle_days old.
    steps_axis = axis.filter(F.col("stall_step").isNotNull()).select("cohort_id", "stall_step", "report_date")
    candidates = steps_axis.select("cohort_id", "stall_step").distinct()
    stalled_first = (
        facts.filter(F.col("form_submitted_at").isNotNull())
        .join(candidates, "cohort_id")
        .filter(F.col("min_order") < F.col("stall_step"))
        .groupBy("cohort_id", "stall_step", "user_id")
        .agg(F.min(F.to_date("form_submitted_at")).alias("__form_day"))
    )
    stalled = _running_count(
        steps_axis, stalled_first, ["cohort_id", "stall_step"],
        F.date_add(F.col("__form_day"), config.idle_days + 1), "stalled",
    )
    rows = (
        axis.join(started, ["cohort_id", "report_date"], "left")
        .join(completed, ["cohort_id", "report_date"], "left")
        .join(cancelled, "cohort_id", "left")
        .join(stalled, ["cohort_id", "stall_step", "report_date"], "left")
    )
    counts = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("started", "completed", "cancelled", "stalled")}
    return rows.select(
        "report_date", "cohort_id", "cohort_name",
        *[v.alias(k) for k, v in counts.items()],
        pct(counts["completed"], counts["started"]).alias("conversion_pct"),
    )


def report_backfill(
    tables: AdmissionsTables,
    start_date: date | str,
    end_date: date | str,
    output_path: str,
    run_time: time = time(1, 30),
    config: ReportConfig | None = None,
) -> DataFrame:
    """Write every not yet completed date of [start_date, end_date] once; return all their rows."""
    config = config or ReportConfig()
    spark = tables.cohorts.sparkSession
    start, end = parse_date(start_date), parse_date(end_date)
    report_path = f"{output_path.rstrip('/')}/report"
    ledger_path = f"{output_path.rstrip('/')}/_ledger"
    done = _done_dates(spark, ledger_path)
    pending = [d for d in date_range(start, end) if d not in done]
    if pending:
        rows = backfill_rows(tables, min(pending), max(pending), run_time, config)
        rows = rows.filter(F.col("report_date").isin([d.isoformat() for d in pending]))
        write_partitions(rows, report_path)
        finished = datetime.now()
        spark.createDataFrame([(d, finished) for d in pending], _LEDGER).write.mode(
            "append"
        ).parquet(ledger_path)
    written = read_written(spark, report_path, _SCHEMA)
    in_range = (F.col("report_date") >= F.lit(start.isoformat()).cast("date")) & (
        F.col("report_date") <= F.lit(end.isoformat()).cast("date")
    )
    return written.filter(in_range).select(*BACKFILL_COLUMNS)
