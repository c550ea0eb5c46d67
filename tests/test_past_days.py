"""Reports of past days equal the daily report over the tables as they stood on that day."""

from __future__ import annotations

import tempfile
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from admitflow.functions.clock import ReportClock, date_lit, ts_lit
from admitflow.plans.backfill import report_backfill
from admitflow.plans.past_days import past_day_report, past_day_rows
from admitflow.plans.report import REPORT_COLUMNS, daily_cohort_report
from admitflow.sources.tables import AdmissionsTables, read_parquet_table
from tests.conftest import data_root
from tests.golden import golden_tables


def _as_of(tables, status_changes, goal_periods, at, status_at):
    """The tables with only what was there at ``at``, and with the statuses of ``status_at``."""
    latest = Window.partitionBy("application_id").orderBy(F.desc("changed_at"), F.desc("change_id"))
    last = status_changes.where(F.col("changed_at") < ts_lit(status_at)).withColumn("n", F.row_number().over(latest)).where("n = 1")
    last = last.select("application_id", F.col("status").alias("taken"), F.lit(True).alias("changed"))
    applications = tables.applications.where(F.col("created_at") < ts_lit(at)).join(last, "application_id", "left")
    applications = applications.withColumn("status", F.when(F.col("changed"), F.col("taken")).otherwise("applying"))
    day = date_lit(at.date())
    newest = Window.partitionBy("programme").orderBy(F.desc("valid_from"), F.desc("goal_id"))
    held = goal_periods.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    held = held.withColumn("n", F.row_number().over(newest)).where("n = 1").select("programme", "target", "capacity")
    return replace(
        tables,
        applications=applications.drop("taken", "changed"),
        step_submissions=tables.step_submissions.where(F.col("created_at") < ts_lit(at)),
        form_submissions=tables.form_submissions.where(F.col("submitted_at") < ts_lit(at)),
        programmes=tables.programmes.drop("target", "capacity").join(held, "programme", "left"),
    )


@pytest.mark.parametrize("folder,day", [("sf0.01", "2024-06-03"), ("sf0.01", "2024-02-20"), ("odd", "2024-06-04")])
def test_equals_the_daily_report_of_that_day(spark, folder, day):
    path = f"{data_root()}/{folder}"
    tables = AdmissionsTables.from_parquet(spark, path)
    logs = [read_parquet_table(spark, f"{path}/{name}.parquet", name) for name in ("status_changes", "goal_periods")]
    at = datetime.fromisoformat(f"{day} 01:30:00")
    report = lambda status_at: {r["cohort_id"]: r.asDict() for r in daily_cohort_report(_as_of(tables, *logs, at, status_at), ReportClock.at(at)).collect()}
    expected, yesterday = report(at), report(at - timedelta(days=1))
    for cohort, row in expected.items():
        row["completed_prev"] = yesterday[cohort]["completed_prev"]
        row["completed_delta"] = row["completed"] - row["completed_prev"]
    rows = past_day_rows(tables, *logs, at.date() - timedelta(days=2), at.date() + timedelta(days=1)).where(F.col("report_date") == day)
    assert rows.columns == list(REPORT_COLUMNS)
    found = {r["cohort_id"]: r.asDict() for r in rows.collect()}
    assert found == expected and len(found) > 3


def _changes(spark, rows):
    return spark.createDataFrame(rows, "change_id long, application_id long, status string, changed_at timestamp_ntz")


def test_a_rerun_replaces_its_own_dates_only(spark):
    """Made-up changes: application 201 is submitted, then cancelled a day later."""
    tables, out = golden_tables(spark), tempfile.mkdtemp(prefix="past-")
    goals = spark.createDataFrame([(1, "ai", date(2024, 1, 1), date(2024, 1, 19), 7, 3), (2, "ai", date(2024, 1, 19), None, 9, 4)], "goal_id long, programme string, valid_from date, valid_to date, target int, capacity int")
    log = [(1, 201, "submitted", datetime(2024, 1, 17, 5)), (2, 201, "cancelled", datetime(2024, 1, 18, 5))]
    report = lambda changes, *days: {(str(r.report_date), r.cohort_id): (r.completed, r.cancelled, r.target) for r in past_day_report(tables, _changes(spark, changes), goals, *days, out).collect()}
    first = report(log, "2024-01-17", "2024-01-19")
    assert [first[f"2024-01-{d}", 2][1:] for d in (17, 18, 19)] == [(0, 7), (0, 7), (1, 9)]
    assert [first[f"2024-01-{d}", 2][0] for d in (17, 19)] == [0, 0]
    again = report(log[:1], "2024-01-19", "2024-01-19")
    assert again["2024-01-19", 2][1] == 0 and len({d for d, _ in again}) == 1
    everything = report(log, "2024-01-20", "2024-01-20")
    assert everything["2024-01-20", 2][1] == 1


def test_backfill_counts_what_arrived_while_a_cohort_was_left_out(spark):
    """Made-up cohorts of one name: the lower id is open only in the middle of the other's window."""
    base = golden_tables(spark)
    window = [(10, "백엔드 과정 5기", 13, 15), (11, "백엔드 과정 5기", 10, 20)]
    at = lambda day: datetime(2024, 1, day, 12)
    cohorts = spark.createDataFrame([(i, n, at(a), at(b), datetime(2024, 3, 1)) for i, n, a, b in window], base.cohorts.schema)
    applied = [(900 + d, 11, "백엔드 과정 5기", 1 + d % 6, "gov_funding", "submitted", at(d)) for d in range(10, 19)] + [(990, 10, "백엔드 과정 5기", 1, "gov_funding", "applying", at(12))]
    steps = spark.createDataFrame([(91, 11, 1), (92, 11, 2), (93, 10, 1)], base.cohort_steps.schema)
    saves = spark.createDataFrame([(900 + d, 90 + s, at(d)) for d in range(10, 19) for s in (1, 2)], base.step_submissions.schema)
    forms = spark.createDataFrame([(d, 900 + d, "x", at(d - 8)) for d in range(10, 19)], base.form_submissions.schema)
    tables = replace(base, cohorts=cohorts, applications=spark.createDataFrame(applied, base.applications.schema), cohort_steps=steps, step_submissions=saves, form_submissions=forms)
    found = report_backfill(tables, "2024-01-10", "2024-01-20", tempfile.mkdtemp(prefix="gaps-"))
    rows = {(r.report_date, r.cohort_id): r for r in found.collect()}
    days = sorted(d for d, c in rows if c == 11)
    assert days[0] < date(2024, 1, 14) < days[-1] and date(2024, 1, 15) not in days
    for day in days:
        direct = daily_cohort_report(tables, ReportClock.at(f"{day} 01:30:00")).where("cohort_id = 11").first()
        assert [rows[day, 11][c] for c in ("started", "completed", "stalled")] == [direct[c] for c in ("started", "completed", "stalled")]
