"""Writing jobs: the outbox, the backfill and the streaming counts survive reruns."""

from __future__ import annotations

import tempfile
from dataclasses import replace
from datetime import date, datetime

import duckdb
from pyspark.sql import functions as F

from admitflow.functions.clock import ReportClock
from admitflow.plans.backfill import BACKFILL_COLUMNS, report_backfill
from admitflow.functions.dated import publish_days, read_days, write_version
from admitflow.plans.messages import MESSAGE_SCHEMA, publish_report_outbox, replay_sent_report
from admitflow.plans.report import daily_cohort_report
from admitflow.sources.tables import AdmissionsTables
from admitflow.streaming.live_counts import StreamSource, live_funnel_counts
from tests.golden import AS_OF, golden_tables


def test_outbox_reruns_keep_one_copy_per_day(spark):
    tables = golden_tables(spark)
    out = tempfile.mkdtemp(prefix="outbox-", dir=tempfile.gettempdir())
    other = ReportClock.at(datetime(2024, 1, 19, 1, 30))
    today = ReportClock.at(AS_OF)
    publish_report_outbox(tables, other, f"{out}/outbox", f"{out}/report")
    first = publish_report_outbox(tables, today, f"{out}/outbox", f"{out}/report").collect()
    second = publish_report_outbox(tables, today, f"{out}/outbox", f"{out}/report").collect()
    assert first == second and len(first) == 8
    everything = read_days(spark, f"{out}/outbox", MESSAGE_SCHEMA)
    per_day = {r["report_date"]: r["count"] for r in everything.groupBy("report_date").count().collect()}
    assert per_day[date(2024, 1, 20)] == 8
    assert per_day[date(2024, 1, 19)] == everything.filter(F.col("report_date") == "2024-01-19").select("seq").distinct().count()
    replay = replay_sent_report(spark, f"{out}/outbox", "2024-01-20").collect()
    assert [r["text"] for r in replay] == [r["text"] for r in first]
    report_schema = daily_cohort_report(tables, today).schema
    report_rows = read_days(spark, f"{out}/report", report_schema).filter(F.col("report_date") == "2024-01-20").count()
    assert report_rows == 2


def test_days_without_open_cohorts_are_published_and_replace_older_ones(spark):
    tables = golden_tables(spark)
    out = tempfile.mkdtemp(prefix="outbox-", dir=tempfile.gettempdir())
    paths = f"{out}/outbox", f"{out}/report"
    kinds = lambda rows: [r["kind"] for r in rows.collect()]
    empty_day = ReportClock.at(datetime(2030, 1, 1, 1, 30))
    assert kinds(publish_report_outbox(tables, empty_day, *paths)) == ["idle"] * 7 + ["closing"]
    # A day that had cohorts becomes empty after a correction of the tables.
    today = ReportClock.at(AS_OF)
    assert kinds(publish_report_outbox(tables, today, *paths)).count("cohort") == 2
    corrected = replace(tables, cohorts=tables.cohorts.filter("false"))
    assert kinds(publish_report_outbox(corrected, today, *paths)) == ["idle"] * 7 + ["closing"]
    assert read_days(spark, paths[1], daily_cohort_report(tables, today).schema).count() == 0
    assert kinds(replay_sent_report(spark, paths[0], "2030-01-01")) == ["idle"] * 7 + ["closing"]
    assert replay_sent_report(spark, f"{out}/nothing", "2030-01-01").count() == 0


def test_a_stop_before_the_ledger_leaves_the_old_day(spark):
    out, day = tempfile.mkdtemp(prefix="dated-"), date(2024, 1, 2)
    rows = lambda *values: spark.createDataFrame([(day, v) for v in values], "report_date date, value int")
    read = lambda: sorted(r.value for r in read_days(spark, out, rows().schema, day, day).collect())
    publish_days(rows(1, 2), out, [day])
    write_version(rows(3), out)  # the new day is written, and then the job stops
    assert read() == [1, 2]
    publish_days(rows(3), out, [day])
    assert read() == [3]
    publish_days(rows(), out, [day])
    assert read() == []


def test_backfill_resumes_without_recomputing(spark, sf0001):
    tables = AdmissionsTables.from_parquet(spark, sf0001)
    out = tempfile.mkdtemp(prefix="backfill-", dir=tempfile.gettempdir())
    part = report_backfill(tables, "2024-06-01", "2024-06-02", out)
    part_rows = sorted(map(tuple, part.collect()))
    ledger_before = spark.read.parquet(f"{out}/_ledger").count()
    full = report_backfill(tables, "2024-06-01", "2024-06-03", out)
    ledger_after = spark.read.parquet(f"{out}/_ledger").collect()
    assert ledger_before == 2 and len(ledger_after) == 3
    rows = full.collect()
    keys = [(r["report_date"], r["cohort_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert sorted(map(tuple, full.filter(F.col("report_date") <= "2024-06-02").collect())) == part_rows
    for day in ("2024-06-01", "2024-06-03"):
        direct = daily_cohort_report(tables, ReportClock.at(f"{day} 01:30:00")).select(*BACKFILL_COLUMNS)
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, full.filter(F.col("report_date") == day).collect()))


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as several files, the first part again at the end (a repeated delivery)."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    for i, chunk in enumerate(chunks + chunks[:1]):
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:02d}")


def test_a_table_streams_as_one_file_or_as_a_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tables-")
    applications = AdmissionsTables.from_parquet(spark, sf0001).applications
    applications.repartition(3).write.parquet(f"{folder}/applications.parquet")
    for k, source in enumerate((sf0001, folder)):
        stream = StreamSource.table(source, "applications").read(spark, applications.schema)
        stream.writeStream.format("parquet").option("checkpointLocation", f"{folder}/_progress{k}").trigger(availableNow=True).start(f"{folder}/out{k}").awaitTermination()
        assert spark.read.schema(applications.schema).parquet(f"{folder}/out{k}").count() == applications.count() > 0


def test_live_counts_match_batch_after_restart(spark, sf0001):
    tables = AdmissionsTables.from_parquet(spark, sf0001)
    src = tempfile.mkdtemp(prefix="streams-", dir=tempfile.gettempdir())
    work = tempfile.mkdtemp(prefix="live-", dir=tempfile.gettempdir())
    apps = tables.applications.orderBy(F.col("created_at").desc())
    _split_into_files(spark, apps, f"{src}/applications", 2)
    _split_into_files(spark, tables.step_submissions, f"{src}/submissions", 2)
    first_apps = StreamSource(f"{src}/applications/part00")
    first_subs = StreamSource(f"{src}/submissions/part00")
    live_funnel_counts(spark, first_apps, first_subs, tables.applicants, tables.cohort_steps, work)
    # Restart from the same checkpoints over all files, including the repeated delivery.
    all_apps = StreamSource(f"{src}/applications/part*", max_files_per_trigger=1)
    all_subs = StreamSource(f"{src}/submissions/part*", max_files_per_trigger=1)
    got = live_funnel_counts(spark, all_apps, all_subs, tables.applicants, tables.cohort_steps, work)

    con = duckdb.connect()
    for t in ("applicants", "applications", "cohort_steps", "step_submissions"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf0001}/{t}.parquet')")
    expected = con.sql("""
        WITH e AS (SELECT a.* FROM applications a JOIN applicants u ON u.user_id = a.user_id
                   WHERE u.role IS NOT NULL AND u.email IS NOT NULL AND lower(u.role) <> 'admin'
                     AND NOT ends_with(lower(u.email), '@staff.example')),
             l AS (SELECT cohort_id, max(step_order) AS last_step FROM cohort_steps GROUP BY cohort_id)
        SELECT e.cohort_id, count(DISTINCT e.application_id) AS applications,
               count(DISTINCT e.user_id) FILTER (WHERE e.status IS NOT NULL AND lower(e.status) <> 'cancelled') AS applicants,
               count(DISTINCT e.user_id) FILTER (WHERE lower(e.status) = 'submitted' AND EXISTS (
                   SELECT 1 FROM step_submissions s JOIN cohort_steps st ON st.step_id = s.step_id
                   JOIN l ON l.cohort_id = e.cohort_id WHERE s.application_id = e.application_id
                     AND st.step_order = l.last_step)) AS completed_users
        FROM e GROUP BY e.cohort_id""").fetchall()
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_single_pass_backfill_equals_daily_reports(spark):
    from datetime import time

    from admitflow.config import ReportConfig
    from admitflow.plans.backfill import backfill_rows, date_range
    from tests.conftest import data_root

    for name in ("sf0.01", "odd"):
        folder = data_root() / name
        if not folder.exists():
            continue
        tables = AdmissionsTables.from_parquet(spark, str(folder))
        start, end = date(2024, 5, 28), date(2024, 6, 3)
        got = sorted(map(tuple, backfill_rows(tables, start, end, time(1, 30), ReportConfig()).collect()))
        want = []
        for day in date_range(start, end):
            report = daily_cohort_report(tables, ReportClock.at(datetime.combine(day, time(1, 30))))
            want.extend(map(tuple, report.select(*BACKFILL_COLUMNS).collect()))
        assert got == sorted(want), name
