"""Stall alerts from streams equal reference SQL over the same rows, and follow late rows."""

from __future__ import annotations

import tempfile
from dataclasses import replace
from datetime import datetime

import pytest

from admitflow.streaming.live_counts import StreamSource
from admitflow.streaming.stall_alerts import STALL_ALERTS_SQL, AlertSources, current_alerts, run_stall_alerts, start_stall_alerts
from tests.compare import assert_same, duckdb_for
from tests.conftest import data_root
from tests.golden import golden_tables

CHANGES = "change_id long, application_id long, status string, changed_at timestamp_ntz"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_alerts_match_reference_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    alerts = run_stall_alerts(spark, path)
    assert alerts.count() > 20
    assert_same(alerts, duckdb_for(path), STALL_ALERTS_SQL, folder)


def test_alerts_are_raised_by_the_clock_and_withdrawn_by_late_rows(spark):
    """Made-up saves in a cohort of four steps that is open all January."""
    base, out = golden_tables(spark), tempfile.mkdtemp(prefix="alerts-")
    at = lambda day: datetime(2024, 1, day, 5)
    cohorts = spark.createDataFrame([(7, "백엔드 과정 9기", at(1), at(31), datetime(2024, 3, 1))], base.cohorts.schema)
    steps = spark.createDataFrame([(70 + k, 7, k) for k in range(1, 5)], base.cohort_steps.schema)
    tables = replace(base, cohorts=cohorts, cohort_steps=steps)
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{out}/{name}")
    saves = lambda *rows: write("saves", [(a, 70 + k, at(day)) for a, k, day in rows], base.step_submissions.schema)
    sources = AlertSources(*[StreamSource(f"{out}/{name}") for name in ("applications", "saves", "changes")])

    def alerts() -> set[tuple]:
        start_stall_alerts(spark, sources, tables, f"{out}/work", available_now=True).awaitTermination()
        return {(r.application_id, r.furthest_step, r.idle_since.day) for r in current_alerts(spark, f"{out}/work").collect()}

    write("applications", [(k, 7, "x", k, "self_pay", "applying", at(1)) for k in (1, 2, 3)], base.applications.schema)
    write("changes", [(1, 9, "cancelled", at(2))], CHANGES)
    saves((1, 1, 2), (2, 1, 2), (2, 1, 3))
    assert alerts() == set()
    saves((3, 1, 12))  # someone else's save moves the clock
    assert alerts() == {(1, 1, 2), (2, 1, 2)}
    saves((1, 2, 6), (2, 1, 2))  # a late save of application 1, and a repeated row
    assert alerts() == {(2, 1, 2)}
    assert alerts() == {(2, 1, 2)}  # a restart without new rows
    write("changes", [(2, 2, "Cancelled", at(8))], CHANGES)
    saves((3, 2, 14))
    assert alerts() == {(1, 2, 6)}
