"""Loading status snapshots; all rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from admitflow.plans.status_history import load_status_snapshot, status_history

DAYS = [datetime(2024, 1, day, 1) for day in (1, 2, 3)]


def test_snapshots_are_taken_in_once_and_in_order(spark, scratch_dir):
    path = f"{scratch_dir}/status-history"
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "application_id long, status string")
    assert status_history(spark, path).count() == 0
    load_status_snapshot(rows((1, "Applying"), (2, None), (3, "applying")), DAYS[0], path)
    load_status_snapshot(rows((1, "submitted"), (2, None)), DAYS[1], path)
    load_status_snapshot(rows((1, "cancelled")), DAYS[1], path)  # already loaded
    # What a load leaves that stopped before its ledger row.
    rows((9, "applying")).write.parquet(f"{path}/snapshots/stopped/changes")
    load_status_snapshot(rows((1, "submitted"), (2, "applying"), (3, "applying")), DAYS[2], path)
    assert {tuple(r) for r in status_history(spark, path).collect()} == {
        (1, "applying", DAYS[0], DAYS[1]), (1, "submitted", DAYS[1], None),
        (2, None, DAYS[0], DAYS[2]), (2, "applying", DAYS[2], None),
        (3, "applying", DAYS[0], DAYS[1]), (3, "applying", DAYS[2], None),
    }
    with pytest.raises(ValueError):
        load_status_snapshot(rows((1, "submitted")), datetime(2023, 12, 31), path)
