"""The report over the hand-sized dataset equals the values worked out by hand."""

from __future__ import annotations

import pytest

from admitflow.functions.clock import ReportClock
from admitflow.plans.messages import daily_report_messages
from admitflow.plans.report import daily_cohort_report, report_measures
from tests.golden import AS_OF, CARD_COHORT_2, golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def report(tables):
    return {r["cohort_id"]: r.asDict() for r in daily_cohort_report(tables, ReportClock.at(AS_OF)).collect()}


def test_reportable_cohorts(report):
    assert sorted(report) == [2, 3]


def test_cohort_2_counts(report):
    r = report[2]
    assert (r["started"], r["started_prev"], r["completed"], r["completed_prev"]) == (5, 3, 2, 1)
    assert (r["started_delta"], r["completed_delta"], r["cancelled"], r["stalled"]) == (2, 1, 1, 2)
    assert (r["days_open"], r["days_left"]) == (19, 0)
    assert r["conversion_pct"] == 40.0
    assert (r["previous_applicants"], r["previous_completed"], r["previous_conversion_pct"]) == (3, 1, 33.3)
    assert (r["target_status"], r["capacity_status"], r["conversion_status"]) == ("red", "red", "green")
    assert r["is_first_cohort"] is False and r["previous_name"] == "AI 과정 9기" and r["previous_id"] == 1


def test_cohort_3_counts(report):
    r = report[3]
    assert (r["started"], r["started_prev"], r["completed"], r["completed_prev"], r["cancelled"], r["stalled"]) == (1, 1, 0, 0, 0, 1)
    assert (r["days_open"], r["days_left"]) == (10, 11)
    assert r["conversion_pct"] == 0.0
    assert r["is_first_cohort"] is True and r["previous_id"] is None and r["previous_applicants"] is None
    assert (r["target_status"], r["capacity_status"], r["conversion_status"]) == ("red", "red", "red")


def test_documented_stall_rule(tables):
    context, totals = report_measures(tables, ReportClock.at(AS_OF), {"stalled": "documented"})
    got = {r["cohort_id"]: r["stalled"] for r in totals.join(context.select("cohort_id"), "cohort_id").collect()}
    assert got == {2: 1, 3: 1}


def test_messages(tables):
    rows = daily_report_messages(tables, ReportClock.at(AS_OF)).orderBy("seq").collect()
    assert [r["seq"] for r in rows] == list(range(1, 9))
    assert [r["kind"] for r in rows] == ["cohort", "cohort"] + ["idle"] * 5 + ["closing"]
    assert [r["cohort_id"] for r in rows[:2]] == [2, 3]
    assert [r["programme"] for r in rows[2:7]] == ["product", "growth", "frontend", "blockchain", "devops"]
    assert rows[0]["text"] == CARD_COHORT_2
    assert rows[1]["text"].endswith("\n>\n> 첫 기수 입니다.")
    assert rows[2]["text"] == "\n*프로덕트 매니지먼트 부트캠프*\n>:hammer_and_wrench:모집 준비중:hammer_and_wrench:"
