"""Further figures of the hand-sized dataset, each worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from admitflow.functions.clock import ReportClock
from admitflow.operators.cohorts import skipped_open_cohorts
from admitflow.operators.eligibility import applicant_history, cohort_payment_mix, eligible_applications, repeat_applicants
from admitflow.operators.funnel import cohort_close_report
from admitflow.operators.steps import step_funnel
from tests.golden import AS_OF, golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def rows(df) -> set:
    return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()}


def test_only_the_cohort_with_just_an_admin_is_skipped(tables):
    assert rows(skipped_open_cohorts(tables, ReportClock.at(AS_OF))) == {(5, "DevOps 과정 2기", 1, 0)}


def test_user_2_applied_twice_to_two_cohorts(tables):
    assert rows(repeat_applicants(tables)) == {
        (1, 2, 2, datetime(2023, 10, 2), datetime(2023, 10, 3), ("applying", "cancelled")),
        (2, 2, 2, datetime(2024, 1, 3), datetime(2024, 1, 19, 1), ("cancelled", "submitted")),
    }


def test_payment_types_of_counted_applications(tables):
    assert rows(cohort_payment_mix(tables)) == {
        (1, "gov_funding", 4, 3, 100.0), (2, "gov_funding", 5, 5, 83.3), (2, "self_pay", 1, 1, 16.7),
        (3, "gov_funding", 1, 1, 100.0), (4, "gov_funding", 1, 1, 100.0),
    }


def test_users_per_step_before_the_cutoff(tables):
    eligible = eligible_applications(tables.applications, tables.applicants)
    found = step_funnel(eligible, tables.step_submissions, tables.cohort_steps, ReportClock.at(AS_OF))
    assert rows(found) == {(1, 1, 1), (1, 2, 0), (2, 1, 3), (2, 2, 1), (2, 3, 2), (3, 1, 1), (3, 2, 0)}


def test_funnels_at_the_close_of_each_window(tables):
    assert rows(cohort_close_report(tables)) == {
        (1, date(2023, 10, 31), 4, 0, 0.0), (2, date(2024, 1, 20), 6, 2, 33.3), (3, date(2024, 1, 31), 1, 0, 0.0),
        (4, date(2024, 1, 31), 1, 0, 0.0), (5, date(2024, 1, 31), 0, 0, None),
    }


def test_histories_are_gathered_in_one_step(tables):
    """Every applicant has a row, so a join of two such tables would need twice the memory."""
    found = applicant_history(tables)
    assert rows(found) == {
        (1, 3, 3, 2, 0, datetime(2023, 10, 2), datetime(2024, 1, 11), ("ai", "growth")),
        (2, 4, 2, 1, 2, datetime(2023, 10, 2), datetime(2024, 1, 19, 1), ("ai",)),
        (3, 2, 2, 1, 0, datetime(2023, 10, 4), datetime(2024, 1, 5), ("ai",)),
        (4, 1, 1, 0, 0, datetime(2024, 1, 20, 0, 59, 59), datetime(2024, 1, 20, 0, 59, 59), ("ai",)),
        (5, 1, 1, 0, 0, datetime(2024, 1, 20, 1), datetime(2024, 1, 20, 1), ("ai",)),
        (6, 1, 1, 0, 0, datetime(2024, 1, 11), datetime(2024, 1, 11), ("backend",)),
    }
    assert found._jdf.queryExecution().optimizedPlan().toString().startswith("Aggregate [user_id")
