"""Hand-worked cases of unusual arrivals, time to completion, erasure and message cards."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from admitflow.functions.clock import ReportClock
from admitflow.operators.arrivals import arrival_anomalies
from admitflow.operators.erasure import erase_applicants
from admitflow.operators.survival import product_limit
from admitflow.plans.messages import daily_report_messages
from admitflow.plans.report import daily_cohort_report
from admitflow.plans.sent_messages import CARD_FIGURES, with_card_figures
from tests.golden import AS_OF, golden_tables


def test_product_limit_uses_open_cases_while_they_last(spark):
    # Five cases: done after 1 and 3 days, open after 2, 3 and 5 days.
    cases = spark.createDataFrame([("a", 1, True), ("a", 2, False), ("a", 3, True), ("a", 3, False), ("a", 5, False), ("b", 0, True)], "key string, days int, done boolean")
    rows = {(r.key, r.days): (r.at_risk, r.completed, round(r.completed_pct, 9)) for r in product_limit(cases, "key").collect()}
    assert rows == {("a", 1): (5, 1, 20.0), ("a", 3): (3, 1, round(100 * (1 - 4 / 5 * 2 / 3), 9)), ("b", 0): (1, 1, 100.0)}


def test_a_broken_form_and_a_campaign_are_found(spark):
    """Made-up arrivals: ten or eleven a day, none on 10 February, sixty on 20 February."""
    base, begin = golden_tables(spark), datetime(2024, 1, 1, 3)
    cohort = [(50, "백엔드 과정 7기", begin, begin + timedelta(days=80), datetime(2024, 6, 1))]
    rows = []
    for day in range(60):
        at = begin + timedelta(days=day)
        arrived = {"02-10": 0, "02-20": 60}.get(at.strftime("%m-%d"), 10 + day % 2)
        rows += [(day * 100 + k, 50, "백엔드 과정 7기", 1 + k % 6, "gov_funding", "applying", at) for k in range(arrived)]
    tables = replace(base, cohorts=spark.createDataFrame(cohort, base.cohorts.schema), applications=spark.createDataFrame(rows, base.applications.schema))
    found = {str(r.day): (r.kind, r.arrived) for r in arrival_anomalies(tables, datetime(2024, 2, 29, 1), limit=3.0).collect()}
    assert found == {"2024-02-10": ("few", 0), "2024-02-20": ("many", 60)}


def test_erased_applicants_keep_their_domain(spark):
    """Made-up addresses; everyone signed up in 2020, and user 3 applied in 2024."""
    base, old = golden_tables(spark), datetime(2020, 1, 1)
    emails = {1: "A.b@c@Staff.example ", 2: None, 3: "d@mail.example", 4: "no address"}
    people = spark.createDataFrame([{"user_id": k, "role": "member", "email": e, "name": "N", "created_at": old} for k, e in emails.items()], base.applicants.schema)
    applied = spark.createDataFrame([(1, 9, "x", 3, "self_pay", "applying", datetime(2024, 1, 1))], base.applications.schema)
    tables = replace(base, applicants=people, applications=applied)
    once = erase_applicants(tables, datetime(2023, 1, 1))
    rows = {r.user_id: (r.email, r.name, r.erased) for r in once.collect()}
    assert rows == {1: ("@Staff.example ", None, True), 2: (None, None, True), 3: ("d@mail.example", "N", False), 4: ("", None, True)}
    again = erase_applicants(replace(tables, applicants=once.drop("erased")), datetime(2023, 1, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


@pytest.mark.parametrize("change", ["", "x"])
def test_cards_give_back_the_figures_of_the_report(spark, change):
    clock, tables = ReportClock.at(AS_OF), golden_tables(spark)
    messages = daily_report_messages(tables, clock).selectExpr("kind", "cohort_id", f"concat(text, '{change}') AS text")
    read = {r.cohort_id: r for r in with_card_figures(messages).collect() if r.kind == "cohort"}
    for row in daily_cohort_report(tables, clock).collect():
        wanted = [None] * 12 if change else [row.cohort_name, *[row[c] for c in CARD_FIGURES]]
        assert [read[row.cohort_id][c] for c in ("cohort_name", *CARD_FIGURES)] == wanted
