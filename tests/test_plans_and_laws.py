"""Plan shape checks and laws the results must obey on the generated tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from admitflow.config import DEFAULT_AS_OF, ReportConfig
from admitflow.functions.clock import ReportClock
from admitflow.operators import eligibility, funnel, lineage
from admitflow.plans import jobs
from admitflow.plans.report import daily_cohort_report
from admitflow.sources.tables import AdmissionsTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return AdmissionsTables.from_parquet(spark, sf001)


def test_report_plan_has_no_python_or_cartesian_steps(tables):
    plan = _plan(daily_cohort_report(tables, ReportClock.at(DEFAULT_AS_OF)))
    for banned in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert banned not in plan


def test_cutoff_filter_reaches_the_scan(tables):
    df = funnel.applications_started(tables, ReportClock.at(DEFAULT_AS_OF)).filter(F.col("started") > 0)
    eligible = eligibility.eligible_applications(tables.applications, tables.applicants).filter(
        F.col("created_at") < F.lit("2024-06-03 01:00:00").cast("timestamp_ntz")
    )
    plan = _plan(eligible)
    assert "PushedFilters: [IsNotNull(created_at), LessThan(created_at," in plan
    assert "BatchEvalPython" not in _plan(df)


def test_scans_read_only_needed_columns(tables):
    plan = _plan(funnel.cancelled_applicants(tables))
    assert "ReadSchema: struct<cohort_id:bigint,user_id:bigint,status:string>" in plan
    assert "struct<user_id:bigint,role:string,email:string>" in plan


def test_started_never_below_previous_snapshot(spark, sf001):
    rows = jobs.run_daily_change(spark, sf001).collect()
    assert rows and all(r["started_delta"] >= 0 and r["completed_delta"] >= 0 for r in rows)


def test_approximate_applicants_within_five_percent(spark, sf001):
    exact = {r["cohort_id"]: r["lifetime_applicants"] for r in jobs.run_lifetime_applicants(spark, sf001).collect()}
    approx = {r["cohort_id"]: r["approx_applicants"] for r in jobs.run_approx_lifetime_applicants(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_lineage_depth_is_predecessor_depth_plus_one(tables):
    lin = {r["cohort_id"]: r for r in lineage.cohort_lineage(tables.cohorts).collect()}
    edges = {r["cohort_id"]: r["previous_id"] for r in lineage.predecessor_edges(tables.cohorts).collect()}
    assert lin.keys() == edges.keys()
    for c, prev in edges.items():
        if prev is None:
            assert lin[c]["depth"] == 0 and lin[c]["root_id"] == c
        else:
            assert lin[c]["depth"] == lin[prev]["depth"] + 1 and lin[c]["root_id"] == lin[prev]["root_id"]
    assert max(r["depth"] for r in lin.values()) >= 2


def test_reconciliation_laws(spark, sf001):
    rec = {r["cohort_id"]: r for r in jobs.run_application_reconciliation(spark, sf001).collect()}
    audit = {}
    for r in jobs.run_eligibility_audit(spark, sf001).collect():
        audit[r["cohort_id"]] = audit.get(r["cohort_id"], 0) + r["applications"]
    for c, r in rec.items():
        assert r["applications"] == r["ineligible_applications"] + r["eligible_applications"]
        assert r["lifetime_applicants"] <= r["eligible_users"] <= r["eligible_applications"]
        assert audit.get(c, 0) == r["ineligible_applications"]


def test_step_saves_sum_to_rows(spark, sf001, tables):
    total = jobs.run_step_first_submissions(spark, sf001).agg(F.sum("saves")).collect()[0][0]
    assert total == tables.step_submissions.count()


def test_status_laws(spark, sf001):
    statuses = {r["cohort_id"]: r["status"] for r in jobs.run_cohort_report_status(spark, sf001).collect()}
    reportable = {r["cohort_id"] for r in jobs.run_reportable_cohorts(spark, sf001).collect()}
    opened = {r["cohort_id"] for r in jobs.run_open_cohorts(spark, sf001).collect()}
    assert {c for c, s in statuses.items() if s == "reportable"} == reportable
    assert {c for c, s in statuses.items() if s in ("reportable", "no_counted_application")} == opened


def test_history_agrees_with_daily_snapshot(spark, sf001, tables):
    history = jobs.run_funnel_daily_history(spark, sf001).filter(F.col("report_date") == "2024-06-03")
    started = funnel.applications_started(tables, ReportClock.at(DEFAULT_AS_OF))
    completed = funnel.applications_completed(tables, ReportClock.at(DEFAULT_AS_OF))
    snap = {r["cohort_id"]: (r["started"], r["completed"]) for r in started.join(completed, "cohort_id").collect()}
    rows = history.collect()
    assert rows
    for r in rows:
        if r["cohort_id"] in snap:
            assert (r["started"], r["completed"]) == snap[r["cohort_id"]]


def test_unknown_stall_rule_is_rejected(tables):
    from admitflow.operators.stall import stall_condition

    with pytest.raises(ValueError):
        stall_condition(ReportClock.at(DEFAULT_AS_OF, ReportConfig()), "other")


def test_lights_and_predecessors_do_without_forms(tables):
    from admitflow.plans.report import cohort_lights, predecessor_comparison

    without, clock = tables.with_tables(form_submissions=None), ReportClock.at(DEFAULT_AS_OF)
    assert cohort_lights(without, clock)[0].count() == predecessor_comparison(without, clock).count() > 0
