"""Forecasts for open cohorts against what became of them, and what they may depend on."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from admitflow.config import DEFAULT_AS_OF
from admitflow.functions.clock import ReportClock, ts_lit
from admitflow.operators.funnel import applications_completed, cohort_close_report
from admitflow.operators.outlook import completion_forecast, submission_likelihood
from admitflow.sources.tables import AdmissionsTables
from tests.golden import AS_OF, golden_tables

CLOCK = ReportClock.at(DEFAULT_AS_OF)


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return AdmissionsTables.from_parquet(spark, sf001)


def test_forecasts_come_close_to_the_final_figures(tables):
    found = {r.cohort_id: r for r in completion_forecast(tables, CLOCK).collect()}
    final = {r.cohort_id: r.completed for r in cohort_close_report(tables).collect() if r.cohort_id in found}
    today = {r.cohort_id: r.completed for r in applications_completed(tables, CLOCK).collect()}
    assert sum(final.values()) >= 200
    assert sum(abs(found[k].forecast_completed - n) for k, n in final.items()) <= 0.25 * sum(final.values())
    for k, row in found.items():
        assert row.completed == today.get(k, 0) <= row.forecast_completed
        assert row.reaches_target == (None if row.target is None else row.forecast_completed >= row.target)


def test_likelihoods_rank_and_add_up(tables):
    status = tables.applications.select("application_id", F.coalesce(F.lower("status") == "submitted", F.lit(False)).alias("submitted"))
    rows = submission_likelihood(tables, CLOCK).join(status, "application_id").toPandas()
    submitted = rows.submitted.sum()
    ranks = rows.probability.rank()[rows.submitted].sum()
    assert submitted >= 50 and rows.application_id.is_unique and rows.probability.between(0, 1).all()
    assert (ranks - submitted * (submitted + 1) / 2) / (submitted * (len(rows) - submitted)) >= 0.8
    assert abs(rows.probability.sum() - submitted) <= 0.4 * submitted


def test_later_rows_and_open_cohorts_statuses_change_no_likelihood(tables):
    closed = tables.cohorts.filter(F.col("apply_end") < ts_lit(CLOCK.cutoff)).select("cohort_id", F.lit(True).alias("closed"))
    applications = tables.applications.join(closed, "cohort_id", "left").withColumn("status", F.when(F.col("closed"), F.col("status")))
    past = replace(
        tables,
        applications=applications.filter(F.col("created_at") < ts_lit(CLOCK.cutoff)).select(*tables.applications.columns),
        step_submissions=tables.step_submissions.filter(F.col("created_at") < ts_lit(CLOCK.cutoff)),
    )
    rounded = lambda t: sorted((r.application_id, round(r.probability, 9)) for r in submission_likelihood(t, CLOCK).collect())
    assert rounded(past) == rounded(tables)


def test_hand_sized_case(spark):
    tables, clock = golden_tables(spark), ReportClock.at(AS_OF)
    forecast = {r.cohort_id: r for r in completion_forecast(tables, clock).collect()}
    # Cohort 3 is 46% through. There, cohorts 1 and 2 had seven applications, and one user was still to complete.
    assert {k: (r.completed, round(r.forecast_completed, 9)) for k, r in forecast.items()} == {2: (2, 2.0), 3: (0, round(1 / 7, 9))}
    found = {r.application_id: r.furthest_step for r in submission_likelihood(tables, clock).collect()}
    assert found == {202: 1, 204: 1, 205: 0, 301: 1}
