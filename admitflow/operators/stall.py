"""Stalled applicants: early in the steps and idle since their latest form.

Two rules exist. ``as_written`` is what the report has always counted: any
save below the stall step, latest form more than ``idle_days`` old, any
status. ``documented`` is what the report's notes describe: the furthest save
is below the stall step, the form is at least ``idle_days`` old, and the
application is not cancelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.functions.clock import ReportClock, date_lit
from admitflow.operators.eligibility import is_active
from admitflow.operators.steps import final_step, latest_form_submission

AS_WRITTEN = "as_written"
DOCUMENTED = "documented"


def stall_threshold(goals: DataFrame, cohort_steps: DataFrame) -> DataFrame:
    """cohort_id, last_step, stall_step for the cohorts in ``goals`` (which carries stall_offset)."""
    return goals.select("cohort_id", "stall_offset").join(final_step(cohort_steps), "cohort_id", "left").select(
        "cohort_id",
        "last_step",
        (F.col("last_step") - F.col("stall_offset")).cast("int").alias("stall_step"),
    )


def idle_days(submitted_at: Column, clock: ReportClock) -> Column:
    return F.datediff(date_lit(clock.report_date), F.to_date(submitted_at))


def stall_condition(clock: ReportClock, rule: str) -> Column:
    """Per application: does it count as stalled under ``rule``?

    Needs columns stall_step, min_order, max_order, form_submitted_at, status.
    """
    config = clock.config
    days = idle_days(F.col("form_submitted_at"), clock)
    if rule == AS_WRITTEN:
        return (F.col("min_order") < F.col("stall_step")) & (days > config.idle_days)
    if rule == DOCUMENTED:
        return (
            (F.col("max_order") < F.col("stall_step"))
            & (days >= config.idle_days)
            & is_active(F.col("status"), config)
        )
    raise ValueError(f"unknown stall rule {rule!r}")


def with_latest_form(facts: DataFrame, form_submissions: DataFrame) -> DataFrame:
    latest = latest_form_submission(form_submissions).select(
        "application_id", F.col("submitted_at").alias("form_submitted_at")
    )
    return facts.join(latest, "application_id", "left")


def stall_facts(facts: DataFrame, thresholds: DataFrame, form_submissions: DataFrame) -> DataFrame:
    """Counted applications of the threshold cohorts, with stall_step and latest form time."""
    scoped = facts.join(thresholds.select("cohort_id", "stall_step"), "cohort_id")
    return with_latest_form(scoped, form_submissions)


def stalled_applicant_list(facts: DataFrame, thresholds: DataFrame, form_submissions: DataFrame, clock: ReportClock) -> DataFrame:
    """The users behind the as-written stalled count, with idle days and furthest step."""
    staged = stall_facts(facts, thresholds, form_submissions)
    qualifying = staged.filter(F.coalesce(stall_condition(clock, AS_WRITTEN), F.lit(False)))
    return qualifying.groupBy("cohort_id", "user_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.min(idle_days(F.col("form_submitted_at"), clock)).alias("idle_days"),
        F.max("max_order").alias("furthest_step"),
    )
