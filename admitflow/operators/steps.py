"""Application steps: last steps, collapsed saves and per-application progress.

``step_submissions`` is the largest table and one step of one very large
cohort holds a big share of it (saved again and again). It is therefore
reduced to one row per (application, step) before any join: the partial
aggregate runs map-side, so repeated saves never cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions.clock import ReportClock, ts_lit
from admitflow.functions.storage import ensure_checkpoint_dir


def final_step(cohort_steps: DataFrame) -> DataFrame:
    """cohort_id, last_step: highest non-NULL step order (NULL when all are NULL)."""
    return cohort_steps.groupBy("cohort_id").agg(F.max("step_order").alias("last_step"))


def step_first_submissions(step_submissions: DataFrame) -> DataFrame:
    """One row per (application_id, step_id): first and last save and number of saves."""
    return step_submissions.groupBy("application_id", "step_id").agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count(F.lit(1)).alias("saves"),
    )


def reached_steps(step_submissions: DataFrame, cohort_steps: DataFrame) -> DataFrame:
    """(application_id, step_id, step_cohort_id, step_order, first_at) for saves to existing steps.

    The step table is joined after the saves are collapsed. Catalyst
    broadcasts it when its size statistics are under the broadcast threshold
    and adaptive execution confirms the size at run time; otherwise it is a
    shuffle join whose hot step is split by the skew-join rule.
    """
    collapsed = step_first_submissions(step_submissions).select("application_id", "step_id", "first_at")
    steps = cohort_steps.select("step_id", F.col("cohort_id").alias("step_cohort_id"), "step_order")
    return collapsed.join(steps, "step_id")


def with_progress(apps: DataFrame, step_submissions: DataFrame, cohort_steps: DataFrame) -> DataFrame:
    """``apps`` (one row per application) with its step progress.

    Adds last_step (of the application's own cohort), has_step (some save to
    an existing step), min_order and max_order (over non-NULL orders of the
    steps it saved, whichever cohort they belong to) and final_at (first save
    to a step whose order equals last_step). One left join on application_id
    followed by a group-by on the same key: the group-by reuses the join's
    partitioning, so the applications cross one shuffle.
    """
    reached = reached_steps(step_submissions, cohort_steps).select("application_id", "step_order", "first_at")
    # Written out first: adaptive execution splits a hot cohort only if the other side is a plain table.
    ensure_checkpoint_dir(apps.sparkSession)
    keyed = apps.join(final_step(cohort_steps).checkpoint(), "cohort_id", "left")
    joined = keyed.join(reached, "application_id", "left")
    return joined.groupBy(*keyed.columns).agg(
        (F.count("first_at") > 0).alias("has_step"),
        F.min("step_order").alias("min_order"),
        F.max("step_order").alias("max_order"),
        F.min(F.when(F.col("step_order") == F.col("last_step"), F.col("first_at"))).alias("final_at"),
    )


def step_funnel(eligible: DataFrame, step_submissions: DataFrame, cohort_steps: DataFrame, clock: ReportClock) -> DataFrame:
    """Distinct counted users per cohort and step order who saved that step before the cutoff.

    Only saves to the application's own cohort's steps count. Every distinct
    non-NULL order of a cohort's steps gets a row, with 0 users if nobody
    reached it.
    """
    reached = reached_steps(step_submissions.filter(F.col("created_at") < ts_lit(clock.cutoff)), cohort_steps)
    users = (
        reached.join(eligible.select("application_id", "cohort_id", "user_id"), "application_id")
        .filter(F.col("step_cohort_id") == F.col("cohort_id"))
        .groupBy("cohort_id", "step_order")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    orders = cohort_steps.filter(F.col("step_order").isNotNull()).select("cohort_id", "step_order").distinct()
    return orders.join(users, ["cohort_id", "step_order"], "left").select(
        "cohort_id", "step_order", F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users")
    )


def latest_form_submission(form_submissions: DataFrame) -> DataFrame:
    """Per application: the form with the highest id and that form's submitted_at.

    ``max_by`` keeps this a single hash aggregate with no self-join.
    """
    return form_submissions.groupBy("application_id").agg(
        F.max("form_id").alias("form_id"),
        F.max_by("submitted_at", "form_id").alias("submitted_at"),
    )
