"""What today's cohorts are heading for, learnt from cohorts whose window has closed.

Both estimates are ratios over small tables of grouped history, joined to
today's rows. They read only what happened before the cutoff, and statuses
only of closed cohorts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.functions.clock import ReportClock, date_lit, first_day_before_cutoff, ts_lit
from admitflow.functions.storage import ensure_checkpoint_dir
from admitflow.operators.cohorts import reportable_cohorts
from admitflow.operators.eligibility import eligible_applications, is_submitted
from admitflow.operators.funnel import application_facts
from admitflow.operators.programmes import programme_goals
from admitflow.operators.steps import final_step, reached_steps
from admitflow.sources.tables import AdmissionsTables

#: Days without progress beyond which applications count as equally idle.
LONGEST_IDLE = 30
#: Rates start from one submission in ten, weighted like two applications.
PRIOR_RATE, PRIOR_WEIGHT = 0.1, 2


def closed_windows(cohorts: DataFrame, clock: ReportClock) -> DataFrame:
    """cohort_id, opens, closes (dates) of cohorts whose window ended before the cutoff."""
    closed = cohorts.filter((F.col("apply_end") < ts_lit(clock.cutoff)) & (F.col("apply_start") <= F.col("apply_end")))
    return closed.select("cohort_id", F.to_date("apply_start").alias("opens"), F.to_date("apply_end").alias("closes"))


def _progress(day: Column) -> Column:
    """Percentage of a cohort's reports, from its opening to the one after its close, that lie before or on ``day``."""
    return F.ceil(100 * F.greatest(F.date_diff(day, F.col("opens")), F.lit(0)) / (F.date_diff("closes", "opens") + 1)).cast("int")


def daily_arrivals(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """cohort_id, day, started, completed: what each report date added before today's cutoff."""
    before = lambda column: F.col(column) < ts_lit(clock.cutoff)
    day = lambda column: first_day_before_cutoff(F.col(column), clock.config).alias("day")
    applications = application_facts(tables, clock.config, with_progress=False).filter(before("created_at"))
    submitted = application_facts(tables, clock.config).filter(is_submitted(F.col("status"), clock.config) & before("final_at"))
    users = submitted.groupBy("cohort_id", "user_id").agg(F.min("final_at").alias("final_at"))
    started = applications.groupBy("cohort_id", day("created_at")).agg(F.count(F.lit(1)).alias("started"))
    completed = users.groupBy("cohort_id", day("final_at")).agg(F.count(F.lit(1)).alias("completed"))
    return started.join(completed, ["cohort_id", "day"], "full").fillna(0, ["started", "completed"])


def completion_forecast(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """Per reportable cohort: completed users so far, those expected by its close, and whether that reaches the target.

    At the same point of their windows, closed cohorts had received some number
    of applications and were still to see some number of users complete. That
    ratio, times the cohort's own applications so far, is added to its completed
    users. Without history, or without steps to complete, nothing is added.
    """
    ensure_checkpoint_dir(tables.cohorts.sparkSession)
    arrivals = daily_arrivals(tables, clock).checkpoint()
    history = arrivals.join(closed_windows(tables.cohorts, clock), "cohort_id").groupBy(_progress(F.col("day")).alias("at"))
    history = history.agg(F.sum("started").alias("started"), F.sum("completed").alias("completed")).filter("at <= 100")
    # At most 101 rows, each spread over the points that see it as past or as still to come.
    received = history.select(F.explode(F.sequence("at", F.lit(100))).alias("progress"), "started", F.lit(0).alias("later"))
    awaited = history.filter("at > 0").select(F.explode(F.sequence(F.lit(0), F.col("at") - 1)).alias("progress"), F.lit(0).alias("started"), F.col("completed").alias("later"))
    rates = received.unionByName(awaited).groupBy("progress").agg((F.sum("later") / F.nullif(F.sum("started"), F.lit(0))).alias("later_per_started"))

    reportable = reportable_cohorts(tables, clock).select("cohort_id", "cohort_name").checkpoint()
    windows = tables.cohorts.select("cohort_id", F.to_date("apply_start").alias("opens"), F.to_date("apply_end").alias("closes"))
    today = F.least(_progress(date_lit(clock.report_date)), F.lit(100)).alias("progress")
    current = reportable.select("cohort_id").join(windows, "cohort_id").select("cohort_id", F.col("closes").alias("close_date"), today)
    totals = arrivals.groupBy("cohort_id").agg(F.sum("started").alias("started"), F.sum("completed").alias("completed"))
    goals = programme_goals(reportable, tables.programmes, clock.config).select("cohort_id", "target")
    joined = (
        current.join(totals, "cohort_id", "left")
        .join(final_step(tables.cohort_steps), "cohort_id", "left")
        .join(rates, "progress", "left")
        .join(goals, "cohort_id", "left")
    )
    completed = F.coalesce("completed", F.lit(0))
    added = F.when(F.col("last_step").isNotNull(), F.col("started") * F.col("later_per_started"))
    forecast = completed + F.coalesce(added, F.lit(0.0))
    return joined.select(
        "cohort_id", "close_date", completed.cast("bigint").alias("completed"), forecast.cast("double").alias("forecast_completed"),
        "target", (forecast >= F.col("target")).alias("reaches_target"),
    )


def step_levels(applications: DataFrame, tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """``applications`` with ``levels``: (step_order, since) from the application itself, as order 0, upwards.

    Only saves before the cutoff to steps of the application's own cohort count;
    the array is as long as the cohort has steps.
    """
    saves = tables.step_submissions.filter(F.col("created_at") < ts_lit(clock.cutoff))
    reached = reached_steps(saves, tables.cohort_steps.filter("step_order IS NOT NULL"))
    joined = applications.join(reached.select("application_id", "step_cohort_id", "step_order", "first_at"), "application_id", "left")
    own = F.when(F.col("step_cohort_id") == F.col("cohort_id"), F.struct("step_order", F.col("first_at").alias("since")))
    start = F.struct(F.lit(0).alias("step_order"), F.col("created_at").alias("since"))
    grouped = joined.groupBy(*applications.columns).agg(F.collect_list(own).alias("saved"))
    return grouped.withColumn("levels", F.array_sort(F.concat(F.array(start), "saved"))).drop("saved")


def submission_rates(levels: DataFrame, clock: ReportClock) -> DataFrame:
    """remaining, idle, rate: how often applications with so many steps to go and idle days were submitted in the end.

    ``levels`` holds closed cohorts' applications with ``last_step`` and
    ``closes``. An application that rested ten days at a step was seen there with
    0, 1, ... and 10 idle days, and counts for each.
    """
    stays = levels.select("status", "last_step", "closes", "levels", F.posexplode("levels").alias("place", "level"))
    until = F.least(F.coalesce(F.to_date(F.get("levels", F.col("place") + 1)["since"]), F.col("closes")), F.col("closes"))
    stays = stays.select(
        (F.col("last_step") - F.col("level.step_order")).alias("remaining"),
        F.least(F.date_diff(until, F.to_date("level.since")), F.lit(LONGEST_IDLE)).alias("rested"),
        is_submitted(F.col("status"), clock.config).alias("submitted"),
    )
    counts = stays.filter("remaining > 0 AND rested >= 0").groupBy("remaining", "rested").agg(F.count(F.lit(1)).alias("n"), F.count_if("submitted").alias("submitted"))
    seen = counts.select("remaining", F.explode(F.sequence(F.lit(0), "rested")).alias("idle"), "n", "submitted")
    rate = (F.sum("submitted") + PRIOR_RATE * PRIOR_WEIGHT) / (F.sum("n") + PRIOR_WEIGHT)
    return seen.groupBy("remaining", "idle").agg(rate.alias("rate"))


def submission_likelihood(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """Per counted application short of its last step in a reportable cohort: how likely it will be submitted.

    The likelihood is the share of submitted ones among closed cohorts'
    applications with as many steps to go and as many days without progress;
    where there were none, it is ``PRIOR_RATE``.
    """
    ensure_checkpoint_dir(tables.cohorts.sparkSession)
    reportable = reportable_cohorts(tables, clock).select("cohort_id", F.lit(None).cast("date").alias("closes"))
    cohorts = closed_windows(tables.cohorts, clock).select("cohort_id", "closes").unionByName(reportable)
    cohorts = cohorts.join(final_step(tables.cohort_steps), "cohort_id").checkpoint()
    eligible = eligible_applications(tables.applications, tables.applicants, clock.config).filter(F.col("created_at") < ts_lit(clock.cutoff))
    applications = eligible.select("application_id", "cohort_id", "user_id", "status", "created_at").join(cohorts, "cohort_id")
    levels = lambda which: step_levels(applications.filter(which), tables, clock)
    rates = submission_rates(levels("closes IS NOT NULL"), clock)
    furthest = F.element_at("levels", -1)
    current = levels("closes IS NULL").select(
        "application_id", "cohort_id", "user_id", furthest["step_order"].alias("furthest_step"),
        (F.col("last_step") - furthest["step_order"]).alias("remaining"),
        F.least(F.greatest(F.date_diff(date_lit(clock.report_date), F.to_date(furthest["since"])), F.lit(0)), F.lit(LONGEST_IDLE)).alias("idle"),
    )
    scored = current.filter("remaining > 0").join(rates, ["remaining", "idle"], "left")
    return scored.select("application_id", "cohort_id", "user_id", "furthest_step", F.coalesce("rate", F.lit(PRIOR_RATE)).alias("probability"))
