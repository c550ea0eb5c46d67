"""Funnel counts per cohort: started, completed, cancelled and lifetime figures.

The counts look alike and are not: ``started`` counts applications, the
others count distinct users under different status, step and time rules.
All of them are computed the same way: first one row per (cohort, user) with
that user's flags and application counts, then a sum per cohort. Both steps
aggregate map-side, so a cohort holding a large share of the applications
sends only partial sums across the second shuffle, and several distinct
counts need no ``Expand``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.clock import ReportClock, first_day_before_cutoff, parse_date, ts_lit
from admitflow.functions.rounding import pct
from admitflow.operators.eligibility import counted_applicants, eligible_applications, is_active, is_cancelled, is_submitted
from admitflow.operators.steps import with_progress as steps_with_progress
from admitflow.sources.tables import AdmissionsTables


def cohort_totals(facts: DataFrame, application_counts: dict[str, Column], user_counts: dict[str, Column], counted: DataFrame | None = None) -> DataFrame:
    """Per cohort: applications meeting each condition, and distinct users meeting each.

    ``facts`` has one row per counted application with cohort_id and user_id. With
    ``counted(user_id)`` it may hold all applications: other users are dropped once
    each has a single row per cohort, so a user with very many applications brings few
    rows to that join.
    """
    per_user = facts.groupBy("cohort_id", "user_id").agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in application_counts.items()],
        *[F.bool_or(F.coalesce(c, F.lit(False))).alias(n) for n, c in user_counts.items()],
    )
    if counted is not None:
        per_user = per_user.join(counted, "user_id", "left_semi")
    return per_user.groupBy("cohort_id").agg(
        *[F.sum(n).cast("bigint").alias(n) for n in application_counts],
        *[F.count_if(F.col(n)).alias(n) for n in user_counts],
    )


def application_facts(tables: AdmissionsTables, config: ReportConfig, with_progress: bool = True) -> DataFrame:
    """Counted applications, with their step progress when asked for.

    Progress columns are those of ``steps.with_progress``; min_order,
    max_order and final_at are NULL for an application with no save to an
    existing step.
    """
    eligible = eligible_applications(tables.applications, tables.applicants, config)
    if not with_progress:
        return eligible
    eligible = eligible.select("application_id", "cohort_id", "user_id", "status", "created_at")
    return steps_with_progress(eligible, tables.step_submissions, tables.cohort_steps)


def started_conditions(clock: ReportClock) -> dict[str, Column]:
    return {
        "started": F.col("created_at") < ts_lit(clock.cutoff),
        "started_prev": F.col("created_at") < ts_lit(clock.cutoff_prev),
    }


def completed_conditions(clock: ReportClock) -> dict[str, Column]:
    submitted = is_submitted(F.col("status"), clock.config)
    return {
        "completed": submitted & (F.col("final_at") < ts_lit(clock.cutoff)),
        "completed_prev": submitted & (F.col("final_at") < ts_lit(clock.cutoff_prev)),
    }


def lifetime_conditions(config: ReportConfig) -> dict[str, Column]:
    return {
        "cancelled": is_cancelled(F.col("status"), config),
        "lifetime_applicants": is_active(F.col("status"), config),
        "lifetime_completed": is_submitted(F.col("status"), config) & F.col("has_step"),
    }


def applications_started(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """Counted applications per cohort created before today's and yesterday's cutoff."""
    return cohort_totals(tables.applications, started_conditions(clock), {}, counted_applicants(tables.applicants, clock.config))


def applications_completed(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """Distinct users per cohort who saved the cohort's last step before each cutoff.

    Today's status is used for both snapshots.
    """
    facts = application_facts(tables, clock.config)
    return cohort_totals(facts, {}, completed_conditions(clock))


def daily_change(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    facts = application_facts(tables, clock.config)
    totals = cohort_totals(facts, started_conditions(clock), completed_conditions(clock))
    return totals.select(
        "cohort_id",
        (F.col("started") - F.col("started_prev")).alias("started_delta"),
        (F.col("completed") - F.col("completed_prev")).alias("completed_delta"),
    )


def cancelled_applicants(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    config = config or ReportConfig()
    cancelled = {"cancelled": is_cancelled(F.col("status"), config)}
    return cohort_totals(tables.applications, {}, cancelled, counted_applicants(tables.applicants, config))


def lifetime_applicants(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    config = config or ReportConfig()
    active = {"lifetime_applicants": is_active(F.col("status"), config)}
    return cohort_totals(tables.applications, {}, active, counted_applicants(tables.applicants, config))


def lifetime_completed(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    config = config or ReportConfig()
    facts = application_facts(tables, config)
    cond = lifetime_conditions(config)["lifetime_completed"]
    return cohort_totals(facts, {}, {"lifetime_completed": cond})


def lifetime_totals(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    """cohort_id, lifetime_applicants, lifetime_completed in one pass."""
    config = config or ReportConfig()
    cond = lifetime_conditions(config)
    facts = application_facts(tables, config)
    return cohort_totals(
        facts, {}, {"lifetime_applicants": cond["lifetime_applicants"], "lifetime_completed": cond["lifetime_completed"]}
    )


def conversion_rate(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """Completed users as a percentage of started applications, to one decimal."""
    facts = application_facts(tables, clock.config)
    cond = {"started": started_conditions(clock)["started"]}
    totals = cohort_totals(facts, cond, {"completed": completed_conditions(clock)["completed"]})
    return totals.select("cohort_id", pct(F.col("completed"), F.col("started")).alias("conversion_pct"))


def approx_lifetime_applicants(tables: AdmissionsTables, config: ReportConfig | None = None, log_size: int = 14) -> DataFrame:
    """Estimated distinct active users per cohort from HyperLogLog sketches of 2**log_size slots.

    Sketches merge map-side, so no user id crosses the shuffle; the estimate
    does not depend on row order or repeats.
    """
    config = config or ReportConfig()
    facts = application_facts(tables, config, with_progress=False)
    active_user = F.when(is_active(F.col("status"), config), F.col("user_id"))
    return facts.groupBy("cohort_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg(active_user, log_size)).cast("double").alias("approx_applicants"))


def all_cohorts_funnel(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """Funnel figures for every cohort, open or closed, test products included."""
    config = clock.config
    facts = application_facts(tables, config)
    cond = lifetime_conditions(config)
    totals = cohort_totals(
        facts, {"started": started_conditions(clock)["started"]}, {"completed": completed_conditions(clock)["completed"], **cond}
    )
    counts = ["started", "completed", "cancelled", "lifetime_applicants", "lifetime_completed"]
    joined = tables.cohorts.select("cohort_id", "cohort_name").join(totals, "cohort_id", "left")
    return joined.select(
        "cohort_id",
        "cohort_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        pct(F.coalesce(F.col("completed"), F.lit(0)), F.coalesce(F.col("started"), F.lit(0))).alias("conversion_pct"),
    )


def _closed_windows(cohorts: DataFrame) -> DataFrame:
    return cohorts.filter(
        F.col("apply_start").isNotNull() & F.col("apply_end").isNotNull() & (F.col("apply_end") >= F.col("apply_start"))
    )


def daily_arrivals(facts: DataFrame, config: ReportConfig) -> DataFrame:
    """cohort_id, day, started, completed: applications and completing users by the first report date that counts them.

    Both are counted before anything is joined by cohort, so the largest cohort brings
    no more rows to those joins than it has days.
    """
    done = F.when(is_submitted(F.col("status"), config), F.col("final_at"))
    events = F.array(F.struct(F.lit("started").alias("kind"), F.col("application_id").alias("key"), F.col("created_at").alias("at")), F.struct(F.lit("completed").alias("kind"), F.col("user_id").alias("key"), done.alias("at")))
    first = facts.select("cohort_id", F.explode(events).alias("event")).where("event.at IS NOT NULL").groupBy("cohort_id", "event.kind", "event.key").agg(F.min("event.at").alias("at"))
    counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in ("started", "completed")]
    return first.groupBy("cohort_id", first_day_before_cutoff(F.col("at"), config).alias("day")).agg(*counts)


def cohort_close_report(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    """Each cohort's funnel at the cutoff of the first report after its window closed."""
    config = config or ReportConfig()
    windows = _closed_windows(tables.cohorts).select(
        "cohort_id",
        F.to_date("apply_end").alias("close_date"),
    )
    arrived = daily_arrivals(application_facts(tables, config), config).join(windows, "cohort_id").where(F.col("day") <= F.date_add("close_date", 1))
    joined = windows.join(arrived.groupBy("cohort_id").agg(F.sum("started").alias("started"), F.sum("completed").alias("completed")), "cohort_id", "left")
    started = F.coalesce(F.col("started"), F.lit(0)).cast("bigint")
    completed = F.coalesce(F.col("completed"), F.lit(0)).cast("bigint")
    return joined.select(
        "cohort_id", "close_date", started.alias("started"), completed.alias("completed"), pct(completed, started).alias("conversion_pct")
    )


def funnel_daily_history(tables: AdmissionsTables, end_date: date | str = date(2024, 12, 31), config: ReportConfig | None = None) -> DataFrame:
    """Daily cumulative started applications and completed users over each window.

    Each application (and each user's first completion) is assigned the first
    report date whose cutoff it precedes; those arrivals are counted per
    (cohort, day) and summed cumulatively over the small date grid. No fact
    row is compared with every date.
    """
    config = config or ReportConfig()
    end = parse_date(end_date)
    grid_bounds = (
        tables.cohorts.filter(F.col("apply_start").isNotNull() & F.col("apply_end").isNotNull())
        .select(
            "cohort_id",
            F.to_date("apply_start").alias("grid_start"),
            F.least(F.date_add(F.to_date("apply_end"), 1), F.lit(end.isoformat()).cast("date")).alias("grid_end"),
        )
        .filter(F.col("grid_start") <= F.col("grid_end"))
    )
    grid = grid_bounds.select(
        "cohort_id", "grid_start", "grid_end", F.explode(F.sequence("grid_start", "grid_end")).alias("report_date")
    )
    arrived = (
        daily_arrivals(application_facts(tables, config), config)
        .join(grid_bounds, "cohort_id")
        .withColumn("report_date", F.greatest("day", "grid_start"))
        .filter(F.col("report_date") <= F.col("grid_end"))
        .groupBy("cohort_id", "report_date")
        .agg(F.sum("started").alias("__started"), F.sum("completed").alias("__completed"))
    )
    running = Window.partitionBy("cohort_id").orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = grid.join(arrived, ["cohort_id", "report_date"], "left")
    return daily.select(
        "cohort_id",
        "report_date",
        F.sum(F.coalesce("__started", F.lit(0))).over(running).cast("bigint").alias("started"),
        F.sum(F.coalesce("__completed", F.lit(0))).over(running).cast("bigint").alias("completed"),
    )
