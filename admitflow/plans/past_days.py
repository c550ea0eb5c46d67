"""Reports of past days with the statuses, forms and goals of their day.

The tables hold today's statuses, so a report rebuilt from them would show a past day
with what happened later. The log of status changes tells which status an application
had on each day. Every condition of the report then holds for an application during
some periods of days: it is cancelled from one change to the next, completed once it
is submitted and its last step is saved, and so on.

A user counts on the days on which any of their applications in the cohort meets the
condition. Overlapping periods of a user are joined, each becomes a +1 on its first
day and a -1 after its last, and running sums give every day's figures. The whole
range takes one pass, whatever its length.
"""

from __future__ import annotations

from datetime import date, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.clock import first_day_before_cutoff, parse_date
from admitflow.functions.dated import publish_days, read_days
from admitflow.functions.names import is_first_generation, name_key, previous_generation_name
from admitflow.functions.rounding import pct
from admitflow.functions.storage import ensure_checkpoint_dir
from admitflow.operators.eligibility import eligible_applications, is_active, is_cancelled, is_submitted
from admitflow.operators.lineage import name_lookup
from admitflow.operators.programmes import keyword_matches, with_lights
from admitflow.operators.steps import final_step, reached_steps
from admitflow.plans.backfill import date_range, open_axis, running_totals
from admitflow.plans.report import REPORT_COLUMNS
from admitflow.sources.tables import AdmissionsTables

_USER_MEASURES = ["completed", "cancelled", "lifetime_applicants", "lifetime_completed"]


def first_report_after(ts: Column, run_time: time) -> Column:
    """The first date whose report, made at ``run_time``, comes after ``ts``."""
    shift = F.make_dt_interval(F.lit(0), F.lit(run_time.hour), F.lit(run_time.minute), F.lit(run_time.second))
    return F.date_add(F.to_date(ts - shift), 1)


def status_periods(applications: DataFrame, status_changes: DataFrame, run_time: time) -> DataFrame:
    """``applications`` with each status they had at report time: status, first_day and last_day (NULL: until now).

    An application is ``applying`` until its first change. Of several changes between
    two reports the last one counts, by time and then by change_id.
    """
    changes = status_changes.groupBy("application_id", first_report_after(F.col("changed_at"), run_time).alias("since")).agg(
        F.max_by(F.struct("status"), F.struct("changed_at", "change_id")).alias("taken")
    )
    first = applications.select("application_id", F.lit("0001-01-01").cast("date").alias("since"), F.struct(F.lit("applying").alias("status")).alias("taken"))
    until = F.date_sub(F.lead("since").over(Window.partitionBy("application_id").orderBy("since")), 1)
    periods = first.unionByName(changes).select("application_id", "taken.status", "since", until.alias("last_day"))
    created = first_report_after(F.col("created_at"), run_time)
    dated = applications.join(periods, "application_id").withColumn("first_day", F.greatest("since", created)).drop("since")
    return dated.where("last_day IS NULL OR first_day <= last_day")


def joined_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """``periods(keys, first_day, last_day)`` of which none overlap or touch any more, for each combination of ``keys``."""
    earlier = Window.partitionBy(*keys).orderBy("first_day").rowsBetween(Window.unboundedPreceding, -1)
    # A period without end covers all that begin after it.
    reached = F.max(F.coalesce("last_day", F.lit("9999-12-30").cast("date"))).over(earlier)
    starts = periods.withColumn("new", F.coalesce(F.col("first_day") > F.date_add(reached, 1), F.lit(True)).cast("int"))
    upto = Window.partitionBy(*keys).orderBy("first_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grouped = starts.withColumn("run", F.sum("new").over(upto)).groupBy(*keys, "run")
    open_end = F.max(F.col("last_day").isNull())
    return grouped.agg(F.min("first_day").alias("first_day"), F.when(~open_end, F.max("last_day")).alias("last_day")).drop("run")


def _changes(periods: DataFrame, keys: list[str]) -> DataFrame:
    """A +1 on the first day of each period and a -1 after its last."""
    ends = F.array(F.struct(F.col("first_day").alias("report_date"), F.lit(1).alias("n")), F.struct(F.date_add("last_day", 1).alias("report_date"), F.lit(-1).alias("n")))
    return periods.select(*keys, F.explode(ends).alias("x")).select(*keys, "x.*").where("report_date IS NOT NULL")


def _reported_days(tables: AdmissionsTables, eligible: DataFrame, start: date, end: date, run_time: time, config: ReportConfig) -> DataFrame:
    """One row per date and reportable cohort, with its name, programme, stall step and predecessor."""
    funded = tables.applications.where(F.lower("payment_type") == config.funded_payment_type.lower())
    funded = funded.groupBy("cohort_id").agg(first_report_after(F.min("created_at"), run_time).alias("funded_on"))
    opened = open_axis(tables.cohorts, funded, start, end, run_time, config).select("cohort_id", "report_date")
    seen = F.greatest(first_day_before_cutoff(F.min("created_at"), config), first_report_after(F.min("created_at"), run_time))
    names = eligible.where("cohort_name IS NOT NULL").groupBy("cohort_id", "cohort_name").agg(seen.alias("seen"))
    named = opened.join(names, "cohort_id").where("seen <= report_date").groupBy("cohort_id", "report_date").agg(F.min("cohort_name").alias("cohort_name"))
    about = keyword_matches(named.select("cohort_name").distinct(), tables.programmes, how="left").groupBy("cohort_name").agg(
        F.min_by("programme", "priority").alias("programme"), F.coalesce(F.max("stall_offset"), F.lit(0)).alias("stall_offset")
    )
    about = about.select("*", is_first_generation(F.col("cohort_name")).alias("is_first_cohort"), previous_generation_name(F.col("cohort_name")).alias("previous_name"))
    about = about.join(name_lookup(tables.cohorts), name_key(F.col("previous_name")) == F.col("__key"), "left").drop("__key")
    dates = tables.cohorts.select("cohort_id", F.to_date("apply_start").alias("opened"), F.to_date("apply_end").alias("closes"))
    rows = named.join(about, "cohort_name").join(dates, "cohort_id").join(final_step(tables.cohort_steps), "cohort_id", "left")
    return rows.select(
        "report_date", "cohort_id", "cohort_name", "programme", "is_first_cohort", "previous_name", "previous_id",
        F.datediff("report_date", "opened").alias("days_open"),
        F.abs(F.datediff("report_date", "closes")).alias("days_left"),
        (F.col("last_step") - F.col("stall_offset")).cast("int").alias("stall_step"),
    )


def _goals_of_day(days: DataFrame, goal_periods: DataFrame) -> DataFrame:
    """report_date, cohort_id, target, capacity: the goals that held for the cohort's programme on that date."""
    holds = (F.col("valid_from") <= F.col("report_date")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("report_date")))
    held = days.select("report_date", "cohort_id", "programme").join(goal_periods, "programme").where(holds)
    best = held.groupBy("report_date", "cohort_id").agg(F.max_by(F.struct("target", "capacity"), F.struct("valid_from", "goal_id")).alias("goals"))
    return best.select("report_date", "cohort_id", "goals.*")


def _latest_form_periods(forms: DataFrame, run_time: time, config: ReportConfig) -> DataFrame:
    """Days on which an application's latest form at report time was idle: the form with the highest id submitted by then."""
    daily = forms.where("submitted_at IS NOT NULL").groupBy("application_id", first_report_after(F.col("submitted_at"), run_time).alias("since")).agg(
        F.max("form_id").alias("form_id"), F.max_by(F.to_date("submitted_at"), "form_id").alias("submitted")
    )
    by_day = Window.partitionBy("application_id").orderBy("since")
    higher = daily.withColumn("highest", F.max("form_id").over(by_day)).where("form_id = highest")
    until = F.date_sub(F.lead("since").over(by_day), 1)
    idle = higher.select("application_id", F.greatest("since", F.date_add("submitted", config.idle_days + 1)).alias("idle_from"), until.alias("last_day"))
    return idle.where("last_day IS NULL OR idle_from <= last_day")


def past_day_rows(
    tables: AdmissionsTables, status_changes: DataFrame, goal_periods: DataFrame, start: date, end: date, run_time: time = time(1, 30), config: ReportConfig | None = None
) -> DataFrame:
    """The daily report of every date from ``start`` to ``end``, from the tables as they stood at ``run_time`` of that date."""
    config = config or ReportConfig()
    ensure_checkpoint_dir(tables.cohorts.sparkSession)
    eligible = eligible_applications(tables.applications, tables.applicants, config)
    days = _reported_days(tables, eligible, start, end, run_time, config).checkpoint()
    scope = days.select(F.explode(F.array("cohort_id", "previous_id")).alias("cohort_id")).where("cohort_id IS NOT NULL").distinct()
    applications = eligible.select("application_id", "cohort_id", "user_id", "created_at").join(scope, "cohort_id", "left_semi")

    # When each application first had a step, the last step, and every order of steps (a few an application).
    reached = reached_steps(tables.step_submissions, tables.cohort_steps).select("application_id", "step_order", "first_at")
    steps = applications.join(final_step(tables.cohort_steps), "cohort_id", "left").join(reached, "application_id")
    steps = steps.groupBy("application_id").agg(
        F.min("first_at").alias("step_at"),
        F.min(F.when(F.col("step_order") == F.col("last_step"), F.col("first_at"))).alias("final_at"),
        F.collect_list(F.when(F.col("step_order").isNotNull(), F.struct("step_order", "first_at"))).alias("orders"),
    )
    staged = applications.join(steps, "application_id", "left").checkpoint()

    status, submitted = F.col("status"), is_submitted(F.col("status"), config)
    since = {
        "completed": F.when(submitted, first_day_before_cutoff(F.col("final_at"), config)),
        "cancelled": F.when(is_cancelled(status, config), F.col("first_day")),
        "lifetime_applicants": F.when(is_active(status, config), F.col("first_day")),
        "lifetime_completed": F.when(submitted, first_report_after(F.col("step_at"), run_time)),
    }
    met = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), day.alias("since")) for name, day in since.items()]))
    periods = status_periods(staged.select("application_id", "cohort_id", "user_id", "created_at", "step_at", "final_at"), status_changes, run_time)
    periods = periods.select("cohort_id", "user_id", "first_day", "last_day", met.alias("met")).where("met.since IS NOT NULL")
    periods = periods.select("cohort_id", "user_id", "met.measure", F.greatest("first_day", "met.since").alias("first_day"), "last_day").where("last_day IS NULL OR first_day <= last_day")
    changes = _changes(joined_periods(periods, ["cohort_id", "measure", "user_id"]), ["cohort_id", "measure"])
    arrived = F.greatest(first_day_before_cutoff(F.col("created_at"), config), first_report_after(F.col("created_at"), run_time))
    started = applications.select("cohort_id", F.lit("started").alias("measure"), arrived.alias("report_date"), F.lit(1).alias("n"))
    measures = ["started", *_USER_MEASURES]
    wide = changes.unionByName(started).groupBy("cohort_id", "report_date").agg(*[F.sum(F.when(F.col("measure") == m, F.col("n")).otherwise(0)).alias(m) for m in measures])

    # Each cohort on its days and the day before each, and each predecessor on the same days.
    own, before = days.select("cohort_id", "report_date"), days.select("cohort_id", F.date_sub("report_date", 1).alias("report_date"))
    asked = own.union(before).union(days.where("previous_id IS NOT NULL").select("previous_id", "report_date")).distinct()
    totals = running_totals(asked, wide, ["cohort_id"], measures).checkpoint()

    stalls = days.where("stall_step IS NOT NULL").select("cohort_id", "stall_step", "report_date")
    early = F.array_min(F.transform(F.filter("orders", lambda x: x["step_order"] < F.col("stall_step")), lambda x: x["first_at"]))
    stuck = staged.where("orders IS NOT NULL").join(stalls.select("cohort_id", "stall_step").distinct(), "cohort_id").withColumn("early_at", early).where("early_at IS NOT NULL")
    present = F.greatest(first_report_after(F.col("early_at"), run_time), first_report_after(F.col("created_at"), run_time), "idle_from")
    stuck = stuck.join(_latest_form_periods(tables.form_submissions, run_time, config), "application_id")
    stuck = stuck.select("cohort_id", "stall_step", "user_id", present.alias("first_day"), "last_day").where("last_day IS NULL OR first_day <= last_day")
    keys = ["cohort_id", "stall_step"]
    stalled = running_totals(stalls, _changes(joined_periods(stuck, [*keys, "user_id"]), keys).withColumnRenamed("n", "stalled"), keys, ["stalled"])

    yesterday = totals.select("cohort_id", F.date_add("report_date", 1).alias("report_date"), F.col("started").alias("started_prev"), F.col("completed").alias("completed_prev"))
    predecessor = totals.select(
        F.col("cohort_id").alias("previous_id"), "report_date", F.col("lifetime_applicants").alias("previous_applicants"), F.col("lifetime_completed").alias("previous_completed")
    )
    key = ["cohort_id", "report_date"]
    rows = (
        days.join(totals.select(*key, "started", "completed", "cancelled"), key)
        .join(yesterday, key)
        .join(stalled, [*key, "stall_step"], "left")
        .join(predecessor, ["previous_id", "report_date"], "left")
        .join(_goals_of_day(days, goal_periods), key, "left")
        .withColumn("stalled", F.coalesce("stalled", F.lit(0)).cast("long"))
        .withColumn("started_delta", F.col("started") - F.col("started_prev"))
        .withColumn("completed_delta", F.col("completed") - F.col("completed_prev"))
        .withColumn("conversion_pct", pct(F.col("completed"), F.col("started")))
        .withColumn("previous_conversion_pct", pct(F.col("previous_completed"), F.col("previous_applicants")))
    )
    return with_lights(rows, config).select(*REPORT_COLUMNS)


def past_day_report(
    tables: AdmissionsTables, status_changes: DataFrame, goal_periods: DataFrame, start_date: date | str, end_date: date | str, output_path: str,
    run_time: time = time(1, 30), config: ReportConfig | None = None,
) -> DataFrame:
    """Publish the reports of all dates in the range, in one step, and return them as read back.

    A rerun replaces the dates of its range and no others, also those that no longer
    have a reportable cohort.
    """
    start, end = parse_date(start_date), parse_date(end_date)
    rows = past_day_rows(tables, status_changes, goal_periods, start, end, run_time, config)
    publish_days(rows, output_path, date_range(start, end))
    return read_days(rows.sparkSession, output_path, rows.schema, start, end)
