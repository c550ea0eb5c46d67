"""The daily admissions report: one row per reportable cohort.

All measures come from one two-level aggregation over the counted
applications of the reportable cohorts and their predecessors, so the whole
report is a single Spark plan with no per-cohort query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.clock import ReportClock, date_lit
from admitflow.functions.rounding import pct
from admitflow.operators.cohorts import reportable_cohorts
from admitflow.operators.eligibility import eligible_applications
from admitflow.operators.funnel import (
    cohort_totals,
    completed_conditions,
    lifetime_conditions,
    started_conditions,
)
from admitflow.functions.names import generation_number, is_first_generation, name_key, previous_generation_name
from admitflow.functions.storage import ensure_checkpoint_dir
from admitflow.operators.lineage import name_lookup, previous_cohort_comparison
from admitflow.operators.programmes import keyword_matches, programme_tags, with_lights
from admitflow.operators.stall import AS_WRITTEN, stall_condition, with_latest_form
from admitflow.operators.steps import final_step, with_progress
from admitflow.sources.tables import AdmissionsTables

REPORT_COLUMNS = (
    "report_date", "cohort_id", "cohort_name", "days_open", "days_left",
    "started", "started_prev", "started_delta", "completed", "completed_prev", "completed_delta",
    "cancelled", "stalled", "conversion_pct", "programme", "target", "capacity", "fill_pct",
    "target_status", "capacity_status", "conversion_status", "is_first_cohort", "previous_name",
    "previous_id", "previous_applicants", "previous_completed", "previous_conversion_pct",
)


@dataclass(frozen=True)
class FunnelInputs:
    """Report-time-independent inputs: counted applications and their facts.

    ``facts`` has one row per counted application with its step progress and
    the submitted_at of its latest form. Computing it once lets many report
    dates share it.
    """

    eligible: DataFrame
    facts: DataFrame

    @classmethod
    def build(cls, tables: AdmissionsTables, config: ReportConfig, scope: DataFrame | None = None) -> "FunnelInputs":
        eligible = eligible_applications(tables.applications, tables.applicants, config)
        scoped = eligible if scope is None else eligible.join(scope, "cohort_id", "left_semi")
        scoped = scoped.select("application_id", "cohort_id", "user_id", "status", "created_at")
        progress = with_progress(scoped, tables.step_submissions, tables.cohort_steps)
        facts = with_latest_form(progress, tables.form_submissions)
        return cls(eligible, facts)


def cohort_context(tables: AdmissionsTables, clock: ReportClock, eligible: DataFrame) -> DataFrame:
    """One row per reportable cohort with everything the report knows about it besides counts.

    Columns: cohort_id, cohort_name, days_open, days_left, programme, target,
    capacity, stall_offset, programmes (every matching programme), last_step,
    stall_step, cohort_number, is_first_cohort, previous_name, previous_id.
    Built in one chain so the reportable cohorts are computed once, then
    checkpointed: the table is small and every later step reads it.
    """
    config = clock.config
    reportable = reportable_cohorts(tables, clock, eligible)
    tagged = keyword_matches(reportable, tables.programmes, how="left")
    goals = tagged.groupBy("cohort_id", "cohort_name", "days_open", "days_left").agg(
        F.min_by(F.struct("programme", "target", "capacity"), "priority").alias("__best"),
        F.coalesce(F.max("stall_offset"), F.lit(0)).alias("stall_offset"),
        F.array_sort(F.collect_set("programme")).alias("programmes"),
    )
    lookup = name_lookup(tables.cohorts)
    staged = goals.join(final_step(tables.cohort_steps), "cohort_id", "left").select(
        "cohort_id", "cohort_name", "days_open", "days_left",
        F.col("__best.programme").alias("programme"),
        F.col("__best.target").alias("target"),
        F.col("__best.capacity").alias("capacity"),
        "stall_offset", "programmes", "last_step",
        (F.col("last_step") - F.col("stall_offset")).cast("int").alias("stall_step"),
        generation_number(F.col("cohort_name")).alias("cohort_number"),
        is_first_generation(F.col("cohort_name")).alias("is_first_cohort"),
        previous_generation_name(F.col("cohort_name")).alias("previous_name"),
    )
    context = staged.join(lookup, name_key(staged["previous_name"]) == lookup["__key"], "left").drop("__key")
    ensure_checkpoint_dir(tables.cohorts.sparkSession)
    return context.checkpoint()


def report_measures(
    tables: AdmissionsTables,
    clock: ReportClock,
    rules: dict[str, str] | None = None,
    inputs: FunnelInputs | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The reportable cohorts' context and their counts.

    ``rules`` maps an output column to a stall rule (default: stalled by the
    rule as written). Returns (context, totals); totals also cover the
    predecessors, for their lifetime figures.
    """
    config = clock.config
    rules = rules or {"stalled": AS_WRITTEN}
    eligible = inputs.eligible if inputs else eligible_applications(tables.applications, tables.applicants, config)
    context = cohort_context(tables, clock, eligible)
    scope = context.select("cohort_id").unionByName(
        context.filter(F.col("previous_id").isNotNull()).select(F.col("previous_id").alias("cohort_id"))
    ).distinct()
    if inputs is None:
        facts = FunnelInputs.build(tables, config, scope).facts
    else:
        facts = inputs.facts.join(scope, "cohort_id", "left_semi")
    facts = facts.join(context.select("cohort_id", "stall_step"), "cohort_id", "left")
    user_counts = {**completed_conditions(clock), **lifetime_conditions(config)}
    for column, rule in rules.items():
        user_counts[column] = stall_condition(clock, rule)
    # Small (one row per cohort in scope) and read twice by the report: for
    # each cohort and for its predecessor.
    totals = cohort_totals(facts, started_conditions(clock), user_counts).checkpoint()
    return context, totals


def daily_cohort_report(
    tables: AdmissionsTables,
    clock: ReportClock,
    stall_rule: str | None = None,
    inputs: FunnelInputs | None = None,
) -> DataFrame:
    """One row per reportable cohort with every measure, goal, light and predecessor figure."""
    report, _ = daily_report_with_context(tables, clock, stall_rule, inputs)
    return report


def daily_report_with_context(
    tables: AdmissionsTables,
    clock: ReportClock,
    stall_rule: str | None = None,
    inputs: FunnelInputs | None = None,
) -> tuple[DataFrame, DataFrame]:
    config = clock.config
    rule = stall_rule or config.stall_rule
    context, totals = report_measures(tables, clock, {"stalled": rule}, inputs)
    comparison = previous_cohort_comparison(context.select("cohort_id", "previous_id"), totals)
    counts = ["started", "started_prev", "completed", "completed_prev", "cancelled", "stalled"]
    measures = (
        context.join(totals, "cohort_id", "left")
        .select(
            "cohort_id", "cohort_name", "days_open", "days_left", "programme", "target", "capacity",
            "is_first_cohort", "previous_name", "previous_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        )
        .withColumn("started_delta", F.col("started") - F.col("started_prev"))
        .withColumn("completed_delta", F.col("completed") - F.col("completed_prev"))
        .withColumn("conversion_pct", pct(F.col("completed"), F.col("started")))
        .join(comparison, "cohort_id", "left")
    )
    report = with_lights(measures, config).withColumn("report_date", date_lit(clock.report_date)).select(*REPORT_COLUMNS)
    return report, context


def _scoped_facts(tables: AdmissionsTables, config: ReportConfig, eligible: DataFrame, scope: DataFrame) -> DataFrame:
    """The counted applications of the cohorts in ``scope`` with their step progress; forms are not read."""
    scoped = eligible.select("application_id", "cohort_id", "user_id", "status", "created_at").join(scope, "cohort_id", "left_semi")
    return with_progress(scoped, tables.step_submissions, tables.cohort_steps)


def cohort_lights(tables: AdmissionsTables, clock: ReportClock) -> tuple[DataFrame, DataFrame]:
    """Started, completed, goals and lights per reportable cohort, and the cohorts' context."""
    config = clock.config
    eligible = eligible_applications(tables.applications, tables.applicants, config)
    context = cohort_context(tables, clock, eligible)
    facts = _scoped_facts(tables, config, eligible, context.select("cohort_id"))
    totals = cohort_totals(facts, {"started": started_conditions(clock)["started"]}, {"completed": completed_conditions(clock)["completed"]})
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    measures = context.join(totals, "cohort_id", "left").select("cohort_id", "programme", "target", "capacity", count("started"), count("completed"))
    return with_lights(measures.withColumn("conversion_pct", pct(F.col("completed"), F.col("started"))), config), context


def predecessor_comparison(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """Each reportable cohort beside its predecessor's lifetime figures, counted for predecessors alone."""
    eligible = eligible_applications(tables.applications, tables.applicants, clock.config)
    previous = cohort_context(tables, clock, eligible).select("cohort_id", "previous_id")
    scope = previous.where("previous_id IS NOT NULL").select(F.col("previous_id").alias("cohort_id")).distinct()
    conditions = lifetime_conditions(clock.config)
    conditions.pop("cancelled")
    return previous_cohort_comparison(previous, cohort_totals(_scoped_facts(tables, clock.config, eligible, scope), {}, conditions))


def write_partitions(df: DataFrame, path: str, partition: str = "report_date") -> None:
    """Write ``df`` under ``path`` replacing only the partitions it has rows for.

    Spark deletes an old partition and then moves the new one there. A stop in
    between leaves that partition missing until the job runs again.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def programme_tags_for(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    reportable = reportable_cohorts(tables, clock)
    return programme_tags(reportable, tables.programmes, clock.config)


def stall_rule_difference(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """Per reportable cohort, the users counted as stalled by exactly one of the two rules.

    Columns: cohort_id, user_id, as_written, documented (which rule counts
    the user). Reconciles the report's stalled figure with the documented one.
    """
    from admitflow.operators.stall import DOCUMENTED

    config = clock.config
    eligible = eligible_applications(tables.applications, tables.applicants, config)
    context = cohort_context(tables, clock, eligible)
    facts = FunnelInputs.build(tables, config, context.select("cohort_id")).facts
    staged = facts.join(context.select("cohort_id", "stall_step"), "cohort_id")
    per_user = staged.groupBy("cohort_id", "user_id").agg(
        F.bool_or(F.coalesce(stall_condition(clock, AS_WRITTEN), F.lit(False))).alias("as_written"),
        F.bool_or(F.coalesce(stall_condition(clock, DOCUMENTED), F.lit(False))).alias("documented"),
    )
    return per_user.filter(F.col("as_written") != F.col("documented"))
