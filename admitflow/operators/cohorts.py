"""Which cohorts are open, which make the report, and why the others do not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.clock import ReportClock, date_lit, midnight, ts_lit
from admitflow.functions.names import is_test_name, name_key
from admitflow.operators.eligibility import eligible_applications
from admitflow.sources.tables import AdmissionsTables


def funded_cohorts(applications: DataFrame, config: ReportConfig) -> DataFrame:
    """cohort_id of cohorts with an application of the funded payment type (any user).

    Reduced to distinct ids before the shuffle, so each task sends at most one
    row per cohort.
    """
    return (
        applications.filter(F.lower("payment_type") == config.funded_payment_type.lower())
        .select("cohort_id")
        .distinct()
    )


def _window_checks(clock: ReportClock) -> dict[str, F.Column]:
    as_of = ts_lit(clock.as_of)
    return {
        "has_dates": F.col("apply_start").isNotNull() & F.col("apply_end").isNotNull() & F.col("service_start").isNotNull(),
        "opened": midnight(F.col("apply_start")) < as_of,
        "not_closed": F.to_date("apply_end") >= date_lit(clock.local_date),
        "not_started": midnight(F.col("service_start")) > as_of,
    }


def _with_days(df: DataFrame, clock: ReportClock) -> DataFrame:
    today = date_lit(clock.report_date)
    return df.select(
        "cohort_id",
        "cohort_name",
        F.datediff(today, F.to_date("apply_start")).alias("days_open"),
        F.abs(F.datediff(today, F.to_date("apply_end"))).alias("days_left"),
    )


def open_cohorts(cohorts: DataFrame, applications: DataFrame, clock: ReportClock) -> DataFrame:
    """Cohorts inside their application window, not test products, with a funded application.

    Cohorts whose names are equal ignoring case keep only the lowest id.
    Columns: cohort_id, cohort_name, days_open, days_left.
    """
    config = clock.config
    checks = _window_checks(clock)
    qualifying = (
        cohorts.filter(checks["opened"] & checks["not_closed"] & checks["not_started"])
        .filter(~is_test_name(F.col("cohort_name"), config.test_name_words))
        .join(funded_cohorts(applications, config), "cohort_id", "left_semi")
    )
    keep = qualifying.groupBy(name_key(F.col("cohort_name")).alias("__name")).agg(F.min("cohort_id").alias("cohort_id"))
    return _with_days(qualifying.join(keep.select("cohort_id"), "cohort_id", "left_semi"), clock)


def counted_names(eligible: DataFrame, clock: ReportClock) -> DataFrame:
    """Per cohort, the smallest non-NULL name copy among counted applications before the cutoff.

    Distinct (cohort, name) pairs come first, so the string minimum runs over
    a handful of rows per cohort.
    """
    return (
        eligible.filter((F.col("created_at") < ts_lit(clock.cutoff)) & F.col("cohort_name").isNotNull())
        .select("cohort_id", "cohort_name")
        .distinct()
        .groupBy("cohort_id")
        .agg(F.min("cohort_name").alias("cohort_name"))
    )


def reportable_cohorts(tables: AdmissionsTables, clock: ReportClock, eligible: DataFrame | None = None) -> DataFrame:
    """Open cohorts with a counted application by the cutoff, named from the applications."""
    if eligible is None:
        eligible = eligible_applications(tables.applications, tables.applicants, clock.config)
    opened = open_cohorts(tables.cohorts, tables.applications, clock)
    return opened.drop("cohort_name").join(counted_names(eligible, clock), "cohort_id").select(
        "cohort_id", "cohort_name", "days_open", "days_left"
    )


def skipped_open_cohorts(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """Open cohorts left out of the report, with raw and counted applications before the cutoff."""
    config = clock.config
    eligible = eligible_applications(tables.applications, tables.applicants, config)
    opened = open_cohorts(tables.cohorts, tables.applications, clock)
    skipped = opened.join(counted_names(eligible, clock).select("cohort_id"), "cohort_id", "left_anti")
    before = F.col("created_at") < ts_lit(clock.cutoff)
    raw = tables.applications.filter(before).groupBy("cohort_id").agg(F.count(F.lit(1)).alias("applications"))
    counted = eligible.filter(before).groupBy("cohort_id").agg(F.count(F.lit(1)).alias("eligible_applications"))
    return (
        skipped.select("cohort_id", "cohort_name")
        .join(raw, "cohort_id", "left")
        .join(counted, "cohort_id", "left")
        .select(
            "cohort_id",
            "cohort_name",
            F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications"),
            F.coalesce("eligible_applications", F.lit(0)).cast("bigint").alias("eligible_applications"),
        )
    )


def cohort_report_status(tables: AdmissionsTables, clock: ReportClock) -> DataFrame:
    """For every cohort, the first reason it is or is not in the report.

    Order: no_dates, not_yet_open, closed, started_service, test_name,
    unfunded, duplicate_name, no_counted_application, reportable. A cohort without
    a name shares it with no other; it cannot be reported by name and counts as
    no_counted_application.
    """
    config = clock.config
    checks = _window_checks(clock)
    eligible = eligible_applications(tables.applications, tables.applicants, config)
    funded = funded_cohorts(tables.applications, config).withColumn("__funded", F.lit(True))
    names = counted_names(eligible, clock).select("cohort_id", F.lit(True).alias("__counted"))
    base = tables.cohorts.join(funded, "cohort_id", "left").join(names, "cohort_id", "left")
    early = (
        F.when(~checks["has_dates"], "no_dates")
        .when(~checks["opened"], "not_yet_open")
        .when(~checks["not_closed"], "closed")
        .when(~checks["not_started"], "started_service")
        .when(F.coalesce(is_test_name(F.col("cohort_name"), config.test_name_words), F.lit(False)), "test_name")
        .when(F.col("__funded").isNull(), "unfunded")
    )
    staged = base.withColumn("__early", early).withColumn("__key", name_key(F.col("cohort_name")))
    first_ids = (
        staged.filter(F.col("__early").isNull() & F.col("__key").isNotNull())
        .groupBy("__key")
        .agg(F.min("cohort_id").alias("__first_id"))
    )
    status = (
        F.when(F.col("__early").isNotNull(), F.col("__early"))
        .when(F.col("cohort_id") != F.col("__first_id"), "duplicate_name")
        .when(F.col("__counted").isNull() | F.col("__key").isNull(), "no_counted_application")
        .otherwise("reportable")
    )
    return staged.join(first_ids, "__key", "left").select("cohort_id", "cohort_name", status.alias("status"))
