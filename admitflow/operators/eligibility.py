"""Which applications count, and audits of the ones that do not.

An application counts when its user exists, is not an admin and has no staff
address. Every measure of the report starts from these applications.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.rounding import pct
from admitflow.sources.tables import AdmissionsTables

APPLICATION_COLUMNS = ("application_id", "cohort_id", "cohort_name", "user_id", "payment_type", "status", "created_at")


def applicant_exclusion_reason(role: Column, email: Column, config: ReportConfig) -> Column:
    """Why an existing applicant's applications do not count; NULL when they do.

    Roles and addresses compare ignoring case and untrimmed, so a trailing
    space keeps an address from matching the staff suffix.
    """
    return (
        F.when(F.lower(role) == config.excluded_role.lower(), "admin")
        .when(role.isNull(), "null_role")
        .when(email.isNull(), "null_email")
        .when(F.lower(email).endswith(config.staff_email_suffix.lower()), "staff_email")
    )


def counted_applicants(applicants: DataFrame, config: ReportConfig) -> DataFrame:
    """user_id of every applicant whose applications count."""
    return applicants.filter(applicant_exclusion_reason(F.col("role"), F.col("email"), config).isNull()).select("user_id")


def eligible_applications(applications: DataFrame, applicants: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Applications of existing, non-admin, non-staff users, columns unchanged.

    A left-semi join on user_id: of the applicants, only the ids cross the shuffle.
    Counts that need no single application join later, with a row per user and cohort
    (``funnel.cohort_totals``).
    """
    config = config or ReportConfig()
    return applications.select(*APPLICATION_COLUMNS).join(counted_applicants(applicants, config), "user_id", "left_semi").select(*APPLICATION_COLUMNS)


def classify_applications(applications: DataFrame, applicants: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Every application with ``exclusion_reason`` (NULL when it counts).

    Reasons, first that applies: null_user, unknown_user, admin, null_role,
    null_email, staff_email.
    """
    config = config or ReportConfig()
    reasons = applicants.select(
        "user_id",
        F.lit(True).alias("__known"),
        applicant_exclusion_reason(F.col("role"), F.col("email"), config).alias("__reason"),
    )
    joined = applications.select(*APPLICATION_COLUMNS).join(reasons, "user_id", "left")
    reason = (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("__known").isNull(), "unknown_user")
        .otherwise(F.col("__reason"))
    )
    return joined.select(*APPLICATION_COLUMNS, reason.alias("exclusion_reason"))


def eligibility_audit(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    """Per cohort and reason, how many applications are left out of every measure."""
    classified = classify_applications(tables.applications, tables.applicants, config)
    return (
        classified.filter(F.col("exclusion_reason").isNotNull())
        .groupBy("cohort_id", F.col("exclusion_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("applications"))
    )


def _status_is(status: Column, value: str) -> Column:
    return F.coalesce(F.lower(status) == value.lower(), F.lit(False))


def is_submitted(status: Column, config: ReportConfig) -> Column:
    return _status_is(status, config.submitted_status)


def is_cancelled(status: Column, config: ReportConfig) -> Column:
    return _status_is(status, config.cancelled_status)


def is_active(status: Column, config: ReportConfig) -> Column:
    """Non-NULL and not cancelled, ignoring case."""
    return status.isNotNull() & ~is_cancelled(status, config)


def application_reconciliation(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    """Per cohort: raw rows, excluded rows, counted rows, counted users, repeats, active users."""
    config = config or ReportConfig()
    classified = classify_applications(tables.applications, tables.applicants, config)
    eligible = F.col("exclusion_reason").isNull()
    per_user = classified.groupBy("cohort_id", "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(eligible).alias("eligible_rows"),
        F.bool_or(eligible & is_active(F.col("status"), config)).alias("active"),
    )
    return per_user.groupBy("cohort_id").agg(
        F.sum("rows").cast("bigint").alias("applications"),
        (F.sum("rows") - F.sum("eligible_rows")).cast("bigint").alias("ineligible_applications"),
        F.sum("eligible_rows").cast("bigint").alias("eligible_applications"),
        F.count_if(F.col("eligible_rows") > 0).alias("eligible_users"),
        (F.sum("eligible_rows") - F.count_if(F.col("eligible_rows") > 0)).cast("bigint").alias("repeat_applications"),
        F.count_if(F.col("active")).alias("lifetime_applicants"),
    )


def repeat_applicants(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    """(cohort, user) pairs with two or more counted applications.

    ``statuses`` is a set of lower-cased statuses, bounded by the number of
    distinct statuses, so collecting it per pair is safe.
    """
    eligible = eligible_applications(tables.applications, tables.applicants, config)
    return (
        eligible.groupBy("cohort_id", "user_id")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.array_sort(F.collect_set(F.lower("status"))).alias("statuses"),
        )
        .filter(F.col("applications") >= 2)
    )


def cohort_payment_mix(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    """Counted applications per cohort and lower-cased payment type, with users and share."""
    eligible = eligible_applications(tables.applications, tables.applicants, config)
    per_user = eligible.groupBy("cohort_id", F.lower("payment_type").alias("payment_type"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_type = per_user.groupBy("cohort_id", "payment_type").agg(
        F.sum("n").cast("bigint").alias("applications"),
        F.count(F.lit(1)).alias("users"),
    )
    # The window runs over the aggregated rows: at most a handful per cohort.
    total = F.sum("applications").over(Window.partitionBy("cohort_id"))
    return per_type.select(
        "cohort_id", "payment_type", "applications", "users", pct(F.col("applications"), total).alias("share_pct")
    )


def applicant_history(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    """Per counted applicant: applications, cohorts, submitted and cancelled cohorts, first and
    last application time, and the sorted programmes of those cohorts.

    The programme list per user is bounded by the number of programmes.
    """
    from admitflow.operators.programmes import keyword_matches

    config = config or ReportConfig()
    eligible = eligible_applications(tables.applications, tables.applicants, config)
    per_cohort = eligible.groupBy("user_id", "cohort_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(is_submitted(F.col("status"), config)).alias("submitted"),
        F.bool_or(is_cancelled(F.col("status"), config)).alias("cancelled"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    # One sorted list per cohort, so that no application is repeated for each of its programmes.
    tags = keyword_matches(tables.cohorts.select("cohort_id", "cohort_name"), tables.programmes).groupBy("cohort_id").agg(
        F.array_sort(F.collect_set("programme")).alias("programmes")
    )
    return per_cohort.join(tags, "cohort_id", "left").groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("applications"),
        F.count(F.lit(1)).alias("cohorts"),
        F.count_if(F.col("submitted")).alias("submitted_cohorts"),
        F.count_if(F.col("cancelled")).alias("cancelled_cohorts"),
        F.min("first_at").alias("first_applied_at"),
        F.max("last_at").alias("last_applied_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("programmes")))).alias("programmes"),
    )
