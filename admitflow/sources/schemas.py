"""Declared schemas of the seven raw admissions tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COHORTS = _schema(
    ("cohort_id", LongType()),
    ("cohort_name", StringType()),
    ("apply_start", TimestampNTZType()),
    ("apply_end", TimestampNTZType()),
    ("service_start", TimestampNTZType()),
)
APPLICANTS = _schema(
    ("user_id", LongType()),
    ("role", StringType()),
    ("email", StringType()),
    ("name", StringType()),
    ("created_at", TimestampNTZType()),
)
APPLICATIONS = _schema(
    ("application_id", LongType()),
    ("cohort_id", LongType()),
    ("cohort_name", StringType()),
    ("user_id", LongType()),
    ("payment_type", StringType()),
    ("status", StringType()),
    ("created_at", TimestampNTZType()),
)
COHORT_STEPS = _schema(
    ("step_id", LongType()),
    ("cohort_id", LongType()),
    ("step_order", IntegerType()),
)
STEP_SUBMISSIONS = _schema(
    ("application_id", LongType()),
    ("step_id", LongType()),
    ("created_at", TimestampNTZType()),
)
FORM_SUBMISSIONS = _schema(
    ("form_id", LongType()),
    ("application_id", LongType()),
    ("title", StringType()),
    ("submitted_at", TimestampNTZType()),
)
PROGRAMMES = _schema(
    ("programme", StringType()),
    ("priority", IntegerType()),
    ("keyword", StringType()),
    ("display_name", StringType()),
    ("target", IntegerType()),
    ("capacity", IntegerType()),
    ("stall_offset", IntegerType()),
    ("notice_order", IntegerType()),
)
STATUS_CHANGES = _schema(
    ("change_id", LongType()),
    ("application_id", LongType()),
    ("status", StringType()),
    ("changed_at", TimestampNTZType()),
)
GOAL_PERIODS = _schema(
    ("goal_id", LongType()),
    ("programme", StringType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("target", IntegerType()),
    ("capacity", IntegerType()),
)
REPORT_MESSAGES = _schema(
    ("event_id", LongType()),
    ("message_id", LongType()),
    ("action", StringType()),
    ("text", StringType()),
    ("logged_at", TimestampNTZType()),
)

# Logs kept beside the seven tables; only the jobs on past days read them.
LOG_SCHEMAS: dict[str, StructType] = {
    "status_changes": STATUS_CHANGES,
    "goal_periods": GOAL_PERIODS,
    "report_messages": REPORT_MESSAGES,
}

TABLE_SCHEMAS: dict[str, StructType] = {
    "cohorts": COHORTS,
    "applicants": APPLICANTS,
    "applications": APPLICATIONS,
    "cohort_steps": COHORT_STEPS,
    "step_submissions": STEP_SUBMISSIONS,
    "form_submissions": FORM_SUBMISSIONS,
    "programmes": PROGRAMMES,
}

# Key column of each table with a key; step_submissions has none.
TABLE_KEYS: dict[str, str] = {
    "cohorts": "cohort_id",
    "applicants": "user_id",
    "applications": "application_id",
    "cohort_steps": "step_id",
    "form_submissions": "form_id",
    "programmes": "programme",
}

# Column used to split a JDBC read into parallel range queries.
JDBC_PARTITION_COLUMNS: dict[str, str] = {
    "cohorts": "cohort_id",
    "applicants": "user_id",
    "applications": "application_id",
    "cohort_steps": "step_id",
    "step_submissions": "application_id",
    "form_submissions": "form_id",
}
