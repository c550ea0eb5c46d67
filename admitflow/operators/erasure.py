"""Erasing what identifies applicants who have long been inactive, while every report keeps its figures."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.clock import ts_lit
from admitflow.operators.eligibility import applicant_exclusion_reason
from admitflow.sources.tables import AdmissionsTables


def last_activity(tables: AdmissionsTables) -> DataFrame:
    """user_id, active_at: the latest date among a user's applications and their step saves and forms.

    Saves and forms are reduced to one row per application before the join.
    """
    saves = tables.step_submissions.groupBy("application_id").agg(F.max("created_at").alias("saved_at"))
    forms = tables.form_submissions.groupBy("application_id").agg(F.max("submitted_at").alias("form_at"))
    dated = tables.applications.select("application_id", "user_id", "created_at").join(saves, "application_id", "left").join(forms, "application_id", "left")
    return dated.groupBy("user_id").agg(F.max(F.greatest("created_at", "saved_at", "form_at")).alias("active_at"))


def erase_applicants(tables: AdmissionsTables, cutoff: datetime) -> DataFrame:
    """The applicants with ``erased``; the erased ones keep their role and the domain of their address.

    The domain decides whether an applicant is staff, so it stays as it is, in case
    and white space. An applicant is erased if nothing of theirs is dated at
    ``cutoff`` or later.
    """
    active = F.greatest("created_at", "active_at") >= ts_lit(cutoff)
    erased = ~F.coalesce(active, F.lit(False))
    domain = F.regexp_extract("email", r"(@[^@]*)\z", 1)
    return tables.applicants.join(last_activity(tables), "user_id", "left").withColumn("erased", erased).select(
        "user_id", "role",
        F.when(~F.col("erased"), F.col("email")).when(F.col("email").isNotNull(), domain).alias("email"),
        F.when(~F.col("erased"), F.col("name")).alias("name"),
        "created_at", "erased",
    )


def erase_inactive_applicants(tables: AdmissionsTables, cutoff: datetime, output_path: str, config: ReportConfig | None = None) -> DataFrame:
    """Write ``applicants`` and ``form_submissions`` without names, addresses and titles of inactive applicants.

    They go to a new folder below ``output_path``; the source tables are not touched.
    Raises an error if an applicant would count in the reports and no longer does, or
    the other way round. Returns the new applicants as read back.
    """
    config, spark = config or ReportConfig(), tables.applicants.sparkSession
    folder = f"{output_path.rstrip('/')}/{uuid.uuid4().hex}"
    erase_applicants(tables, cutoff).write.parquet(f"{folder}/applicants")
    written = spark.read.parquet(f"{folder}/applicants")

    counts = lambda table, name: table.select("user_id", applicant_exclusion_reason(F.col("role"), F.col("email"), config).isNull().alias(name))
    both = counts(tables.applicants, "before").join(counts(written, "after"), "user_id", "full")
    changed = both.where("NOT (before <=> after)").limit(1).count()
    if changed:
        raise RuntimeError("erasing these applicants would change which applications count")

    gone = tables.applications.join(written.where("erased").select("user_id"), "user_id", "left_semi").select("application_id", F.lit(True).alias("gone"))
    forms = tables.form_submissions.join(gone, "application_id", "left")
    forms = forms.withColumn("title", F.when(F.col("gone").isNull(), F.col("title"))).select(*tables.form_submissions.columns)
    forms.write.parquet(f"{folder}/form_submissions")
    return written
