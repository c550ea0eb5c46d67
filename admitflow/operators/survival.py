"""How long applicants take to complete, with applications too recent to tell.

An application that is still open says something: it has not completed within the
days since. The product-limit estimate uses it for those days and no longer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.clock import ts_lit
from admitflow.operators.eligibility import eligible_applications, is_submitted
from admitflow.operators.lineage import programme_cohorts
from admitflow.operators.steps import with_progress
from admitflow.sources.tables import AdmissionsTables


def product_limit(observed: DataFrame, key: str) -> DataFrame:
    """``key, days, at_risk, completed, completed_pct`` from one row per case: ``key, days, done``.

    Cases are counted per number of days first, so the windows run over short tables.
    """
    daily = observed.groupBy(key, "days").agg(F.count(F.lit(1)).alias("cases"), F.count_if("done").alias("completed"))
    by_days = Window.partitionBy(key).orderBy("days")
    later, earlier = (by_days.rowsBetween(*r) for r in ((0, Window.unboundedFollowing), (Window.unboundedPreceding, 0)))
    at_risk = daily.withColumn("at_risk", F.sum("cases").over(later)).where("completed > 0")
    open_share = F.product(1 - F.col("completed") / F.col("at_risk")).over(earlier)
    return at_risk.select(key, "days", "at_risk", "completed", (100 * (1 - open_share)).alias("completed_pct"))


def completion_survival(tables: AdmissionsTables, as_of: datetime, config: ReportConfig | None = None) -> DataFrame:
    """Per programme and number of whole days after applying: applications still observed, and the share completed by then.

    An application completes when it first saves its cohort's last step, if it is
    submitted; any other, cancelled or not, stays open until ``as_of``. Columns:
    programme, days, at_risk, completed, completed_pct; only days on which one
    completed have a row.
    """
    config = config or ReportConfig()
    created = eligible_applications(tables.applications, tables.applicants, config).where(F.col("created_at") < ts_lit(as_of))
    tagged = created.select("application_id", "cohort_id", "status", "created_at").join(programme_cohorts(tables.cohorts, tables.programmes, config), "cohort_id")
    facts = with_progress(tagged, tables.step_submissions, tables.cohort_steps)
    done = F.coalesce(is_submitted(F.col("status"), config) & (F.col("final_at") < ts_lit(as_of)), F.lit(False))
    days = F.timestamp_diff("DAY", F.col("created_at"), F.when(done, F.col("final_at")).otherwise(ts_lit(as_of)))
    return product_limit(facts.select("programme", done.alias("done"), F.greatest(days, F.lit(0)).cast("int").alias("days")), "programme")
