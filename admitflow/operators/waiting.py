"""How long applicants take from one application step to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.quantiles import exact_quantiles
from admitflow.functions.storage import ensure_checkpoint_dir
from admitflow.operators.eligibility import eligible_applications
from admitflow.operators.steps import reached_steps
from admitflow.sources.tables import AdmissionsTables

HOUR = 3_600_000_000
SECOND = 1_000_000


def step_waits(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    """cohort_id, step_order, wait (microseconds) for each step that a counted application reached.

    The wait runs from the cohort's next lower order, or from the application
    itself for the lowest one; a step whose forerunner was skipped has none.
    Negative waits stay as they are.
    """
    eligible = eligible_applications(tables.applications, tables.applicants, config).select("application_id", "cohort_id", "created_at")
    reached = (
        reached_steps(tables.step_submissions, tables.cohort_steps.where("step_order IS NOT NULL"))
        .join(eligible, "application_id")
        .where(F.col("step_cohort_id") == F.col("cohort_id"))
        .groupBy("application_id", "cohort_id", "step_order")
        .agg(F.min("first_at").alias("at"), F.min("created_at").alias("created_at"))
    )
    # Both windows are short: the steps of a cohort, and those of an application.
    orders = tables.cohort_steps.where("step_order IS NOT NULL").select("cohort_id", "step_order").distinct()
    orders = orders.withColumn("below", F.lag("step_order").over(Window.partitionBy("cohort_id").orderBy("step_order")))
    own = Window.partitionBy("application_id").orderBy("step_order")
    reached = reached.withColumns({"last_order": F.lag("step_order").over(own), "last_at": F.lag("at").over(own)})
    begin = F.when(F.col("below").isNull(), F.col("created_at")).when(F.col("below") == F.col("last_order"), F.col("last_at"))
    seconds = (F.col("at") - begin).cast("decimal(18,6)")
    waits = reached.join(orders, ["cohort_id", "step_order"]).select("cohort_id", "step_order", (seconds * SECOND).cast("bigint").alias("wait"))
    return waits.where("wait IS NOT NULL")


def step_waiting_times(tables: AdmissionsTables, config: ReportConfig | None = None) -> DataFrame:
    """Per cohort and step order: number of waits, their median and 90th percentile in hours, and those over a week.

    Every distinct non-NULL order of a cohort has a row; without waits its
    percentiles are NULL.
    """
    ensure_checkpoint_dir(tables.cohorts.sparkSession)
    keys = ["cohort_id", "step_order"]
    waits = step_waits(tables, config).checkpoint()
    counts = waits.groupBy(*keys).agg(F.count(F.lit(1)).alias("applications"), F.count_if(F.col("wait") > 168 * HOUR).alias("over_7_days"))
    middle = exact_quantiles(waits, keys, "wait", {"median": 0.5, "p90": 0.9}, widths=(HOUR, SECOND, 1))
    orders = tables.cohort_steps.where("step_order IS NOT NULL").select(*keys).distinct()
    return orders.join(counts, keys, "left").join(middle, keys, "left").select(
        *keys,
        F.coalesce("applications", F.lit(0)).cast("bigint").alias("applications"),
        (F.col("median") / HOUR).alias("median_hours"),
        (F.col("p90") / HOUR).alias("p90_hours"),
        F.coalesce("over_7_days", F.lit(0)).cast("bigint").alias("over_7_days"),
    )
