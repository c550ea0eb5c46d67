"""Alerts about applicants who have not moved on for a week, kept current from streams.

Applications, step saves and status changes arrive as streams, late and repeated rows
included. Each micro-batch leaves what it brings in a folder of its own: of the saves,
only the first one of each step order. For the applications it touches, all alerts that
their facts call for are then worked out anew, those due in the future too.

An alert is raised once the clock, the latest save of anyone, has passed its time, so
no further row of the applicant is needed. A late row touches its application, and the
new list replaces the old one, which withdraws alerts that no longer hold. A batch that
runs again after a stop writes the same folders again, so nothing is lost or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitflow.config import ReportConfig
from admitflow.functions.storage import output_root, read_written
from admitflow.operators.eligibility import counted_applicants, is_active
from admitflow.operators.programmes import keyword_matches
from admitflow.operators.steps import final_step
from admitflow.sources.schemas import APPLICATIONS, STATUS_CHANGES, STEP_SUBMISSIONS
from admitflow.sources.tables import AdmissionsTables
from admitflow.streaming.live_counts import StreamSource

_FACTS = "kind string, application_id long, cohort_id long, user_id long, step_order int, change_id long, status string, at timestamp_ntz, batch long"
_ALERTS = "array<struct<cohort_id: bigint, user_id: bigint, furthest_step: int, idle_since: timestamp_ntz, alerted_at: timestamp_ntz>>"
_LISTS = f"application_id long, alerts {_ALERTS}, batch long"
_CLOCK = "at timestamp_ntz, batch long"


@dataclass(frozen=True)
class AlertSources:
    """The three growing tables, and the slowly changing ones that are read anew for every batch."""

    applications: StreamSource
    step_submissions: StreamSource
    status_changes: StreamSource


def event_stream(spark: SparkSession, sources: AlertSources) -> DataFrame:
    """All three streams as one; ``step_id`` is still unresolved."""
    columns = {"application_id": "long", "cohort_id": "long", "user_id": "long", "step_id": "long", "change_id": "long", "status": "string"}

    def tagged(source: StreamSource, schema, kind: str, at: str) -> DataFrame:
        rows = source.read(spark, schema)
        present = [F.col(c) if c in rows.columns and (c != "status" or kind == "change") else F.lit(None).cast(t).alias(c) for c, t in columns.items()]
        return rows.select(F.lit(kind).alias("kind"), *present, F.col(at).alias("at"))

    return (
        tagged(sources.applications, APPLICATIONS, "application", "created_at")
        .unionByName(tagged(sources.step_submissions, STEP_SUBMISSIONS, "save", "created_at"))
        .unionByName(tagged(sources.status_changes, STATUS_CHANGES, "change", "changed_at"))
    )


def stall_limits(tables: AdmissionsTables) -> DataFrame:
    """cohort_id, limit, closes: furthest steps below ``limit`` are early ones, and alerts end on the date ``closes``."""
    offsets = keyword_matches(tables.cohorts.select("cohort_id", "cohort_name"), tables.programmes).groupBy("cohort_id").agg(F.max("stall_offset").alias("offset"))
    joined = tables.cohorts.join(final_step(tables.cohort_steps), "cohort_id").join(offsets, "cohort_id", "left")
    return joined.select("cohort_id", (F.col("last_step") - F.coalesce("offset", F.lit(0))).alias("limit"), F.to_date("apply_end").alias("closes"))


def alerts_of(facts: DataFrame, tables: AdmissionsTables, config: ReportConfig) -> DataFrame:
    """application_id, cohort_id, user_id, furthest_step, idle_since, alerted_at: all alerts the ``facts`` call for, whenever due."""
    applications = facts.where("kind = 'application'").select("application_id", "cohort_id", "user_id").distinct()
    applications = applications.join(counted_applicants(tables.applicants, config), "user_id", "left_semi").join(stall_limits(tables), "cohort_id")
    saves = facts.where("kind = 'save' AND step_order IS NOT NULL").select("application_id", "cohort_id", "step_order", "at")
    # From here on windows span the few step orders of one application.
    moments = saves.join(applications, ["application_id", "cohort_id"]).groupBy("application_id", "cohort_id", "user_id", "limit", "closes", "at").agg(F.max("step_order").alias("step"))
    by_time = Window.partitionBy("application_id").orderBy("at")
    before = F.max("step").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    advances = moments.withColumn("before", before).where("before IS NULL OR step > before").withColumn("next_at", F.lead("at").over(by_time))
    due = F.col("at") + F.make_dt_interval(F.lit(config.idle_days))
    idle = advances.withColumn("due", due).where("(next_at IS NULL OR next_at > due) AND step < limit AND to_date(due) <= closes")
    changes = facts.where("kind = 'change'").select("application_id", "change_id", "status", F.col("at").alias("changed_at"))
    known = idle.join(changes, "application_id", "left").groupBy(*idle.columns).agg(
        F.max_by(F.struct("status"), F.when(F.col("changed_at") <= F.col("due"), F.struct("changed_at", "change_id"))).alias("last")
    )
    active = F.col("last").isNull() | is_active(F.col("last.status"), config)
    return known.where(active).select("application_id", "cohort_id", "user_id", F.col("step").alias("furthest_step"), F.col("at").alias("idle_since"), F.col("due").alias("alerted_at"))


def take_batch(batch: DataFrame, batch_id: int, tables: AdmissionsTables, folder: str, config: ReportConfig) -> None:
    """Add a batch's facts, and replace the alerts of the applications it touches."""
    spark = batch.sparkSession
    steps = tables.cohort_steps.select("step_id", F.col("cohort_id").alias("step_cohort"), "step_order")
    named = batch.join(steps, "step_id", "left").withColumn("cohort_id", F.coalesce("step_cohort", "cohort_id"))
    facts = named.groupBy("kind", "application_id", "cohort_id", "user_id", "step_order", "change_id", "status").agg(F.min("at").alias("at"), F.max("at").alias("last_at"))
    facts.drop("last_at").write.mode("overwrite").parquet(f"{folder}/facts/batch={batch_id}")
    batch.where("kind = 'save'").agg(F.max("at").alias("at")).write.mode("overwrite").parquet(f"{folder}/clock/batch={batch_id}")
    everything = read_written(spark, f"{folder}/facts", _FACTS).where(F.col("batch") <= batch_id)
    touched = everything.where(F.col("batch") == batch_id).select("application_id").distinct()
    alerts = alerts_of(everything.join(touched, "application_id", "left_semi"), tables, config)
    lists = alerts.groupBy("application_id").agg(F.collect_list(F.struct("cohort_id", "user_id", "furthest_step", "idle_since", "alerted_at")).alias("alerts"))
    touched.join(lists, "application_id", "left").write.mode("overwrite").parquet(f"{folder}/alerts/batch={batch_id}")


def start_stall_alerts(spark: SparkSession, sources: AlertSources, tables: AdmissionsTables, work_folder: str, config: ReportConfig | None = None, available_now: bool = False) -> StreamingQuery:
    """Start the query; with ``available_now`` it takes what has arrived and stops."""
    config, folder = config or ReportConfig(), work_folder.rstrip("/")
    writer = event_stream(spark, sources).writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.foreachBatch(lambda batch, batch_id: take_batch(batch, batch_id, tables, folder, config)).start()


def current_alerts(spark: SparkSession, work_folder: str) -> DataFrame:
    """application_id, cohort_id, user_id, furthest_step, idle_since, alerted_at of the alerts raised so far that still hold."""
    folder = work_folder.rstrip("/")
    clock = read_written(spark, f"{folder}/clock", _CLOCK).agg(F.max("at").alias("now")).first()["now"]
    latest = read_written(spark, f"{folder}/alerts", _LISTS).groupBy("application_id").agg(F.max_by(F.struct("alerts"), "batch").alias("x"))
    alerts = latest.select("application_id", F.explode("x.alerts").alias("alert")).select("application_id", "alert.*")
    return alerts.where(F.col("alerted_at") <= F.lit(str(clock) if clock else None).cast("timestamp_ntz"))


def run_stall_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the tables under ``folder`` and return the alerts they raise."""
    work = f"{output_root(spark, folder)}/stall_alerts"
    sources = AlertSources(*[StreamSource.table(folder, name) for name in ("applications", "step_submissions", "status_changes")])
    start_stall_alerts(spark, sources, AdmissionsTables.from_parquet(spark, folder), work, available_now=True).awaitTermination()
    return current_alerts(spark, work)


STALL_ALERTS_SQL = """WITH elig AS (
  SELECT a.application_id, a.cohort_id, a.user_id, c.apply_end,
    (SELECT max(step_order) FROM cohort_steps s WHERE s.cohort_id = a.cohort_id)
      - coalesce((SELECT max(stall_offset) FROM programmes p WHERE contains(c.cohort_name, p.keyword)), 0) AS early
  FROM applications a JOIN cohorts c ON c.cohort_id = a.cohort_id JOIN applicants u ON u.user_id = a.user_id
  WHERE u.role IS NOT NULL AND u.email IS NOT NULL AND lower(u.role) <> 'admin' AND NOT ends_with(lower(u.email), '@staff.example')
), saves AS (
  SELECT DISTINCT e.*, st.step_order, s.created_at AS saved_at FROM elig e JOIN step_submissions s ON s.application_id = e.application_id
  JOIN cohort_steps st ON st.step_id = s.step_id AND st.cohort_id = e.cohort_id WHERE st.step_order IS NOT NULL
), ranked AS (
  SELECT *, max(step_order) OVER (PARTITION BY application_id ORDER BY saved_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS before FROM saves
), advances AS (
  SELECT application_id, cohort_id, user_id, apply_end, early, saved_at, max(step_order) AS step FROM ranked WHERE before IS NULL OR step_order > before GROUP BY ALL
), idle AS (
  SELECT *, saved_at + INTERVAL 7 DAY AS due, lead(saved_at) OVER (PARTITION BY application_id ORDER BY saved_at) AS next_at FROM advances
), held AS (
  SELECT i.*, (SELECT arg_max(struct_pack(s := h.status), struct_pack(a := h.changed_at, b := h.change_id)) FROM status_changes h
               WHERE h.application_id = i.application_id AND h.changed_at <= i.due) AS last
  FROM idle i WHERE (next_at IS NULL OR next_at > due) AND step < early AND CAST(due AS DATE) <= CAST(apply_end AS DATE)
    AND due <= (SELECT max(created_at) FROM step_submissions)
)
SELECT application_id, cohort_id, user_id, step AS furthest_step, saved_at AS idle_since, due AS alerted_at
FROM held WHERE last IS NULL OR (last.s IS NOT NULL AND lower(last.s) <> 'cancelled')"""
