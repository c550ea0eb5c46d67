"""Per-cohort application, applicant and completion counts kept current from streams.

Applications and step submissions arrive as file streams; applicants and
cohort steps are static tables. Two streaming queries do the work:

1. ``completions`` (append mode): a stream-stream inner join of submitted,
   counted applications with saves to a step whose order equals the last
   step of the application's cohort. Every match is appended to a Parquet
   table whose commit log makes it exactly-once.
2. ``counts`` (complete mode): the union of counted applications, active
   applicants and that completions table (read back as a stream) is
   de-duplicated on (cohort, measure, key) in streaming state and counted per
   cohort and measure. Each micro-batch rewrites the small counts table.

Both queries keep their progress and state in checkpoint folders, so a
restart resumes without losing or double counting rows, and repeated or late
rows change nothing. The state needed for exact all-time distinct counts grows
with the data, so both queries keep it in RocksDB, on the executors' disks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from admitflow.config import ReportConfig
from admitflow.functions.storage import output_root
from admitflow.operators.eligibility import counted_applicants, is_active, is_submitted
from admitflow.operators.steps import final_step
from admitflow.sources.schemas import APPLICATIONS, STEP_SUBMISSIONS
from admitflow.sources.tables import read_parquet_table

MEASURES = ("applications", "applicants", "completed_users")
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own choice returns afterwards."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


@dataclass(frozen=True)
class StreamSource:
    """A folder of Parquet files that grows over time; ``glob`` picks the table's files."""

    folder: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    @classmethod
    def table(cls, folder: str, name: str) -> StreamSource:
        """The table ``{folder}/{name}.parquet``, be it one file or a folder of files."""
        # Spark streams a single file only if a pattern names it.
        return cls(f"{folder.rstrip('/')}/{name}.parque[t]")

    def read(self, spark: SparkSession, schema) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


@dataclass(frozen=True)
class LiveCountsPaths:
    root: str

    @property
    def completions(self) -> str:
        return f"{self.root}/completions"

    @property
    def counts(self) -> str:
        return f"{self.root}/counts"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _counted_application_stream(spark, applications: StreamSource, applicants: DataFrame, config: ReportConfig) -> DataFrame:
    apps = applications.read(spark, APPLICATIONS)
    return apps.join(counted_applicants(applicants, config), "user_id", "left_semi")


def completions_stream(spark, applications: StreamSource, submissions: StreamSource, applicants: DataFrame, cohort_steps: DataFrame, config: ReportConfig) -> DataFrame:
    """(cohort_id, user_id) each time a submitted counted application meets a save to its last step."""
    apps = (
        _counted_application_stream(spark, applications, applicants, config)
        .filter(is_submitted(F.col("status"), config))
        .join(final_step(cohort_steps).filter(F.col("last_step").isNotNull()), "cohort_id")
        .select("application_id", "cohort_id", "user_id", "last_step")
    )
    steps = cohort_steps.filter(F.col("step_order").isNotNull()).select("step_id", "step_order")
    saves = (
        submissions.read(spark, STEP_SUBMISSIONS)
        .join(steps, "step_id")
        .select(F.col("application_id").alias("__sub_app"), "step_order")
    )
    joined = apps.join(saves, (F.col("application_id") == F.col("__sub_app")) & (F.col("step_order") == F.col("last_step")))
    return joined.select("cohort_id", "user_id")


def measure_stream(spark, applications: StreamSource, applicants: DataFrame, completions_folder: str, config: ReportConfig) -> DataFrame:
    """Distinct (cohort_id, measure, key) facts counted per cohort and measure."""
    apps = _counted_application_stream(spark, applications, applicants, config)
    facts = apps.select("cohort_id", F.lit("applications").alias("measure"), F.col("application_id").alias("key")).unionByName(
        apps.filter(is_active(F.col("status"), config)).select("cohort_id", F.lit("applicants").alias("measure"), F.col("user_id").alias("key"))
    )
    done = spark.readStream.schema("cohort_id bigint, user_id bigint").parquet(completions_folder)
    facts = facts.unionByName(done.select("cohort_id", F.lit("completed_users").alias("measure"), F.col("user_id").alias("key")))
    return facts.dropDuplicates(["cohort_id", "measure", "key"]).groupBy("cohort_id", "measure").agg(F.count(F.lit(1)).alias("n"))


def pivot_counts(long: DataFrame) -> DataFrame:
    wide = long.groupBy("cohort_id").agg(
        *[F.coalesce(F.max(F.when(F.col("measure") == m, F.col("n"))), F.lit(0)).cast("bigint").alias(m) for m in MEASURES]
    )
    return wide.filter(F.col("applications") > 0)


def start_live_funnel_counts(
    spark: SparkSession,
    applications: StreamSource,
    submissions: StreamSource,
    applicants: DataFrame,
    cohort_steps: DataFrame,
    work_folder: str,
    config: ReportConfig | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both queries. With ``available_now`` they drain what has arrived and stop."""
    config = config or ReportConfig()
    paths = LiveCountsPaths(work_folder.rstrip("/"))
    # The counts query reads the completions table as a stream, which needs the folder to exist.
    spark.createDataFrame([], "cohort_id bigint, user_id bigint").write.mode("append").parquet(paths.completions)

    def trigger(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)

    completions_writer = trigger(
        completions_stream(spark, applications, submissions, applicants, cohort_steps, config)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint("completions"))
        .option("path", paths.completions)
    )
    with rocksdb_state(spark):
        completions = completions_writer.start()
    if available_now:
        completions.awaitTermination()

    def publish(batch: DataFrame, batch_id: int) -> None:
        pivot_counts(batch).write.mode("overwrite").parquet(paths.counts)

    counts_writer = trigger(
        measure_stream(spark, applications, applicants, paths.completions, config)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", paths.checkpoint("counts"))
        .foreachBatch(publish)
    )
    with rocksdb_state(spark):
        counts = counts_writer.start()
    if available_now:
        counts.awaitTermination()
    return completions, counts


def read_counts(spark: SparkSession, work_folder: str) -> DataFrame:
    return spark.read.parquet(LiveCountsPaths(work_folder.rstrip("/")).counts).select("cohort_id", *MEASURES)


def live_funnel_counts(
    spark: SparkSession,
    applications: StreamSource,
    submissions: StreamSource,
    applicants: DataFrame,
    cohort_steps: DataFrame,
    work_folder: str,
    config: ReportConfig | None = None,
) -> DataFrame:
    """Drain the streams into the counts table and return it."""
    start_live_funnel_counts(spark, applications, submissions, applicants, cohort_steps, work_folder, config, available_now=True)
    return read_counts(spark, work_folder)


def run_live_funnel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the applications and step submissions under ``folder`` and return the counts."""
    applicants = read_parquet_table(spark, f"{folder}/applicants.parquet", "applicants")
    steps = read_parquet_table(spark, f"{folder}/cohort_steps.parquet", "cohort_steps")
    work = f"{output_root(spark, folder)}/live_funnel_counts"
    return live_funnel_counts(
        spark,
        StreamSource.table(folder, "applications"),
        StreamSource.table(folder, "step_submissions"),
        applicants,
        steps,
        work,
    )
