"""The history of every application's status, kept from successive snapshots.

Each snapshot leaves a folder with its own rows and the applications that changed
since the one before, and then a row in a small ledger. Only folders in the ledger
are read, so a load that stopped half-way has no effect and is simply run again.
Nothing written earlier is altered: a status ends where the next change begins.
A load reads the latest snapshot alone, however long the history is; the ``current``
folders of earlier ones are not read again and may be deleted.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitflow.functions.storage import read_written

_LEDGER = "snapshot_at timestamp_ntz, folder string"
_CURRENT = "application_id bigint, status string, present boolean"
_CHANGES = "application_id bigint, status string, present boolean, snapshot_at timestamp_ntz"


def load_status_snapshot(snapshot: DataFrame, taken_at: datetime, path: str) -> None:
    """Take ``snapshot(application_id, status)``, one row per application, into the history under ``path``.

    Statuses are lower-cased; NULL is a status of its own. An application that is
    missing from the snapshot ends there. A snapshot time that is already loaded
    is skipped; one before the latest is an error.
    """
    spark = snapshot.sparkSession
    loaded = {r["snapshot_at"]: r["folder"] for r in read_written(spark, f"{path}/ledger", _LEDGER).collect()}
    if taken_at in loaded:
        return
    if loaded and taken_at < max(loaded):
        raise ValueError(f"snapshots are loaded in time order, and {max(loaded)} is there already")
    folder = f"{path}/snapshots/{uuid.uuid4().hex}"
    snapshot.select("application_id", F.lower("status").alias("status"), F.lit(True).alias("present")).write.parquet(f"{folder}/current")
    now = spark.read.schema(_CURRENT).parquet(f"{folder}/current")
    if loaded:
        last = spark.read.schema(_CURRENT).parquet(f"{loaded[max(loaded)]}/current")
    else:
        last = spark.createDataFrame([], _CURRENT)
    last = last.select("application_id", F.col("status").alias("last_status"), F.col("present").alias("was_present"))
    same = F.col("present") & F.col("was_present") & F.col("status").eqNullSafe(F.col("last_status"))
    changed = now.join(last, "application_id", "full").where(~F.coalesce(same, F.lit(False)))
    at = F.lit(taken_at.isoformat(" ")).cast("timestamp_ntz").alias("snapshot_at")
    changed.select("application_id", "status", F.coalesce("present", F.lit(False)).alias("present"), at).write.parquet(f"{folder}/changes")
    spark.createDataFrame([(taken_at, folder)], _LEDGER).coalesce(1).write.mode("append").parquet(f"{path}/ledger")


def status_history(spark: SparkSession, path: str) -> DataFrame:
    """application_id, status, valid_from, valid_to: one row per unbroken run of snapshots with the same status.

    ``valid_to`` is the first snapshot after the run, NULL while the status still holds.
    """
    folders = [f"{r['folder']}/changes" for r in read_written(spark, f"{path}/ledger", _LEDGER).collect()]
    following = F.lead("snapshot_at").over(Window.partitionBy("application_id").orderBy("snapshot_at"))
    changes = spark.read.schema(_CHANGES).parquet(*folders) if folders else spark.createDataFrame([], _CHANGES)
    history = changes.withColumn("valid_to", following).where("present")
    return history.select("application_id", "status", F.col("snapshot_at").alias("valid_from"), "valid_to")
