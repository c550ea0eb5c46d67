"""Tables that are replaced day by day, each publication in one step.

A publication writes its rows to a folder of its own, partitioned by report_date, and
then adds one file to a small ledger that says which days it covers. Readers follow
the ledger: a day's rows come from its latest publication. A stop at any point leaves
either the old days or the new ones, never a mixture, and a day can be replaced by
no rows at all.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from admitflow.functions.storage import read_written

_LEDGER = "report_date date, version long, publication string"


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, f"{path.rstrip('/')}/ledger", _LEDGER)


def write_version(rows: DataFrame, path: str) -> str:
    """Write ``rows``, which have a report_date, where no reader looks yet; gives the publication's name."""
    publication = f"p{uuid.uuid4().hex}"
    rows.write.partitionBy("report_date").parquet(f"{path.rstrip('/')}/data/publication={publication}")
    return publication


def publish_days(rows: DataFrame, path: str, days: list[date]) -> None:
    """Replace ``days`` by ``rows``; other days stay."""
    publication, spark = write_version(rows, path), rows.sparkSession
    version = (_ledger(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    entries = spark.createDataFrame([(day, version, publication) for day in days], _LEDGER)
    entries.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/ledger")


def read_days(spark: SparkSession, path: str, schema: StructType, start: date | None = None, end: date | None = None) -> DataFrame:
    """The rows of all published days, or of those from ``start`` to ``end``, with the columns of ``schema``."""
    live = _ledger(spark, path).groupBy("report_date").agg(F.max_by("publication", "version").alias("publication"))
    if start is not None:
        live = live.where(F.col("report_date") >= F.lit(start.isoformat()).cast("date"))
    if end is not None:
        live = live.where(F.col("report_date") <= F.lit(end.isoformat()).cast("date"))
    written = read_written(spark, f"{path.rstrip('/')}/data", StructType([*schema.fields, StructField("publication", StringType())]))
    # ``live`` has a row a day. Both columns are folders, so files of other publications are not read.
    return written.join(F.broadcast(live), ["report_date", "publication"], "left_semi").select(*schema.names)
