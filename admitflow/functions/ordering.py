"""Consecutive row numbers over a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned by the order keys, numbered inside each
range, and shifted by the sizes of the ranges before them. Only one count per
range partition is gathered, so the work stays spread over the cluster. The
numbered ranges are checkpointed: Spark samples the range bounds anew whenever
the plan runs, so sizes and rows must come from one run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions.storage import ensure_checkpoint_dir


def consecutive_index(df: DataFrame, order: Sequence[Column], name: str = "seq", num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pid = "__range_part"
    local = "__local_pos"
    ranged = df.repartitionByRange(n, *order).withColumn(pid, F.spark_partition_id())
    # Number rows inside their range partition; the window's exchange keys on
    # the materialized partition id, so each range stays together.
    in_range = ranged.withColumn(local, F.row_number().over(Window.partitionBy(pid).orderBy(*order))).checkpoint()
    sizes = in_range.groupBy(pid).agg(F.count(F.lit(1)).alias("__size"))
    # One row per range partition: a bounded table, so a single-task window is fine.
    offsets = sizes.select(
        pid,
        (F.sum("__size").over(Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    return (
        in_range.join(F.broadcast(offsets), pid)
        .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(local)).cast("int"))
        .drop(pid, local, "__offset")
    )
