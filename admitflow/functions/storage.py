"""Where jobs keep intermediate and published data.

Checkpoints go to the folder the session names (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``). Only a local-mode session without one gets
a fresh private folder; a cluster session without one is an error, because a
machine-local folder would not survive the loss of that machine.
"""

from __future__ import annotations

import hashlib
import re
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="admitflow-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def output_root(spark: SparkSession, source: str) -> str:
    """A stable folder for tables a job publishes about one source folder.

    It lies under the session's warehouse folder, which a cluster shares, and
    is named after the source so different inputs never share a table.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]+", "_", source.strip("/"))[-60:]
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    return f"{warehouse}/admitflow/{tag}-{digest}"


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing was ever written there; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
