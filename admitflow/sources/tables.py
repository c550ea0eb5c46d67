"""Loading the admissions tables with their declared schemas.

Tables are read lazily: building an ``AdmissionsTables`` touches only Parquet
footers, and every scan later gets Catalyst's column pruning and filter
pushdown.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from admitflow.config import DEFAULT_PROGRAMMES
from admitflow.sources.schemas import JDBC_PARTITION_COLUMNS, LOG_SCHEMAS, TABLE_SCHEMAS

TABLE_NAMES = tuple(TABLE_SCHEMAS)


class MissingColumnError(ValueError):
    """A source table lacks a declared column."""


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the declared columns in declared order and types.

    A missing column raises instead of being filled with NULLs. Extra source
    columns are dropped. Casting between identical types is a no-op, so values
    are unchanged (no zone shift: times are declared TIMESTAMP_NTZ).
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table}: missing declared columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def read_parquet_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return conform(spark.read.parquet(path), (TABLE_SCHEMAS | LOG_SCHEMAS)[table], table)


def default_programmes(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(DEFAULT_PROGRAMMES), TABLE_SCHEMAS["programmes"])


@dataclass(frozen=True)
class AdmissionsTables:
    """The seven raw tables, typed as declared."""

    cohorts: DataFrame
    applicants: DataFrame
    applications: DataFrame
    cohort_steps: DataFrame
    step_submissions: DataFrame
    form_submissions: DataFrame
    programmes: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str, programmes: DataFrame | None = None) -> "AdmissionsTables":
        """Read ``{folder}/{table}.parquet`` for every table."""
        frames = {}
        for name in TABLE_NAMES:
            if name == "programmes" and programmes is not None:
                frames[name] = conform(programmes, TABLE_SCHEMAS[name], name)
                continue
            frames[name] = read_parquet_table(spark, f"{folder.rstrip('/')}/{name}.parquet", name)
        return cls(**frames)

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        properties: dict[str, str],
        bounds: dict[str, tuple[int, int]] | None = None,
        num_partitions: int = 64,
        table_names: dict[str, str] | None = None,
    ) -> "AdmissionsTables":
        """Read the tables from a database over JDBC.

        Each large table is split into ``num_partitions`` range queries on its
        id column. ``bounds`` gives that column's lowest and highest id per
        table; where it does not, the database is asked. Times are read as
        TIMESTAMP_NTZ so the session time zone cannot shift them. Parallel
        range reads do not see one consistent snapshot unless the database
        serves one.
        """
        props = {"preferTimestampNTZ": "true", **properties}
        bounds = bounds or {}
        table_names = table_names or {}
        frames = {}
        for name in TABLE_NAMES:
            source = table_names.get(name, name)
            column = JDBC_PARTITION_COLUMNS.get(name)
            lower = upper = None
            if column and name in bounds:
                lower, upper = bounds[name]
            elif column:
                query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {source}) ids"
                lower, upper = spark.read.jdbc(url, query, properties=props).first()
            if lower is not None:
                raw = spark.read.jdbc(
                    url, source, column=column, lowerBound=lower, upperBound=upper,
                    numPartitions=num_partitions, properties=props,
                )
            else:
                raw = spark.read.jdbc(url, source, properties=props)
            frames[name] = conform(raw, TABLE_SCHEMAS[name], name)
        return cls(**frames)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_NAMES}

    def with_tables(self, **frames: DataFrame) -> "AdmissionsTables":
        merged = self.as_dict()
        merged.update(frames)
        return AdmissionsTables(**merged)


def write_typed_tables(tables: AdmissionsTables, folder: str, names: Iterable[str] = TABLE_NAMES) -> None:
    """Write each typed table as Parquet under ``{folder}/{table}``."""
    frames = tables.as_dict()
    for name in names:
        frames[name].write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}")


def table_row_counts(tables: AdmissionsTables) -> DataFrame:
    """One row per table: table_name, row_count (repeats included), column_count."""
    parts = []
    for name, df in tables.as_dict().items():
        parts.append(
            df.groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(len(TABLE_SCHEMAS[name].fields)).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
