"""Loading with declared schemas."""

from __future__ import annotations

import tempfile

import pytest

from admitflow.sources.tables import AdmissionsTables, MissingColumnError, conform, read_parquet_table
from admitflow.sources.schemas import TABLE_SCHEMAS


def test_declared_types_and_unchanged_values(spark, sf001):
    df = read_parquet_table(spark, f"{sf001}/applications.parquet", "applications")
    assert df.schema == TABLE_SCHEMAS["applications"]
    raw = spark.read.parquet(f"{sf001}/applications.parquet")
    assert df.count() == raw.count()
    assert sorted(map(tuple, df.limit(50).collect())) == sorted(map(tuple, raw.select(*df.columns).limit(50).collect()))


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "x")], "cohort_id bigint, cohort_name string")
    with pytest.raises(MissingColumnError):
        conform(df, TABLE_SCHEMAS["cohorts"], "cohorts")


def test_narrower_source_types_are_widened(spark):
    folder = tempfile.mkdtemp(prefix="narrow-", dir=tempfile.gettempdir())
    spark.createDataFrame([(1, 2, 3)], "step_id int, cohort_id int, step_order int").write.parquet(f"{folder}/steps")
    df = read_parquet_table(spark, f"{folder}/steps", "cohort_steps")
    assert df.schema == TABLE_SCHEMAS["cohort_steps"] and df.collect()[0]["step_id"] == 1


def test_database_reads_are_split_by_the_ids_that_the_tables_hold(spark):
    """A stand-in for the reader answers, so no database is needed."""
    from types import SimpleNamespace

    from admitflow.sources.schemas import TABLE_SCHEMAS

    reads = {}

    def jdbc(url, table, properties, **options):
        if table.startswith("("):
            limits = (None, None) if "FROM applicants)" in table else (3, 900)
            return spark.createDataFrame([limits], "low bigint, high bigint")
        reads[table] = options
        assert properties == {"preferTimestampNTZ": "true", "user": "reader"}
        return spark.createDataFrame([], TABLE_SCHEMAS[table])

    session = SimpleNamespace(read=SimpleNamespace(jdbc=jdbc))
    AdmissionsTables.from_jdbc(session, "jdbc:any", {"user": "reader"}, bounds={"cohorts": (1, 50)}, num_partitions=8)
    split = {"column": "application_id", "lowerBound": 3, "upperBound": 900, "numPartitions": 8}
    assert reads["applications"] == reads["step_submissions"] == split
    assert reads["applicants"] == {} and reads["programmes"] == {}  # an empty table, and one without an id
