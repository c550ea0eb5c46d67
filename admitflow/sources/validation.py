"""Data-quality checks on the raw tables, with rows failing referential rules set aside.

Source tables are only read. Rows breaking a dangling or cross-cohort rule
are written to a quarantine folder (one sub-table per source table,
partitioned by rule), and their counts are read back from it, so each of
those joins runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.sources.schemas import TABLE_KEYS
from admitflow.sources.tables import AdmissionsTables

KEYED_TABLES = ("cohorts", "applicants", "applications", "cohort_steps", "form_submissions")
CHECKED_TABLES = ("cohorts", "applicants", "applications", "cohort_steps", "step_submissions", "form_submissions")

# Rules whose failing rows go to quarantine, per table.
REFERENTIAL_RULES = {
    "applications": ("dangling_cohort", "dangling_user"),
    "cohort_steps": ("dangling_cohort",),
    "step_submissions": ("dangling_application", "dangling_step", "cross_cohort_step"),
    "form_submissions": ("dangling_application",),
}


def _count_row(table: str, rule: str, violations) -> DataFrame:
    return violations.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("violations").cast("bigint").alias("violations")
    )


def _key_and_row_rules(df: DataFrame, table: str, key: str | None) -> DataFrame:
    """Null keys, duplicate keys and repeated rows, from one pass over the table.

    Equal rows have equal keys, so only the key and a 128-bit digest of each row
    are shuffled. The digest covers which columns are null, as the hash itself skips nulls.
    """
    cells = [F.col(f"`{c}`") for c in df.columns]
    cells += [c.isNull() for c in cells]
    key_column = F.lit(None).cast("long") if key is None else F.col(key)
    digests = df.select(key_column.alias("key"), F.xxhash64(*cells).alias("first"), F.xxhash64(F.lit("second"), *cells).alias("second"))
    rows = digests.groupBy("key", "first", "second").agg(F.count(F.lit(1)).alias("n"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0))
    violations = {"repeated_row": total("repeated")}
    if key is None:
        keys = rows.select((F.col("n") - 1).alias("repeated"))
    else:
        keys = rows.groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeated"))
        violations["null_key"] = total(F.when(F.col("key").isNull(), F.col("n")))
        violations["duplicate_key"] = total(F.when(F.col("key").isNotNull() & (F.col("n") > 1), F.col("n")))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), n.cast("bigint").alias("violations")) for rule, n in violations.items()])
    return keys.agg(rules.alias("rules")).select(F.lit(table).alias("table_name"), F.inline("rules"))


def _broken(rows: DataFrame, columns: list[str], rules: dict[str, Column]) -> DataFrame:
    """A row per rule that a row breaks, with the rule's name beside the given columns."""
    names = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in rules.items()]))
    return rows.select(*columns, F.explode(names).alias("rule"))


def referential_violations(tables: AdmissionsTables) -> dict[str, DataFrame]:
    """Per table, its rows breaking a referential rule, with a ``rule`` column; each table is read once for all its rules."""
    cohorts = tables.cohorts.select("cohort_id", F.lit(True).alias("__cohort")).distinct()
    users = tables.applicants.select("user_id", F.lit(True).alias("__user")).distinct()
    apps = tables.applications.select("application_id", F.lit(True).alias("__app"), F.col("cohort_id").alias("__app_cohort")).dropDuplicates(["application_id"])
    steps = tables.cohort_steps.select("step_id", F.lit(True).alias("__step"), F.col("cohort_id").alias("__step_cohort")).dropDuplicates(["step_id"])
    missing = {name: F.col(f"__{name}").isNull() for name in ("cohort", "user", "app", "step")}

    applications = tables.applications.join(cohorts, "cohort_id", "left").join(users, "user_id", "left")
    submissions = tables.step_submissions.join(steps, "step_id", "left").join(apps, "application_id", "left")
    return {
        "applications": _broken(applications, tables.applications.columns, {
            "dangling_cohort": missing["cohort"],
            "dangling_user": F.col("user_id").isNotNull() & missing["user"],
        }),
        "cohort_steps": _broken(tables.cohort_steps.join(cohorts, "cohort_id", "left"), tables.cohort_steps.columns, {"dangling_cohort": missing["cohort"]}),
        "step_submissions": _broken(submissions, tables.step_submissions.columns, {
            "dangling_application": missing["app"],
            "dangling_step": missing["step"],
            "cross_cohort_step": F.col("__step_cohort") != F.col("__app_cohort"),
        }),
        "form_submissions": _broken(tables.form_submissions.join(apps, "application_id", "left"), tables.form_submissions.columns, {"dangling_application": missing["app"]}),
    }


def write_quarantine(tables: AdmissionsTables, folder: str) -> dict[str, object]:
    """Write each table's violating rows; return the written tables' schemas."""
    schemas = {}
    for table, rows in referential_violations(tables).items():
        rows.write.mode("overwrite").partitionBy("rule").parquet(f"{folder.rstrip('/')}/{table}")
        schemas[table] = rows.schema
    return schemas


def validate_admissions_tables(tables: AdmissionsTables, quarantine_folder: str) -> DataFrame:
    """One row per (table_name, rule) with its number of violating rows, zeros included."""
    schemas = write_quarantine(tables, quarantine_folder)
    spark = tables.cohorts.sparkSession
    frames = tables.as_dict()
    parts: list[DataFrame] = []
    for table in CHECKED_TABLES:
        parts.append(_key_and_row_rules(frames[table], table, TABLE_KEYS[table] if table in KEYED_TABLES else None))
    cohorts = tables.cohorts
    names = cohorts.filter(F.col("cohort_name").isNotNull()).groupBy(F.lower("cohort_name")).agg(F.count(F.lit(1)).alias("n"))
    parts.append(_count_row("cohorts", "duplicate_cohort_name", names.groupBy().agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))))
    parts.append(_count_row("cohorts", "bad_window", cohorts.groupBy().agg(F.count_if(F.col("apply_end") < F.col("apply_start")).alias("violations"))))
    for table, rules in REFERENTIAL_RULES.items():
        written = spark.read.schema(schemas[table]).parquet(f"{quarantine_folder.rstrip('/')}/{table}")
        counts = written.groupBy("rule").agg(F.count(F.lit(1)).alias("violations"))
        expected = spark.createDataFrame([(r,) for r in rules], "rule string")
        full = expected.join(counts, "rule", "left").select(
            F.lit(table).alias("table_name"), "rule", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
        )
        parts.append(full)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
