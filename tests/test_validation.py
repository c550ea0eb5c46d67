"""Table checks on a few rows worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from admitflow.sources.validation import _key_and_row_rules, referential_violations


def test_repeated_rows_and_keys_in_one_pass(spark):
    rows = [(1, "a", None), (1, "a", None), (1, None, "a"), (2, "b", "b"), (None, "c", "c"), (None, "c", "c"), (None, "d", None)]
    table = spark.createDataFrame(rows, "id long, x string, y string")
    counts = lambda df, key: {r.rule: r.violations for r in _key_and_row_rules(df, "t", key).collect()}
    assert counts(table, "id") == {"null_key": 3, "duplicate_key": 3, "repeated_row": 2}
    assert counts(table, None) == {"repeated_row": 2}
    assert counts(table.where("false"), "id") == {"null_key": 0, "duplicate_key": 0, "repeated_row": 0}


def test_a_row_is_set_aside_once_per_broken_rule(spark):
    from types import SimpleNamespace

    frame = spark.createDataFrame
    tables = SimpleNamespace(
        cohorts=frame([(1,), (2,)], "cohort_id long"),
        applicants=frame([(7,)], "user_id long"),
        applications=frame([(10, 1, 7), (11, 9, 8), (12, 2, None)], "application_id long, cohort_id long, user_id long"),
        cohort_steps=frame([(20, 1), (21, 2)], "step_id long, cohort_id long"),
        step_submissions=frame([(10, 20), (10, 21), (99, 98), (12, 98)], "application_id long, step_id long"),
        form_submissions=frame([(30, 10), (31, None)], "form_id long, application_id long"),
    )
    broken = referential_violations(tables)
    counts = {name: {r.rule: r["count"] for r in df.groupBy("rule").count().collect()} for name, df in broken.items()}
    assert counts == {
        "applications": {"dangling_cohort": 1, "dangling_user": 1},
        "cohort_steps": {},
        "step_submissions": {"cross_cohort_step": 1, "dangling_application": 1, "dangling_step": 2},
        "form_submissions": {"dangling_application": 1},
    }
    assert broken["applications"].where(F.col("application_id") == 11).count() == 2
