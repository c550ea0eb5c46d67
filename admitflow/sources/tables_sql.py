"""Reference SQL (DuckDB dialect) for loading and validating the raw tables."""

from __future__ import annotations

from admitflow.sources.schemas import TABLE_SCHEMAS

LOAD_ADMISSIONS_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({len(schema.fields)} AS INTEGER) AS column_count FROM {name}"
    for name, schema in TABLE_SCHEMAS.items()
)


def _key_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE {key} IS NULL) AS violations FROM {table}
UNION ALL
SELECT '{table}', 'duplicate_key', coalesce(sum(n), 0) FROM (SELECT {key}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"""


def _repeat_sql(table: str) -> str:
    return f"SELECT '{table}', 'repeated_row', (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"


VALIDATE_ADMISSIONS_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _key_sql("cohorts", "cohort_id"),
        _key_sql("applicants", "user_id"),
        _key_sql("applications", "application_id"),
        _key_sql("cohort_steps", "step_id"),
        _key_sql("form_submissions", "form_id"),
        *[_repeat_sql(t) for t in ("cohorts", "applicants", "applications", "cohort_steps", "step_submissions", "form_submissions")],
        "SELECT 'cohorts', 'duplicate_cohort_name', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM cohorts WHERE cohort_name IS NOT NULL GROUP BY lower(cohort_name) HAVING count(*) > 1)",
        "SELECT 'cohorts', 'bad_window', count(*) FILTER (WHERE apply_end < apply_start) FROM cohorts",
        "SELECT 'applications', 'dangling_cohort', count(*) FROM applications a WHERE NOT EXISTS (SELECT 1 FROM cohorts c WHERE c.cohort_id = a.cohort_id)",
        "SELECT 'applications', 'dangling_user', count(*) FROM applications a WHERE a.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM applicants u WHERE u.user_id = a.user_id)",
        "SELECT 'cohort_steps', 'dangling_cohort', count(*) FROM cohort_steps s WHERE NOT EXISTS (SELECT 1 FROM cohorts c WHERE c.cohort_id = s.cohort_id)",
        "SELECT 'step_submissions', 'dangling_application', count(*) FROM step_submissions s WHERE NOT EXISTS (SELECT 1 FROM applications a WHERE a.application_id = s.application_id)",
        "SELECT 'step_submissions', 'dangling_step', count(*) FROM step_submissions s WHERE NOT EXISTS (SELECT 1 FROM cohort_steps t WHERE t.step_id = s.step_id)",
        "SELECT 'step_submissions', 'cross_cohort_step', count(*) FROM step_submissions s WHERE EXISTS (SELECT 1 FROM cohort_steps t JOIN applications a ON a.application_id = s.application_id WHERE t.step_id = s.step_id AND t.cohort_id <> a.cohort_id)",
        "SELECT 'form_submissions', 'dangling_application', count(*) FROM form_submissions f WHERE NOT EXISTS (SELECT 1 FROM applications a WHERE a.application_id = f.application_id)",
    ]
)
VALIDATE_ADMISSIONS_TABLES_SQL = "SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (\n" + VALIDATE_ADMISSIONS_TABLES_SQL + "\n)"
