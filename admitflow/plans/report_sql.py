"""Reference SQL (DuckDB dialect) for the report-level queries at the default report time.

Built from the operator CTEs in ``admitflow.operators.funnel_sql``; tests/
compare the Spark plans with these queries.
"""

from __future__ import annotations

from admitflow.operators.funnel_sql import (
    AS_OF,
    NOT_TEST,
    COMPLETED,
    ELIG,
    GOALS,
    LAST,
    LATEST_FORM,
    LIFETIME,
    OPEN,
    PREV,
    REP,
    STARTED,
    TAGS,
    THRESH,
    pct_sql,
    stalled_cte,
    with_ctes,
)

_BODY = with_ctes(ELIG, OPEN, REP, LAST, TAGS, GOALS, THRESH, LATEST_FORM, stalled_cte("st", False), PREV, STARTED, COMPLETED, LIFETIME)

_MEASURES = f""", m AS (
  SELECT r.cohort_id, r.cohort_name, r.days_open, r.days_left,
    s.started, s.started_prev, s.started - s.started_prev AS started_delta,
    k.completed, k.completed_prev, k.completed - k.completed_prev AS completed_delta,
    l.cancelled, st.stalled,
    {pct_sql('k.completed', 's.started')} AS conversion_pct,
    g.programme, g.target, g.capacity,
    {pct_sql('k.completed', 'g.capacity')} AS fill_pct,
    p.is_first_cohort, p.previous_name, p.previous_id,
    CASE WHEN p.previous_id IS NOT NULL THEN coalesce(pl.lifetime_applicants, 0) END AS previous_applicants,
    CASE WHEN p.previous_id IS NOT NULL THEN coalesce(pl.lifetime_completed, 0) END AS previous_completed
  FROM rep r
  JOIN started s ON s.cohort_id = r.cohort_id
  JOIN completed k ON k.cohort_id = r.cohort_id
  JOIN lifetime l ON l.cohort_id = r.cohort_id
  JOIN st ON st.cohort_id = r.cohort_id
  JOIN goals g ON g.cohort_id = r.cohort_id
  JOIN prevc p ON p.cohort_id = r.cohort_id
  LEFT JOIN lifetime pl ON pl.cohort_id = p.previous_id
), lit AS (
  SELECT m.*,
    CASE WHEN target IS NULL THEN NULL WHEN completed < (2 * target + 2) // 5 THEN 'red'
         WHEN completed < target THEN 'yellow' ELSE 'green' END AS target_status,
    CASE WHEN fill_pct IS NULL THEN NULL WHEN fill_pct < 50 THEN 'red' WHEN fill_pct < 100 THEN 'yellow' ELSE 'green' END AS capacity_status,
    CASE WHEN conversion_pct IS NULL THEN NULL WHEN conversion_pct < 5 THEN 'red'
         WHEN conversion_pct <= 15 THEN 'yellow' ELSE 'green' END AS conversion_status,
    {pct_sql('previous_completed', 'previous_applicants')} AS previous_conversion_pct
  FROM m
)
"""

_REPORT = _BODY + _MEASURES

DAILY_COHORT_REPORT_SQL = _REPORT + """SELECT DATE '2024-06-03' AS report_date, cohort_id, cohort_name, days_open, days_left,
  started, started_prev, started_delta, completed, completed_prev, completed_delta, cancelled, stalled,
  conversion_pct, programme, target, capacity, fill_pct, target_status, capacity_status, conversion_status,
  is_first_cohort, previous_name, previous_id, previous_applicants, previous_completed, previous_conversion_pct
FROM lit"""

TARGET_STATUS_SQL = _REPORT + "SELECT cohort_id, target_status FROM lit"

CAPACITY_STATUS_SQL = _REPORT + "SELECT cohort_id, fill_pct, capacity_status FROM lit"

CONVERSION_STATUS_SQL = _REPORT + "SELECT cohort_id, conversion_status FROM lit"

PROGRAMME_SUMMARY_SQL = _REPORT + """SELECT p.programme,
  (SELECT count(*) FROM lit WHERE lit.programme = p.programme) AS cohorts,
  coalesce((SELECT sum(started) FROM lit WHERE lit.programme = p.programme), 0) AS started,
  coalesce((SELECT sum(completed) FROM lit WHERE lit.programme = p.programme), 0) AS completed,
  p.target * (SELECT count(*) FROM lit WHERE lit.programme = p.programme) AS target_total,
  p.capacity * (SELECT count(*) FROM lit WHERE lit.programme = p.programme) AS capacity_total,
  NOT EXISTS (SELECT 1 FROM tags t WHERE t.programme = p.programme) AS idle
FROM programmes p"""

_EDGES = """edges AS (
  SELECT c.cohort_id, c.cohort_name,
    TRY_CAST(NULLIF(regexp_replace(c.cohort_name, '[^0-9]', '', 'g'), '') AS BIGINT) AS num,
    regexp_matches(c.cohort_name, '^[^0-9]*[0-9]+[^0-9]*$') AS one_run
  FROM cohorts c
), edges2 AS (
  SELECT e.cohort_id, e.num,
    (SELECT min(c2.cohort_id) FROM cohorts c2
      WHERE lower(c2.cohort_name) = lower(regexp_replace(e.cohort_name, '[0-9]+', CAST(e.num - 1 AS VARCHAR)))) AS previous_id
  FROM edges e
), edges3 AS (
  SELECT e.cohort_id, e.num, CASE WHEN x.one_run AND e.num IS NOT NULL AND e.num <> 1 THEN e.previous_id END AS previous_id
  FROM edges2 e JOIN edges x USING (cohort_id)
), walk(cohort_id, cur, depth) AS (
  SELECT cohort_id, cohort_id, 0 FROM cohorts
  UNION ALL
  SELECT w.cohort_id, e.previous_id, w.depth + 1 FROM walk w JOIN edges3 e ON e.cohort_id = w.cur
  WHERE e.previous_id IS NOT NULL
), lin AS (
  SELECT w.cohort_id, arg_max(w.cur, w.depth) AS root_id, CAST(max(w.depth) AS INTEGER) AS depth FROM walk w GROUP BY w.cohort_id
)"""

COHORT_LINEAGE_SQL = "WITH RECURSIVE " + _EDGES + """
SELECT l.cohort_id, l.root_id, l.depth, coalesce(r.num = 1, false) AS root_is_first
FROM lin l JOIN edges3 r ON r.cohort_id = l.root_id"""

LINEAGE_FUNNEL_TREND_SQL = "WITH RECURSIVE " + _EDGES + ",\n" + ELIG + ",\n" + LIFETIME + f"""
SELECT l.cohort_id, l.root_id, l.depth,
  coalesce(f.lifetime_applicants, 0) AS lifetime_applicants, coalesce(f.lifetime_completed, 0) AS lifetime_completed,
  {pct_sql('coalesce(f.lifetime_completed, 0)', 'coalesce(f.lifetime_applicants, 0)')} AS conversion_pct,
  CASE WHEN l.depth > 0 THEN coalesce(f.lifetime_applicants, 0) - coalesce(pf.lifetime_applicants, 0) END AS applicants_change
FROM lin l JOIN edges3 e ON e.cohort_id = l.cohort_id
LEFT JOIN lifetime f ON f.cohort_id = l.cohort_id
LEFT JOIN lifetime pf ON pf.cohort_id = e.previous_id"""


def _stalled_users(documented: bool) -> str:
    from admitflow.operators.funnel_sql import TODAY

    if documented:
        cond = f"""date_diff('day', CAST(lf.submitted_at AS DATE), {TODAY}) >= 7
        AND e.status IS NOT NULL AND lower(e.status) <> 'cancelled'
        AND (SELECT max(st.step_order) FROM step_submissions s JOIN cohort_steps st ON st.step_id = s.step_id
             WHERE s.application_id = e.application_id) < th.stall_step"""
    else:
        cond = f"""date_diff('day', CAST(lf.submitted_at AS DATE), {TODAY}) > 7
        AND EXISTS (SELECT 1 FROM step_submissions s JOIN cohort_steps st ON st.step_id = s.step_id
                    WHERE s.application_id = e.application_id AND st.step_order < th.stall_step)"""
    return f"""SELECT DISTINCT e.cohort_id, e.user_id FROM elig e
      JOIN thresh th ON th.cohort_id = e.cohort_id JOIN lf ON lf.application_id = e.application_id
      WHERE lf.submitted_at IS NOT NULL AND {cond}"""


STALL_RULE_DIFFERENCE_SQL = with_ctes(ELIG, OPEN, REP, LAST, TAGS, THRESH, LATEST_FORM) + f""", w AS ({_stalled_users(False)}),
d AS ({_stalled_users(True)})
SELECT coalesce(w.cohort_id, d.cohort_id) AS cohort_id, coalesce(w.user_id, d.user_id) AS user_id,
  w.user_id IS NOT NULL AS as_written, d.user_id IS NOT NULL AS documented
FROM w FULL OUTER JOIN d ON w.cohort_id = d.cohort_id AND w.user_id = d.user_id
WHERE w.user_id IS NULL OR d.user_id IS NULL"""

PROGRAMME_CONVERSION_TREND_SQL = "WITH RECURSIVE " + _EDGES + ",\n" + ELIG + ",\n" + LIFETIME + f""", chain AS (
  SELECT cohort_id, previous_id AS earlier_id FROM edges3 WHERE previous_id IS NOT NULL
  UNION ALL
  SELECT c.cohort_id, e.previous_id FROM chain c JOIN edges3 e ON e.cohort_id = c.earlier_id WHERE e.previous_id IS NOT NULL
),
before AS (
  SELECT c.cohort_id, sum(f.lifetime_applicants) AS apps, sum(f.lifetime_completed) AS done
  FROM chain c JOIN lifetime f ON f.cohort_id = c.earlier_id GROUP BY c.cohort_id
),
trend AS (
  SELECT (SELECT arg_min(p.programme, p.priority) FROM programmes p WHERE contains(c.cohort_name, p.keyword)) AS programme,
    l.cohort_id, l.root_id, l.depth,
    {pct_sql('f.lifetime_completed', 'f.lifetime_applicants')} AS conversion_pct, {pct_sql('b.done', 'b.apps')} AS earlier_conversion_pct
  FROM cohorts c JOIN lin l ON l.cohort_id = c.cohort_id
  LEFT JOIN lifetime f ON f.cohort_id = c.cohort_id LEFT JOIN before b ON b.cohort_id = c.cohort_id
  WHERE {NOT_TEST}
)
SELECT *, round(conversion_pct - earlier_conversion_pct, 1) AS change FROM trend WHERE programme IS NOT NULL"""

COMPLETION_SURVIVAL_SQL = with_ctes(ELIG, LAST) + f""", tagged AS (
  SELECT c.cohort_id, (SELECT arg_min(p.programme, p.priority) FROM programmes p WHERE contains(c.cohort_name, p.keyword)) AS programme
  FROM cohorts c WHERE {NOT_TEST}
), ends AS (
  SELECT t.programme, e.created_at, (
    SELECT min(s.created_at) FROM step_submissions s JOIN cohort_steps st ON st.step_id = s.step_id JOIN last l ON l.cohort_id = e.cohort_id
    WHERE s.application_id = e.application_id AND st.step_order = l.last_step AND lower(e.status) = 'submitted'
  ) AS done_at
  FROM elig e JOIN tagged t ON t.cohort_id = e.cohort_id WHERE t.programme IS NOT NULL AND e.created_at < {AS_OF}
), cases AS (
  SELECT programme, coalesce(done_at < {AS_OF}, false) AS done,
    greatest(date_diff('microsecond', created_at, CASE WHEN done_at < {AS_OF} THEN done_at ELSE {AS_OF} END) // 86400000000, 0) AS days
  FROM ends
), points AS (
  SELECT d.programme, d.days, d.completed, (SELECT count(*) FROM cases c WHERE c.programme = d.programme AND c.days >= d.days) AS at_risk
  FROM (SELECT programme, days, count(*) AS completed FROM cases WHERE done GROUP BY ALL) d
)
SELECT programme, days, at_risk, completed,
  100 * (1 - product(1 - completed / at_risk) OVER (PARTITION BY programme ORDER BY days)) AS completed_pct
FROM points"""

OPEN_WINDOW_PEAKS_SQL = f"""WITH windows AS (
  SELECT (SELECT arg_min(p.programme, p.priority) FROM programmes p WHERE contains(c.cohort_name, p.keyword)) AS programme,
    CAST(apply_start + INTERVAL 9 HOUR AS DATE) AS opens, CAST(apply_end + INTERVAL 9 HOUR AS DATE) AS closes
  FROM cohorts c WHERE apply_start <= apply_end AND {NOT_TEST}
), days AS (
  SELECT programme, day, count(*) AS n
  FROM (SELECT programme, unnest(generate_series(opens, closes, INTERVAL 1 DAY))::DATE AS day FROM windows WHERE programme IS NOT NULL) GROUP BY ALL
), top AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY programme ORDER BY day) AS INTEGER) AS stretch
  FROM (SELECT *, max(n) OVER (PARTITION BY programme) AS most FROM days) WHERE n = most
), stretches AS (SELECT programme, n, min(day) AS first_day, max(day) AS last_day, count(*) AS length FROM top GROUP BY programme, n, stretch)
SELECT programme, (SELECT count(*) FROM windows w WHERE w.programme = s.programme) AS cohorts, n AS peak_open,
  min(first_day) AS first_day, arg_min(last_day, first_day) AS last_day, CAST(sum(length) AS BIGINT) AS peak_days
FROM stretches s GROUP BY programme, n"""

ERASE_INACTIVE_APPLICANTS_SQL = """WITH activity AS (
  SELECT user_id, created_at AS at FROM applicants
  UNION ALL SELECT user_id, created_at FROM applications
  UNION ALL SELECT a.user_id, s.created_at FROM applications a JOIN step_submissions s ON s.application_id = a.application_id
  UNION ALL SELECT a.user_id, f.submitted_at FROM applications a JOIN form_submissions f ON f.application_id = a.application_id
), gone AS (
  SELECT u.*, NOT EXISTS (SELECT 1 FROM activity x WHERE x.user_id = u.user_id AND x.at >= TIMESTAMP '2023-01-01 00:00:00') AS erased FROM applicants u
)
SELECT user_id, role,
  CASE WHEN NOT erased OR email IS NULL THEN email WHEN contains(email, '@') THEN '@' || split_part(email, '@', -1) ELSE '' END AS email,
  CASE WHEN NOT erased THEN name END AS name, created_at, erased
FROM gone"""

SENT_REPORT_REPLAY_SQL = r"""WITH ranked AS (
  SELECT *, min(logged_at) OVER (PARTITION BY message_id) AS posted_at FROM report_messages
), last AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY logged_at DESC, event_id DESC) AS place
  FROM ranked WHERE CAST(logged_at AS DATE) = CAST(posted_at AS DATE)
), shown AS (
  SELECT CAST(posted_at AS DATE) AS report_date, posted_at, message_id, text, coalesce(starts_with(text, chr(10) || '*') AND contains(text, chr(10) || '>최종 전환: '), false) AS card
  FROM last WHERE place = 1 AND action <> 'delete'
), lines AS (SELECT *, string_split(text, chr(10)) AS l FROM shown)
SELECT report_date, CAST(row_number() OVER (PARTITION BY report_date ORDER BY posted_at, message_id) AS INTEGER) AS seq, message_id, text,
  CASE WHEN card THEN regexp_extract(l[2], '^\*(.*)\* \( D', 1) END AS cohort_name,
  CASE WHEN card THEN try_cast(regexp_extract(l[2], ' D\+(\S+) /', 1) AS INTEGER) END AS days_open,
  CASE WHEN card THEN try_cast(regexp_extract(l[2], ' D-(\S+) \)', 1) AS INTEGER) END AS days_left,
  CASE WHEN card THEN try_cast(regexp_extract(l[3], '지원: ([^(]+)', 1) AS BIGINT) END AS started,
  CASE WHEN card THEN try_cast(regexp_extract(l[3], 'triangle:([^)]+)', 1) AS BIGINT) END AS started_delta,
  CASE WHEN card THEN try_cast(regexp_extract(l[3], '완료: ([^(]+)', 1) AS BIGINT) END AS completed,
  CASE WHEN card THEN try_cast(regexp_extract(l[3], '완료: .*triangle:([^)]+)', 1) AS BIGINT) END AS completed_delta,
  CASE WHEN card THEN try_cast(regexp_extract(l[4], '취소: (\S+)', 1) AS BIGINT) END AS cancelled,
  CASE WHEN card THEN try_cast(regexp_extract(l[4], '이탈: (\S+)', 1) AS BIGINT) END AS stalled,
  CASE WHEN card THEN try_cast(regexp_extract(l[5], '목표: (\S+)', 1) AS INTEGER) END AS target,
  CASE WHEN card THEN try_cast(regexp_extract(l[6], '정원: (\S+)', 1) AS INTEGER) END AS capacity,
  CASE WHEN card THEN try_cast(regexp_extract(l[7], '전환: ([^%]+)%', 1) AS DOUBLE) END AS conversion_pct
FROM lines"""
