"""Reference SQL (DuckDB dialect) for the operators, at the default report time.

Each constant is a standalone query over views named after the tables
(cohorts, applicants, applications, cohort_steps, step_submissions,
form_submissions, programmes). The text is shaped differently from the Spark
code on purpose (EXISTS and MAX(id) subqueries, integer rounding), so that one
mistake does not show up on both sides. tests/ compare each Spark operator
with its query.
"""

from __future__ import annotations

from datetime import timedelta

from admitflow.config import DEFAULT_AS_OF, TEST_NAME_WORDS

_AS_OF = DEFAULT_AS_OF
AS_OF = f"TIMESTAMP '{_AS_OF:%Y-%m-%d %H:%M:%S}'"
TODAY = f"DATE '{_AS_OF:%Y-%m-%d}'"
LOCAL_DAY = f"DATE '{(_AS_OF + timedelta(hours=9)):%Y-%m-%d}'"
CUTOFF = f"TIMESTAMP '{_AS_OF:%Y-%m-%d} 01:00:00'"
CUTOFF_PREV = f"TIMESTAMP '{(_AS_OF - timedelta(days=1)):%Y-%m-%d} 01:00:00'"


def pct_sql(n: str, d: str) -> str:
    """100*n/d to one decimal, ties to even, by integer quotient and remainder."""
    m = f"(1000 * CAST({n} AS BIGINT))"
    q = f"({m} // CAST({d} AS BIGINT))"
    r = f"({m} % CAST({d} AS BIGINT))"
    return (
        f"CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL ELSE CAST(({q} + CASE WHEN 2 * {r} > {d} THEN 1 "
        f"WHEN 2 * {r} = {d} THEN {q} % 2 ELSE 0 END) AS DOUBLE) / 10 END"
    )


NOT_TEST = " AND ".join(f"lower(c.cohort_name) NOT LIKE '%{w}%'" for w in TEST_NAME_WORDS)

ELIG = """elig AS (
  SELECT a.* FROM applications a
  WHERE EXISTS (SELECT 1 FROM applicants u WHERE u.user_id = a.user_id
                AND u.role IS NOT NULL AND u.email IS NOT NULL
                AND lower(u.role) <> 'admin' AND NOT ends_with(lower(u.email), '@staff.example'))
)"""

OPEN = f"""qual AS (
  SELECT c.* FROM cohorts c
  WHERE CAST({AS_OF} + INTERVAL 9 HOUR AS DATE) <= CAST(c.apply_end AS DATE)
    AND CAST(CAST(c.service_start AS DATE) AS TIMESTAMP) > {AS_OF}
    AND CAST(CAST(c.apply_start AS DATE) AS TIMESTAMP) < {AS_OF}
    AND {NOT_TEST}
    AND EXISTS (SELECT 1 FROM applications a WHERE a.cohort_id = c.cohort_id AND lower(a.payment_type) = 'gov_funding')
),
open_c AS (
  SELECT q.cohort_id, q.cohort_name,
         CAST(date_diff('day', CAST(q.apply_start AS DATE), {TODAY}) AS INTEGER) AS days_open,
         CAST(abs(date_diff('day', CAST(q.apply_end AS DATE), {TODAY})) AS INTEGER) AS days_left
  FROM qual q
  WHERE NOT EXISTS (SELECT 1 FROM qual q2 WHERE lower(q2.cohort_name) = lower(q.cohort_name) AND q2.cohort_id < q.cohort_id)
)"""

REP = f"""rep0 AS (
  SELECT o.cohort_id,
         (SELECT min(e.cohort_name) FROM elig e
          WHERE e.cohort_id = o.cohort_id AND e.created_at < {CUTOFF} AND e.cohort_name IS NOT NULL) AS cohort_name,
         o.days_open, o.days_left
  FROM open_c o
),
rep AS (SELECT * FROM rep0 WHERE cohort_name IS NOT NULL)"""

LAST = """last AS (SELECT cohort_id, max(step_order) AS last_step FROM cohort_steps GROUP BY cohort_id)"""

TAGS = """tags AS (
  SELECT r.cohort_id, p.programme, p.priority, p.target, p.capacity, p.stall_offset
  FROM rep r JOIN programmes p ON contains(r.cohort_name, p.keyword)
)"""

GOALS = """goals AS (
  SELECT r.cohort_id, t.programme, t.target, t.capacity
  FROM rep r LEFT JOIN tags t ON t.cohort_id = r.cohort_id
   AND NOT EXISTS (SELECT 1 FROM tags t2 WHERE t2.cohort_id = t.cohort_id AND t2.priority < t.priority)
)"""

THRESH = """thresh AS (
  SELECT r.cohort_id, l.last_step,
         l.last_step - coalesce((SELECT max(t.stall_offset) FROM tags t WHERE t.cohort_id = r.cohort_id), 0) AS stall_step
  FROM rep r LEFT JOIN last l ON l.cohort_id = r.cohort_id
)"""

LATEST_FORM = """lf AS (
  SELECT f.application_id, f.form_id, f.submitted_at FROM form_submissions f
  WHERE f.form_id = (SELECT max(f2.form_id) FROM form_submissions f2 WHERE f2.application_id = f.application_id)
)"""


def completed_by(cutoff: str) -> str:
    return f"""(lower(e.status) = 'submitted' AND EXISTS (
      SELECT 1 FROM step_submissions s JOIN cohort_steps st ON st.step_id = s.step_id
      WHERE s.application_id = e.application_id AND s.created_at < {cutoff}
        AND st.step_order = (SELECT l.last_step FROM last l WHERE l.cohort_id = e.cohort_id)))"""


STARTED = f"""started AS (
  SELECT e.cohort_id,
         count(*) FILTER (WHERE e.created_at < {CUTOFF}) AS started,
         count(*) FILTER (WHERE e.created_at < {CUTOFF_PREV}) AS started_prev
  FROM elig e GROUP BY e.cohort_id
)"""

COMPLETED = f"""completed AS (
  SELECT e.cohort_id,
         count(DISTINCT e.user_id) FILTER (WHERE {completed_by(CUTOFF)}) AS completed,
         count(DISTINCT e.user_id) FILTER (WHERE {completed_by(CUTOFF_PREV)}) AS completed_prev
  FROM elig e GROUP BY e.cohort_id
)"""

LIFETIME = """lifetime AS (
  SELECT e.cohort_id,
         count(DISTINCT e.user_id) FILTER (WHERE e.status IS NOT NULL AND lower(e.status) <> 'cancelled') AS lifetime_applicants,
         count(DISTINCT e.user_id) FILTER (WHERE lower(e.status) = 'submitted' AND EXISTS (
             SELECT 1 FROM step_submissions s WHERE s.application_id = e.application_id
               AND s.step_id IN (SELECT step_id FROM cohort_steps))) AS lifetime_completed,
         count(DISTINCT e.user_id) FILTER (WHERE lower(e.status) = 'cancelled') AS cancelled
  FROM elig e GROUP BY e.cohort_id
)"""


def stalled_cte(name: str, documented: bool) -> str:
    if documented:
        step = """(SELECT max(st.step_order) FROM step_submissions s JOIN cohort_steps st ON st.step_id = s.step_id
                 WHERE s.application_id = e.application_id) < th.stall_step"""
        idle = f"date_diff('day', CAST(lf.submitted_at AS DATE), {TODAY}) >= 7"
        status = "AND e.status IS NOT NULL AND lower(e.status) <> 'cancelled'"
    else:
        step = """EXISTS (SELECT 1 FROM step_submissions s JOIN cohort_steps st ON st.step_id = s.step_id
                 WHERE s.application_id = e.application_id AND st.step_order < th.stall_step)"""
        idle = f"date_diff('day', CAST(lf.submitted_at AS DATE), {TODAY}) > 7"
        status = ""
    return f"""{name} AS (
  SELECT th.cohort_id,
         (SELECT count(DISTINCT e.user_id) FROM elig e JOIN lf ON lf.application_id = e.application_id
          WHERE e.cohort_id = th.cohort_id AND lf.submitted_at IS NOT NULL AND {idle} {status}
            AND {step}) AS stalled
  FROM thresh th
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


OPEN_COHORTS_SQL = with_ctes(OPEN) + "SELECT cohort_id, cohort_name, days_open, days_left FROM open_c"

ELIGIBLE_APPLICATIONS_SQL = with_ctes(ELIG) + (
    "SELECT application_id, cohort_id, cohort_name, user_id, payment_type, status, created_at FROM elig"
)

REPORTABLE_COHORTS_SQL = with_ctes(ELIG, OPEN, REP) + "SELECT cohort_id, cohort_name, days_open, days_left FROM rep"

SKIPPED_OPEN_COHORTS_SQL = with_ctes(ELIG, OPEN, REP) + f"""SELECT o.cohort_id, o.cohort_name,
  (SELECT count(*) FROM applications a WHERE a.cohort_id = o.cohort_id AND a.created_at < {CUTOFF}) AS applications,
  (SELECT count(*) FROM elig e WHERE e.cohort_id = o.cohort_id AND e.created_at < {CUTOFF}) AS eligible_applications
FROM open_c o WHERE o.cohort_id NOT IN (SELECT cohort_id FROM rep)"""

FINAL_STEP_SQL = with_ctes(LAST) + "SELECT cohort_id, CAST(last_step AS INTEGER) AS last_step FROM last"

STALL_THRESHOLD_SQL = with_ctes(ELIG, OPEN, REP, LAST, TAGS, THRESH) + (
    "SELECT cohort_id, CAST(last_step AS INTEGER) AS last_step, CAST(stall_step AS INTEGER) AS stall_step FROM thresh"
)

PREV = """prev AS (
  SELECT r.cohort_id,
         TRY_CAST(NULLIF(regexp_replace(r.cohort_name, '[^0-9]', '', 'g'), '') AS BIGINT) AS cohort_number,
         r.cohort_name,
         regexp_matches(r.cohort_name, '^[^0-9]*[0-9]+[^0-9]*$') AS one_run
  FROM rep r
),
prev2 AS (
  SELECT cohort_id, cohort_number, coalesce(cohort_number = 1, false) AS is_first_cohort,
         CASE WHEN one_run AND cohort_number IS NOT NULL AND cohort_number <> 1
              THEN regexp_replace(cohort_name, '[0-9]+', CAST(cohort_number - 1 AS VARCHAR)) END AS previous_name
  FROM prev
),
prevc AS (
  SELECT p.*, (SELECT min(c.cohort_id) FROM cohorts c WHERE lower(c.cohort_name) = lower(p.previous_name)) AS previous_id
  FROM prev2 p
)"""

PREVIOUS_COHORT_SQL = with_ctes(ELIG, OPEN, REP, PREV) + (
    "SELECT cohort_id, cohort_number, is_first_cohort, previous_name, previous_id FROM prevc"
)

PROGRAMME_TAGS_SQL = with_ctes(ELIG, OPEN, REP, TAGS) + "SELECT cohort_id, programme FROM tags"

PROGRAMME_GOALS_SQL = with_ctes(ELIG, OPEN, REP, TAGS, GOALS) + "SELECT cohort_id, programme, target, capacity FROM goals"

IDLE_PROGRAMMES_SQL = with_ctes(ELIG, OPEN, REP, TAGS) + (
    "SELECT programme, display_name, notice_order FROM programmes p WHERE NOT EXISTS (SELECT 1 FROM tags t WHERE t.programme = p.programme)"
)

COHORT_REPORT_STATUS_SQL = with_ctes(ELIG, OPEN, REP) + f""", s1 AS (
  SELECT c.cohort_id, c.cohort_name,
    CASE
      WHEN c.apply_start IS NULL OR c.apply_end IS NULL OR c.service_start IS NULL THEN 'no_dates'
      WHEN CAST(CAST(c.apply_start AS DATE) AS TIMESTAMP) >= {AS_OF} THEN 'not_yet_open'
      WHEN CAST({AS_OF} + INTERVAL 9 HOUR AS DATE) > CAST(c.apply_end AS DATE) THEN 'closed'
      WHEN CAST(CAST(c.service_start AS DATE) AS TIMESTAMP) <= {AS_OF} THEN 'started_service'
      WHEN NOT ({NOT_TEST}) THEN 'test_name'
      WHEN NOT EXISTS (SELECT 1 FROM applications a WHERE a.cohort_id = c.cohort_id AND lower(a.payment_type) = 'gov_funding') THEN 'unfunded'
    END AS early
  FROM cohorts c
)
SELECT s.cohort_id, s.cohort_name,
  CASE WHEN s.early IS NOT NULL THEN s.early
       WHEN EXISTS (SELECT 1 FROM s1 x WHERE x.early IS NULL AND lower(x.cohort_name) = lower(s.cohort_name) AND x.cohort_id < s.cohort_id) THEN 'duplicate_name'
       WHEN s.cohort_id NOT IN (SELECT cohort_id FROM rep) THEN 'no_counted_application'
       ELSE 'reportable' END AS status
FROM s1 s""".replace("c.cohort_name", "c.cohort_name")

APPLICATIONS_STARTED_SQL = with_ctes(ELIG, STARTED) + "SELECT cohort_id, started, started_prev FROM started"

APPLICATIONS_COMPLETED_SQL = with_ctes(ELIG, LAST, COMPLETED) + "SELECT cohort_id, completed, completed_prev FROM completed"

DAILY_CHANGE_SQL = with_ctes(ELIG, LAST, STARTED, COMPLETED) + (
    "SELECT s.cohort_id, s.started - s.started_prev AS started_delta, c.completed - c.completed_prev AS completed_delta "
    "FROM started s JOIN completed c ON c.cohort_id = s.cohort_id"
)

CANCELLED_APPLICANTS_SQL = with_ctes(ELIG, LIFETIME) + "SELECT cohort_id, cancelled FROM lifetime"

LATEST_FORM_SUBMISSION_SQL = with_ctes(LATEST_FORM) + "SELECT application_id, form_id, submitted_at FROM lf"

STALLED_APPLICANTS_SQL = with_ctes(ELIG, OPEN, REP, LAST, TAGS, THRESH, LATEST_FORM, stalled_cte("st", False)) + (
    "SELECT cohort_id, stalled FROM st"
)

STALLED_APPLICANTS_DOCUMENTED_SQL = with_ctes(ELIG, OPEN, REP, LAST, TAGS, THRESH, LATEST_FORM, stalled_cte("st", True)) + (
    "SELECT cohort_id, stalled FROM st"
)

CONVERSION_RATE_SQL = with_ctes(ELIG, LAST, STARTED, COMPLETED) + (
    f"SELECT s.cohort_id, {pct_sql('c.completed', 's.started')} AS conversion_pct FROM started s JOIN completed c USING (cohort_id)"
)

LIFETIME_APPLICANTS_SQL = with_ctes(ELIG, LIFETIME) + "SELECT cohort_id, lifetime_applicants FROM lifetime"

LIFETIME_COMPLETED_SQL = with_ctes(ELIG, LIFETIME) + "SELECT cohort_id, lifetime_completed FROM lifetime"

PREVIOUS_COHORT_COMPARISON_SQL = with_ctes(ELIG, OPEN, REP, PREV, LIFETIME) + f""", cmp AS (
  SELECT p.cohort_id, p.previous_id,
    CASE WHEN p.previous_id IS NOT NULL THEN coalesce(l.lifetime_applicants, 0) END AS previous_applicants,
    CASE WHEN p.previous_id IS NOT NULL THEN coalesce(l.lifetime_completed, 0) END AS previous_completed
  FROM prevc p LEFT JOIN lifetime l ON l.cohort_id = p.previous_id
)
SELECT cohort_id, previous_applicants, previous_completed,
  {pct_sql('previous_completed', 'previous_applicants')} AS previous_conversion_pct FROM cmp"""

COHORT_PAYMENT_MIX_SQL = with_ctes(ELIG) + f""", mix AS (
  SELECT cohort_id, lower(payment_type) AS payment_type, count(*) AS applications, count(DISTINCT user_id) AS users
  FROM elig GROUP BY cohort_id, lower(payment_type)
), tot AS (SELECT cohort_id, count(*) AS n FROM elig GROUP BY cohort_id)
SELECT m.cohort_id, m.payment_type, m.applications, m.users, {pct_sql('m.applications', 't.n')} AS share_pct
FROM mix m JOIN tot t USING (cohort_id)"""

APPLICATION_RECONCILIATION_SQL = with_ctes(ELIG, LIFETIME) + """, raw AS (
  SELECT cohort_id, count(*) AS applications FROM applications GROUP BY cohort_id
), el AS (
  SELECT cohort_id, count(*) AS eligible_applications, count(DISTINCT user_id) AS eligible_users FROM elig GROUP BY cohort_id
)
SELECT r.cohort_id, r.applications,
  r.applications - coalesce(el.eligible_applications, 0) AS ineligible_applications,
  coalesce(el.eligible_applications, 0) AS eligible_applications,
  coalesce(el.eligible_users, 0) AS eligible_users,
  coalesce(el.eligible_applications, 0) - coalesce(el.eligible_users, 0) AS repeat_applications,
  coalesce(l.lifetime_applicants, 0) AS lifetime_applicants
FROM raw r LEFT JOIN el USING (cohort_id) LEFT JOIN lifetime l USING (cohort_id)"""

REPEAT_APPLICANTS_SQL = with_ctes(ELIG) + """SELECT cohort_id, user_id, count(*) AS applications,
  min(created_at) AS first_created_at, max(created_at) AS last_created_at,
  list_sort(list_distinct(list(lower(status)) FILTER (WHERE status IS NOT NULL))) AS statuses
FROM elig GROUP BY cohort_id, user_id HAVING count(*) >= 2"""

ELIGIBILITY_AUDIT_SQL = """WITH r AS (
  SELECT a.cohort_id,
    CASE WHEN a.user_id IS NULL THEN 'null_user'
         WHEN u.user_id IS NULL THEN 'unknown_user'
         WHEN lower(u.role) = 'admin' THEN 'admin'
         WHEN u.role IS NULL THEN 'null_role'
         WHEN u.email IS NULL THEN 'null_email'
         WHEN ends_with(lower(u.email), '@staff.example') THEN 'staff_email' END AS reason
  FROM applications a LEFT JOIN applicants u ON u.user_id = a.user_id
)
SELECT cohort_id, reason, count(*) AS applications FROM r WHERE reason IS NOT NULL GROUP BY cohort_id, reason"""

STEP_FUNNEL_SQL = with_ctes(ELIG) + f""", orders AS (
  SELECT DISTINCT cohort_id, step_order FROM cohort_steps WHERE step_order IS NOT NULL
)
SELECT o.cohort_id, o.step_order,
  (SELECT count(DISTINCT e.user_id) FROM elig e
   WHERE e.cohort_id = o.cohort_id AND EXISTS (
     SELECT 1 FROM step_submissions s JOIN cohort_steps st ON st.step_id = s.step_id
     WHERE s.application_id = e.application_id AND st.cohort_id = e.cohort_id
       AND st.step_order = o.step_order AND s.created_at < {CUTOFF})) AS users
FROM orders o"""

STEP_FIRST_SUBMISSIONS_SQL = """SELECT application_id, step_id, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS saves
FROM step_submissions GROUP BY application_id, step_id"""

ALL_COHORTS_FUNNEL_SQL = with_ctes(ELIG, LAST, STARTED, COMPLETED, LIFETIME) + f"""SELECT c.cohort_id, c.cohort_name,
  coalesce(s.started, 0) AS started, coalesce(k.completed, 0) AS completed, coalesce(l.cancelled, 0) AS cancelled,
  coalesce(l.lifetime_applicants, 0) AS lifetime_applicants, coalesce(l.lifetime_completed, 0) AS lifetime_completed,
  {pct_sql('coalesce(k.completed, 0)', 'coalesce(s.started, 0)')} AS conversion_pct
FROM cohorts c LEFT JOIN started s USING (cohort_id) LEFT JOIN completed k USING (cohort_id) LEFT JOIN lifetime l USING (cohort_id)"""

_CLOSE_K = "(CAST(CAST(c.apply_end AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 1 HOUR)"

COHORT_CLOSE_REPORT_SQL = with_ctes(ELIG, LAST) + f""", w AS (
  SELECT c.cohort_id, CAST(c.apply_end AS DATE) AS close_date,
    (SELECT count(*) FROM elig e WHERE e.cohort_id = c.cohort_id AND e.created_at < {_CLOSE_K}) AS started,
    (SELECT count(DISTINCT e.user_id) FROM elig e WHERE e.cohort_id = c.cohort_id AND {completed_by(_CLOSE_K)}) AS completed
  FROM cohorts c
  WHERE c.apply_start IS NOT NULL AND c.apply_end IS NOT NULL AND c.apply_end >= c.apply_start
)
SELECT cohort_id, close_date, started, completed, {pct_sql('completed', 'started')} AS conversion_pct FROM w"""

FUNNEL_DAILY_HISTORY_SQL = with_ctes(ELIG, LAST) + """, days AS (
  SELECT c.cohort_id, CAST(d.d AS DATE) AS report_date
  FROM cohorts c,
       LATERAL (SELECT unnest(generate_series(CAST(c.apply_start AS DATE),
                least(CAST(c.apply_end AS DATE) + 1, DATE '2024-12-31'), INTERVAL 1 DAY)) AS d) d
  WHERE c.apply_start IS NOT NULL AND c.apply_end IS NOT NULL
    AND CAST(c.apply_start AS DATE) <= least(CAST(c.apply_end AS DATE) + 1, DATE '2024-12-31')
), fin AS (
  SELECT e.cohort_id, e.user_id, min(s.created_at) AS done_at
  FROM elig e JOIN step_submissions s ON s.application_id = e.application_id
  JOIN cohort_steps st ON st.step_id = s.step_id
  JOIN last l ON l.cohort_id = e.cohort_id AND st.step_order = l.last_step
  WHERE lower(e.status) = 'submitted'
  GROUP BY e.cohort_id, e.user_id
)
SELECT d.cohort_id, d.report_date,
  (SELECT count(*) FROM elig e WHERE e.cohort_id = d.cohort_id
     AND e.created_at < CAST(d.report_date AS TIMESTAMP) + INTERVAL 1 HOUR) AS started,
  (SELECT count(*) FROM fin f WHERE f.cohort_id = d.cohort_id
     AND f.done_at < CAST(d.report_date AS TIMESTAMP) + INTERVAL 1 HOUR) AS completed
FROM days d"""

APPLICANT_HISTORY_SQL = with_ctes(ELIG) + """, ctags AS (
  SELECT c.cohort_id, p.programme FROM cohorts c JOIN programmes p ON contains(c.cohort_name, p.keyword)
)
SELECT e.user_id, count(*) AS applications, count(DISTINCT e.cohort_id) AS cohorts,
  count(DISTINCT e.cohort_id) FILTER (WHERE lower(e.status) = 'submitted') AS submitted_cohorts,
  count(DISTINCT e.cohort_id) FILTER (WHERE lower(e.status) = 'cancelled') AS cancelled_cohorts,
  min(e.created_at) AS first_applied_at, max(e.created_at) AS last_applied_at,
  coalesce((SELECT list_sort(list_distinct(list(t.programme))) FROM ctags t
            WHERE t.cohort_id IN (SELECT e2.cohort_id FROM elig e2 WHERE e2.user_id = e.user_id)), []) AS programmes
FROM elig e GROUP BY e.user_id"""

STALLED_APPLICANT_LIST_SQL = with_ctes(ELIG, OPEN, REP, LAST, TAGS, THRESH, LATEST_FORM) + f""", q AS (
  SELECT e.cohort_id, e.user_id, e.application_id,
    date_diff('day', CAST(lf.submitted_at AS DATE), {TODAY}) AS idle,
    (SELECT max(st.step_order) FROM step_submissions s JOIN cohort_steps st ON st.step_id = s.step_id
      WHERE s.application_id = e.application_id) AS furthest
  FROM elig e JOIN thresh th ON th.cohort_id = e.cohort_id JOIN lf ON lf.application_id = e.application_id
  WHERE lf.submitted_at IS NOT NULL AND date_diff('day', CAST(lf.submitted_at AS DATE), {TODAY}) > 7
    AND EXISTS (SELECT 1 FROM step_submissions s JOIN cohort_steps st ON st.step_id = s.step_id
                WHERE s.application_id = e.application_id AND st.step_order < th.stall_step)
)
SELECT cohort_id, user_id, count(*) AS applications, CAST(min(idle) AS INTEGER) AS idle_days,
  CAST(max(furthest) AS INTEGER) AS furthest_step
FROM q GROUP BY cohort_id, user_id"""

STEP_WAITING_TIMES_SQL = with_ctes(ELIG) + """, reach AS (
  SELECT e.application_id, e.cohort_id, e.created_at, st.step_order, min(s.created_at) AS reached_at
  FROM elig e JOIN step_submissions s ON s.application_id = e.application_id
  JOIN cohort_steps st ON st.step_id = s.step_id AND st.cohort_id = e.cohort_id
  WHERE st.step_order IS NOT NULL GROUP BY ALL
),
orders AS (SELECT DISTINCT cohort_id, step_order FROM cohort_steps WHERE step_order IS NOT NULL),
below AS (
  SELECT o.cohort_id, o.step_order, max(p.step_order) AS previous_order
  FROM orders o LEFT JOIN orders p ON p.cohort_id = o.cohort_id AND p.step_order < o.step_order GROUP BY ALL
),
waits AS (
  SELECT b.cohort_id, b.step_order,
    date_diff('microsecond', CASE WHEN b.previous_order IS NULL THEN r.created_at ELSE p.reached_at END, r.reached_at) / 3600000000.0 AS hours
  FROM below b LEFT JOIN reach r ON r.cohort_id = b.cohort_id AND r.step_order = b.step_order
  LEFT JOIN reach p ON p.application_id = r.application_id AND p.step_order = b.previous_order
)
SELECT cohort_id, step_order, count(hours) AS applications, quantile_cont(hours, 0.5) AS median_hours,
  quantile_cont(hours, 0.9) AS p90_hours, count(*) FILTER (WHERE hours > 168) AS over_7_days
FROM waits GROUP BY cohort_id, step_order"""
