"""A hand-sized admissions dataset whose report was worked out by hand.

All names, addresses and times are made up for the tests. The report time is
2024-01-20 01:30 UTC, so the cutoffs are 2024-01-20 01:00 and 2024-01-19 01:00.
"""

from __future__ import annotations

from datetime import datetime

from admitflow.sources.schemas import TABLE_SCHEMAS
from admitflow.sources.tables import AdmissionsTables, default_programmes

AS_OF = datetime(2024, 1, 20, 1, 30)


def _ts(text: str | None) -> datetime | None:
    if not text:
        return None
    return datetime.fromisoformat(text if " " in text else f"{text} 00:00:00")


COHORTS = [
    (1, "AI 과정 9기", "2023-10-01", "2023-10-31", "2023-11-14"),
    (2, "AI 과정 10기", "2024-01-01", "2024-01-20", "2024-02-05"),
    (3, "백엔드 과정 1기", "2024-01-10", "2024-01-31", "2024-02-14"),
    (4, "그로스 과정 2기 TEST", "2024-01-10", "2024-01-31", "2024-02-14"),
    (5, "DevOps 과정 2기", "2024-01-10", "2024-01-31", "2024-02-14"),
]
APPLICANTS = [
    (1, "member", "u1@mail.example"),
    (2, "member", "u2@mail.example"),
    (3, "member", "u3@mail.example"),
    (4, "member", "u4@mail.example"),
    (5, "member", "u5@mail.example"),
    (6, "member", "u6@mail.example"),
    (7, "admin", "u7@mail.example"),
    (8, "member", "u8@STAFF.example"),
    (9, "member", None),
]
APPLICATIONS = [
    (101, 1, "AI 과정 9기", 1, "gov_funding", "submitted", "2023-10-02"),
    (102, 1, "AI 과정 9기", 2, "gov_funding", "cancelled", "2023-10-02"),
    (103, 1, "AI 과정 9기", 2, "gov_funding", "applying", "2023-10-03"),
    (104, 1, "AI 과정 9기", 3, "gov_funding", "submitted", "2023-10-04"),
    (201, 2, "AI 과정 10기", 1, "gov_funding", "submitted", "2024-01-02"),
    (202, 2, "AI 과정 10기", 2, "gov_funding", "cancelled", "2024-01-03"),
    (203, 2, "AI 과정 10기", 2, "self_pay", "submitted", "2024-01-19 01:00:00"),
    (204, 2, "AI 과정 10기", 3, "gov_funding", "applying", "2024-01-05"),
    (205, 2, "AI 과정 10기", 4, "gov_funding", "applying", "2024-01-20 00:59:59"),
    (206, 2, "AI 과정 10기", 5, "gov_funding", "applying", "2024-01-20 01:00:00"),
    (207, 2, "AI 과정 10기", 7, "gov_funding", "submitted", "2024-01-05"),
    (208, 2, "AI 과정 10기", 8, "gov_funding", "applying", "2024-01-05"),
    (209, 2, "AI 과정 10기", 9, "gov_funding", "applying", "2024-01-05"),
    (301, 3, "백엔드 과정 1기", 6, "gov_funding", "applying", "2024-01-11"),
    (401, 4, "그로스 과정 2기 TEST", 1, "gov_funding", "applying", "2024-01-11"),
    (501, 5, "DevOps 과정 2기", 7, "gov_funding", "applying", "2024-01-11"),
]
STEPS = [(11, 1, 1), (12, 1, 2), (21, 2, 1), (22, 2, 2), (23, 2, 3), (31, 3, 1), (32, 3, 2)]
STEP_SUBMISSIONS = [
    (101, 11, "2023-10-02"),
    (201, 21, "2024-01-02"),
    (201, 22, "2024-01-03"),
    (201, 23, "2024-01-04"),
    (202, 21, "2024-01-03"),
    (203, 23, "2024-01-19 12:00:00"),
    (204, 21, "2024-01-05"),
    (207, 23, "2024-01-06"),
    (301, 31, "2024-01-11"),
]
FORMS = [
    (1, 201, "2024-01-04"),
    (2, 202, "2024-01-03"),
    (3, 204, "2024-01-13"),
    (4, 301, "2024-01-19"),
    (5, 301, "2024-01-12 23:59:59"),
]

CARD_COHORT_2 = (
    "\n*AI 과정 10기* ( D+19 / D-0 )"
    "\n>지원: 5(:small_red_triangle:2) / 완료: 2(:small_red_triangle:1)"
    "\n>취소: 1 / 이탈: 2"
    "\n>목표: 396 :red_circle:"
    "\n>정원: 120 :red_circle:"
    "\n>최종 전환: 40% :large_green_circle:"
    "\n>\n>이전: 3 / 1 / 33.3%\n"
)


def golden_tables(spark, cohorts=COHORTS, applicants=APPLICANTS, applications=APPLICATIONS, steps=STEPS,
                  step_submissions=STEP_SUBMISSIONS, forms=FORMS) -> AdmissionsTables:
    s = TABLE_SCHEMAS
    return AdmissionsTables(
        cohorts=spark.createDataFrame([(i, n, _ts(a), _ts(b), _ts(c)) for i, n, a, b, c in cohorts], s["cohorts"]),
        applicants=spark.createDataFrame(
            [(u, r, e, None, datetime(2023, 1, 1)) for u, r, e in applicants], s["applicants"]
        ),
        applications=spark.createDataFrame(
            [(a, c, n, u, p, st, _ts(t)) for a, c, n, u, p, st, t in applications], s["applications"]
        ),
        cohort_steps=spark.createDataFrame(steps, s["cohort_steps"]),
        step_submissions=spark.createDataFrame([(a, st, _ts(t)) for a, st, t in step_submissions], s["step_submissions"]),
        form_submissions=spark.createDataFrame([(f, a, "form", _ts(t)) for f, a, t in forms], s["form_submissions"]),
        programmes=default_programmes(spark),
    )
