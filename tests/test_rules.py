"""Single-value rules: names, rounding, lights, windows, and edge cases of the report."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from admitflow.config import LightThresholds, ReportConfig
from admitflow.functions import lights
from admitflow.functions.clock import ReportClock
from admitflow.functions.names import generation_number, is_first_generation, previous_generation_name
from admitflow.functions.ordering import consecutive_index
from admitflow.functions.rounding import pct
from admitflow.functions.text import number_text
from admitflow.operators.cohorts import open_cohorts
from admitflow.operators.programmes import keyword_matches, programme_goals
from admitflow.plans.report import cohort_context, daily_cohort_report
from admitflow.sources.tables import default_programmes
from tests.golden import AS_OF, golden_tables


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_previous_generation_names(spark):
    names = [("AI 10기",), ("AI 09기",), ("AI 1기",), ("AI 과정",), ("2022 AI 10기",), ("AI 01기",)]
    c = F.col("n")
    assert _one(spark, previous_generation_name(c), names, "n string") == ["AI 9기", "AI 8기", None, None, None, None]
    assert _one(spark, generation_number(c), names, "n string") == [10, 9, 1, None, 202210, 1]
    assert _one(spark, is_first_generation(c), names, "n string") == [False, False, True, False, False, True]


def test_rounding_ties_to_even_on_exact_ratio(spark):
    rows = [(1, 16), (3, 16), (23, 80), (0, 0), (5, 0), (1, 3)]
    got = _one(spark, pct(F.col("n"), F.col("d")), rows, "n bigint, d bigint")
    assert got == [6.2, 18.8, 28.8, None, None, 33.3]


def test_rounding_matches_exact_arithmetic(spark):
    from fractions import Fraction

    rows = [(n, d) for d in range(1, 81) for n in range(0, d + 1)]
    got = _one(spark, pct(F.col("n"), F.col("d")), rows, "n bigint, d bigint")
    expected = [float(round(Fraction(100 * n, d), 1)) for n, d in rows]
    assert got == expected



@pytest.mark.parametrize(
    "completed,expected", [(157, "red"), (158, "yellow"), (395, "yellow"), (396, "green")]
)
def test_target_light_boundaries(spark, completed, expected):
    t = LightThresholds()
    got = _one(spark, lights.target_status(F.col("c"), F.lit(396), t), [(completed,)], "c bigint")
    assert got == [expected]


def test_target_red_limits(spark):
    t = LightThresholds()
    got = _one(spark, lights.target_red_limit(F.col("t"), t), [(396,), (165,), (264,), (149,), (462,)], "t int")
    assert [int(x) for x in got] == [158, 66, 106, 60, 185]


@pytest.mark.parametrize("completed,expected", [(59, "red"), (60, "yellow"), (119, "yellow"), (120, "green")])
def test_capacity_light_boundaries(spark, completed, expected):
    t = LightThresholds()
    fill = pct(F.col("c"), F.lit(120))
    assert _one(spark, lights.capacity_status(fill, t), [(completed,)], "c bigint") == [expected]


def test_conversion_light_boundaries(spark):
    t = LightThresholds()
    got = _one(spark, lights.conversion_status(F.col("p"), t), [(4.9,), (5.0,), (15.0,), (15.1,), (None,)], "p double")
    assert got == ["red", "yellow", "yellow", "green", None]


def test_number_text(spark):
    got = _one(spark, number_text(F.col("p")), [(40.0,), (33.3,), (None,), (1234567.0,)], "p double")
    assert got == ["40", "33.3", "n/a", "1234567"]


def test_closing_day_in_local_time(spark):
    tables = golden_tables(spark)
    before = open_cohorts(tables.cohorts, tables.applications, ReportClock.at(datetime(2024, 1, 20, 14, 59, 59)))
    after = open_cohorts(tables.cohorts, tables.applications, ReportClock.at(datetime(2024, 1, 20, 15, 0, 0)))
    assert 2 in {r["cohort_id"] for r in before.collect()}
    assert 2 not in {r["cohort_id"] for r in after.collect()}


def test_two_keywords_give_two_tags_and_first_priority_goals(spark):
    named = spark.createDataFrame([(1, "프로덕트 블록체인 2기")], "cohort_id bigint, cohort_name string")
    programmes = default_programmes(spark)
    tags = keyword_matches(named, programmes)
    assert sorted(r["programme"] for r in tags.collect()) == ["blockchain", "product"]
    goals = programme_goals(named, programmes).collect()[0]
    assert (goals["programme"], goals["target"], goals["capacity"], goals["stall_offset"]) == ("product", 165, 50, 1)


def test_two_names_of_one_cohort_keep_their_own_programmes(spark):
    named = spark.createDataFrame(
        [(1, "AI 부트캠프 1기"), (1, "백엔드 부트캠프 1기"), (2, "ai 3기"), (3, "AIAI DevOps 2기"), (4, None)],
        "cohort_id bigint, cohort_name string",
    )
    tags = keyword_matches(named, default_programmes(spark), how="left").select("cohort_id", "cohort_name", "programme")
    assert set(map(tuple, tags.collect())) == {
        (1, "AI 부트캠프 1기", "ai"), (1, "백엔드 부트캠프 1기", "backend"), (2, "ai 3기", None),
        (3, "AIAI DevOps 2기", "ai"), (3, "AIAI DevOps 2기", "devops"), (4, None, None),
    }
    assert tags.count() == 6


def test_numbers_stay_consecutive_over_many_wide_rows(spark, scratch_dir):
    text = F.concat_ws(" ", *[F.sha2((F.col("id") * k).cast("string"), 256) for k in range(1, 4)])
    rows = spark.range(0, 400_000, numPartitions=12).select((F.col("id") * 7919 % 400_000).alias("k"), text.alias("text"))
    consecutive_index(rows, [F.col("k")], "seq").write.parquet(f"{scratch_dir}/numbered")
    wrong = spark.read.parquet(f"{scratch_dir}/numbered").filter(F.col("seq") != F.col("k") + 1)
    assert wrong.count() == 0


def test_estimated_applicants_stay_within_a_twentieth(spark):
    """Thousands of cohorts of 1 to 40 users, and one of 30,000."""
    from admitflow.operators.funnel import approx_lifetime_applicants

    small = spark.range(0, 4000).select(F.col("id").alias("cohort_id"), F.explode(F.sequence(F.lit(0), F.col("id") % 40)).alias("k"))
    large = spark.range(0, 30_000).select(F.lit(-1).cast("long").alias("cohort_id"), F.col("id").alias("k"))
    users = small.unionByName(large).select("cohort_id", F.xxhash64("cohort_id", "k").alias("user_id"))
    applications = users.select(
        "user_id", "cohort_id", F.xxhash64("user_id").alias("application_id"), F.lit("applying").alias("status"),
        F.lit("x").alias("cohort_name"), F.lit("self_pay").alias("payment_type"), F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    applicants = users.select("user_id", F.lit("member").alias("role"), F.lit("a@mail.example").alias("email"))
    tables = replace(golden_tables(spark), applications=applications, applicants=applicants)
    exact = users.groupBy("cohort_id").count()
    off = approx_lifetime_applicants(tables).join(exact, "cohort_id").filter(F.abs(F.col("approx_applicants") - F.col("count")) > 0.05 * F.col("count"))
    assert off.count() == 0 and exact.count() == 4001


def test_consecutive_index_matches_a_global_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(0, 997).select((F.col("id") * 7919 % 997).alias("k"), F.col("id"))
    got = consecutive_index(df, [F.col("k"), F.col("id")], "seq", num_partitions=5)
    want = df.withColumn("seq", F.row_number().over(Window.orderBy("k", "id")))
    assert sorted(map(tuple, got.select("k", "id", "seq").collect())) == sorted(map(tuple, want.select("k", "id", "seq").collect()))


def test_no_open_cohort_gives_empty_report(spark):
    tables = golden_tables(spark)
    assert daily_cohort_report(tables, ReportClock.at(datetime(2030, 1, 1, 1, 30))).count() == 0


def test_cohort_without_steps_counts_zero(spark):
    tables = golden_tables(spark, steps=[(11, 1, 1), (12, 1, 2), (31, 3, 1), (32, 3, 2)])
    r = {x["cohort_id"]: x for x in daily_cohort_report(tables, ReportClock.at(AS_OF)).collect()}
    assert r[2]["completed"] == 0 and r[2]["stalled"] == 0


def test_name_without_programme_has_null_goals(spark):
    cohorts = [(1, "AI 과정 9기", "2023-10-01", "2023-10-31", "2023-11-14"), (2, "데이터 과정 10기", "2024-01-01", "2024-01-20", "2024-02-05")]
    apps = [(201, 2, "데이터 과정 10기", 1, "gov_funding", "submitted", "2024-01-02")]
    tables = golden_tables(spark, cohorts=cohorts, applications=apps)
    r = daily_cohort_report(tables, ReportClock.at(AS_OF)).collect()[0]
    assert r["programme"] is None and r["target_status"] is None and r["capacity_status"] is None
    assert r["previous_id"] is None and r["previous_applicants"] is None


def test_duplicated_predecessor_uses_lowest_id(spark):
    cohorts = [
        (7, "AI 과정 9기", "2023-10-01", "2023-10-31", "2023-11-14"),
        (1, "ai 과정 9기", "2023-10-01", "2023-10-31", "2023-11-14"),
        (2, "AI 과정 10기", "2024-01-01", "2024-01-20", "2024-02-05"),
    ]
    apps = [(201, 2, "AI 과정 10기", 1, "gov_funding", "submitted", "2024-01-02")]
    tables = golden_tables(spark, cohorts=cohorts, applications=apps)
    ctx = cohort_context(tables, ReportClock.at(AS_OF), tables.applications).collect()[0]
    assert ctx["previous_id"] == 1


def test_repeated_saves_and_staff_applications_change_nothing(spark):
    from tests.golden import APPLICATIONS, STEP_SUBMISSIONS

    base = daily_cohort_report(golden_tables(spark), ReportClock.at(AS_OF))
    more = golden_tables(
        spark,
        applications=APPLICATIONS + [(210, 2, "AI 과정 10기", 8, "gov_funding", "submitted", "2024-01-05")],
        step_submissions=STEP_SUBMISSIONS * 3,
    )
    again = daily_cohort_report(more, ReportClock.at(AS_OF))
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, again.collect()))


def test_session_time_zone_changes_nothing(spark):
    tables = golden_tables(spark)
    before = sorted(map(tuple, daily_cohort_report(tables, ReportClock.at(AS_OF)).collect()))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Seoul")
        after = sorted(map(tuple, daily_cohort_report(golden_tables(spark), ReportClock.at(AS_OF)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
