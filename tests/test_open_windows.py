"""Hand-worked windows, made up for the test: days on which most are open at once."""

from __future__ import annotations

from datetime import date

from admitflow.operators.open_windows import open_counts
from admitflow.operators.programmes import keyword_matches


def test_stretches_join_where_one_window_follows_another(spark):
    day = lambda n: date(2024, 1, n)
    windows = [("a", day(1), day(5)), ("a", day(4), day(8)), ("a", day(6), day(9)), ("a", day(20), day(20)), ("b", day(2), day(2)), ("b", day(2), day(2))]
    found = open_counts(spark.createDataFrame(windows, "programme string, opens date, closes date")).collect()
    # One window of "a" closes on the 5th and another opens on the 6th, so two stay open from the 4th to the 8th.
    assert {tuple(r) for r in found} == {
        ("a", day(1), day(3), 1), ("a", day(4), day(8), 2), ("a", day(9), day(9), 1), ("a", day(20), day(20), 1), ("b", day(2), day(2), 2),
    }
    assert open_counts(spark.createDataFrame(windows, "programme string, opens date, closes date").where("false")).count() == 0


def test_only_pieces_that_are_keywords_are_gathered(spark):
    """Names have hundreds of pieces each: they must meet the keywords before anything holds them in memory."""
    named = spark.createDataFrame([(1, "AI camp 1"), (2, "camp"), (3, None), (4, "AI AI data")], "cohort_id long, cohort_name string")
    programmes = spark.createDataFrame([(p, k, 1, 0, 1, 1) for p, k in (("ai", "AI"), ("ai2", "AI"), ("data", "data"))], "programme string, keyword string, priority int, stall_offset int, target int, capacity int")
    found = keyword_matches(named, programmes)
    assert sorted((r.cohort_id, r.programme) for r in found.collect()) == [(1, "ai"), (1, "ai2"), (4, "ai"), (4, "ai2"), (4, "data")]
    steps = [line.strip(" :+-") for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines()]
    explode = next(k for k, step in enumerate(steps) if step.startswith("Generate explode"))
    above = [step for step in steps[:explode] if step.startswith(("Join", "Aggregate"))]
    assert above[-1].startswith("Join LeftSemi")
