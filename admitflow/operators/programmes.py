"""Programme tags, goals, idle programmes and the traffic lights.

A cohort belongs to every programme whose keyword is a case-sensitive
substring of its name; the highest-priority one supplies its goals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions import lights
from admitflow.functions.rounding import pct


def keyword_matches(named: DataFrame, programmes: DataFrame, name_col: str = "cohort_name", how: str = "inner") -> DataFrame:
    """Rows of ``named`` paired with each programme whose keyword occurs in ``name_col``.

    Every distinct name is cut into its pieces of the keywords' lengths, and an
    equi-join finds the pieces that are keywords, so the work is the same whatever
    the size of either table. A name has hundreds of pieces, so only those that are
    keywords are ever held in memory. Matches belong to the name itself: rows that share a
    name share its programmes. With ``how="left"`` rows without a match keep one
    row with NULL programme columns.
    """
    keywords = programmes.select("programme", "keyword", "priority", "stall_offset", "target", "capacity").filter(
        F.col("keyword").isNotNull() & (F.length("keyword") > 0)
    )
    # At most one row per keyword length, which the longest keyword bounds.
    lengths = keywords.select(F.length("keyword").alias("__len")).distinct()
    pieces = (
        named.select(name_col)
        .filter(F.col(name_col).isNotNull())
        .distinct()
        .join(F.broadcast(lengths), F.col("__len") <= F.length(name_col))
        .withColumn("__start", F.explode(F.sequence(F.lit(1), F.length(name_col) - F.col("__len") + 1)))
        .select(name_col, F.substring(F.col(name_col), F.col("__start"), F.col("__len")).alias("keyword"))
        .join(keywords.select("keyword").distinct(), "keyword", "left_semi")
        .distinct()
    )
    return named.join(pieces.join(keywords, "keyword"), name_col, how)


def programme_tags(reportable: DataFrame, programmes: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """cohort_id, programme for every keyword found in the reportable name."""
    config = config or ReportConfig()
    return keyword_matches(reportable.select("cohort_id", "cohort_name"), programmes).select("cohort_id", "programme")


def _tag_details(reportable: DataFrame, programmes: DataFrame, config: ReportConfig) -> DataFrame:
    return keyword_matches(reportable.select("cohort_id", "cohort_name"), programmes)


def programme_goals(reportable: DataFrame, programmes: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Goals of the highest-priority matching programme; NULL goals without a match."""
    config = config or ReportConfig()
    tagged = _tag_details(reportable, programmes, config)
    best = tagged.groupBy("cohort_id").agg(
        F.min_by(F.struct("programme", "target", "capacity"), "priority").alias("__best"),
        F.max("stall_offset").alias("stall_offset"),
    )
    return reportable.select("cohort_id").join(best, "cohort_id", "left").select(
        "cohort_id",
        F.col("__best.programme").alias("programme"),
        F.col("__best.target").alias("target"),
        F.col("__best.capacity").alias("capacity"),
        F.coalesce(F.col("stall_offset"), F.lit(0)).alias("stall_offset"),
    )


def idle_programmes(tags: DataFrame, programmes: DataFrame) -> DataFrame:
    """Programmes that tag no reportable cohort."""
    return programmes.join(tags.select("programme").distinct(), "programme", "left_anti").select(
        "programme", "display_name", "notice_order"
    )


def with_lights(measures: DataFrame, config: ReportConfig) -> DataFrame:
    """Add fill_pct and the three lights to rows with completed, target, capacity, conversion_pct."""
    t = config.lights
    fill = pct(F.col("completed"), F.col("capacity"))
    return (
        measures.withColumn("fill_pct", fill)
        .withColumn("target_status", lights.target_status(F.col("completed"), F.col("target"), t))
        .withColumn("capacity_status", lights.capacity_status(F.col("fill_pct"), t))
        .withColumn("conversion_status", lights.conversion_status(F.col("conversion_pct"), t))
    )


def programme_summary(report: DataFrame, tags: DataFrame, programmes: DataFrame) -> DataFrame:
    """Per programme: reportable cohorts it supplies goals to, their sums, and whether it is idle.

    ``report`` has cohort_id, programme (from the goals), started, completed.
    """
    per = report.filter(F.col("programme").isNotNull()).groupBy("programme").agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("started").alias("started"),
        F.sum("completed").alias("completed"),
    )
    active = tags.select("programme").distinct().withColumn("__active", F.lit(True))
    joined = programmes.join(per, "programme", "left").join(active, "programme", "left")
    cohorts = F.coalesce(F.col("cohorts"), F.lit(0)).cast("bigint")
    return joined.select(
        "programme",
        cohorts.alias("cohorts"),
        F.coalesce(F.col("started"), F.lit(0)).cast("bigint").alias("started"),
        F.coalesce(F.col("completed"), F.lit(0)).cast("bigint").alias("completed"),
        (F.col("target").cast("bigint") * cohorts).alias("target_total"),
        (F.col("capacity").cast("bigint") * cohorts).alias("capacity_total"),
        F.col("__active").isNull().alias("idle"),
    )
