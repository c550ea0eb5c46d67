"""Predecessor cohorts: one generation back, and whole chains to the first one.

A cohort's predecessor is found by name: its generation number minus one,
looked up among all cohorts ignoring case (lowest id wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.functions.names import generation_number, is_first_generation, is_test_name, name_key, previous_generation_name
from admitflow.functions.rounding import pct, pct_decimal
from admitflow.functions.storage import ensure_checkpoint_dir
from admitflow.operators.programmes import keyword_matches


def name_lookup(cohorts: DataFrame) -> DataFrame:
    """__key (lower-cased name) -> previous_id, the lowest cohort_id with that name."""
    return cohorts.filter(F.col("cohort_name").isNotNull()).groupBy(name_key(F.col("cohort_name")).alias("__key")).agg(
        F.min("cohort_id").alias("previous_id")
    )


def previous_cohort(named: DataFrame, cohorts: DataFrame) -> DataFrame:
    """cohort_id, cohort_number, is_first_cohort, previous_name, previous_id for each named cohort."""
    staged = named.select(
        "cohort_id",
        generation_number(F.col("cohort_name")).alias("cohort_number"),
        is_first_generation(F.col("cohort_name")).alias("is_first_cohort"),
        previous_generation_name(F.col("cohort_name")).alias("previous_name"),
    )
    lookup = name_lookup(cohorts)
    return staged.join(lookup, name_key(staged["previous_name"]) == lookup["__key"], "left").select(
        "cohort_id", "cohort_number", "is_first_cohort", "previous_name", "previous_id"
    )


def previous_cohort_comparison(previous: DataFrame, lifetime: DataFrame) -> DataFrame:
    """The predecessor's lifetime applicants, completed users and their ratio.

    ``lifetime`` has cohort_id, lifetime_applicants, lifetime_completed for
    cohorts with counted applications; a predecessor without any gets 0s.
    """
    prev = lifetime.select(
        F.col("cohort_id").alias("previous_id"),
        F.col("lifetime_applicants").alias("__apps"),
        F.col("lifetime_completed").alias("__done"),
    )
    joined = previous.select("cohort_id", "previous_id").join(prev, "previous_id", "left")
    has_prev = F.col("previous_id").isNotNull()
    apps = F.when(has_prev, F.coalesce(F.col("__apps"), F.lit(0))).cast("bigint")
    done = F.when(has_prev, F.coalesce(F.col("__done"), F.lit(0))).cast("bigint")
    return joined.select(
        "cohort_id",
        apps.alias("previous_applicants"),
        done.alias("previous_completed"),
        pct(done, apps).alias("previous_conversion_pct"),
    )


def predecessor_edges(cohorts: DataFrame) -> DataFrame:
    """cohort_id, previous_id (NULL for none) for every cohort, by its own name."""
    return previous_cohort(cohorts.select("cohort_id", "cohort_name"), cohorts).select("cohort_id", "previous_id")


def cohort_lineage(cohorts: DataFrame, max_rounds: int = 64) -> DataFrame:
    """cohort_id, root_id, depth, root_is_first for every cohort.

    Pointer jumping: each round replaces a cohort's furthest known ancestor by
    that ancestor's furthest known ancestor, so the distance covered doubles
    and a chain of length n needs about log2(n) joins. Each round is
    checkpointed to cut the plan's lineage.
    """
    spark = cohorts.sparkSession
    ensure_checkpoint_dir(spark)
    edges = predecessor_edges(cohorts)
    state = edges.select(
        "cohort_id",
        F.coalesce("previous_id", "cohort_id").alias("anc"),
        F.when(F.col("previous_id").isNull(), 0).otherwise(1).alias("depth"),
        F.col("previous_id").isNull().alias("final"),
    ).checkpoint()
    for _ in range(max_rounds):
        step = state.select(
            F.col("cohort_id").alias("__id"),
            F.col("anc").alias("__anc"),
            F.col("depth").alias("__depth"),
            F.col("final").alias("__final"),
        )
        joined = state.join(step, state["anc"] == step["__id"], "left")
        jump = ~F.col("final")
        state = joined.select(
            "cohort_id",
            F.when(jump, F.col("__anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(jump, F.col("depth") + F.col("__depth")).otherwise(F.col("depth")).alias("depth"),
            F.when(jump, F.col("__final")).otherwise(F.col("final")).alias("final"),
        ).checkpoint()
        if state.filter(~F.col("final")).limit(1).count() == 0:
            break
    else:
        raise RuntimeError("predecessor chains did not end")
    roots = cohorts.select(F.col("cohort_id").alias("anc"), is_first_generation(F.col("cohort_name")).alias("root_is_first"))
    return state.join(roots, "anc", "left").select(
        "cohort_id", F.col("anc").alias("root_id"), F.col("depth").cast("int").alias("depth"), "root_is_first"
    )


def lineage_funnel_trend(cohorts: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Lifetime figures for every cohort beside its chain and the change from its predecessor."""
    lineage = cohort_lineage(cohorts)
    edges = predecessor_edges(cohorts)
    figures = lifetime.select("cohort_id", "lifetime_applicants", "lifetime_completed")
    prev = figures.select(F.col("cohort_id").alias("previous_id"), F.col("lifetime_applicants").alias("__prev_apps"))
    joined = lineage.join(figures, "cohort_id", "left").join(edges, "cohort_id", "left").join(prev, "previous_id", "left")
    apps = F.coalesce(F.col("lifetime_applicants"), F.lit(0)).cast("bigint")
    done = F.coalesce(F.col("lifetime_completed"), F.lit(0)).cast("bigint")
    prev_apps = F.coalesce(F.col("__prev_apps"), F.lit(0)).cast("bigint")
    return joined.select(
        "cohort_id",
        "root_id",
        "depth",
        apps.alias("lifetime_applicants"),
        done.alias("lifetime_completed"),
        pct(done, apps).alias("conversion_pct"),
        F.when(F.col("depth") > 0, apps - prev_apps).alias("applicants_change"),
    )


def earlier_generations(cohorts: DataFrame, lifetime: DataFrame) -> DataFrame:
    """cohort_id, earlier_applicants, earlier_completed: lifetime figures summed over all its predecessors.

    Pointer jumping as in ``cohort_lineage``, carrying the sums along. Cohorts
    without a predecessor have no row, so no join meets their NULLs.
    """
    ensure_checkpoint_dir(cohorts.sparkSession)
    figures = lifetime.select(F.col("cohort_id").alias("anc"), F.col("lifetime_applicants").alias("apps"), F.col("lifetime_completed").alias("done"))
    edges = predecessor_edges(cohorts).where("previous_id IS NOT NULL").select("cohort_id", F.col("previous_id").alias("anc"))
    state = edges.join(figures, "anc", "left").select("cohort_id", "anc", F.coalesce("apps", F.lit(0)).alias("apps"), F.coalesce("done", F.lit(0)).alias("done")).checkpoint()
    finished = state.limit(0)
    while state.limit(1).count():
        step = state.select(F.col("cohort_id").alias("anc"), F.col("anc").alias("next"), F.col("apps").alias("more_apps"), F.col("done").alias("more_done"))
        # Sums that already reach a root are set aside; the others take over their ancestor's.
        known = finished.select(F.col("cohort_id").alias("anc"), F.lit(None).cast("bigint").alias("next"), F.col("apps").alias("more_apps"), F.col("done").alias("more_done"))
        joined = state.join(step.unionByName(known), "anc", "left").select(
            "cohort_id", F.col("next").alias("anc"),
            (F.col("apps") + F.coalesce("more_apps", F.lit(0))).alias("apps"), (F.col("done") + F.coalesce("more_done", F.lit(0))).alias("done"),
        ).checkpoint()
        finished = finished.unionByName(joined.where("anc IS NULL"))
        state = joined.where("anc IS NOT NULL")
    return finished.select("cohort_id", F.col("apps").alias("earlier_applicants"), F.col("done").alias("earlier_completed"))


def programme_cohorts(cohorts: DataFrame, programmes: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """cohort_id, programme: the programme of highest priority of every cohort that has one and is no test product."""
    config = config or ReportConfig()
    named = cohorts.where(~is_test_name(F.col("cohort_name"), config.test_name_words)).select("cohort_id", "cohort_name")
    # One programme per keyword, so that a name doesn't meet all that share one.
    details = F.struct("programme", "priority", "stall_offset", "target", "capacity")
    programmes = programmes.groupBy("keyword").agg(F.min_by(details, "priority").alias("first")).select("keyword", "first.*")
    return keyword_matches(named, programmes).groupBy("cohort_id").agg(F.min_by("programme", "priority").alias("programme"))


def programme_conversion_trend(cohorts: DataFrame, lifetime: DataFrame, programmes: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Each generation's conversion beside that of all earlier ones of its class, per programme.

    One row per cohort that is no test product and whose name holds a
    programme's keyword; the programme of highest priority counts. A ratio
    without applicants, or without an earlier generation, is NULL.
    """
    joined = (
        programme_cohorts(cohorts, programmes, config).join(cohort_lineage(cohorts), "cohort_id")
        .join(lifetime, "cohort_id", "left")
        .join(earlier_generations(cohorts, lifetime), "cohort_id", "left")
    )
    own = pct_decimal(F.col("lifetime_completed"), F.col("lifetime_applicants"))
    earlier = pct_decimal(F.col("earlier_completed"), F.col("earlier_applicants"))
    return joined.select(
        "programme", "cohort_id", "root_id", "depth",
        own.cast("double").alias("conversion_pct"),
        earlier.cast("double").alias("earlier_conversion_pct"),
        (own - earlier).cast("double").alias("change"),
    )
