"""How many cohorts take applications at once, and when most do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.config import ReportConfig
from admitflow.operators.lineage import programme_cohorts


def open_counts(windows: DataFrame) -> DataFrame:
    """programme, first_day, last_day, open_cohorts: unbroken stretches of days with the same number of open windows.

    ``windows(programme, opens, closes)`` holds days, both included. Windows are
    reduced to one change per programme and day before anything is put in order,
    so the running sum goes over as many rows as the calendar has days.
    """
    changes = windows.select("programme", F.explode(F.array(
        F.struct(F.col("opens").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("closes", 1).alias("day"), F.lit(-1).alias("change")),
    )).alias("at")).groupBy("programme", "at.day").agg(F.sum("at.change").alias("change")).where("change <> 0")
    order = Window.partitionBy("programme").orderBy("day")
    levels = changes.select(
        "programme", F.col("day").alias("first_day"), F.date_sub(F.lead("day").over(order), 1).alias("last_day"),
        F.sum("change").over(order).alias("open_cohorts"),
    )
    return levels.where("open_cohorts > 0")


def open_window_peaks(cohorts: DataFrame, programmes: DataFrame, config: ReportConfig | None = None) -> DataFrame:
    """Per programme, the most cohorts open for applications on one day, and when, to plan admissions staff.

    Columns: programme, cohorts (with a window), peak_open, first_day and last_day
    of the earliest stretch at that level, peak_days (all days at that level).
    Days are local. Test products, cohorts without a programme's keyword, and windows
    that lack an end or end before they start, don't count; a cohort belongs to its
    programme of highest priority. Programmes without a window have no row.
    """
    config = config or ReportConfig()
    local = lambda column: F.to_date(F.col(column) + F.make_dt_interval(F.lit(0), F.lit(config.utc_offset_hours)))
    tagged = cohorts.join(programme_cohorts(cohorts, programmes, config), "cohort_id")
    windows = tagged.where("apply_start <= apply_end").select("programme", local("apply_start").alias("opens"), local("apply_end").alias("closes"))
    sizes = windows.groupBy("programme").agg(F.count(F.lit(1)).alias("cohorts"))
    days = open_counts(windows).groupBy("programme", "open_cohorts").agg(
        F.min(F.struct("first_day", "last_day")).alias("first"), F.sum(F.datediff("last_day", "first_day") + 1).alias("days")
    )
    peaks = days.groupBy("programme").agg(F.max_by(F.struct("open_cohorts", "first", "days"), "open_cohorts").alias("peak"))
    return sizes.join(peaks, "programme").select(
        "programme", "cohorts", F.col("peak.open_cohorts").alias("peak_open"), "peak.first.first_day", "peak.first.last_day", F.col("peak.days").alias("peak_days")
    )
