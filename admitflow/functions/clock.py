"""Report time: one fixed ``as_of`` per run and the cutoffs derived from it.

All times are TIMESTAMP_NTZ holding UTC wall-clock values, so nothing here
depends on the session time zone. Cutoffs are Python constants turned into
literals, which keeps ``created_at < cutoff`` a plain comparison that Catalyst
pushes down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitflow.config import ReportConfig


def parse_timestamp(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, date):
        return datetime.combine(value, time())
    return datetime.fromisoformat(str(value).replace("T", " "))


def parse_date(value: date | datetime | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value)[:10])


def ts_lit(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def midnight(col: Column) -> Column:
    """Midnight of a TIMESTAMP_NTZ column's date, as TIMESTAMP_NTZ."""
    return F.to_date(col).cast("timestamp_ntz")


@dataclass(frozen=True)
class ReportClock:
    """The instants one report run compares against."""

    as_of: datetime
    config: ReportConfig = ReportConfig()

    @classmethod
    def at(cls, as_of: datetime | date | str, config: ReportConfig | None = None) -> "ReportClock":
        return cls(parse_timestamp(as_of), config or ReportConfig())

    @property
    def report_date(self) -> date:
        return self.as_of.date()

    @property
    def local_date(self) -> date:
        """Date of ``as_of`` in business-local time."""
        return (self.as_of + timedelta(hours=self.config.utc_offset_hours)).date()

    @property
    def cutoff(self) -> datetime:
        """This morning's cutoff: local cutoff hour on the report date, in UTC."""
        return cutoff_for(self.report_date, self.config)

    @property
    def cutoff_prev(self) -> datetime:
        return self.cutoff - timedelta(days=1)


def cutoff_for(day: date, config: ReportConfig) -> datetime:
    return datetime.combine(day, time()) + timedelta(hours=config.cutoff_hour_utc)


def first_day_before_cutoff(ts: Column, config: ReportConfig) -> Column:
    """The first report date whose cutoff is strictly after ``ts``.

    ``ts < d + h`` holds for every date ``d`` from ``date(ts - h) + 1`` on.
    """
    shifted = ts - F.make_dt_interval(F.lit(0), F.lit(config.cutoff_hour_utc))
    return F.date_add(F.to_date(shifted), 1)
