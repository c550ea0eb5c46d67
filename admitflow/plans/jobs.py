"""Ready-to-run jobs: each reads the admissions tables under a folder and
returns one result DataFrame, using the default report time and settings.

Every function takes ``(spark, folder)`` where ``folder`` holds
``{table}.parquet`` for the seven admissions tables.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.config import DEFAULT_AS_OF, ReportConfig
from admitflow.functions.clock import ReportClock
from admitflow.functions.dated import publish_days, read_days
from admitflow.functions.storage import output_root
from admitflow.operators import cohorts as cohort_ops
from admitflow.operators import arrivals, eligibility, erasure, funnel, lineage, open_windows, outlook, programmes, stall, steps, survival, waiting
from admitflow.plans import messages as message_plans
from admitflow.plans import past_days, sent_messages
from admitflow.plans import report as report_plans
from admitflow.sources.tables import AdmissionsTables, read_parquet_table

DEFAULT_ERASURE_CUTOFF = datetime(2023, 1, 1)
DEFAULT_HISTORY_START = date(2024, 1, 1)
DEFAULT_HISTORY_END = date(2024, 12, 31)
DEFAULT_BACKFILL_START = date(2024, 5, 28)
DEFAULT_BACKFILL_END = date(2024, 6, 3)


def _tables(spark: SparkSession, folder: str) -> AdmissionsTables:
    return AdmissionsTables.from_parquet(spark, folder)


def _clock() -> ReportClock:
    return ReportClock.at(DEFAULT_AS_OF, ReportConfig())


def run_open_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cohort_ops.open_cohorts(t.cohorts, t.applications, _clock())


def run_eligible_applications(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return eligibility.eligible_applications(t.applications, t.applicants, ReportConfig())


def run_reportable_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_ops.reportable_cohorts(_tables(spark, folder), _clock())


def run_skipped_open_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_ops.skipped_open_cohorts(_tables(spark, folder), _clock())


def run_cohort_report_status(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_ops.cohort_report_status(_tables(spark, folder), _clock())


def run_final_step(spark: SparkSession, folder: str) -> DataFrame:
    return steps.final_step(_tables(spark, folder).cohort_steps)


def _goals(t: AdmissionsTables, clock: ReportClock) -> DataFrame:
    reportable = cohort_ops.reportable_cohorts(t, clock)
    return programmes.programme_goals(reportable, t.programmes, clock.config)


def run_stall_threshold(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return stall.stall_threshold(_goals(t, _clock()), t.cohort_steps)


def run_previous_cohort(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    reportable = cohort_ops.reportable_cohorts(t, _clock())
    return lineage.previous_cohort(reportable.select("cohort_id", "cohort_name"), t.cohorts)


def run_programme_tags(spark: SparkSession, folder: str) -> DataFrame:
    return report_plans.programme_tags_for(_tables(spark, folder), _clock())


def run_programme_goals(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _goals(t, _clock()).drop("stall_offset")


def run_idle_programmes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    tags = report_plans.programme_tags_for(t, _clock())
    return programmes.idle_programmes(tags, t.programmes)


def run_applications_started(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.applications_started(_tables(spark, folder), _clock())


def run_applications_completed(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.applications_completed(_tables(spark, folder), _clock())


def run_daily_change(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.daily_change(_tables(spark, folder), _clock())


def run_cancelled_applicants(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.cancelled_applicants(_tables(spark, folder))


def run_latest_form_submission(spark: SparkSession, folder: str) -> DataFrame:
    return steps.latest_form_submission(_tables(spark, folder).form_submissions)


def _stalled(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    t = _tables(spark, folder)
    clock = _clock()
    context, totals = report_plans.report_measures(t, clock, {"stalled": rule})
    return context.select("cohort_id").join(totals.select("cohort_id", "stalled"), "cohort_id", "left").select(
        "cohort_id", F.coalesce("stalled", F.lit(0)).cast("bigint").alias("stalled")
    )


def run_stalled_applicants(spark: SparkSession, folder: str) -> DataFrame:
    return _stalled(spark, folder, stall.AS_WRITTEN)


def run_stalled_applicants_documented(spark: SparkSession, folder: str) -> DataFrame:
    return _stalled(spark, folder, stall.DOCUMENTED)


def run_stalled_applicant_list(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    clock = _clock()
    thresholds = stall.stall_threshold(_goals(t, clock), t.cohort_steps)
    facts = funnel.application_facts(t, clock.config)
    return stall.stalled_applicant_list(facts, thresholds, t.form_submissions, clock)


def run_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.conversion_rate(_tables(spark, folder), _clock())


def run_lifetime_applicants(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.lifetime_applicants(_tables(spark, folder))


def run_lifetime_completed(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.lifetime_completed(_tables(spark, folder))


def run_previous_cohort_comparison(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    clock = _clock()
    return report_plans.predecessor_comparison(t, clock)


def run_cohort_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return lineage.cohort_lineage(_tables(spark, folder).cohorts)


def run_lineage_funnel_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return lineage.lineage_funnel_trend(t.cohorts, funnel.lifetime_totals(t))


def run_applicant_history(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.applicant_history(_tables(spark, folder))


def run_approx_lifetime_applicants(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.approx_lifetime_applicants(_tables(spark, folder))


def run_cohort_payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.cohort_payment_mix(_tables(spark, folder))


def _lights(spark: SparkSession, folder: str) -> DataFrame:
    return report_plans.cohort_lights(_tables(spark, folder), _clock())[0]


def run_target_status(spark: SparkSession, folder: str) -> DataFrame:
    return _lights(spark, folder).select("cohort_id", "target_status")


def run_capacity_status(spark: SparkSession, folder: str) -> DataFrame:
    return _lights(spark, folder).select("cohort_id", "fill_pct", "capacity_status")


def run_conversion_status(spark: SparkSession, folder: str) -> DataFrame:
    return _lights(spark, folder).select("cohort_id", "conversion_status")


def run_daily_cohort_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report table for the default day and return that day's rows as written."""
    root = output_root(spark, folder)
    clock = _clock()
    path = f"{root}/daily_cohort_report"
    report = report_plans.daily_cohort_report(_tables(spark, folder), clock)
    publish_days(report, path, [clock.report_date])
    return read_days(spark, path, report.schema, clock.report_date, clock.report_date)


def run_daily_report_messages(spark: SparkSession, folder: str) -> DataFrame:
    return message_plans.daily_report_messages(_tables(spark, folder), _clock())


def run_publish_report_outbox(spark: SparkSession, folder: str) -> DataFrame:
    root = output_root(spark, folder)
    return message_plans.publish_report_outbox(
        _tables(spark, folder), _clock(), f"{root}/outbox", f"{root}/published_report"
    )


def run_step_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    eligible = eligibility.eligible_applications(t.applications, t.applicants)
    return steps.step_funnel(eligible, t.step_submissions, t.cohort_steps, _clock())


def run_step_first_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return steps.step_first_submissions(_tables(spark, folder).step_submissions)


def run_all_cohorts_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.all_cohorts_funnel(_tables(spark, folder), _clock())


def run_cohort_close_report(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.cohort_close_report(_tables(spark, folder))


def run_funnel_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    return funnel.funnel_daily_history(_tables(spark, folder), DEFAULT_HISTORY_END)


def run_programme_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    clock = _clock()
    report, context = report_plans.cohort_lights(t, clock)
    tags = context.select("cohort_id", F.explode("programmes").alias("programme"))
    return programmes.programme_summary(report, tags, t.programmes)


def run_application_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.application_reconciliation(_tables(spark, folder))


def run_repeat_applicants(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.repeat_applicants(_tables(spark, folder))


def run_eligibility_audit(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility.eligibility_audit(_tables(spark, folder))


def run_load_admissions_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write each typed table and return the row and column count of each."""
    from admitflow.sources.tables import TABLE_NAMES, table_row_counts, write_typed_tables

    typed_folder = f"{output_root(spark, folder)}/typed"
    write_typed_tables(_tables(spark, folder), typed_folder)
    written = AdmissionsTables(**{n: spark.read.parquet(f"{typed_folder}/{n}") for n in TABLE_NAMES})
    return table_row_counts(written)


def run_validate_admissions_tables(spark: SparkSession, folder: str) -> DataFrame:
    from admitflow.sources.validation import validate_admissions_tables

    return validate_admissions_tables(_tables(spark, folder), f"{output_root(spark, folder)}/quarantine")


def run_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    from admitflow.plans.backfill import report_backfill

    return report_backfill(
        _tables(spark, folder), DEFAULT_BACKFILL_START, DEFAULT_BACKFILL_END, f"{output_root(spark, folder)}/report_backfill"
    )


def run_stall_rule_difference(spark: SparkSession, folder: str) -> DataFrame:
    return report_plans.stall_rule_difference(_tables(spark, folder), _clock())


def run_step_waiting_times(spark: SparkSession, folder: str) -> DataFrame:
    return waiting.step_waiting_times(_tables(spark, folder))


def run_programme_conversion_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    lifetime = funnel.lifetime_totals(t)
    return lineage.programme_conversion_trend(t.cohorts, lifetime, t.programmes)


def run_completion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.completion_forecast(_tables(spark, folder), _clock())


def run_submission_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.submission_likelihood(_tables(spark, folder), _clock())


def _log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet_table(spark, f"{folder}/{name}.parquet", name)


def run_past_day_report(spark: SparkSession, folder: str) -> DataFrame:
    """The reports of 2024 with the statuses and goals of their day."""
    logs = _log(spark, folder, "status_changes"), _log(spark, folder, "goal_periods")
    return past_days.past_day_report(_tables(spark, folder), *logs, DEFAULT_HISTORY_START, DEFAULT_HISTORY_END, f"{output_root(spark, folder)}/past_days")


def run_completion_survival(spark: SparkSession, folder: str) -> DataFrame:
    return survival.completion_survival(_tables(spark, folder), DEFAULT_AS_OF)


def run_erase_inactive_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Write the applicants and forms without what identifies those inactive since 2023."""
    return erasure.erase_inactive_applicants(_tables(spark, folder), DEFAULT_ERASURE_CUTOFF, f"{output_root(spark, folder)}/erased")


def run_arrival_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.arrival_anomalies(_tables(spark, folder), DEFAULT_AS_OF)


def run_open_window_peaks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return open_windows.open_window_peaks(t.cohorts, t.programmes)


def run_sent_report_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Every report that the log of messages holds, as its readers saw it on its day."""
    return sent_messages.sent_report_replay(_log(spark, folder, "report_messages"))
