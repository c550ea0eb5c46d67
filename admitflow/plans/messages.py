"""Rendering the report as messages and publishing them to an outbox table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from admitflow.functions.clock import ReportClock, date_lit, parse_date
from admitflow.functions.dated import publish_days, read_days
from admitflow.functions.ordering import consecutive_index
from admitflow.functions.text import integer_text, number_text, text_or_missing
from admitflow.operators.programmes import idle_programmes
from admitflow.plans.report import daily_report_with_context
from admitflow.sources.tables import AdmissionsTables

MESSAGE_SCHEMA = StructType(
    [
        StructField("report_date", DateType(), True),
        StructField("seq", IntegerType(), True),
        StructField("kind", StringType(), True),
        StructField("cohort_id", LongType(), True),
        StructField("programme", StringType(), True),
        StructField("text", StringType(), True),
    ]
)
MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)

# Emoji codes of the traffic lights, as the chat client renders them.
LIGHT_EMOJI = {"red": ":red_circle:", "yellow": ":large_yellow_circle:", "green": ":large_green_circle:"}
IDLE_LINE = "\n>:hammer_and_wrench:모집 준비중:hammer_and_wrench:"
FIRST_COHORT_LINE = "\n>\n> 첫 기수 입니다."


def light_text(status: Column) -> Column:
    out = F.lit("n/a")
    for name, emoji in reversed(list(LIGHT_EMOJI.items())):
        out = F.when(status == name, emoji).otherwise(out)
    return out


def card_text(r: DataFrame) -> Column:
    """The card of one report row."""
    head = F.concat(
        F.lit("\n*"), text_or_missing(F.col("cohort_name")), F.lit("* ( D+"), integer_text(F.col("days_open")),
        F.lit(" / D-"), integer_text(F.col("days_left")), F.lit(" )"),
        F.lit("\n>지원: "), integer_text(F.col("started")), F.lit("(:small_red_triangle:"), integer_text(F.col("started_delta")),
        F.lit(") / 완료: "), integer_text(F.col("completed")), F.lit("(:small_red_triangle:"), integer_text(F.col("completed_delta")), F.lit(")"),
        F.lit("\n>취소: "), integer_text(F.col("cancelled")), F.lit(" / 이탈: "), integer_text(F.col("stalled")),
        F.lit("\n>목표: "), integer_text(F.col("target")), F.lit(" "), light_text(F.col("target_status")),
        F.lit("\n>정원: "), integer_text(F.col("capacity")), F.lit(" "), light_text(F.col("capacity_status")),
        F.lit("\n>최종 전환: "), number_text(F.col("conversion_pct")), F.lit("% "), light_text(F.col("conversion_status")),
    )
    previous = F.concat(
        F.lit("\n>\n>이전: "), integer_text(F.col("previous_applicants")), F.lit(" / "),
        integer_text(F.col("previous_completed")), F.lit(" / "), number_text(F.col("previous_conversion_pct")), F.lit("%\n"),
    )
    tail = F.when(F.coalesce(F.col("is_first_cohort"), F.lit(False)), F.lit(FIRST_COHORT_LINE)).otherwise(previous)
    return F.concat(head, tail)


def report_messages(report: DataFrame, idle: DataFrame, clock: ReportClock, closing_text: str | None = None) -> DataFrame:
    """Cards by cohort_name then cohort_id, idle notices by notice_order, then the closing notice."""
    spark = report.sparkSession
    closing = closing_text if closing_text is not None else clock.config.closing_text
    cards = report.select(
        F.lit(1).alias("__kind_rank"), F.col("cohort_name").alias("__name"), F.col("cohort_id"),
        F.lit(None).cast("int").alias("__notice"), F.lit("cohort").alias("kind"),
        F.lit(None).cast("string").alias("programme"), card_text(report).alias("text"),
    )
    notices = idle.select(
        F.lit(2).alias("__kind_rank"), F.lit(None).cast("string").alias("__name"), F.lit(None).cast("bigint").alias("cohort_id"),
        F.col("notice_order").alias("__notice"), F.lit("idle").alias("kind"), F.col("programme"),
        F.concat(F.lit("\n*"), F.col("display_name"), F.lit("*"), F.lit(IDLE_LINE)).alias("text"),
    )
    closing_row = spark.range(1).select(
        F.lit(3).alias("__kind_rank"), F.lit(None).cast("string").alias("__name"), F.lit(None).cast("bigint").alias("cohort_id"),
        F.lit(None).cast("int").alias("__notice"), F.lit("closing").alias("kind"),
        F.lit(None).cast("string").alias("programme"), F.lit(closing).alias("text"),
    )
    rows = cards.unionByName(notices).unionByName(closing_row)
    order = [F.col("__kind_rank"), F.col("__name"), F.col("cohort_id"), F.col("__notice")]
    numbered = consecutive_index(rows, order, "seq")
    return numbered.select(
        date_lit(clock.report_date).alias("report_date"), "seq", "kind", "cohort_id", "programme", "text"
    )


def daily_report_messages(
    tables: AdmissionsTables,
    clock: ReportClock,
    closing_text: str | None = None,
    report: DataFrame | None = None,
    context: DataFrame | None = None,
) -> DataFrame:
    """Messages of one day; ``report`` and ``context`` are computed when not given."""
    if report is None or context is None:
        report, context = daily_report_with_context(tables, clock)
    tags = context.select("cohort_id", F.explode("programmes").alias("programme"))
    idle = idle_programmes(tags, tables.programmes)
    return report_messages(report, idle, clock, closing_text)


def publish_report_outbox(
    tables: AdmissionsTables,
    clock: ReportClock,
    outbox_path: str,
    report_path: str,
    closing_text: str | None = None,
) -> DataFrame:
    """Write the day's report table and its messages; return the outbox rows of that day.

    Each write replaces the day in one step, also when the day has become empty. A
    stop leaves the old day or the new one, reruns leave exactly one copy of its
    messages, and other days stay untouched.
    Messages are rendered from the report as written, so the two tables agree.
    """
    spark = tables.cohorts.sparkSession
    report, context = daily_report_with_context(tables, clock)
    day = clock.report_date
    publish_days(report, report_path, [day])
    written = read_days(spark, report_path, report.schema, day, day)
    messages = daily_report_messages(tables, clock, closing_text, report=written, context=context)
    publish_days(messages, outbox_path, [day])
    return read_days(spark, outbox_path, MESSAGE_SCHEMA, day, day).orderBy("seq")


def replay_sent_report(spark: SparkSession, outbox_path: str, report_date) -> DataFrame:
    """The messages of a past day exactly as they were published, in order.

    Recomputing a past day cannot reproduce what was sent, because
    application statuses are current, not historical; the outbox keeps what
    readers saw.
    """
    day = parse_date(report_date)
    return read_days(spark, outbox_path, MESSAGE_SCHEMA, day, day).orderBy("seq")
