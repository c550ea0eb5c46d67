"""The reports as their readers saw them, from the log of the readers' channel.

Nothing is recomputed: statuses and goals have changed since, and people correct
messages by hand. What a card says is read back from its text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from admitflow.functions.text import MISSING
from admitflow.plans.messages import FIRST_COHORT_LINE, LIGHT_EMOJI

_WHOLE, _DECIMAL = rf"(-?\d+|{MISSING})", rf"(-?\d+(?:\.\d)?|{MISSING})"
_LIGHT = f"(?:{'|'.join([*map(re.escape, LIGHT_EMOJI.values()), MISSING])})"
_CHANGE = rf"\(:small_red_triangle:{_WHOLE}\)"

#: A cohort card, with a group for each figure of ``CARD_FIGURES`` after the name.
CARD = (
    rf"\A\n\*([\s\S]*)\* \( D\+{_WHOLE} / D-{_WHOLE} \)"
    rf"\n>지원: {_WHOLE}{_CHANGE} / 완료: {_WHOLE}{_CHANGE}"
    rf"\n>취소: {_WHOLE} / 이탈: {_WHOLE}"
    rf"\n>목표: {_WHOLE} {_LIGHT}\n>정원: {_WHOLE} {_LIGHT}\n>최종 전환: {_DECIMAL}% {_LIGHT}"
    rf"(?:{FIRST_COHORT_LINE}|\n>\n>이전: {_WHOLE} / {_WHOLE} / {_DECIMAL}%\n)\z"
).replace("\\/", "/")
CARD_FIGURES = {
    "days_open": "int", "days_left": "int", "started": "long", "started_delta": "long", "completed": "long", "completed_delta": "long",
    "cancelled": "long", "stalled": "long", "target": "int", "capacity": "int", "conversion_pct": "double",
}


def with_card_figures(messages: DataFrame) -> DataFrame:
    """Add cohort_name and the figures that ``text`` prints, if the whole text is a cohort card; 'n/a' is NULL."""
    def part(k: int):
        return F.when(F.col("text").rlike(CARD), F.nullif(F.regexp_extract("text", CARD, k), F.lit(MISSING)))

    figures = {name: part(k).cast(kind) for k, (name, kind) in enumerate(CARD_FIGURES.items(), 2)}
    return messages.withColumns({"cohort_name": part(1)} | figures)


def sent_report_replay(events: DataFrame) -> DataFrame:
    """One row per message of every day's report, with its text at the end of that day.

    A message belongs to the day of its first event. Later corrections and deletions
    change nothing; a message deleted on its day is left out. ``seq`` numbers a day's
    messages in the order in which they were first posted.
    """
    first = events.groupBy("message_id").agg(F.min("logged_at").alias("posted_at"))
    same_day = events.join(first, "message_id").where(F.to_date("logged_at") == F.to_date("posted_at"))
    last = same_day.groupBy("message_id", "posted_at").agg(F.max_by(F.struct("action", "text"), F.struct("logged_at", "event_id")).alias("last"))
    shown = last.where("last.action <> 'delete'")
    # A day's messages are a few hundred at most.
    order = Window.partitionBy("report_date").orderBy("posted_at", "message_id")
    numbered = shown.withColumn("report_date", F.to_date("posted_at")).withColumn("seq", F.row_number().over(order).cast("int"))
    return with_card_figures(numbered.select("report_date", "seq", "message_id", "last.text"))
