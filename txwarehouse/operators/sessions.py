"""Activity sessions: maximal runs of one user's events with small gaps.

Time is cut into slots as long as the gap. One user's events in one slot lie less
than the gap apart, so they belong to one session:

1. an aggregate turns the events of each user and slot into one span, so however
   active an account is, it keeps at most one row per slot;
2. spans that lie at most the gap apart are joined along each user's time.

Spans of a slot can be merged (least start, greatest end, summed events), so they
can also be collected little by little, in any order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {})"


def micros(gap: dt.timedelta) -> int:
    return gap // dt.timedelta(microseconds=1)


def slot(time: str, gap: dt.timedelta) -> Column:
    """The start of the slot that ``time`` falls into, in microseconds."""
    at = F.expr(MICROS.format(time))
    return at - F.pmod(at, F.lit(max(micros(gap), 1)))


def slot_spans(events: DataFrame, gap: dt.timedelta, keys: Sequence[str], count: Column) -> DataFrame:
    """One span per key and slot: ``*keys, slot, session_start, session_end, events``."""
    return events.groupBy(*keys, slot("event_timestamp", gap).alias("slot")).agg(
        F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"), count.alias("events"))


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Spans of the same key and slot as one."""
    return spans.groupBy(*keys, "slot").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                            F.sum("events").alias("events"))


def join_spans(spans: DataFrame, keys: Sequence[str], gap: dt.timedelta) -> DataFrame:
    """Sessions from one span per key and slot: ``*keys, session_start, session_end, events``."""
    along = Window.partitionBy(*keys).orderBy("session_start")
    wait = F.expr("timestampdiff(MICROSECOND, _before, session_start)")
    starts = spans.withColumn("_before", F.lag("session_end").over(along)).withColumn(
        "_start", F.when(wait <= micros(gap), 0).otherwise(1))
    return (starts.withColumn("_session", F.sum("_start").over(along)).groupBy(*keys, "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("events").cast("bigint").alias("events")).drop("_session"))


def sessionize(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30), keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Sessions of ``events``: ``*keys, session_start, session_end, events``; copies of an event count once."""
    return join_spans(slot_spans(events, gap, keys, F.count_distinct("event_id", "event_timestamp")), keys, gap)
