"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down to the Parquet scan where Spark allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source rows at or before this instant are placeholders or missing times and
# never load, exactly as a load that starts with no stored mark skips them.
EPOCH = dt.datetime(1970, 1, 1, 0, 0, 0)

# First day of the warehouse calendar.
CALENDAR_START = dt.date(2010, 1, 1)


def ts_literal(value: dt.datetime | str) -> Column:
    """A zone-less timestamp literal, so comparisons push down to Parquet.

    Built from text: a Python datetime literal would pass through the
    driver's and the session's time zones and could shift.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def newer_than(ts_col: str, mark: dt.datetime | str | None) -> Column:
    """Rows strictly newer than a load mark; a null timestamp never passes.

    A missing mark means the epoch, so placeholder times are skipped too.
    """
    return F.col(ts_col) > ts_literal(mark if mark is not None else EPOCH)


def usable_time(ts_col: str = "event_timestamp") -> Column:
    """True for rows with a real timestamp (after the epoch placeholder)."""
    return newer_than(ts_col, EPOCH)


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(value)


def to_date(value: dt.datetime | dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value[:10])


def trimmed_length(col: str) -> Column:
    """Characters of a text value once trailing spaces are removed.

    A VARCHAR(n) column accepts longer values whose excess is only spaces.
    """
    return F.length(F.rtrim(F.col(col)))


def on_day(ts_col: str, day: dt.date | str) -> Column:
    """Rows whose timestamp falls on ``day``, as a range the scan can prune."""
    d = to_date(day)
    start = dt.datetime(d.year, d.month, d.day)
    return (F.col(ts_col) >= ts_literal(start)) & (
        F.col(ts_col) < ts_literal(start + dt.timedelta(days=1))) & usable_time(ts_col)


def on_or_before_day(ts_col: str, day: dt.date | str) -> Column:
    d = to_date(day)
    end = dt.datetime(d.year, d.month, d.day) + dt.timedelta(days=1)
    return (F.col(ts_col) < ts_literal(end)) & usable_time(ts_col)


def between_days(ts_col: str, start: dt.date | str, end: dt.date | str) -> Column:
    s, e = to_date(start), to_date(end)
    lo = dt.datetime(s.year, s.month, s.day)
    hi = dt.datetime(e.year, e.month, e.day) + dt.timedelta(days=1)
    return (F.col(ts_col) >= ts_literal(lo)) & (F.col(ts_col) < ts_literal(hi)) & usable_time(ts_col)
