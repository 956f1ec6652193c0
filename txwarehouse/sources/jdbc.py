"""Extraction of the source tables from an operational database over JDBC.

Each table is read in parallel time slices newer than its load mark: one
``WHERE`` predicate per slice, one Spark task per predicate, so the database
serves several range scans at once and no task reads the whole table.
Zone-less timestamps cannot drive Spark's numeric partitioning, so the
slices are explicit predicates. The first slice starts strictly after the
mark and the last one is open-ended, so every newer row is read once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..functions.columns import EPOCH
from .files import COUNTRIES, DEPOSITS, EVENTS, LEVELS, USERS, WITHDRAWALS, Sources

TIMED_TABLES = (LEVELS, DEPOSITS, WITHDRAWALS, EVENTS)


def _lit(ts: dt.datetime) -> str:
    return "TIMESTAMP '" + ts.strftime("%Y-%m-%d %H:%M:%S.%f") + "'"


def time_slices(column: str, mark: dt.datetime | None, until: dt.datetime, slices: int) -> list[str]:
    """Predicates covering ``column > mark`` in ``slices`` parts.

    Boundaries split (mark, until] evenly; rows after ``until`` fall in the
    last, open-ended slice.
    """
    start = mark or EPOCH
    if slices < 1:
        raise ValueError("slices must be at least 1")
    if until <= start or slices == 1:
        return [f"{column} > {_lit(start)}"]
    step = (until - start) / slices
    bounds = [start + step * i for i in range(1, slices)]
    preds = [f"{column} > {_lit(start)} AND {column} <= {_lit(bounds[0])}"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} > {_lit(lo)} AND {column} <= {_lit(hi)}")
    preds.append(f"{column} > {_lit(bounds[-1])}")
    return preds


def text_slices(column: str, bounds: Sequence[str]) -> list[str]:
    """Predicates that cut a text column at ascending ``bounds``, nulls included."""
    cuts = ["'" + b.replace("'", "''") + "'" for b in bounds]
    if not cuts:
        return ["1 = 1"]
    return [f"{column} IS NULL OR {column} < {cuts[0]}",
            *(f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(cuts, cuts[1:])), f"{column} >= {cuts[-1]}"]


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              column: str | None = None, mark: dt.datetime | None = None,
              until: dt.datetime | None = None, slices: int = 16) -> DataFrame:
    """Read ``table`` (rows newer than ``mark`` when ``column`` is given)."""
    props = {"preferTimestampNTZ": "true", **properties}
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    preds = time_slices(column, mark, until or dt.datetime.now(), slices)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def extract_sources(spark: SparkSession, url: str, properties: Mapping[str, str],
                    marks: Mapping[str, dt.datetime | None], until: dt.datetime | None = None,
                    slices: int = 16, schema: str | None = None, user_bounds: Sequence[str] = "123456789abcdef") -> Sources:
    """The five sources as DataFrames read from the database.

    The user list is read whole, in slices of ids cut at ``user_bounds``; the
    other four newer than their marks, in time slices. The database sends each
    country of the level records once, old and untimed records included.
    """
    def name(t: str) -> str:
        return f"{schema}.{t}" if schema else t
    props = {"preferTimestampNTZ": "true", **properties}
    frames = {USERS: spark.read.jdbc(url, name(USERS), predicates=text_slices("user_id", user_bounds), properties=props),
              COUNTRIES: scan_jdbc(spark, url, f"(SELECT DISTINCT jurisdiction FROM {name(LEVELS)}) c", properties)}
    for t in TIMED_TABLES:
        frames[t] = scan_jdbc(spark, url, name(t), properties, "event_timestamp", marks.get(t), until, slices)
    return Sources(spark, frames=frames)
