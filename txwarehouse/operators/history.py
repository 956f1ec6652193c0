"""Level history: the latest level, rankings, validity intervals, as-of lookups.

Level records are append-only and carry only a start time. Everything here
derives state from them without collecting any group:

* "latest per key" is a ``max`` over a struct led by the timestamp, which is
  a partial-then-final aggregate (balanced however hot a key is);
* orderings within a key, and neighbours in them, come from
  :mod:`txwarehouse.operators.ordered`, which cuts a hot key into buckets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import ordered

KEY = ["user_id", "jurisdiction"]


def latest_level(records: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """The level of each key's newest record.

    Ties on the timestamp go to the greatest level; a null level wins only
    when every tied level is null (nulls order lowest inside the struct).
    """
    return (records.groupBy(*keys)
            .agg(F.max(F.struct("event_timestamp", "level")).alias("_w"))
            .select(*keys, F.col("_w.level").alias("level")))


def rank_levels(records: DataFrame) -> DataFrame:
    """Position of each record newest first within (user, jurisdiction).

    Ties on the timestamp put the greater level first and null levels last;
    exact copies take consecutive positions.
    """
    order = [F.col("event_timestamp").desc(), F.col("level").desc_nulls_last()]
    return ordered.row_number(records, KEY, order)


def _chronological(records: DataFrame) -> DataFrame:
    """Records with their neighbours in time (``before``, ``after``), ties by level with null first."""
    return ordered.neighbours(records, KEY, ["event_timestamp", "level"], "before", "after")


def intervals(records: DataFrame) -> DataFrame:
    """Validity intervals: each record is valid until the next one starts."""
    return _chronological(records).select(
        *KEY, "level", F.col("event_timestamp").alias("valid_from"),
        F.col("after.event_timestamp").alias("valid_to"), F.col("after").isNull().alias("is_current"))


def consecutive(records: DataFrame) -> DataFrame:
    """Every record after a key's first, with the previous record's level
    (``from_level``) and time (``from_timestamp``)."""
    return _chronological(records).where(F.col("before").isNotNull()).select(
        *KEY, "level", "event_timestamp", F.col("before.level").alias("from_level"),
        F.col("before.event_timestamp").alias("from_timestamp"))


def transitions(records: DataFrame) -> DataFrame:
    """Level changes between consecutive records of a key, counted by
    (jurisdiction, from_level, to_level)."""
    return (consecutive(records)
            .groupBy("jurisdiction", "from_level", F.col("level").alias("to_level"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def snapshot_month_end(records: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Level in effect at the end of every month from ``first`` to ``last``.

    Each key's records are first reduced to the last one per calendar month
    (an aggregate). Each of these holds until the month before the next one,
    so a key costs one row per month, however many records it has.
    """
    first, last = (F.lit(d.replace(day=1)) for d in (first, last))
    per_month = (records.groupBy(*KEY, F.trunc(F.to_date("event_timestamp"), "month").alias("since"))
                 .agg(F.max(F.struct("event_timestamp", "level")).alias("_w")).where(F.col("since") <= last))
    following = F.lead("since").over(Window.partitionBy(*KEY).orderBy("since"))
    until = F.least(last, F.add_months(following, -1))
    spans = per_month.withColumns({"start": F.greatest(first, "since"), "until": until}).where(F.col("start") <= F.col("until"))
    return spans.select(F.explode(F.sequence("start", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                        *KEY, F.col("_w.level").alias("level"))


def level_at_time(deposits: DataFrame, records: DataFrame) -> DataFrame:
    """Attach to each row of ``deposits`` the user's level record in effect at
    its time, in any jurisdiction.

    Records tied on a user and timestamp are first reduced to one winner:
    the greater level (null lowest), then the alphabetically smaller
    jurisdiction. The as-of step then takes the latest winner at or before
    each deposit.
    """
    winners = (records.groupBy("user_id", "event_timestamp")
               .agg(F.min_by(F.struct("level", "jurisdiction"),
                             F.struct(F.col("level").isNull(), -F.col("level"), F.col("jurisdiction")))
                    .alias("_w"))
               .select("user_id", "event_timestamp",
                       F.struct("event_timestamp", "_w.level", "_w.jurisdiction").alias("_rec")))
    out = ordered.asof_max(deposits, winners, ["user_id"], "event_timestamp", "_rec", "_lvl")
    return out.withColumn("level", F.col("_lvl.level")) \
        .withColumn("jurisdiction", F.col("_lvl.jurisdiction")).drop("_lvl")
