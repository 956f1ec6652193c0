"""Cleaned views of the source feeds that every job agrees on.

* A transaction is a deposit or withdrawal row with a real timestamp. Each
  feed drops rows that are equal in *every* source column (columns the
  warehouse never stores still tell copies apart), is labelled with its type,
  and the two feeds are aligned by column name.
* A level record is a level-change row with a real timestamp and a
  jurisdiction. Copies are kept.
* A login is an event named exactly ``login`` with a real timestamp. Copies
  are kept.

Filters come first so they reach the Parquet scan; the whole-row ``distinct``
is a partial-then-final hash aggregate keyed on all columns, so exact copies
are spread evenly and no key can be hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import usable_time

DEPOSIT = "Deposit"
WITHDRAWAL = "Withdrawal"
LOGIN = "login"


def distinct_feed(df: DataFrame, label: str, ts_col: str = "event_timestamp") -> DataFrame:
    """Rows with a real time, exact copies once, tagged with their type."""
    return (
        df.where(usable_time(ts_col))
        .distinct()
        .withColumn("transaction_type", F.lit(label))
        .withColumn("transaction_date", F.to_date(ts_col))
    )


def deposits(raw: DataFrame) -> DataFrame:
    return distinct_feed(raw, DEPOSIT)


def withdrawals(raw: DataFrame) -> DataFrame:
    return distinct_feed(raw, WITHDRAWAL)


def union_feeds(a: DataFrame, b: DataFrame) -> DataFrame:
    """Union-all by column name; a column missing on one side is null there."""
    return a.unionByName(b, allowMissingColumns=True)


def transactions(raw_deposits: DataFrame, raw_withdrawals: DataFrame) -> DataFrame:
    """Deposits and withdrawals as one labelled feed."""
    return union_feeds(deposits(raw_deposits), withdrawals(raw_withdrawals))


def transactions_narrow(raw_deposits: DataFrame, raw_withdrawals: DataFrame,
                        columns: list[str]) -> DataFrame:
    """Like :func:`transactions` but keeps only ``columns`` after the copies
    are removed, so the union carries no unused columns."""
    cols = list(dict.fromkeys(columns))
    return deposits(raw_deposits).select(*cols).unionByName(
        withdrawals(raw_withdrawals).select(*cols))


def level_records(raw_levels: DataFrame) -> DataFrame:
    """Level changes that would load: real time and a jurisdiction."""
    return raw_levels.where(usable_time() & F.col("jurisdiction").isNotNull())


def timed_events(raw_events: DataFrame) -> DataFrame:
    return raw_events.where(usable_time()).withColumn("event_date", F.to_date("event_timestamp"))


def logins(raw_events: DataFrame) -> DataFrame:
    """Events named exactly ``login`` ('Login' or 'login ' do not count)."""
    return (
        raw_events.where(usable_time() & (F.col("event_name") == F.lit(LOGIN)))
        .withColumn("event_date", F.to_date("event_timestamp"))
    )
