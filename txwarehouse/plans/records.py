"""What the business questions read: the source feeds or the loaded warehouse.

:class:`SourceRecords` and :class:`WarehouseRecords` offer the same users,
transactions, level records and logins, so each question is stated once.
Days are given as an inclusive range. On the sources it becomes a timestamp
range that reaches the Parquet scan; on the warehouse it prunes the date
partitions of the facts, which hold every row once already.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import between_days, on_or_before_day, usable_time
from ..operators import feeds
from ..sources.files import Sources
from .warehouse import Warehouse

Day = str | dt.date | None


class SourceRecords:
    def __init__(self, sources: Sources):
        self.sources = sources

    @staticmethod
    def _within(first: Day, last: Day) -> Column:
        if first is not None and last is not None:
            return between_days("event_timestamp", first, last)
        return usable_time() if last is None else on_or_before_day("event_timestamp", last)

    def users(self) -> DataFrame:
        return self.sources.users.select("user_id")

    def transactions(self, kind: str, first: Day = None, last: Day = None, copies: bool = False) -> DataFrame:
        """``user_id, amount, currency, transaction_date`` of one type.

        With ``copies``, exact copies may stay: distinct counts don't need the
        whole-row shuffle that removes them.
        """
        raw = (self.sources.deposits if kind == feeds.DEPOSIT else self.sources.withdrawals).where(self._within(first, last))
        rows = raw if copies else raw.distinct()
        return rows.select("user_id", "amount", "currency", F.to_date("event_timestamp").alias("transaction_date"))

    def levels(self) -> DataFrame:
        return feeds.level_records(self.sources.levels)

    def logins(self, first: Day = None, last: Day = None) -> DataFrame:
        """``user_id, event_date`` of every login, copies kept."""
        return feeds.logins(self.sources.events.where(self._within(first, last))).select("user_id", "event_date")


class WarehouseRecords:
    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @staticmethod
    def _within(rows: DataFrame, column: str, first: Day, last: Day) -> DataFrame:
        for day, keep in ((first, F.col(column).__ge__), (last, F.col(column).__le__)):
            if day is not None:
                rows = rows.where(keep(F.lit(str(day)).cast("date")))
        return rows

    def users(self) -> DataFrame:
        return self.warehouse.table("dim_user").select("user_id")

    def transactions(self, kind: str, first: Day = None, last: Day = None, copies: bool = False) -> DataFrame:
        rows = self.warehouse.table("fact_transactions").where(F.col("transaction_type") == kind)
        return self._within(rows, "transaction_date", first, last).select("user_id", "amount", "currency", "transaction_date")

    def levels(self) -> DataFrame:
        countries = self.warehouse.table("dim_jurisdiction").select("jurisdiction_id", F.col("country").alias("jurisdiction"))
        return self.warehouse.table("dim_userlevel").join(countries, "jurisdiction_id", "left").select(
            "user_id", "jurisdiction", "level", F.col("effective_timestamp").alias("event_timestamp"))

    def logins(self, first: Day = None, last: Day = None) -> DataFrame:
        rows = self.warehouse.table("fact_events").where(F.col("event_type") == feeds.LOGIN)
        return self._within(rows, "event_date", first, last).select("user_id", "event_date")


def records_of(spark: SparkSession, source) -> SourceRecords | WarehouseRecords:
    return WarehouseRecords(source) if isinstance(source, Warehouse) else SourceRecords(Sources.of(spark, source))
