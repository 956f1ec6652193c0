"""Stored summary tables: money flows, payment states and turnover."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import ts_literal, usable_time
from ..operators import feeds, history
from ..sources.files import DEPOSITS, WITHDRAWALS, Sources
from .analytics import COMPLETE
from .quality import ARRIVALS, ID_COLUMNS
from .warehouse import new_work_folder


def build_money_flow_mart(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Money flows by day, jurisdiction, level, type, currency and status.

    Each transaction takes level and jurisdiction from its user's level record in
    effect at its time. The table is stored by date, so dashboards read only
    the days they show.
    """
    s = Sources.of(spark, source)
    path = f"{root or new_work_folder(spark, 'mart')}/money_flows"
    columns = ["event_timestamp", "transaction_date", "transaction_type", "user_id", "amount", "currency", "tx_status"]
    tx = history.level_at_time(feeds.transactions_narrow(s.deposits, s.withdrawals, columns), feeds.level_records(s.levels))
    flows = (tx.groupBy("transaction_date", "jurisdiction", "level", "transaction_type", "currency", "tx_status")
             .agg(F.count(F.lit(1)).alias("transactions"), F.count_distinct("user_id").alias("users"),
                  F.sum("amount").cast("decimal(38,18)").alias("total_amount")))
    # Few rows per day: one file each.
    flows.repartition("transaction_date").write.mode("overwrite").partitionBy("transaction_date").parquet(path)
    return spark.read.schema(flows.schema).parquet(path).select(*flows.columns)


# --------------------------------------------------------------------------
# Payments at their newest status
# --------------------------------------------------------------------------

PAYMENT = ["transaction_type", "id"]


def payment_versions(s: Sources) -> DataFrame:
    """Every version of a deposit or withdrawal: ``transaction_type, id, rank, state, seen, arrived_at``.

    The version with the smallest ``rank`` is current: the last to arrive (one
    without an arrival came first), then any status but ``pending``, then the
    alphabetically first status. ``seen`` lists the statuses known so far.
    """
    found = []
    for table, kind in ((DEPOSITS, feeds.DEPOSIT), (WITHDRAWALS, feeds.WITHDRAWAL)):
        name, keys = ARRIVALS[table]
        arrivals = s.table(name).groupBy(*keys).agg(F.min("arrived_at").alias("arrived_at"))
        found.append(s.table(table).where(usable_time()).join(arrivals, keys, "left").select(
            F.lit(kind).alias("transaction_type"), F.col(ID_COLUMNS[table]).cast("long").alias("id"), "arrived_at",
            F.struct("user_id", "amount", "currency", "event_timestamp", "tx_status").alias("state")))
    age = F.expr("timestampdiff(MICROSECOND, arrived_at, TIMESTAMP_NTZ '1970-01-01')")
    status = F.col("state.tx_status")
    return found[0].unionByName(found[1]).withColumns({
        "rank": F.struct(F.coalesce(age, F.lit(2**63 - 1)).alias("age"), (status == "pending").alias("pending"), status.alias("status")),
        "seen": F.array(status)})


def merge_payments(versions: DataFrame) -> DataFrame:
    """One row per payment. Merging in any order, or again, gives the same."""
    return versions.groupBy(*PAYMENT).agg(
        F.min("rank").alias("rank"), F.min_by("state", F.struct("rank", "state")).alias("state"),
        F.array_distinct(F.flatten(F.collect_set("seen"))).alias("seen"))


def current_transaction_states(spark: SparkSession, source, cut: str | dt.datetime = "2024-04-01 00:00:00",
                               root: str | None = None) -> DataFrame:
    """Each deposit and withdrawal once, at its newest status.

    Two updates build the table: what arrived up to ``cut``, then the rest. An
    update stores only the payments that it has versions of; readers merge what
    all updates stored. An update that runs again replaces its own files alone.
    """
    versions = payment_versions(Sources.of(spark, source))
    root = root or new_work_folder(spark, "payments")
    early = F.coalesce(F.col("arrived_at") <= ts_literal(cut), F.lit(True))
    for update, arrived in enumerate((early, ~early), 1):
        merge_payments(versions.where(arrived)).write.mode("overwrite").parquet(f"{root}/update={update}")
    return merge_payments(spark.read.parquet(root)).select(*PAYMENT, "state.*", F.size("seen").cast("long").alias("versions")).select(
        *PAYMENT, "user_id", "amount", "currency", "event_timestamp", "tx_status", "versions")


# --------------------------------------------------------------------------
# Turnover
# --------------------------------------------------------------------------

def deposit_to_withdrawal_turnover(spark: SparkSession, source, days: int = 7) -> DataFrame:
    """Share of each day's deposits per user and currency withdrawn within ``days``.

    Both feeds are summed per day first, so a window over a user and currency
    holds one row per calendar day at most.
    """
    s = Sources.of(spark, source)
    tx = (feeds.transactions(*(raw.where((F.col("tx_status") == COMPLETE) & F.col("user_id").isNotNull())
                               for raw in (s.deposits, s.withdrawals))))
    deposit, zero = F.col("transaction_type") == feeds.DEPOSIT, F.lit(0).cast("decimal(38,18)")
    daily = tx.groupBy("user_id", "currency", F.col("transaction_date").alias("deposit_date")).agg(
        F.count(F.when(deposit, 1)).alias("deposits"), F.sum(F.when(deposit, F.col("amount"))).alias("deposited"),
        F.sum(F.when(~deposit, F.col("amount"))).alias("withdrawn"))
    ahead = Window.partitionBy("user_id", "currency").orderBy(F.unix_date("deposit_date")).rangeBetween(0, days)
    sums = daily.withColumn("withdrawn", F.sum("withdrawn").over(ahead)).where("deposits > 0").select(
        "user_id", "currency", "deposit_date",
        *(F.coalesce(F.col(c).cast("decimal(38,18)"), zero).alias(c) for c in ("deposited", "withdrawn")))
    share = F.col("withdrawn").cast("double") / F.col("deposited").cast("double")
    return sums.withColumn("share_withdrawn", F.when(F.col("deposited") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the source tables; the tests compare the
# jobs above with these statements.
# --------------------------------------------------------------------------

BUILD_MONEY_FLOW_MART_SQL = """
WITH tx AS (SELECT row_number() OVER () AS n, * FROM (
              SELECT 'Deposit' AS transaction_type, user_id, amount, currency, tx_status, event_timestamp
              FROM (SELECT DISTINCT * FROM deposit_sample_data) d
              UNION ALL
              SELECT 'Withdrawal', user_id, amount, currency, tx_status, event_timestamp
              FROM (SELECT DISTINCT * FROM withdrawals_sample) w) t
            WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00'),
     lv AS (SELECT * FROM user_level_sample
            WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' AND jurisdiction IS NOT NULL),
     placed AS (SELECT tx.*, lv.level, lv.jurisdiction,
                       row_number() OVER (PARTITION BY tx.n ORDER BY lv.event_timestamp DESC NULLS LAST,
                                          lv.level DESC NULLS LAST, lv.jurisdiction) AS r
                FROM tx LEFT JOIN lv ON lv.user_id = tx.user_id AND lv.event_timestamp <= tx.event_timestamp)
SELECT CAST(event_timestamp AS DATE) AS transaction_date, jurisdiction, level, transaction_type, currency, tx_status,
       count(*) AS transactions, count(DISTINCT user_id) AS users, sum(amount) AS total_amount
FROM placed WHERE r = 1 GROUP BY ALL
"""

CURRENT_TRANSACTION_STATES_SQL = """
WITH v AS (
  SELECT 'Deposit' AS transaction_type, deposit_id AS id, user_id, amount, currency, event_timestamp, tx_status, arrived_at
  FROM (SELECT DISTINCT * FROM deposit_sample_data) d
  LEFT JOIN (SELECT deposit_id, tx_status, min(arrived_at) AS arrived_at FROM deposit_arrivals GROUP BY ALL) a
  USING (deposit_id, tx_status)
  UNION ALL
  SELECT 'Withdrawal', withdrawal_id, user_id, amount, currency, event_timestamp, tx_status, arrived_at
  FROM (SELECT DISTINCT * FROM withdrawals_sample) w
  LEFT JOIN (SELECT withdrawal_id, tx_status, min(arrived_at) AS arrived_at FROM withdrawal_arrivals GROUP BY ALL) a
  USING (withdrawal_id, tx_status))
SELECT transaction_type, id, user_id, amount, currency, event_timestamp, tx_status,
       count(*) OVER (PARTITION BY transaction_type, id) AS versions
FROM v WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY transaction_type, id
                           ORDER BY arrived_at DESC NULLS LAST, tx_status = 'pending', tx_status) = 1
"""

DEPOSIT_TO_WITHDRAWAL_TURNOVER_SQL = """
WITH dep AS (SELECT user_id, currency, CAST(event_timestamp AS DATE) AS day, coalesce(sum(amount), 0) AS deposited
             FROM (SELECT DISTINCT * FROM deposit_sample_data) d
             WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' AND tx_status = 'complete' AND user_id IS NOT NULL
             GROUP BY ALL),
     wd AS (SELECT user_id, currency, CAST(event_timestamp AS DATE) AS day, amount
            FROM (SELECT DISTINCT * FROM withdrawals_sample) w
            WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' AND tx_status = 'complete'),
     sums AS (SELECT dep.user_id, dep.currency, dep.day AS deposit_date, deposited, coalesce(sum(wd.amount), 0) AS withdrawn
              FROM dep LEFT JOIN wd ON wd.user_id = dep.user_id AND wd.currency IS NOT DISTINCT FROM dep.currency
                                    AND wd.day BETWEEN dep.day AND dep.day + 7
              GROUP BY ALL)
SELECT *, CASE WHEN deposited > 0
               THEN greatest(0.0, least(1.0, CAST(withdrawn AS DOUBLE) / CAST(deposited AS DOUBLE))) END AS share_withdrawn
FROM sums
"""
