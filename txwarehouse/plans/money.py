"""Where money came from, and how deposits change over time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import feeds, ordered
from ..operators.matching import match_first_in_first_out
from ..schema import AMOUNT
from ..sources.files import Sources
from .analytics import _TX_SQL, COMPLETE, _signed, daily_deposit_totals
from .answers import _FEEDS_SQL
from .warehouse import new_work_folder, remove_folder


def fifo_deposit_matching(spark: SparkSession, source) -> DataFrame:
    """Which completed deposits paid for each completed withdrawal, first in, first out.

    Per user and currency. The part of a withdrawal that no earlier deposit covers has
    no deposit; later deposits don't make up for it.
    """
    s = Sources.of(spark, source)
    counts = (F.col("tx_status") == COMPLETE) & F.col("user_id").isNotNull() & F.col("currency").isNotNull() & (F.col("amount") > 0)

    def flows(feed: DataFrame, key: str, kind: int) -> DataFrame:
        return feed.where(counts).select("user_id", "currency", "event_timestamp", F.lit(kind).alias("kind"), F.col(key).cast("long").alias("id"), "amount")

    both = flows(feeds.deposits(s.deposits), "deposit_id", 0).unionByName(flows(feeds.withdrawals(s.withdrawals), "withdrawal_id", 1))
    matched = match_first_in_first_out(both, ["user_id", "currency"], ["event_timestamp", "kind", "id"], F.col("kind") == 0)
    return matched.select("user_id", "currency", F.col("outgoing_id").alias("withdrawal_id"), F.col("incoming_id").alias("deposit_id"), "amount")


def monthly_account_statements(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Opening balance, money in, money out and closing balance per user, currency and month.

    Completed transactions only. Statements run from an account's first month to the
    latest month of any account, quiet months included. Transactions are summed per
    month first, so the window over an account holds one row per month at most. The
    table is stored by month, in order of users.
    """
    s = Sources.of(spark, source)
    folder = root or new_work_folder(spark, "statements")
    counts = (F.col("tx_status") == COMPLETE) & F.col("user_id").isNotNull() & F.col("currency").isNotNull() & F.col("amount").isNotNull()
    tx = feeds.transactions(s.deposits.where(counts), s.withdrawals.where(counts))

    def total(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("transaction_type") == kind, F.col("amount"))), F.lit(0)).cast(AMOUNT)

    # Balances are sums of signed amounts: subtracting decimals of full width would round them.
    (tx.groupBy("user_id", "currency", F.trunc("transaction_date", "month").alias("month"))
     .agg(total(feeds.DEPOSIT).alias("deposited"), total(feeds.WITHDRAWAL).alias("withdrawn"), F.count(F.lit(1)).alias("transactions"),
          F.sum(_signed()).cast(AMOUNT).alias("net"))
     .write.mode("overwrite").parquet(f"{folder}/movements"))
    moves = spark.read.parquet(f"{folder}/movements")
    latest = moves.agg(F.max("month")).first()[0]

    account = Window.partitionBy("user_id", "currency").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(account), -1), F.lit(latest).cast("date"))
    before = F.sum("net").over(account.rowsBetween(Window.unboundedPreceding, -1))
    held = moves.select("*", F.coalesce(before, F.lit(0)).cast(AMOUNT).alias("before"), F.sum("net").over(account).cast(AMOUNT).alias("closing"), until.alias("until"))
    months = held.select("*", F.posexplode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("quiet", "statement"))

    def moved(column: str) -> F.Column:
        return F.when(F.col("quiet") == 0, F.col(column)).otherwise(F.lit(0)).cast(moves.schema[column].dataType)

    statements = months.select(
        "user_id", "currency", F.col("statement").alias("month"),
        F.when(F.col("quiet") == 0, F.col("before")).otherwise(F.col("closing")).alias("opening"),
        *(moved(c).alias(c) for c in ("deposited", "withdrawn", "transactions")), "closing")
    (statements.repartitionByRange("month", "user_id", "currency").sortWithinPartitions("month", "user_id", "currency")
     .write.mode("overwrite").partitionBy("month").parquet(f"{folder}/statements"))
    remove_folder(spark, f"{folder}/movements")
    return spark.read.schema(statements.schema).parquet(f"{folder}/statements").select(*statements.columns)


def deposit_amount_drift(spark: SparkSession, source) -> DataFrame:
    """How far deposit amounts of a month lie from those of the month before, per currency.

    The distance is the greatest gap between the two months' shares of deposits up to
    any amount (the two-sample Kolmogorov-Smirnov statistic). Equal amounts are counted
    first, then the counts are added up in order of amount, in pieces.
    """
    deposits = feeds.deposits(Sources.of(spark, source).deposits).where(F.col("amount").isNotNull() & F.col("currency").isNotNull())
    counts = (deposits.groupBy("currency", F.trunc("transaction_date", "month").alias("month"), "amount")
              .agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))
    # A month is compared twice: as the later one, and as the earlier one of the next month.
    sides = F.explode(F.array(F.struct("month", F.col("n").alias("now"), F.lit(0).cast("long").alias("then")),
                              F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("long").alias("now"), F.col("n").alias("then"))))
    pairs = (counts.select("currency", "amount", sides.alias("side")).groupBy("currency", "side.month", "amount")
             .agg(F.sum("side.now").alias("now"), F.sum("side.then").alias("then")))
    totals = (pairs.groupBy("currency", "month").agg(F.sum("then").alias("deposits_before"), F.sum("now").alias("deposits"))
              .where("deposits > 0 and deposits_before > 0"))
    upto = ordered.running_sums(pairs, ["currency", "month"], "amount", {"upto_now": F.col("now"), "upto_then": F.col("then")})
    gap = F.abs(F.col("upto_now") / F.col("deposits") - F.col("upto_then") / F.col("deposits_before"))
    return (upto.join(totals, ["currency", "month"]).groupBy("currency", "month", "deposits_before", "deposits")
            .agg(F.max(gap).alias("distance")))


# --------------------------------------------------------------------------
# Lasting shifts of the daily volume
# --------------------------------------------------------------------------

SHORTEST = 7  # days between two shifts
PENALTY = 3.0  # times the noise and the logarithm of the number of days: what one more shift must gain


def best_splits(values: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where to split ``values`` so that squared distances from the stretches' means, plus
    ``penalty`` for each split, are least. Of equal sums, the one with fewest splits wins."""
    n = len(values)
    values = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values**2))
    cost, splits, last = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = -penalty
    for end in range(shortest, n + 1):
        first = np.arange(0, end - shortest + 1)
        spread = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + np.maximum(spread, 0) + penalty
        near = np.flatnonzero(total <= total.min() + 1e-9 * (1 + abs(total.min())))
        best = near[np.argmin(splits[near])]
        cost[end], last[end], splits[end] = total[best], first[best], splits[best] + (best > 0)
    found = []
    at = last[n]
    while at > 0:
        found.append(int(at))
        at = last[at]
    return found[::-1]


def _shifts(daily: pd.DataFrame) -> pd.DataFrame:
    """Shifts of one currency, from one row per day with deposits."""
    days = pd.to_datetime(daily["transaction_date"])
    totals = pd.Series(daily["total"].fillna(0).clip(lower=0).to_numpy(dtype=float), index=days).sort_index()
    totals = totals.reindex(pd.date_range(days.min(), days.max()), fill_value=0.0)
    out = []
    if len(totals) >= 2 * SHORTEST and (totals > 0).any():
        y = np.log1p(totals.to_numpy() / totals[totals > 0].median())
        noise = np.mean(np.diff(y) ** 2) / 2
        splits = best_splits(y, SHORTEST, PENALTY * noise * np.log(len(y))) if noise > 0 else []
        bounds = [0, *splits, len(y)]
        means = [totals.iloc[a:b].mean() for a, b in zip(bounds, bounds[1:])]
        out = [(daily["currency"].iloc[0], totals.index[at].date(), means[k], means[k + 1]) for k, at in enumerate(splits)]
    return pd.DataFrame(out, columns=["currency", "change_date", "daily_before", "daily_after"])


def deposit_change_points(spark: SparkSession, source) -> DataFrame:
    """Days on which a currency's daily deposits shift to a new lasting level.

    Deposits are summed per day first, so a currency's task holds one number per day of
    the calendar, however many deposits there are.
    """
    daily = (daily_deposit_totals(spark, source).where(F.col("currency").isNotNull())
             .select("currency", "transaction_date", F.col("total_amount").cast("double").alias("total")))
    return daily.groupBy("currency").applyInPandas(_shifts, "currency string, change_date date, daily_before double, daily_after double")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the source tables; the tests compare the
# jobs above with these statements.
# --------------------------------------------------------------------------

FIFO_DEPOSIT_MATCHING_SQL = _TX_SQL + """
, flow AS (SELECT user_id, currency, id, amount, transaction_type = 'Deposit' AS inward, event_timestamp,
                  CASE WHEN transaction_type = 'Deposit' THEN 0 ELSE 1 END AS kind
           FROM tx WHERE tx_status = 'complete' AND user_id IS NOT NULL AND currency IS NOT NULL AND amount > 0),
summed AS (SELECT *, coalesce(sum(amount) FILTER (inward) OVER w, 0) AS came, coalesce(sum(amount) FILTER (NOT inward) OVER w, 0) AS went
           FROM flow WINDOW w AS (PARTITION BY user_id, currency ORDER BY event_timestamp, kind, id ROWS UNBOUNDED PRECEDING)),
missed AS (SELECT *, greatest(0, coalesce(max(went - came) OVER (PARTITION BY user_id, currency ORDER BY event_timestamp, kind, id
                                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS missing
           FROM summed),
taken AS (SELECT *, went - amount - missing AS start, greatest(0, went - came - missing) AS uncovered FROM missed WHERE NOT inward)
SELECT t.user_id, t.currency, t.id AS withdrawal_id, d.id AS deposit_id,
       least(d.came, t.start + t.amount - t.uncovered) - greatest(d.came - d.amount, t.start) AS amount
FROM taken t JOIN missed d ON d.inward AND d.user_id = t.user_id AND d.currency = t.currency
                          AND d.came - d.amount < t.start + t.amount - t.uncovered AND t.start < d.came
UNION ALL
SELECT user_id, currency, id, NULL, uncovered FROM taken WHERE uncovered > 0
"""

DEPOSIT_AMOUNT_DRIFT_SQL = _FEEDS_SQL + """
, d AS (SELECT currency, CAST(date_trunc('month', event_timestamp) AS DATE) AS month, amount, count(*) AS n
        FROM dep WHERE currency IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
sides AS (SELECT currency, month, amount, n AS now_, 0 AS then_ FROM d
          UNION ALL SELECT currency, CAST(month + INTERVAL 1 MONTH AS DATE), amount, 0, n FROM d),
upto AS (SELECT currency, month, sum(now_) OVER w AS a, sum(then_) OVER w AS b,
                sum(now_) OVER (PARTITION BY currency, month) AS now_total, sum(then_) OVER (PARTITION BY currency, month) AS then_total
         FROM sides WINDOW w AS (PARTITION BY currency, month ORDER BY amount))
SELECT currency, month, CAST(then_total AS BIGINT) AS deposits_before, CAST(now_total AS BIGINT) AS deposits,
       max(abs(a / now_total - b / then_total)) AS distance
FROM upto WHERE now_total > 0 AND then_total > 0 GROUP BY ALL
"""

MONTHLY_ACCOUNT_STATEMENTS_SQL = _TX_SQL + """,
     done AS (SELECT *, CAST(date_trunc('month', event_timestamp) AS DATE) AS month FROM tx
              WHERE tx_status = 'complete' AND user_id IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL),
     firsts AS (SELECT user_id, currency, min(month) AS first_month FROM done GROUP BY ALL),
     months AS (SELECT user_id, currency,
                       CAST(unnest(generate_series(first_month, (SELECT max(month) FROM done), INTERVAL 1 MONTH)) AS DATE) AS month
                FROM firsts)
SELECT m.user_id, m.currency, m.month,
       coalesce(sum(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END) FILTER (d.month < m.month), 0) AS opening,
       coalesce(sum(amount) FILTER (d.month = m.month AND transaction_type = 'Deposit'), 0) AS deposited,
       coalesce(sum(amount) FILTER (d.month = m.month AND transaction_type = 'Withdrawal'), 0) AS withdrawn,
       count(*) FILTER (d.month = m.month) AS transactions,
       sum(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END) AS closing
FROM months m JOIN done d ON d.user_id = m.user_id AND d.currency = m.currency AND d.month <= m.month
GROUP BY m.user_id, m.currency, m.month
"""
