"""Analytics over the source feeds beyond the ten original questions.

Every job takes a Spark session and a source (a folder of Parquet tables, a
:class:`~txwarehouse.sources.files.Sources`, or a name-to-DataFrame mapping)
and returns a DataFrame; jobs that read an intermediate result twice write a
checkpoint when called.

Scale rules followed throughout:

* aggregates are partial-then-final, so a hot account or currency only
  shrinks the map-side output;
* nothing orders all rows of one user in one task: per-user sequences use
  :mod:`txwarehouse.operators.ordered` (bucketed scans) or run over
  per-(user, day) aggregates whose size is bounded by the calendar;
* the only broadcasts are of inputs bounded by parameters (month lists),
  everything else is left to adaptive execution.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import on_or_before_day, to_date, usable_time
from ..operators import feeds, history, ordered
from ..operators.quantiles import exact_median
from ..sources.files import Sources
from .answers import _FEEDS_SQL

COMPLETE = "complete"


def _src(spark: SparkSession, source) -> Sources:
    return Sources.of(spark, source)


# --------------------------------------------------------------------------
# Daily and monthly volumes
# --------------------------------------------------------------------------

def _tx_keys(s: Sources, *cols: str) -> DataFrame:
    """Selected columns of both feeds with type and date, copies *not*
    removed: only for distinct counts, which copies cannot change."""
    def one(raw: DataFrame, label: str) -> DataFrame:
        return raw.where(usable_time()).select(
            *cols, F.lit(label).alias("transaction_type"),
            F.to_date("event_timestamp").alias("transaction_date"))
    return one(s.deposits, feeds.DEPOSIT).unionByName(one(s.withdrawals, feeds.WITHDRAWAL))


def daily_active_users(spark: SparkSession, source) -> DataFrame:
    """Distinct users with a deposit or withdrawal, for every day."""
    s = _src(spark, source)
    return (_tx_keys(s, "user_id").groupBy("transaction_date")
            .agg(F.count_distinct("user_id").alias("active_users")))


def approx_daily_active_users(spark: SparkSession, source, log_size: int = 14) -> DataFrame:
    """Estimated distinct active users per day, from one sketch per day.

    A day takes at most ``2 ** log_size`` small registers. Sketches start out as
    lists of hashes, so days with few users are counted exactly.
    """
    s = _src(spark, source)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size))
    return (_tx_keys(s, "user_id").groupBy("transaction_date")
            .agg(F.coalesce(estimate, F.lit(0)).cast("double").alias("approx_active_users")))


def daily_unique_currencies(spark: SparkSession, source) -> DataFrame:
    """Distinct currencies per day and transaction type."""
    s = _src(spark, source)
    return (_tx_keys(s, "currency").groupBy("transaction_date", "transaction_type")
            .agg(F.count_distinct("currency").alias("unique_currencies")))


def daily_deposit_totals(spark: SparkSession, source) -> DataFrame:
    """Deposit count and exact total per day and currency."""
    s = _src(spark, source)
    return (feeds.deposits(s.deposits).groupBy("transaction_date", "currency")
            .agg(F.count(F.lit(1)).alias("deposits"), F.sum("amount").alias("total_amount")))


def status_breakdown_daily(spark: SparkSession, source) -> DataFrame:
    """Transactions per day, type and status."""
    s = _src(spark, source)
    tx = feeds.transactions_narrow(s.deposits, s.withdrawals,
                                   ["transaction_date", "transaction_type", "tx_status"])
    return (tx.groupBy("transaction_date", "transaction_type", "tx_status")
            .agg(F.count(F.lit(1)).alias("transactions")))


def deposit_totals_rollup(spark: SparkSession, source) -> DataFrame:
    """Deposit counts and totals per currency by month, with quarter, year and
    all-time subtotals (a rollup that never rolls the currency up)."""
    s = _src(spark, source)
    dep = feeds.deposits(s.deposits.where(F.col("currency").isNotNull())).select(
        "currency", "amount",
        F.year("transaction_date").alias("year"),
        F.quarter("transaction_date").alias("quarter"),
        F.month("transaction_date").alias("month"))
    return (dep.rollup("currency", "year", "quarter", "month")
            .agg(F.count(F.lit(1)).alias("deposits"), F.sum("amount").alias("total_amount"),
                 F.grouping("currency").alias("_gc"))
            .where(F.col("_gc") == 0)
            .select("currency", "year", "quarter", "month", "deposits", "total_amount"))


def monthly_active_users(spark: SparkSession, source) -> DataFrame:
    """Active users per month, split into transacting and logging-in users."""
    s = _src(spark, source)
    tx = _tx_keys(s, "user_id").select(
        "user_id", F.trunc("transaction_date", "month").alias("month"),
        F.lit(1).alias("tx"), F.lit(0).alias("login"))
    lg = feeds.logins(s.events).select(
        "user_id", F.trunc("event_date", "month").alias("month"),
        F.lit(0).alias("tx"), F.lit(1).alias("login"))
    per_user = (tx.unionByName(lg).where(F.col("user_id").isNotNull())
                .groupBy("month", "user_id").agg(F.max("tx").alias("tx"), F.max("login").alias("login")))
    return per_user.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.sum("tx").cast("bigint").alias("transacting_users"),
        F.sum("login").cast("bigint").alias("login_users"))


def daily_event_counts(spark: SparkSession, source) -> DataFrame:
    """Events per day, name and platform, with distinct users."""
    s = _src(spark, source)
    return (feeds.timed_events(s.events).groupBy("event_date", "event_name", "platform")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")))


def logins_by_hour(spark: SparkSession, source) -> DataFrame:
    """Login volume and distinct users by hour of day over all history."""
    s = _src(spark, source)
    return (feeds.logins(s.events).groupBy(F.hour("event_timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("logins"), F.count_distinct("user_id").alias("users")))


# --------------------------------------------------------------------------
# Amount statistics
# --------------------------------------------------------------------------

def deposit_median_per_currency(spark: SparkSession, source) -> DataFrame:
    """Exact median deposit amount per currency."""
    s = _src(spark, source)
    dep = feeds.deposits(s.deposits.where(F.col("currency").isNotNull() & F.col("amount").isNotNull()))
    return exact_median(dep, "currency", "amount").select(
        "currency", "n", F.col("median").alias("median_amount"))


def approx_deposit_quantiles(spark: SparkSession, source, accuracy: int = 10000) -> DataFrame:
    """Estimated p50, p90 and p99 of deposit amounts per currency.

    A mergeable quantile sketch per currency; each returned value is one of
    the amounts, within ``n / accuracy`` positions of the exact rank.
    """
    s = _src(spark, source)
    dep = feeds.deposits(s.deposits.where(F.col("currency").isNotNull() & F.col("amount").isNotNull()))
    q = dep.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("currency", "n", *[F.col("_q")[i].cast("double").alias(name)
                                       for i, name in enumerate(["p50", "p90", "p99"])])


def top_depositors_per_currency(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` users with the greatest deposit total in each currency.

    The rank filter lets Spark keep only the top ``k`` per currency on each
    side of the shuffle (a window group limit), so a currency with millions
    of users never sorts them all in one task.
    """
    s = _src(spark, source)
    totals = (feeds.deposits(s.deposits.where(F.col("currency").isNotNull() & F.col("user_id").isNotNull()))
              .groupBy("currency", "user_id").agg(F.sum("amount").alias("total_amount"))
              .where(F.col("total_amount").isNotNull()))
    w = Window.partitionBy("currency").orderBy(F.col("total_amount").desc(), F.col("user_id").asc())
    return (totals.withColumn("rnk", F.row_number().over(w)).where(F.col("rnk") <= k)
            .select("currency", "rnk", "user_id", "total_amount"))


def approx_top_event_users(spark: SparkSession, source, k: int = 20) -> DataFrame:
    """Heaviest event producers.

    Per-user counts are a partial-then-final aggregate (the hot account is
    reduced to one row per map task), and the top ``k`` is taken by a
    bounded ordered take, so the counts returned are exact.
    """
    s = _src(spark, source)
    ev = s.events.where(usable_time() & F.col("user_id").isNotNull())
    return (ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("est_events"))
            .orderBy(F.col("est_events").desc(), F.col("user_id").asc()).limit(k))


# --------------------------------------------------------------------------
# Per-user money flows
# --------------------------------------------------------------------------

def _completed(s: Sources, cols: list[str]) -> DataFrame:
    tx = feeds.transactions_narrow(
        s.deposits.where(F.col("tx_status") == COMPLETE),
        s.withdrawals.where(F.col("tx_status") == COMPLETE),
        cols)
    return tx


def _signed(amount: str = "amount") -> F.Column:
    return F.when(F.col("transaction_type") == feeds.DEPOSIT, F.col(amount)).otherwise(-F.col(amount))


def net_flow_by_user_currency(spark: SparkSession, source) -> DataFrame:
    """Completed deposits, withdrawals and net flow per user and currency."""
    s = _src(spark, source)
    tx = _completed(s, ["user_id", "currency", "amount", "transaction_type"]).where(
        F.col("user_id").isNotNull())
    zero = F.lit(0).cast("decimal(38,18)")
    is_dep = F.col("transaction_type") == feeds.DEPOSIT
    return tx.groupBy("user_id", "currency").agg(
        F.coalesce(F.sum(F.when(is_dep, F.col("amount"))), zero).alias("deposited"),
        F.coalesce(F.sum(F.when(~is_dep, F.col("amount"))), zero).alias("withdrawn"),
        F.coalesce(F.sum(_signed()), zero).alias("net"))


def withdrawals_exceeding_deposits(spark: SparkSession, source) -> DataFrame:
    """(user, currency) pairs with more completed withdrawals than deposits."""
    s = _src(spark, source)
    tx = _completed(s, ["user_id", "currency", "amount", "transaction_type"]).where(
        F.col("user_id").isNotNull() & F.col("currency").isNotNull())
    zero = F.lit(0).cast("decimal(38,18)")
    is_dep = F.col("transaction_type") == feeds.DEPOSIT
    agg = tx.groupBy("user_id", "currency").agg(
        F.coalesce(F.sum(F.when(is_dep, F.col("amount"))), zero).alias("deposited"),
        F.coalesce(F.sum(F.when(~is_dep, F.col("amount"))), zero).alias("withdrawn"))
    return agg.where(F.col("withdrawn") > F.col("deposited"))


def running_balance(spark: SparkSession, source) -> DataFrame:
    """Balance per user and currency after each completed transaction.

    Deposits add and withdrawals subtract; transactions tied on a timestamp
    all count. Computed bucket by bucket (see ``operators.ordered``).
    """
    s = _src(spark, source)
    dep = feeds.deposits(s.deposits.where(F.col("tx_status") == COMPLETE)).select(
        "transaction_type", F.col("deposit_id").alias("id"), "event_timestamp", "user_id",
        "currency", "amount")
    wd = feeds.withdrawals(s.withdrawals.where(F.col("tx_status") == COMPLETE)).select(
        "transaction_type", F.col("withdrawal_id").alias("id"), "event_timestamp", "user_id",
        "currency", "amount")
    tx = dep.unionByName(wd).where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    out = ordered.running_sum(tx, ["user_id", "currency"], "event_timestamp", _signed(), "balance")
    return out.select("transaction_type", "id", "event_timestamp", "user_id", "currency", "amount",
                      F.col("balance").cast("decimal(38,18)").alias("balance"))


def quick_turnaround_withdrawals(spark: SparkSession, source, window_hours: float = 24) -> DataFrame:
    """Completed withdrawals made within ``window_hours`` after a completed
    deposit of the same user and currency.

    The latest earlier deposit is found with a running max carried across
    time buckets, never by pairing each withdrawal with each deposit.
    """
    s = _src(spark, source)
    ok = (F.col("tx_status") == COMPLETE) & F.col("user_id").isNotNull() & F.col("currency").isNotNull()
    dep = feeds.deposits(s.deposits.where(ok)).select(
        "user_id", "currency", "event_timestamp", F.col("event_timestamp").alias("_dep_ts"))
    wd = feeds.withdrawals(s.withdrawals.where(ok)).select(
        "withdrawal_id", "user_id", "currency", "event_timestamp", "amount")
    found = ordered.asof_max(wd, dep, ["user_id", "currency"], "event_timestamp", "_dep_ts",
                             "last_deposit_at")
    window = F.expr(f"INTERVAL {int(round(window_hours * 3600 * 1_000_000))} MICROSECONDS")
    return (found.where(F.col("last_deposit_at").isNotNull()
                        & (F.col("last_deposit_at") >= F.col("event_timestamp") - window))
            .select("withdrawal_id", "user_id", "currency",
                    F.col("event_timestamp").alias("withdrawal_at"), "amount", "last_deposit_at",
                    F.expr("timestampdiff(MINUTE, last_deposit_at, event_timestamp)").cast("bigint")
                    .alias("minutes")))


# --------------------------------------------------------------------------
# Per-user histories
# --------------------------------------------------------------------------

def first_deposit_per_user(spark: SparkSession, source) -> DataFrame:
    """First deposit, first completed deposit and deposit count per user."""
    s = _src(spark, source)
    dep = feeds.deposits(s.deposits.where(F.col("user_id").isNotNull()))
    return dep.groupBy("user_id").agg(
        F.min("event_timestamp").alias("first_deposit_at"),
        F.min(F.when(F.col("tx_status") == COMPLETE, F.col("event_timestamp"))).alias("first_complete_at"),
        F.count(F.lit(1)).alias("deposits"))


def monthly_depositor_cohorts(spark: SparkSession, source) -> DataFrame:
    """Users by month of first deposit, counted in each later active month."""
    s = _src(spark, source)
    months = (s.deposits.where(usable_time() & F.col("user_id").isNotNull())
              .select("user_id", F.trunc(F.to_date("event_timestamp"), "month").alias("activity_month"))
              .distinct())
    cohort = months.groupBy("user_id").agg(F.min("activity_month").alias("cohort_month"))
    return (months.join(cohort, "user_id").groupBy("cohort_month", "activity_month")
            .agg(F.count(F.lit(1)).alias("users")))


def dormant_users(spark: SparkSession, source, day: str | dt.date = "2024-06-30",
                  days: int = 30) -> DataFrame:
    """Users active on or before ``day`` but not in its last ``days`` days."""
    s = _src(spark, source)
    d = to_date(day)
    window_start = d - dt.timedelta(days=days - 1)

    def dates(raw: DataFrame, extra=None) -> DataFrame:
        cond = on_or_before_day("event_timestamp", d) & F.col("user_id").isNotNull()
        if extra is not None:
            cond = cond & extra
        return raw.where(cond).select("user_id", F.to_date("event_timestamp").alias("d"))

    act = (dates(s.deposits).unionByName(dates(s.withdrawals))
           .unionByName(dates(s.events, F.col("event_name") == feeds.LOGIN)))
    last = act.groupBy("user_id").agg(F.max("d").alias("last_activity_date"))
    return last.where(F.col("last_activity_date") < F.lit(window_start))


def deposit_count_crossing(spark: SparkSession, source, n: int = 5) -> DataFrame:
    """The first day on which a user's deposit count exceeded ``n``.

    Deposits are first counted per (user, day); the running count then runs
    over at most one row per calendar day of each user.
    """
    s = _src(spark, source)
    per_day = (feeds.deposits(s.deposits).groupBy("user_id", "transaction_date")
               .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("user_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_day.withColumn("cum", F.sum("c").over(w))
    return cum.where(F.col("cum") > n).groupBy("user_id").agg(
        F.min("transaction_date").alias("qualified_on"))


def user_activity_summary(spark: SparkSession, source) -> DataFrame:
    """One row per listed user: deposit, withdrawal and login counts and the
    latest transaction and login.

    The listed users and every feed are unioned and reduced by one
    aggregate keyed on the user, instead of a chain of outer joins.
    """
    s = _src(spark, source)
    zero_ts = F.lit(None).cast("timestamp_ntz")
    zero_d = F.lit(None).cast("date")
    listed = s.users.select("user_id", F.lit(1).alias("listed"), F.lit(0).alias("dep"),
                            F.lit(0).alias("wd"), F.lit(0).alias("lg"),
                            zero_ts.alias("tx_at"), zero_d.alias("login_d"))
    dep = feeds.deposits(s.deposits).select("user_id", F.lit(0).alias("listed"), F.lit(1).alias("dep"),
                                            F.lit(0).alias("wd"), F.lit(0).alias("lg"),
                                            F.col("event_timestamp").alias("tx_at"), zero_d.alias("login_d"))
    wd = feeds.withdrawals(s.withdrawals).select("user_id", F.lit(0).alias("listed"), F.lit(0).alias("dep"),
                                                 F.lit(1).alias("wd"), F.lit(0).alias("lg"),
                                                 F.col("event_timestamp").alias("tx_at"), zero_d.alias("login_d"))
    lg = feeds.logins(s.events).select("user_id", F.lit(0).alias("listed"), F.lit(0).alias("dep"),
                                       F.lit(0).alias("wd"), F.lit(1).alias("lg"),
                                       zero_ts.alias("tx_at"), F.col("event_date").alias("login_d"))
    all_rows = listed.unionByName(dep).unionByName(wd).unionByName(lg).where(F.col("user_id").isNotNull())
    agg = all_rows.groupBy("user_id").agg(
        F.max("listed").alias("listed"),
        F.sum("dep").cast("bigint").alias("deposits"),
        F.sum("wd").cast("bigint").alias("withdrawals"),
        F.sum("lg").cast("bigint").alias("logins"),
        F.max("tx_at").alias("last_transaction_at"),
        F.max("login_d").alias("last_login"))
    return agg.where(F.col("listed") == 1).drop("listed")


# --------------------------------------------------------------------------
# Level history
# --------------------------------------------------------------------------

def rank_user_levels(spark: SparkSession, source) -> DataFrame:
    """Each level record's position newest first within user and jurisdiction."""
    s = _src(spark, source)
    return history.rank_levels(feeds.level_records(s.levels)).select(
        "user_id", "jurisdiction", "level", "event_timestamp", "rnum")


def user_level_intervals(spark: SparkSession, source) -> DataFrame:
    """Level history as validity intervals, the last one marked current."""
    s = _src(spark, source)
    return history.intervals(feeds.level_records(s.levels))


def level_transitions(spark: SparkSession, source) -> DataFrame:
    """Counts of level changes between consecutive records."""
    s = _src(spark, source)
    return history.transitions(feeds.level_records(s.levels))


def level_distribution(spark: SparkSession, source) -> DataFrame:
    """Users at each current level in each jurisdiction."""
    s = _src(spark, source)
    latest = history.latest_level(feeds.level_records(s.levels))
    return latest.groupBy("jurisdiction", "level").agg(F.count_distinct("user_id").alias("users"))


def multi_jurisdiction_users(spark: SparkSession, source) -> DataFrame:
    """Users with level records in more than one jurisdiction.

    The distinct (user, jurisdiction) pairs are formed first, so the list
    built per user is bounded by the number of jurisdictions.
    """
    s = _src(spark, source)
    pairs = feeds.level_records(s.levels).select("user_id", "jurisdiction").distinct()
    per_user = pairs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("jurisdictions"),
        F.array_join(F.array_sort(F.collect_list("jurisdiction")), ",").alias("jurisdiction_list"))
    return per_user.where(F.col("jurisdictions") > 1)


def level_snapshot_month_end(spark: SparkSession, source, first: str = "2024-01",
                             last: str = "2024-06") -> DataFrame:
    """Each user's level per jurisdiction at the end of every month."""
    s = _src(spark, source)
    f = dt.date.fromisoformat(first + "-01") if len(first) == 7 else to_date(first)
    l_ = dt.date.fromisoformat(last + "-01") if len(last) == 7 else to_date(last)
    return history.snapshot_month_end(feeds.level_records(s.levels), f, l_)


def deposit_level_at_time(spark: SparkSession, source) -> DataFrame:
    """Each deposit with the level record in effect when it happened."""
    s = _src(spark, source)
    dep = feeds.deposits(s.deposits).select(
        "deposit_id", "tx_status", "event_timestamp", "user_id", "amount", "currency")
    out = history.level_at_time(dep, feeds.level_records(s.levels))
    return out.select("deposit_id", "tx_status", "event_timestamp", "user_id", "amount", "currency",
                      "level", "jurisdiction")


# --------------------------------------------------------------------------
# Feeds
# --------------------------------------------------------------------------

COMBINED_COLUMNS = ["deposit_id", "withdrawal_id", "event_timestamp", "user_id", "amount", "currency",
                    "tx_status", "network", "address", "tx_hash", "transaction_type"]


def combined_transaction_feed(spark: SparkSession, source) -> DataFrame:
    """Deduplicated, labelled deposits and withdrawals aligned by name."""
    s = _src(spark, source)
    tx = feeds.transactions(s.deposits, s.withdrawals)
    cols = [F.col(c) if c in tx.columns else F.lit(None).alias(c) for c in COMBINED_COLUMNS]
    return tx.select(*cols)


def read_incremental_batch(spark: SparkSession, source, mark: str | dt.datetime | None = "2024-06-01 00:00:00",
                           table: str = "deposit_sample_data") -> DataFrame:
    """Source rows strictly newer than ``mark`` (the epoch when none)."""
    from ..functions.columns import newer_than
    s = _src(spark, source)
    return s.table(table).where(newer_than("event_timestamp", mark))


def network_failure_rates(spark: SparkSession, source) -> DataFrame:
    """Daily health of each payment rail: transactions per type, network and
    day, how many failed or were cancelled, and that share.

    Copies count once, as everywhere; statuses compare exactly.
    """
    s = _src(spark, source)
    tx = feeds.transactions_narrow(s.deposits, s.withdrawals,
                                   ["transaction_type", "network", "transaction_date", "tx_status"])
    failed = F.col("tx_status").isin("failed", "cancelled")
    return (tx.groupBy("transaction_date", "transaction_type", "network")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count(F.when(failed, 1)).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("transactions")))


def level_upgrade_latency(spark: SparkSession, source) -> DataFrame:
    """How long users take to move up a level: for consecutive records of a
    user and jurisdiction where the level rises, the hours between them,
    summarised per (jurisdiction, from_level, to_level)."""
    s = _src(spark, source)
    ups = (history.consecutive(feeds.level_records(s.levels))
           .where(F.col("level") > F.col("from_level"))
           .withColumn("hours", F.expr("timestampdiff(MICROSECOND, from_timestamp, event_timestamp)") / 3.6e9))
    return ups.groupBy("jurisdiction", "from_level", F.col("level").alias("to_level")).agg(
        F.count(F.lit(1)).alias("upgrades"), F.avg("hours").alias("avg_hours"),
        F.min("hours").alias("min_hours"), F.max("hours").alias("max_hours"))


def first_login_to_first_deposit(spark: SparkSession, source) -> DataFrame:
    """Activation by month of first login: users who logged in for the first
    time that month, how many deposited at or after that first login, the
    share, and the mean days from first login to that first deposit.

    Deposits after the day of the first login count by their day's first one, so
    a busy account brings one row per day; only those of that day itself are
    compared one by one, and they are spread by user and day.
    """
    s = _src(spark, source)
    first_login = (feeds.logins(s.events).where(F.col("user_id").isNotNull())
                   .groupBy("user_id").agg(F.min("event_timestamp").alias("first_login_at")))
    dep = s.deposits.where(usable_time() & F.col("user_id").isNotNull()).select(
        "user_id", "event_timestamp", F.to_date("event_timestamp").alias("day"))
    same_day = (dep.join(first_login.withColumn("day", F.to_date("first_login_at")), ["user_id", "day"])
                .where(F.col("event_timestamp") >= F.col("first_login_at")).select("user_id", "event_timestamp"))
    later = (dep.groupBy("user_id", "day").agg(F.min("event_timestamp").alias("event_timestamp"))
             .join(first_login, "user_id").where(F.col("day") > F.to_date("first_login_at"))
             .select("user_id", "event_timestamp"))
    first_dep = same_day.union(later).groupBy("user_id").agg(F.min("event_timestamp").alias("first_deposit_at"))
    users = first_login.join(first_dep, "user_id", "left").select(
        F.trunc(F.to_date("first_login_at"), "month").alias("cohort_month"),
        F.datediff(F.to_date("first_deposit_at"), F.to_date("first_login_at")).alias("days"))
    return users.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("users"), F.count("days").alias("converted"),
        (F.count("days") / F.count(F.lit(1))).alias("conversion_rate"),
        F.avg("days").alias("avg_days_to_deposit"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the five source tables, written the
# direct way (whole-group windows, brute-force joins). The tests compare the
# jobs above with these; parameters are the jobs' defaults. Estimating jobs
# have no statement here: their tests check the stated error bounds.
# --------------------------------------------------------------------------


_TX_SQL = _FEEDS_SQL + """,
     tx AS (SELECT deposit_id AS id, event_timestamp, user_id, amount, currency, tx_status,
                   'Deposit' AS transaction_type FROM dep
            UNION ALL
            SELECT withdrawal_id, event_timestamp, user_id, amount, currency, tx_status,
                   'Withdrawal' FROM wd)
"""

DAILY_ACTIVE_USERS_SQL = _TX_SQL + """
SELECT CAST(event_timestamp AS DATE) AS transaction_date, count(DISTINCT user_id) AS active_users
FROM tx GROUP BY 1
"""

DAILY_UNIQUE_CURRENCIES_SQL = _TX_SQL + """
SELECT CAST(event_timestamp AS DATE) AS transaction_date, transaction_type,
       count(DISTINCT currency) AS unique_currencies
FROM tx GROUP BY 1, 2
"""

DAILY_DEPOSIT_TOTALS_SQL = _FEEDS_SQL + """
SELECT CAST(event_timestamp AS DATE) AS transaction_date, currency, count(*) AS deposits,
       sum(amount) AS total_amount
FROM dep GROUP BY 1, 2
"""

STATUS_BREAKDOWN_DAILY_SQL = _TX_SQL + """
SELECT CAST(event_timestamp AS DATE) AS transaction_date, transaction_type, tx_status,
       count(*) AS transactions
FROM tx GROUP BY 1, 2, 3
"""

DEPOSIT_TOTALS_ROLLUP_SQL = _FEEDS_SQL + """
SELECT currency, year, quarter, month, count(*) AS deposits, sum(amount) AS total_amount
FROM (SELECT currency, amount,
             CAST(year(event_timestamp) AS INT) AS year,
             CAST(quarter(event_timestamp) AS INT) AS quarter,
             CAST(month(event_timestamp) AS INT) AS month
      FROM dep WHERE currency IS NOT NULL) t
GROUP BY GROUPING SETS ((currency, year, quarter, month), (currency, year, quarter),
                        (currency, year), (currency))
"""

MONTHLY_ACTIVE_USERS_SQL = _TX_SQL + """
SELECT month, count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN kind = 'tx' THEN user_id END) AS transacting_users,
       count(DISTINCT CASE WHEN kind = 'login' THEN user_id END) AS login_users
FROM (SELECT user_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS month, 'tx' AS kind FROM tx
      UNION ALL
      SELECT user_id, CAST(date_trunc('month', event_timestamp) AS DATE), 'login' FROM lg) a
WHERE user_id IS NOT NULL
GROUP BY month
"""

DAILY_EVENT_COUNTS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS event_date, event_name, platform, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM event_sample WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00'
GROUP BY 1, 2, 3
"""

LOGINS_BY_HOUR_SQL = _FEEDS_SQL + """
SELECT CAST(hour(event_timestamp) AS INT) AS hour, count(*) AS logins, count(DISTINCT user_id) AS users
FROM lg GROUP BY 1
"""

DEPOSIT_MEDIAN_PER_CURRENCY_SQL = _FEEDS_SQL + """
SELECT currency, count(*) AS n, CAST(median(amount) AS DOUBLE) AS median_amount
FROM dep WHERE currency IS NOT NULL AND amount IS NOT NULL GROUP BY currency
"""

TOP_DEPOSITORS_PER_CURRENCY_SQL = _FEEDS_SQL + """
SELECT currency, CAST(rnk AS INT) AS rnk, user_id, total_amount FROM (
  SELECT currency, user_id, total_amount,
         row_number() OVER (PARTITION BY currency ORDER BY total_amount DESC, user_id ASC) AS rnk
  FROM (SELECT currency, user_id, sum(amount) AS total_amount FROM dep
        WHERE currency IS NOT NULL AND user_id IS NOT NULL
        GROUP BY 1, 2 HAVING sum(amount) IS NOT NULL) t) r
WHERE rnk <= 10
"""

APPROX_TOP_EVENT_USERS_SQL = """
SELECT user_id, count(*) AS est_events FROM event_sample
WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' AND user_id IS NOT NULL
GROUP BY user_id ORDER BY est_events DESC, user_id ASC LIMIT 20
"""

NET_FLOW_BY_USER_CURRENCY_SQL = _TX_SQL + """
SELECT user_id, currency,
       coalesce(sum(CASE WHEN transaction_type = 'Deposit' THEN amount END), 0) AS deposited,
       coalesce(sum(CASE WHEN transaction_type = 'Withdrawal' THEN amount END), 0) AS withdrawn,
       coalesce(sum(CASE WHEN transaction_type = 'Deposit' THEN amount END), 0)
         - coalesce(sum(CASE WHEN transaction_type = 'Withdrawal' THEN amount END), 0) AS net
FROM tx WHERE tx_status = 'complete' AND user_id IS NOT NULL
GROUP BY user_id, currency
"""

WITHDRAWALS_EXCEEDING_DEPOSITS_SQL = _TX_SQL + """
SELECT * FROM (
  SELECT user_id, currency,
         coalesce(sum(CASE WHEN transaction_type = 'Deposit' THEN amount END), 0) AS deposited,
         coalesce(sum(CASE WHEN transaction_type = 'Withdrawal' THEN amount END), 0) AS withdrawn
  FROM tx WHERE tx_status = 'complete' AND user_id IS NOT NULL AND currency IS NOT NULL
  GROUP BY user_id, currency) t
WHERE withdrawn > deposited
"""

RUNNING_BALANCE_SQL = _TX_SQL + """
SELECT transaction_type, id, event_timestamp, user_id, currency, amount,
       sum(CASE WHEN transaction_type = 'Deposit' THEN amount ELSE -amount END)
         OVER (PARTITION BY user_id, currency ORDER BY event_timestamp
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
FROM tx WHERE tx_status = 'complete' AND user_id IS NOT NULL AND amount IS NOT NULL
"""

QUICK_TURNAROUND_WITHDRAWALS_SQL = _FEEDS_SQL + """
SELECT w.withdrawal_id, w.user_id, w.currency, w.event_timestamp AS withdrawal_at, w.amount,
       max(d.event_timestamp) AS last_deposit_at,
       CAST(floor((epoch_us(w.event_timestamp) - epoch_us(max(d.event_timestamp))) / 60000000) AS BIGINT)
         AS minutes
FROM wd w JOIN dep d
  ON d.user_id = w.user_id AND d.currency = w.currency
 AND d.event_timestamp <= w.event_timestamp
 AND d.event_timestamp >= w.event_timestamp - INTERVAL 24 HOUR
WHERE w.tx_status = 'complete' AND d.tx_status = 'complete'
GROUP BY w.withdrawal_id, w.user_id, w.currency, w.event_timestamp, w.amount
"""

FIRST_DEPOSIT_PER_USER_SQL = _FEEDS_SQL + """
SELECT user_id, min(event_timestamp) AS first_deposit_at,
       min(CASE WHEN tx_status = 'complete' THEN event_timestamp END) AS first_complete_at,
       count(*) AS deposits
FROM dep WHERE user_id IS NOT NULL GROUP BY user_id
"""

MONTHLY_DEPOSITOR_COHORTS_SQL = _FEEDS_SQL + """,
     m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS am
           FROM dep WHERE user_id IS NOT NULL),
     c AS (SELECT user_id, min(am) AS cm FROM m GROUP BY user_id)
SELECT c.cm AS cohort_month, m.am AS activity_month, count(*) AS users
FROM m JOIN c ON m.user_id = c.user_id GROUP BY 1, 2
"""

DORMANT_USERS_SQL = _TX_SQL + """
SELECT user_id, max(d) AS last_activity_date FROM (
  SELECT user_id, CAST(event_timestamp AS DATE) AS d FROM tx
  UNION ALL SELECT user_id, CAST(event_timestamp AS DATE) FROM lg) a
WHERE user_id IS NOT NULL AND d <= DATE '2024-06-30'
GROUP BY user_id HAVING max(d) < DATE '2024-06-01'
"""

DEPOSIT_COUNT_CROSSING_SQL = _FEEDS_SQL + """
SELECT user_id, min(d) AS qualified_on FROM (
  SELECT user_id, CAST(event_timestamp AS DATE) AS d,
         count(*) OVER (PARTITION BY user_id ORDER BY CAST(event_timestamp AS DATE)
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM dep) t
WHERE cum > 5 GROUP BY user_id
"""

USER_ACTIVITY_SUMMARY_SQL = _TX_SQL + """
SELECT u.user_id,
       (SELECT count(*) FROM tx WHERE tx.user_id = u.user_id AND transaction_type = 'Deposit') AS deposits,
       (SELECT count(*) FROM tx WHERE tx.user_id = u.user_id AND transaction_type = 'Withdrawal')
         AS withdrawals,
       (SELECT count(*) FROM lg WHERE lg.user_id = u.user_id) AS logins,
       (SELECT max(event_timestamp) FROM tx WHERE tx.user_id = u.user_id) AS last_transaction_at,
       (SELECT max(CAST(event_timestamp AS DATE)) FROM lg WHERE lg.user_id = u.user_id) AS last_login
FROM (SELECT DISTINCT user_id FROM user_id_sample) u
"""

RANK_USER_LEVELS_SQL = _FEEDS_SQL + """
SELECT user_id, jurisdiction, level, event_timestamp,
       CAST(row_number() OVER (PARTITION BY user_id, jurisdiction
                               ORDER BY event_timestamp DESC, level DESC NULLS LAST) AS INT) AS rnum
FROM lv
"""

USER_LEVEL_INTERVALS_SQL = _FEEDS_SQL + """
SELECT user_id, jurisdiction, level, event_timestamp AS valid_from,
       lead(event_timestamp) OVER w AS valid_to,
       lead(event_timestamp) OVER w IS NULL AND row_number() OVER w = count(*) OVER (PARTITION BY user_id, jurisdiction)
         AS is_current
FROM lv
WINDOW w AS (PARTITION BY user_id, jurisdiction ORDER BY event_timestamp, level NULLS FIRST)
"""

LEVEL_TRANSITIONS_SQL = _FEEDS_SQL + """
SELECT jurisdiction, from_level, to_level, count(*) AS transitions FROM (
  SELECT jurisdiction, level AS to_level,
         lag(level) OVER (PARTITION BY user_id, jurisdiction ORDER BY event_timestamp, level NULLS FIRST)
           AS from_level,
         row_number() OVER (PARTITION BY user_id, jurisdiction ORDER BY event_timestamp, level NULLS FIRST)
           AS pos
  FROM lv) t
WHERE pos > 1
GROUP BY 1, 2, 3
"""

LEVEL_DISTRIBUTION_SQL = _FEEDS_SQL + """
SELECT jurisdiction, level, count(DISTINCT user_id) AS users FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, jurisdiction
                               ORDER BY event_timestamp DESC, level DESC NULLS LAST) AS rn
  FROM lv) t
WHERE rn = 1 GROUP BY 1, 2
"""

MULTI_JURISDICTION_USERS_SQL = _FEEDS_SQL + """
SELECT user_id, count(DISTINCT jurisdiction) AS jurisdictions,
       string_agg(DISTINCT jurisdiction, ',' ORDER BY jurisdiction) AS jurisdiction_list
FROM lv GROUP BY user_id HAVING count(DISTINCT jurisdiction) > 1
"""

LEVEL_SNAPSHOT_MONTH_END_SQL = _FEEDS_SQL + """,
     mo AS (SELECT CAST(m AS DATE) AS month
            FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) t(m))
SELECT month, user_id, jurisdiction, level FROM (
  SELECT mo.month, lv.user_id, lv.jurisdiction, lv.level,
         row_number() OVER (PARTITION BY mo.month, lv.user_id, lv.jurisdiction
                            ORDER BY lv.event_timestamp DESC, lv.level DESC NULLS LAST) AS rn
  FROM mo JOIN lv ON lv.event_timestamp < mo.month + INTERVAL 1 MONTH) t
WHERE rn = 1
"""

DEPOSIT_LEVEL_AT_TIME_SQL = _FEEDS_SQL + """
SELECT deposit_id, tx_status, event_timestamp, user_id, amount, currency, level, jurisdiction FROM (
  SELECT d.deposit_id, d.tx_status, d.event_timestamp, d.user_id, d.amount, d.currency,
         l.level, l.jurisdiction,
         row_number() OVER (PARTITION BY d.deposit_id, d.tx_status
                            ORDER BY l.event_timestamp DESC NULLS LAST, l.level DESC NULLS LAST,
                                     l.jurisdiction ASC) AS rn
  FROM dep d LEFT JOIN lv l ON l.user_id = d.user_id AND l.event_timestamp <= d.event_timestamp) t
WHERE rn = 1
"""

COMBINED_TRANSACTION_FEED_SQL = _FEEDS_SQL + """
SELECT deposit_id, CAST(NULL AS BIGINT) AS withdrawal_id, event_timestamp, user_id, amount, currency,
       tx_status, network, CAST(NULL AS VARCHAR) AS address, CAST(NULL AS VARCHAR) AS tx_hash,
       'Deposit' AS transaction_type FROM dep
UNION ALL
SELECT NULL, withdrawal_id, event_timestamp, user_id, amount, currency, tx_status, network, address,
       tx_hash, 'Withdrawal' FROM wd
"""

READ_INCREMENTAL_BATCH_SQL = """
SELECT * FROM deposit_sample_data WHERE event_timestamp > TIMESTAMP '2024-06-01 00:00:00'
"""


def shared_address_clusters(spark: SparkSession, source) -> DataFrame:
    """Users linked directly or through others by withdrawing to the same
    address, for clusters of two or more users.

    Every withdrawal row counts, whatever its status or time.
    """
    from ..operators.graph import bipartite_components
    s = _src(spark, source)
    comps = bipartite_components(s.withdrawals.select("user_id", "address"), "user_id", "address")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comps.join(sizes, "component").where(F.col("cluster_size") >= 2)
            .select("user_id", F.col("component").alias("cluster_id"), "cluster_size"))


SHARED_ADDRESS_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT user_id, address FROM withdrawals_sample
  WHERE user_id IS NOT NULL AND address IS NOT NULL),
links AS (
  SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM e a JOIN e b ON a.address = b.address),
reach(u, v) AS (
  SELECT u, v FROM links
  UNION
  SELECT r.u, l.v FROM reach r JOIN links l ON r.v = l.u),
comp AS (SELECT u AS user_id, min(v) AS cluster_id FROM reach GROUP BY u),
sized AS (SELECT cluster_id, count(*) AS cluster_size FROM comp GROUP BY cluster_id)
SELECT c.user_id, c.cluster_id, s.cluster_size FROM comp c JOIN sized s USING (cluster_id)
WHERE s.cluster_size >= 2
"""

NETWORK_FAILURE_RATES_SQL = """
WITH tx AS (
  SELECT event_timestamp, network, tx_status, 'Deposit' AS transaction_type
  FROM (SELECT DISTINCT * FROM deposit_sample_data
        WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00') d
  UNION ALL
  SELECT event_timestamp, network, tx_status, 'Withdrawal'
  FROM (SELECT DISTINCT * FROM withdrawals_sample
        WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00') w)
SELECT CAST(event_timestamp AS DATE) AS transaction_date, transaction_type, network,
       count(*) AS transactions,
       count(*) FILTER (WHERE tx_status IN ('failed', 'cancelled')) AS failed,
       CAST(count(*) FILTER (WHERE tx_status IN ('failed', 'cancelled')) AS DOUBLE) / count(*) AS failure_rate
FROM tx GROUP BY 1, 2, 3
"""

LEVEL_UPGRADE_LATENCY_SQL = _FEEDS_SQL + """,
     seq AS (SELECT jurisdiction, level,
                    lag(level) OVER w AS from_level,
                    lag(event_timestamp) OVER w AS from_ts, event_timestamp
             FROM lv WINDOW w AS (PARTITION BY user_id, jurisdiction
                                  ORDER BY event_timestamp, level NULLS FIRST))
SELECT jurisdiction, from_level, level AS to_level, count(*) AS upgrades,
       avg(epoch_us(event_timestamp) - epoch_us(from_ts)) / 3.6e9 AS avg_hours,
       min(epoch_us(event_timestamp) - epoch_us(from_ts)) / 3.6e9 AS min_hours,
       max(epoch_us(event_timestamp) - epoch_us(from_ts)) / 3.6e9 AS max_hours
FROM seq WHERE level > from_level
GROUP BY 1, 2, 3
"""

FIRST_LOGIN_TO_FIRST_DEPOSIT_SQL = _FEEDS_SQL + """,
     fl AS (SELECT user_id, min(event_timestamp) AS first_login_at FROM lg
            WHERE user_id IS NOT NULL GROUP BY user_id),
     fd AS (SELECT fl.user_id, min(d.event_timestamp) AS first_deposit_at
            FROM fl JOIN deposit_sample_data d
              ON d.user_id = fl.user_id AND d.event_timestamp >= fl.first_login_at
            WHERE d.event_timestamp > TIMESTAMP '1970-01-01 00:00:00'
            GROUP BY fl.user_id)
SELECT CAST(date_trunc('month', fl.first_login_at) AS DATE) AS cohort_month,
       count(*) AS users, count(fd.first_deposit_at) AS converted,
       CAST(count(fd.first_deposit_at) AS DOUBLE) / count(*) AS conversion_rate,
       avg(date_diff('day', CAST(fl.first_login_at AS DATE), CAST(fd.first_deposit_at AS DATE)))
         AS avg_days_to_deposit
FROM fl LEFT JOIN fd ON fl.user_id = fd.user_id
GROUP BY 1
"""
