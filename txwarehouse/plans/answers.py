"""The ten business questions the warehouse was built to answer.

Each question takes either a loaded :class:`~txwarehouse.plans.warehouse.Warehouse`
or the source feeds, and gives the same answer from both (see
:mod:`txwarehouse.plans.records`). Parameters that analysts used to edit by
hand (days, currency, level, country, user) are arguments.

Planning notes that hold for all of them:

* Day ranges reach the scan: as timestamp filters on the sources, as partition
  filters on the warehouse.
* Distinct-count questions skip the copy removal: removing exact copies never
  changes a set of distinct values, so the whole-row shuffle is not needed.
  Counts, sums and averages over the sources keep it.
* No question joins two fact-sized inputs row by row; wherever a question
  pairs rows many-to-many, the pairs are counted per user first and only
  those counts are joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import to_date
from ..operators.feeds import DEPOSIT, WITHDRAWAL
from ..operators.history import latest_level
from .records import records_of

DEFAULT_DAY = "2024-03-15"


def active_users_on_day(spark: SparkSession, source, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Users with at least one deposit or withdrawal on ``day`` (any status)."""
    r = records_of(spark, source)
    ids = r.transactions(DEPOSIT, day, day, copies=True).select("user_id").unionByName(
        r.transactions(WITHDRAWAL, day, day, copies=True).select("user_id"))
    return ids.agg(F.count_distinct("user_id").alias("active_users"))


def _never_deposited(users: DataFrame, depositors: DataFrame) -> DataFrame:
    known = users.where(F.col("user_id").isNotNull()).distinct()
    return known.join(depositors.where(F.col("user_id").isNotNull()).distinct(), "user_id", "left_anti")


def users_without_deposit(spark: SparkSession, source) -> DataFrame:
    """How many listed users never deposited.

    Keeps ``NOT IN`` semantics: a single deposit with a null user makes the
    answer 0. The anti join shuffles both sides on user id instead of
    broadcasting every depositor, and the null check is a one-row aggregate.
    """
    r = records_of(spark, source)
    depositors = r.transactions(DEPOSIT, copies=True).select("user_id")
    flags = _never_deposited(r.users(), depositors).select(
        F.lit(1).alias("missing"), F.lit(0).alias("null_user")).unionByName(
        depositors.where(F.col("user_id").isNull()).select(F.lit(0).alias("missing"), F.lit(1).alias("null_user")))
    agg = flags.agg(F.sum("missing").alias("n"), F.max("null_user").alias("has_null"))
    return agg.select(
        F.when(F.col("has_null") == 1, F.lit(0).cast("bigint"))
        .otherwise(F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
        .alias("users_without_deposit"))


def users_without_deposit_list(spark: SparkSession, source) -> DataFrame:
    """The listed users behind :func:`users_without_deposit`."""
    r = records_of(spark, source)
    depositors = r.transactions(DEPOSIT, copies=True).select("user_id")
    # One-row guard: present only when no deposit has a null user.
    guard = depositors.agg(F.count(F.when(F.col("user_id").isNull(), 1)).alias("nulls")) \
        .where(F.col("nulls") == 0).select(F.lit(1).alias("_ok"))
    return (_never_deposited(r.users(), depositors).withColumn("_ok", F.lit(1))
            .join(F.broadcast(guard), "_ok", "left_semi").select("user_id"))


def _pair_weighted(levels_per_user: DataFrame, deposits: DataFrame, keys: list[str]) -> DataFrame:
    """Average over (deposit, level record) pairs without building the pairs.

    ``levels_per_user`` has one row per (user_id, *keys) and the number of
    matching level records ``m``, by which each user's deposit totals count.
    Whole units and fractions are multiplied apart: together, the product
    would need more digits than a decimal has.
    """
    totals = (deposits.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.sum("amount").alias("s"), F.count("amount").alias("n"), F.count(F.lit(1)).alias("deposits")))
    m, units = F.col("m").cast("decimal(18,0)"), F.col("units")
    weighted = (levels_per_user.join(totals, "user_id")
                .withColumn("units", F.floor("s").cast("decimal(20,0)"))
                .withColumn("rest", (F.col("s") - units).cast("decimal(19,18)")))
    out = weighted.groupBy(*keys).agg(
        F.sum(F.col("deposits") * F.col("m")).alias("pairs"), F.sum(F.col("n") * F.col("m")).alias("n"),
        F.sum(units * m).cast("decimal(37,18)").alias("units"), F.sum(F.col("rest") * m).cast("decimal(37,18)").alias("rest"))
    return out.withColumn("avg_deposite", F.when(F.col("n") > 0, ((units + F.col("rest")) / F.col("n")).cast("double")))


def avg_deposit_level_country(spark: SparkSession, source, level: int = 2,
                              country: str = "mx") -> DataFrame:
    """Mean deposit over every (deposit, matching level record) pair.

    A deposit counts once per level record of its user with that level and
    jurisdiction, whenever the record took effect, and currencies are mixed.
    """
    r = records_of(spark, source)
    m = (r.levels().where((F.col("level") == F.lit(level)) & (F.col("jurisdiction") == F.lit(country)))
         .groupBy("user_id").agg(F.count(F.lit(1)).alias("m")))
    # Without keys, an empty input still yields one row.
    return _pair_weighted(m, r.transactions(DEPOSIT), []).select("avg_deposite")


def avg_deposit_by_level_country(spark: SparkSession, source) -> DataFrame:
    """:func:`avg_deposit_level_country` for every jurisdiction and level."""
    r = records_of(spark, source)
    m = r.levels().groupBy("user_id", "jurisdiction", "level").agg(F.count(F.lit(1)).alias("m"))
    return _pair_weighted(m, r.transactions(DEPOSIT), ["jurisdiction", "level"]).select(
        "jurisdiction", "level", F.col("pairs").cast("bigint").alias("pairs"), "avg_deposite")


def latest_user_level(spark: SparkSession, source) -> DataFrame:
    """Newest level of each user within each jurisdiction."""
    return latest_level(records_of(spark, source).levels()).select("user_id", "level", "jurisdiction")


def frequent_depositors(spark: SparkSession, source, day: str | dt.date = DEFAULT_DAY,
                        n: int = 5) -> DataFrame:
    """Users with more than ``n`` deposits dated on or before ``day``."""
    deposits = records_of(spark, source).transactions(DEPOSIT, last=day)
    return deposits.groupBy("user_id").count().where(F.col("count") > n).select("user_id")


def _of_user(logins: DataFrame, user: str | None) -> DataFrame:
    return logins if user is None else logins.where(F.col("user_id") == F.lit(user))


def last_login(spark: SparkSession, source, user: str | None = None) -> DataFrame:
    """Date of the most recent login, for every user or only ``user``."""
    logins = _of_user(records_of(spark, source).logins(), user)
    return logins.groupBy("user_id").agg(F.max("event_date").alias("last_login"))


def login_count_between(spark: SparkSession, source, start: str | dt.date = "2024-02-01",
                        end: str | dt.date = "2024-02-29", user: str | None = None) -> DataFrame:
    """Logins per user dated from ``start`` to ``end`` inclusive; copies count."""
    logins = _of_user(records_of(spark, source).logins(to_date(start), to_date(end)), user)
    return logins.groupBy("user_id").agg(F.count(F.lit(1)).alias("login_count"))


def _currencies_on_day(spark: SparkSession, source, kind: str, day) -> DataFrame:
    return (records_of(spark, source).transactions(kind, day, day, copies=True)
            .groupBy("transaction_date").agg(F.count_distinct("currency").alias("unique_currencies")))


def deposit_currencies_on_day(spark: SparkSession, source, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Distinct currencies deposited on ``day``; no row when nothing was."""
    return _currencies_on_day(spark, source, DEPOSIT, day)


def withdrawal_currencies_on_day(spark: SparkSession, source, day: str | dt.date = DEFAULT_DAY) -> DataFrame:
    """Distinct currencies withdrawn on ``day``; no row when nothing was."""
    return _currencies_on_day(spark, source, WITHDRAWAL, day)


def deposit_total_on_day(spark: SparkSession, source, day: str | dt.date = DEFAULT_DAY,
                         currency: str = "usd") -> DataFrame:
    """Exact total deposited in ``currency`` on ``day``; no row when none."""
    deposits = records_of(spark, source).transactions(DEPOSIT, day, day).where(F.col("currency") == F.lit(currency))
    return deposits.groupBy(F.col("transaction_date").alias("date")).agg(F.sum("amount").alias("total_deposit_amount"))


QUESTIONS = (active_users_on_day, users_without_deposit, avg_deposit_level_country, latest_user_level,
             frequent_depositors, last_login, login_count_between, deposit_currencies_on_day,
             withdrawal_currencies_on_day, deposit_total_on_day)


def question_report(spark: SparkSession, source) -> DataFrame:
    """The answers to all ten questions, with their default parameters, in one table.

    ``question, user_id, jurisdiction, answer_date, value``: columns that an
    answer doesn't have are null, and a question without an answer has no row.
    """
    report = None
    for question in QUESTIONS:
        answer = question(spark, source)
        dates = [f.name for f in answer.schema if f.dataType.typeName() == "date"]
        values = [c for c in answer.columns if c not in ("user_id", "jurisdiction", *dates)]

        def column(names: list[str], kind: str, alias: str):
            return (F.col(names[0]) if names else F.lit(None)).cast(kind).alias(alias)

        rows = answer.select(F.lit(question.__name__).alias("question"),
                             *(column([c] if c in answer.columns else [], "string", c) for c in ("user_id", "jurisdiction")),
                             column(dates, "date", "answer_date"), column(values, "double", "value"))
        report = rows if report is None else report.unionByName(rows)
    return report


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the five source tables, stated the
# simple way: deduplicate, join, group. The tests compare each job above
# with its statement; parameters are the jobs' defaults.
# --------------------------------------------------------------------------

_FEEDS_SQL = """
WITH dep AS (SELECT DISTINCT * FROM deposit_sample_data
             WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00'),
     wd AS (SELECT DISTINCT * FROM withdrawals_sample
            WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00'),
     lv AS (SELECT * FROM user_level_sample
            WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' AND jurisdiction IS NOT NULL),
     lg AS (SELECT * FROM event_sample
            WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' AND event_name = 'login')
"""

ACTIVE_USERS_ON_DAY_SQL = _FEEDS_SQL + """
SELECT count(DISTINCT user_id) AS active_users
FROM (SELECT user_id, event_timestamp FROM dep UNION ALL SELECT user_id, event_timestamp FROM wd) t
WHERE CAST(event_timestamp AS DATE) = DATE '2024-03-15'
"""

USERS_WITHOUT_DEPOSIT_SQL = _FEEDS_SQL + """
SELECT count(DISTINCT user_id) AS users_without_deposit
FROM user_id_sample WHERE user_id NOT IN (SELECT user_id FROM dep)
"""

USERS_WITHOUT_DEPOSIT_LIST_SQL = _FEEDS_SQL + """
SELECT DISTINCT user_id FROM user_id_sample WHERE user_id NOT IN (SELECT user_id FROM dep)
"""

AVG_DEPOSIT_LEVEL_COUNTRY_SQL = _FEEDS_SQL + """
SELECT CAST(avg(d.amount) AS DOUBLE) AS avg_deposite
FROM dep d JOIN lv l ON d.user_id = l.user_id
WHERE l.level = 2 AND l.jurisdiction = 'mx'
"""

AVG_DEPOSIT_BY_LEVEL_COUNTRY_SQL = _FEEDS_SQL + """
SELECT l.jurisdiction, l.level, count(*) AS pairs, CAST(avg(d.amount) AS DOUBLE) AS avg_deposite
FROM dep d JOIN lv l ON d.user_id = l.user_id
GROUP BY l.jurisdiction, l.level
"""

LATEST_USER_LEVEL_SQL = _FEEDS_SQL + """
SELECT user_id, level, jurisdiction FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, jurisdiction
                               ORDER BY event_timestamp DESC, level DESC NULLS LAST) AS rn
  FROM lv) t
WHERE rn = 1
"""

FREQUENT_DEPOSITORS_SQL = _FEEDS_SQL + """
SELECT user_id FROM dep WHERE CAST(event_timestamp AS DATE) <= DATE '2024-03-15'
GROUP BY user_id HAVING count(*) > 5
"""

LAST_LOGIN_SQL = _FEEDS_SQL + """
SELECT user_id, max(CAST(event_timestamp AS DATE)) AS last_login FROM lg GROUP BY user_id
"""

LOGIN_COUNT_BETWEEN_SQL = _FEEDS_SQL + """
SELECT user_id, count(*) AS login_count FROM lg
WHERE CAST(event_timestamp AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY user_id
"""

DEPOSIT_CURRENCIES_ON_DAY_SQL = _FEEDS_SQL + """
SELECT CAST(event_timestamp AS DATE) AS transaction_date, count(DISTINCT currency) AS unique_currencies
FROM dep WHERE CAST(event_timestamp AS DATE) = DATE '2024-03-15' GROUP BY 1
"""

WITHDRAWAL_CURRENCIES_ON_DAY_SQL = _FEEDS_SQL + """
SELECT CAST(event_timestamp AS DATE) AS transaction_date, count(DISTINCT currency) AS unique_currencies
FROM wd WHERE CAST(event_timestamp AS DATE) = DATE '2024-03-15' GROUP BY 1
"""

DEPOSIT_TOTAL_ON_DAY_SQL = _FEEDS_SQL + """
SELECT CAST(event_timestamp AS DATE) AS date, sum(amount) AS total_deposit_amount
FROM dep WHERE CAST(event_timestamp AS DATE) = DATE '2024-03-15' AND currency = 'usd' GROUP BY 1
"""

_ANSWER_SQL = {
    "active_users_on_day": (ACTIVE_USERS_ON_DAY_SQL, "NULL, NULL, NULL, active_users"),
    "users_without_deposit": (USERS_WITHOUT_DEPOSIT_SQL, "NULL, NULL, NULL, users_without_deposit"),
    "avg_deposit_level_country": (AVG_DEPOSIT_LEVEL_COUNTRY_SQL, "NULL, NULL, NULL, avg_deposite"),
    "latest_user_level": (LATEST_USER_LEVEL_SQL, "user_id, jurisdiction, NULL, level"),
    "frequent_depositors": (FREQUENT_DEPOSITORS_SQL, "user_id, NULL, NULL, NULL"),
    "last_login": (LAST_LOGIN_SQL, "user_id, NULL, last_login, NULL"),
    "login_count_between": (LOGIN_COUNT_BETWEEN_SQL, "user_id, NULL, NULL, login_count"),
    "deposit_currencies_on_day": (DEPOSIT_CURRENCIES_ON_DAY_SQL, "NULL, NULL, transaction_date, unique_currencies"),
    "withdrawal_currencies_on_day": (WITHDRAWAL_CURRENCIES_ON_DAY_SQL, "NULL, NULL, transaction_date, unique_currencies"),
    "deposit_total_on_day": (DEPOSIT_TOTAL_ON_DAY_SQL, "NULL, NULL, date, total_deposit_amount"),
}
QUESTION_REPORT_SQL = """
SELECT question, CAST(user_id AS VARCHAR) AS user_id, CAST(jurisdiction AS VARCHAR) AS jurisdiction,
       CAST(answer_date AS DATE) AS answer_date, CAST(value AS DOUBLE) AS value
FROM (""" + "\nUNION ALL\n".join(
    f"SELECT '{name}', {columns} FROM ({sql}) a" for name, (sql, columns) in _ANSWER_SQL.items()) + """
) t(question, user_id, jurisdiction, answer_date, value)
"""
