"""How users behave over time: rolling activity, funnels, sessions and level progress."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import between_days, on_or_before_day, to_date, usable_time
from ..operators import feeds, ordered
from ..operators.sessions import MICROS, micros, sessionize
from ..sources.files import Sources
from .answers import _FEEDS_SQL
from .warehouse import new_work_folder

# --------------------------------------------------------------------------
# Weekly and monthly active users
# --------------------------------------------------------------------------

SKETCH_SIZE = 14  # 2 ** 14 hashes: exact up to there, then within 5% (over six standard errors)
WINDOWS = {"active_7_days": 7, "active_30_days": 30}


def add_active_users(spark: SparkSession, source, store: str, first: dt.date | str, last: dt.date | str) -> None:
    """Add one sketch of the users active on each day from ``first`` to ``last`` to ``store``.

    Only those days' transactions are read. Sketches of a day can be merged, so late
    transactions can be added on their own, and adding a day again changes nothing.
    """
    s = Sources.of(spark, source)
    active = [raw.where(between_days("event_timestamp", first, last)).select("event_timestamp", "user_id") for raw in (s.deposits, s.withdrawals)]
    (active[0].unionByName(active[1]).groupBy(F.to_date("event_timestamp").alias("activity_date"))
     .agg(F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
     .write.mode("append").parquet(store))


def rolling_estimates(spark: SparkSession, store: str) -> DataFrame:
    """Users active in the 7 and 30 days up to each date, from the stored sketches alone.

    Each day is sent to the windows that it belongs to, and merged there in parts.
    """
    schema = "activity_date date, users binary"
    days = spark.read.schema(schema).parquet(store).groupBy("activity_date").agg(F.theta_union_agg("users", SKETCH_SIZE).alias("users"))
    span = days.agg(F.min("activity_date").alias("first"), F.max("activity_date").alias("last"))
    dates = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("activity_date"))
    reach = days.select("users", F.posexplode(F.sequence("activity_date", F.date_add("activity_date", max(WINDOWS.values()) - 1))).alias("age", "activity_date"))
    merged = reach.groupBy("activity_date").agg(*[
        F.theta_sketch_estimate(F.theta_union_agg(F.when(F.col("age") < n, F.col("users")), SKETCH_SIZE)).alias(name) for name, n in WINDOWS.items()])
    return dates.join(merged, "activity_date", "left").select("activity_date", *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in WINDOWS])


def rolling_active_users(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Weekly and monthly active users for every day.

    Fills a store of daily sketches up to the last day but one, then adds the last day,
    as a nightly job would, and answers from the store.
    """
    s = Sources.of(spark, source)
    store = f"{root or new_work_folder(spark, 'active-users')}/days"
    ends = [raw.where(usable_time()).agg(F.min("event_timestamp"), F.max("event_timestamp")).first() for raw in (s.deposits, s.withdrawals)]
    known = [to_date(t) for e in ends for t in e if t is not None]
    if not known:
        return spark.createDataFrame([], "activity_date date, active_7_days double, active_30_days double")
    first, last = min(known), max(known)
    add_active_users(spark, s, store, first, last - dt.timedelta(days=1))
    add_active_users(spark, s, store, last, last)
    return rolling_estimates(spark, store)


# --------------------------------------------------------------------------
# From login to withdrawal
# --------------------------------------------------------------------------

STEPS = ["login", "deposit", "withdrawal"]


def deposit_funnel(spark: SparkSession, source, days: int = 7) -> DataFrame:
    """The furthest step each user reached within ``days`` of a login, and when.

    Of all logins before a deposit, the latest leaves most time. So each deposit takes
    over the latest login, and each withdrawal that of the latest deposit. Both are
    values carried along a user's history, which is cut into pieces.
    """
    s = Sources.of(spark, source)
    actions = [s.events.where(F.col("event_name") == feeds.LOGIN), s.deposits, s.withdrawals]
    rows = [raw.where(usable_time() & F.col("user_id").isNotNull()).select("user_id", "event_timestamp", F.lit(k).alias("step"))
            for k, raw in enumerate(actions)]
    moments = rows[0].unionByName(rows[1]).unionByName(rows[2]).distinct()
    order = ["event_timestamp", "step"]
    opened = ordered.last_known(moments, ["user_id"], order, {"login_at": F.when(F.col("step") == 0, F.col("event_timestamp"))})
    opened = ordered.last_known(opened, ["user_id"], order, {"paid_login_at": F.when(F.col("step") == 1, F.col("login_at"))})
    start = F.when(F.col("step") == 2, F.col("paid_login_at")).otherwise(F.col("login_at"))
    reached = opened.where(F.col("event_timestamp") <= start + F.expr(f"INTERVAL {int(days) * 24} HOURS"))
    furthest = reached.groupBy("user_id", "step").agg(F.min("event_timestamp").alias("reached_at")).groupBy("user_id").agg(
        F.max(F.struct("step", "reached_at")).alias("f"))
    return furthest.select("user_id", F.element_at(F.array(*map(F.lit, STEPS)), F.col("f.step") + 1).alias("furthest_step"), "f.reached_at")


# --------------------------------------------------------------------------
# Open sessions
# --------------------------------------------------------------------------

_MINUTE = 60_000_000


def peak_concurrent_sessions(spark: SparkSession, source, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """The most sessions open at the same moment, for each hour with an open session.

    Sessions open and close at single moments. The changes are summed along each minute
    first; then only one row per minute is ordered to add what was open before. A session
    stays open until ``gap`` after its last event.
    """
    events = Sources.of(spark, source).events.where(usable_time() & F.col("user_id").isNotNull())
    ends = F.array(F.struct(F.expr(MICROS.format("session_start")).alias("at"), F.lit(1).alias("change")),
                   F.struct((F.expr(MICROS.format("session_end")) + micros(gap)).alias("at"), F.lit(-1).alias("change")))
    changes = sessionize(events, gap).select(F.explode(ends).alias("e")).select("e.*", F.expr(f"e.at div {_MINUTE}").alias("minute"))
    # Changes at the same moment count together: the frame takes in all rows of that moment.
    so_far = F.sum("change").over(Window.partitionBy("minute").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    minutes = (changes.withColumn("open", so_far).groupBy("minute")
               .agg(F.max("open").alias("most"), F.sum("change").alias("change"), F.min("at").alias("first"))
               .withColumn("all", F.lit(0)).checkpoint(eager=True))  # ordering reads its rows twice
    minutes = ordered.running_sum(minutes, ["all"], "minute", F.col("change"), "left")
    minutes = ordered.neighbours(minutes, ["all"], ["minute"], "before", "after")
    # What was open before is still open when the minute starts, unless that very moment brings a change.
    most = F.when(F.col("first") > F.col("minute") * _MINUTE, F.greatest("most", F.lit(0))).otherwise(F.col("most"))
    hour, later = F.expr("minute div 60"), F.expr("(minute + 1) div 60")
    quiet = F.when((F.col("left") > 0) & (F.col("after.minute") > F.col("minute") + 1),
                   F.transform(F.sequence(later, F.expr("(after.minute - 1) div 60")), lambda h: F.struct(h.alias("h"), F.col("left").alias("open"))))
    busy = F.array(F.struct(hour.alias("h"), (F.col("left") - F.col("change") + most).alias("open")))
    return (minutes.select(F.explode(F.concat(busy, F.coalesce(quiet, F.slice(busy, 1, 0)))).alias("p"))
            .groupBy("p.h").agg(F.max("p.open").alias("peak_sessions")).where("peak_sessions > 0")
            .select(F.expr("timestampadd(HOUR, h, TIMESTAMP_NTZ '1970-01-01 00:00:00')").alias("hour"), "peak_sessions"))


# --------------------------------------------------------------------------
# Time until a level is reached
# --------------------------------------------------------------------------

def time_to_level(spark: SparkSession, source, level: int = 3, end: dt.date | str = "2024-06-30") -> DataFrame:
    """Share of users who reached ``level`` within a number of days of their first level record.

    A Kaplan-Meier estimate: users who haven't reached it count as long as they were
    followed, up to ``end``. Users are counted per number of days first, so the last
    step orders one row per day.
    """
    records = feeds.level_records(Sources.of(spark, source).levels.where(on_or_before_day("event_timestamp", end)))
    day = F.to_date("event_timestamp")
    users = records.groupBy("user_id").agg(F.min(day).alias("start"), F.min(F.when(F.col("level") >= level, day)).alias("reached_on"))
    last = F.coalesce("reached_on", F.lit(to_date(end)))
    per_day = users.groupBy(F.date_diff(last, "start").alias("days")).agg(F.count(F.lit(1)).alias("users"), F.count("reached_on").alias("reached"))
    later = Window.orderBy(F.desc("days"))
    at_risk = per_day.withColumn("at_risk", F.sum("users").over(later)).where("reached > 0")
    kept = F.product(1 - F.col("reached") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "reached", (1 - kept).alias("share_reached"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the source tables; the tests compare the
# jobs above with these statements.
# --------------------------------------------------------------------------

DEPOSIT_FUNNEL_SQL = _FEEDS_SQL + """
, l AS (SELECT DISTINCT user_id, event_timestamp AS t FROM event_sample
        WHERE event_name = 'login' AND user_id IS NOT NULL AND event_timestamp > TIMESTAMP '1970-01-01 00:00:00'),
d AS (SELECT dep.user_id, dep.event_timestamp AS t, max(l.t) AS login_at
      FROM dep JOIN l ON l.user_id = dep.user_id AND l.t <= dep.event_timestamp GROUP BY ALL),
w AS (SELECT wd.user_id, wd.event_timestamp AS t, max(d.login_at) AS login_at
      FROM wd JOIN d ON d.user_id = wd.user_id AND d.t <= wd.event_timestamp GROUP BY ALL),
reached AS (SELECT user_id, 0 AS step, min(t) AS t FROM l GROUP BY ALL
            UNION ALL SELECT user_id, 1, min(t) FROM d WHERE t <= login_at + INTERVAL 7 DAY GROUP BY ALL
            UNION ALL SELECT user_id, 2, min(t) FROM w WHERE t <= login_at + INTERVAL 7 DAY GROUP BY ALL)
SELECT user_id, ['login', 'deposit', 'withdrawal'][step + 1] AS furthest_step, t AS reached_at
FROM reached QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY step DESC) = 1
"""

PEAK_CONCURRENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_timestamp AS t FROM event_sample
           WHERE user_id IS NOT NULL AND event_timestamp > TIMESTAMP '1970-01-01 00:00:00'),
gaps AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE, true) AS opens FROM e),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY t) AS n FROM gaps),
s AS (SELECT min(t) AS a, max(t) + INTERVAL 30 MINUTE AS b FROM numbered GROUP BY user_id, n),
changes AS (SELECT t, sum(c) AS c FROM (SELECT a AS t, 1 AS c FROM s UNION ALL SELECT b, -1 FROM s) x GROUP BY t),
levels AS (SELECT t, lead(t) OVER (ORDER BY t) AS until, sum(c) OVER (ORDER BY t) AS n FROM changes)
SELECT h AS hour, CAST(max(n) AS BIGINT) AS peak_sessions
FROM (SELECT n, unnest(generate_series(date_trunc('hour', t), until - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
      FROM levels WHERE n > 0) x
GROUP BY h
"""

TIME_TO_LEVEL_SQL = """
WITH u AS (SELECT user_id, min(CAST(event_timestamp AS DATE)) AS a,
                  min(CAST(event_timestamp AS DATE)) FILTER (level >= 3) AS b
           FROM user_level_sample
           WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' AND event_timestamp < TIMESTAMP '2024-07-01 00:00:00'
             AND jurisdiction IS NOT NULL GROUP BY user_id),
d AS (SELECT CAST(coalesce(b, DATE '2024-06-30') - a AS INT) AS days, b IS NOT NULL AS done FROM u),
r AS (SELECT days, (SELECT count(*) FROM d x WHERE x.days >= d.days) AS at_risk, count(*) AS reached
      FROM d WHERE done GROUP BY days)
SELECT days, at_risk, reached, 1 - product(1 - reached / at_risk) OVER (ORDER BY days) AS share_reached FROM r
"""
