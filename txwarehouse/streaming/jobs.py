"""Structured Streaming jobs over the source feeds.

Sources are read as file streams (new Parquet files landing in a source
folder are picked up in order). Progress lives in each query's checkpoint
folder, so a stopped job resumes where it left off, and every sink is
idempotent per micro-batch, so a batch replayed after a failure changes
nothing twice:

* warehouse sinks record the micro-batch id in the same load-log record
  that commits the rows, and skip a batch already logged;
* aggregate sinks append each micro-batch's changed keys under its id, and
  readers take the newest version of a key. A replay replaces its own files
  and nothing else, and no batch reads or rewrites older ones.

No job drops rows for lateness: there is no watermark, so state keeps
every key and a row days behind still lands in its window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..functions.columns import usable_time
from ..operators import feeds
from ..operators.sessions import join_spans, merge_spans, slot_spans
from ..plans.warehouse import (
    TRANSACTION_ORDER, EVENT_ORDER, Warehouse, fact_checks, load_calendar, load_users,
    new_work_folder,
)
from ..sources.files import DEPOSITS, EVENTS, LEVELS, WITHDRAWALS, Sources, source_path

DEFAULT_NOW = dt.datetime(2024, 7, 1)


def read_stream(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A source table as a file stream, with the schema of its current files."""
    path = source_path(folder, table)
    schema = spark.read.parquet(path).schema
    # A glob lets the same path name a single file or a folder of files.
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(glob)


def _run(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None], mode: str = "append",
         available_now: bool = True):
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(query) -> None:
    """Block until an available-now query has read everything, then stop."""
    query.awaitTermination()


# --------------------------------------------------------------------------
# Versioned sink for aggregates
# --------------------------------------------------------------------------

def store_changes(path: str, changes: DataFrame, batch_id: int) -> None:
    """Store the rows that a micro-batch changed; a replay replaces them.

    A folder belongs to one checkpoint, whose batch numbers order the versions.
    """
    changes.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def newest(spark: SparkSession, path: str, schema: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The latest version of every key stored by :func:`store_changes`, or the latest ``before`` a micro-batch."""
    rows = _read_or_empty(spark, path, f"{schema}, batch bigint")
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v")).select(*keys, "_v.*")


def compact(spark: SparkSession, path: str, target: str, schema: str, keys: list[str]) -> None:
    """Copy the latest versions alone to ``target``, to take the place of ``path``
    while its stream is stopped."""
    last = _read_or_empty(spark, path, f"{schema}, batch bigint").agg(F.max("batch")).first()[0]
    if last is not None:
        store_changes(target, newest(spark, path, schema, keys), last)


# --------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------

def _prepare_dims(wh: Warehouse, folder: str, now=None) -> None:
    now = now or dt.datetime.now()
    load_calendar(wh, now)
    load_users(wh, Sources(wh.spark, folder), now)


def _fact_sink(wh: Warehouse, folder: str, now, spec: S.TableSpec, order, mark_col: str, name: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        # The stream's id lives in its checkpoint: batch numbers of another stream are not taken for replays.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        tag = f"{name}:{stream}:{batch_id}"
        if wh.has_source_batch(tag):
            # Already committed before a restart: consume the replay, write nothing.
            batch.write.format("noop").mode("overwrite").save()
            return
        wh.commit_batch(spec, batch, order, checks, mark_col, source_batch=tag)

    def checks(staged: DataFrame) -> DataFrame | None:
        # The user list and the calendar are read only if rows refer to users or days that are new.
        if fact_checks(wh, spec)(staged).isEmpty():
            return None
        _prepare_dims(wh, folder, now)
        return fact_checks(wh, spec)(staged)
    return sink


def stream_transactions(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str,
                        files_per_trigger: int | None = None, available_now: bool = True, now=None):
    """Keep appending deposits and withdrawals to ``fact_transactions``.

    Each feed drops exact copies with streaming deduplication over all its
    columns (state keeps every row's key, so copies arriving far apart are
    still written once); rows without a real time never pass.
    """
    def feed(table: str, label: str) -> DataFrame:
        return (read_stream(spark, folder, table, files_per_trigger).where(usable_time())
                .dropDuplicates()
                .select(F.lit(None).cast("bigint").alias("transaction_id"), "user_id", "amount", "currency",
                        F.lit(label).alias("transaction_type"),
                        F.to_date("event_timestamp").alias("transaction_date"),
                        F.col("event_timestamp").alias("transaction_timestamp"), "tx_status"))
    tx = feed(DEPOSITS, feeds.DEPOSIT).unionByName(feed(WITHDRAWALS, feeds.WITHDRAWAL))
    sink = _fact_sink(wh, folder, now, S.FACT_TRANSACTIONS, TRANSACTION_ORDER, "transaction_timestamp",
                      "stream_transactions")
    return _run(tx, checkpoint, sink, available_now=available_now)


def stream_events(spark: SparkSession, folder: str, wh: Warehouse, checkpoint: str,
                  files_per_trigger: int | None = None, available_now: bool = True, now=None):
    """Keep appending events (copies kept) to ``fact_events``."""
    ev = (read_stream(spark, folder, EVENTS, files_per_trigger).where(usable_time())
          .select(F.lit(None).cast("bigint").alias("event_id"), "user_id",
                  F.col("event_name").alias("event_type"),
                  F.to_date("event_timestamp").alias("event_date"), "event_timestamp"))
    sink = _fact_sink(wh, folder, now, S.FACT_EVENTS, EVENT_ORDER, "event_timestamp", "stream_events")
    return _run(ev, checkpoint, sink, available_now=available_now)


def stream_transactions_to_warehouse(spark: SparkSession, folder: str, now=DEFAULT_NOW,
                                     root: str | None = None) -> DataFrame:
    """Stream both money feeds into a warehouse until caught up; returns
    the fact table."""
    root = root or new_work_folder(spark, "stream-warehouse")
    wh = Warehouse(spark, root)
    wh.create()
    run_until_caught_up(stream_transactions(spark, folder, wh, f"{root}/_checkpoints/transactions", now=now))
    return Warehouse(spark, root).table("fact_transactions")


def stream_events_to_warehouse(spark: SparkSession, folder: str, now=DEFAULT_NOW,
                               root: str | None = None) -> DataFrame:
    """Stream events into a warehouse until caught up; returns the fact table."""
    root = root or new_work_folder(spark, "stream-warehouse")
    wh = Warehouse(spark, root)
    wh.create()
    run_until_caught_up(stream_events(spark, folder, wh, f"{root}/_checkpoints/events", now=now))
    return Warehouse(spark, root).table("fact_events")


# --------------------------------------------------------------------------
# Live aggregates
# --------------------------------------------------------------------------

def _tx_stream(spark, folder, files_per_trigger=None, dedupe: bool = False) -> DataFrame:
    def feed(table: str, label: str) -> DataFrame:
        df = read_stream(spark, folder, table, files_per_trigger).where(usable_time())
        if dedupe:
            df = df.dropDuplicates()
        return df.select("user_id", "amount", "currency", "tx_status", "event_timestamp",
                         F.lit(label).alias("transaction_type"))
    return feed(DEPOSITS, feeds.DEPOSIT).unionByName(feed(WITHDRAWALS, feeds.WITHDRAWAL))


def _maintain(spark: SparkSession, totals: DataFrame, root: str, schema: str, keys: list[str]) -> DataFrame:
    """Run an aggregate until caught up; returns its newest totals."""
    out = f"{root}/totals"
    run_until_caught_up(_run(totals, f"{root}/_checkpoint", lambda batch, n: store_changes(out, batch, n), mode="update"))
    return newest(spark, out, schema, keys)


def stream_daily_active_users(spark: SparkSession, folder: str, root: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Daily active users maintained as transactions stream in.

    (date, user) pairs are deduplicated in the state store and counted per date.
    """
    pairs = (_tx_stream(spark, folder, files_per_trigger)
             .select(F.to_date("event_timestamp").alias("transaction_date"), "user_id")
             .dropDuplicates(["transaction_date", "user_id"]))
    counts = pairs.groupBy("transaction_date").agg(F.count("user_id").alias("active_users"))
    return _maintain(spark, counts, root or new_work_folder(spark, "stream-dau"),
                     "transaction_date date, active_users bigint", ["transaction_date"])


def stream_hourly_logins(spark: SparkSession, folder: str, root: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Logins per clock hour of event time, with distinct users.

    State holds a login count per (hour, user); the result sums them per hour.
    """
    logins = (read_stream(spark, folder, EVENTS, files_per_trigger)
              .where(usable_time() & (F.col("event_name") == feeds.LOGIN)))
    per_user = (logins.groupBy(F.window("event_timestamp", "1 hour").alias("w"), "user_id")
                .agg(F.count(F.lit(1)).alias("logins"))
                .select(F.col("w.start").alias("window_start"), "user_id", "logins"))
    stored = _maintain(spark, per_user, root or new_work_folder(spark, "stream-logins"),
                       "window_start timestamp_ntz, user_id string, logins bigint", ["window_start", "user_id"])
    return stored.groupBy("window_start").agg(F.sum("logins").alias("logins"), F.count("user_id").alias("users")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "logins", "users")


def stream_deposit_volume_sliding(spark: SparkSession, folder: str, root: str | None = None,
                                  files_per_trigger: int | None = None) -> DataFrame:
    """Deposit count and total per currency over 24-hour windows sliding
    hourly, maintained as deposits stream in (copies once).

    State holds totals per clock hour; each is added to its 24 windows on reading.
    """
    deposits = read_stream(spark, folder, DEPOSITS, files_per_trigger).where(usable_time()).dropDuplicates()
    hourly = (deposits.groupBy(F.window("event_timestamp", "1 hour").alias("w"), "currency")
              .agg(F.count(F.lit(1)).alias("deposits"), F.sum("amount").alias("total_amount"))
              .select(F.col("w.start").alias("hour"), "currency", "deposits", "total_amount"))
    stored = _maintain(spark, hourly, root or new_work_folder(spark, "stream-volume"),
                       "hour timestamp_ntz, currency string, deposits bigint, total_amount decimal(38,18)", ["hour", "currency"])
    starts = F.sequence(F.col("hour") - F.expr("INTERVAL 23 HOURS"), "hour", F.expr("INTERVAL 1 HOUR"))
    return (stored.withColumn("window_start", F.explode(starts)).groupBy("window_start", "currency")
            .agg(F.sum("deposits").alias("deposits"), F.sum("total_amount").alias("total_amount"))
            .select("window_start", "currency", (F.col("window_start") + F.expr("INTERVAL 24 HOURS")).alias("window_end"),
                    "deposits", "total_amount"))


def stream_latest_level_upsert(spark: SparkSession, folder: str, root: str | None = None,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Each user's current level per jurisdiction, kept current as level
    changes stream in; an older record never replaces a newer one."""
    latest = (feeds.level_records(read_stream(spark, folder, LEVELS, files_per_trigger)).groupBy("user_id", "jurisdiction")
              .agg(F.max_by("level", F.struct("event_timestamp", "level")).alias("level")))
    return _maintain(spark, latest, root or new_work_folder(spark, "stream-levels"),
                     "user_id string, jurisdiction string, level int", ["user_id", "jurisdiction"]).select(
        "user_id", "level", "jurisdiction")


def stream_login_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30, root: str | None = None,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Activity sessions per user, kept current as events stream in.

    New events (one per event id, deduplicated in the state store) become one span
    per user and slot of time. Each micro-batch stores its spans and reads no older
    ones. Spans are merged and joined to sessions on reading, so late events that
    extend or bridge sessions count too.
    """
    root = root or new_work_folder(spark, "stream-sessions")
    gap, key = dt.timedelta(minutes=gap_minutes), ["user_id"]
    events = (read_stream(spark, folder, EVENTS, files_per_trigger)
              .where(usable_time() & F.col("user_id").isNotNull()).select("event_id", "user_id", "event_timestamp")
              .dropDuplicates(["event_id"]))
    out = f"{root}/spans"

    def sink(batch: DataFrame, batch_id: int) -> None:
        store_changes(out, slot_spans(batch, gap, key, F.count("event_id")), batch_id)

    run_until_caught_up(_run(events, f"{root}/_checkpoint", sink))
    spans = _read_or_empty(spark, out, "user_id string, slot bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint")
    return join_spans(merge_spans(spans, key), key, gap)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


__all__ = [
    "read_stream", "store_changes", "newest", "compact", "stream_transactions", "stream_events", "stream_transactions_to_warehouse",
    "stream_events_to_warehouse", "stream_daily_active_users", "stream_hourly_logins",
    "stream_deposit_volume_sliding", "stream_latest_level_upsert", "stream_login_sessions"
]


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the final state of the live aggregates,
# computed in one pass over the whole source tables.
# --------------------------------------------------------------------------

STREAM_HOURLY_LOGINS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_timestamp) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS logins, count(DISTINCT user_id) AS users
FROM event_sample
WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' AND event_name = 'login'
GROUP BY 1, 2
"""

STREAM_DEPOSIT_VOLUME_SLIDING_SQL = """
WITH dep AS (SELECT DISTINCT * FROM deposit_sample_data
             WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00'),
     starts AS (SELECT date_trunc('hour', event_timestamp) - INTERVAL (h) HOUR AS window_start,
                       currency, amount
                FROM dep, range(24) t(h))
SELECT window_start, currency, window_start + INTERVAL 24 HOUR AS window_end,
       count(*) AS deposits, sum(amount) AS total_amount
FROM starts GROUP BY window_start, currency
"""

STREAM_LOGIN_SESSIONS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, user_id, event_timestamp FROM event_sample
            WHERE user_id IS NOT NULL AND event_timestamp > TIMESTAMP '1970-01-01 00:00:00'),
     marked AS (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                                 OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 30 MINUTE
                               THEN 1 ELSE 0 END AS start
                FROM ev WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp)),
     numbered AS (SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY event_timestamp
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
                  FROM marked)
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, s
"""
