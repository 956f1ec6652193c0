"""Data-quality jobs over the sources, run before (or instead of) a load.

They answer "what would the load do with this data?": which rows are
copies or conflicting versions, which would break a warehouse rule, which
arrived too late to ever load, and whether the columns a load needs exist
with usable types. Every check reduces rows to distinct values with counts
before joining, so hot values are absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import CALENDAR_START, EPOCH, to_date, trimmed_length, ts_literal, usable_time
from ..operators import feeds, sieve
from ..sources.files import (
    DEPOSITS, EVENTS, LEVELS, SOURCE_TABLES, USERS, WITHDRAWALS, Sources, schema_report,
)
from .warehouse import DEFAULT_NOW


def _src(spark: SparkSession, source) -> Sources:
    return Sources.of(spark, source)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Profiles and versions
# --------------------------------------------------------------------------

def source_profile(spark: SparkSession, source) -> DataFrame:
    """Per source: rows, distinct rows, missing and placeholder times, range."""
    s = _src(spark, source)
    epoch = ts_literal(EPOCH)
    parts = []
    for name in SOURCE_TABLES:
        df = s.table(name)
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
        if "event_timestamp" in df.columns:
            ts = F.col("event_timestamp")
            stats = df.agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.count(F.when(ts.isNull(), 1)).alias("null_timestamps"),
                F.count(F.when(ts == epoch, 1)).alias("placeholder_timestamps"),
                F.min(F.when(ts > epoch, ts)).alias("min_timestamp"),
                F.max(F.when(ts > epoch, ts)).alias("max_timestamp"))
        else:
            none_ts = F.lit(None).cast("timestamp_ntz")
            stats = df.agg(F.count(F.lit(1)).alias("raw_rows"),
                           F.lit(None).cast("bigint").alias("null_timestamps"),
                           F.lit(None).cast("bigint").alias("placeholder_timestamps"),
                           none_ts.alias("min_timestamp"), none_ts.alias("max_timestamp"))
        # Two one-row aggregates side by side, joined on a constant key.
        parts.append(stats.withColumn("_k", F.lit(1)).join(distinct.withColumn("_k", F.lit(1)), "_k")
                     .select(F.lit(name).alias("table_name"), "raw_rows", "distinct_rows",
                             "null_timestamps", "placeholder_timestamps", "min_timestamp",
                             "max_timestamp"))
    return _union(parts)


ID_COLUMNS = {DEPOSITS: "deposit_id", WITHDRAWALS: "withdrawal_id", EVENTS: "event_id"}


def conflicting_source_versions(spark: SparkSession, source) -> DataFrame:
    """Source ids seen in more than one differing row (e.g. pending, then
    complete), with the distinct statuses among the versions."""
    s = _src(spark, source)
    parts = []
    for name, id_col in ID_COLUMNS.items():
        df = s.table(name).distinct()
        status = (F.array_join(F.array_sort(F.collect_set("tx_status")), "|")
                  if "tx_status" in df.columns else F.lit(None).cast("string"))
        per_id = df.groupBy(F.col(id_col).alias("id")).agg(
            F.count(F.lit(1)).alias("versions"), status.alias("statuses"))
        parts.append(per_id.where(F.col("versions") > 1).select(
            F.lit(name).alias("table_name"), "id", "versions", "statuses"))
    return _union(parts)


# --------------------------------------------------------------------------
# Schema validation
# --------------------------------------------------------------------------

def validate_source_schemas(spark: SparkSession, source) -> DataFrame:
    """One row per column a load needs: the type found and whether it
    converts to the warehouse type without loss."""
    rows = schema_report(_src(spark, source))
    return spark.createDataFrame(rows, "table_name string, column_name string, found_type string, ok boolean")


# --------------------------------------------------------------------------
# Rule checks on the rows a load would write
# --------------------------------------------------------------------------

def _timed_feeds(s: Sources) -> dict[str, tuple[DataFrame, str]]:
    """Rows each fact or level load would write, with their date column."""
    tx = (s.deposits.where(usable_time()).select("user_id", "event_timestamp")
          .unionByName(s.withdrawals.where(usable_time()).select("user_id", "event_timestamp")))
    return {
        "dim_userlevel": (feeds.level_records(s.levels).select("user_id", "event_timestamp"), "effective_date"),
        "fact_transactions": (tx, "transaction_date"),
        "fact_events": (s.events.where(usable_time()).select("user_id", "event_timestamp"), "event_date"),
    }


def check_foreign_keys(spark: SparkSession, source, now=DEFAULT_NOW) -> DataFrame:
    """Values that would break a warehouse foreign key: users missing from
    the user list and dates outside the calendar (2010-01-01 to ``now``)."""
    s = _src(spark, source)
    listed = s.users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    last = to_date(now)
    parts = []
    for table, (df, date_col) in _timed_feeds(s).items():
        users = (df.where(F.col("user_id").isNotNull()).groupBy("user_id")
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .join(listed, "user_id", "left_anti"))
        parts.append(users.select(F.lit(table).alias("table_name"), F.lit("user_id").alias("column_name"),
                                  F.col("user_id").alias("value"), "row_count"))
        dates = (df.groupBy(F.to_date("event_timestamp").alias("d"))
                 .agg(F.count(F.lit(1)).alias("row_count"))
                 .where((F.col("d") < F.lit(CALENDAR_START)) | (F.col("d") > F.lit(last))))
        parts.append(dates.select(F.lit(table).alias("table_name"), F.lit(date_col).alias("column_name"),
                                  F.date_format("d", "yyyy-MM-dd").alias("value"), "row_count"))
    return _union(parts)


def check_required_values(spark: SparkSession, source) -> DataFrame:
    """Missing values in source columns that become keys or required
    columns: user ids of the user list and countries of level records."""
    s = _src(spark, source)
    parts = []
    for table, col in ((USERS, "user_id"), (LEVELS, "jurisdiction")):
        parts.append(s.table(table).agg(F.count(F.when(F.col(col).isNull(), 1)).alias("null_rows"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "null_rows"))
    return _union(parts).where(F.col("null_rows") > 0)


# Column limits in characters, per source table, as the warehouse declares them.
SOURCE_LIMITS = {
    USERS: {"user_id": 50},
    LEVELS: {"user_id": 50, "jurisdiction": 10},
    DEPOSITS: {"user_id": 50, "currency": 10, "tx_status": 20},
    WITHDRAWALS: {"user_id": 50, "currency": 10, "tx_status": 20},
    EVENTS: {"user_id": 50, "event_name": 50},
}


def check_string_lengths(spark: SparkSession, source) -> DataFrame:
    """Text values over their warehouse column's limit, trailing spaces
    ignored, among the rows a load would write."""
    s = _src(spark, source)
    rows_written = {
        USERS: s.users,
        LEVELS: s.levels.where(F.col("jurisdiction").isNotNull()),
        DEPOSITS: s.deposits.where(usable_time()),
        WITHDRAWALS: s.withdrawals.where(usable_time()),
        EVENTS: s.events.where(usable_time()),
    }
    parts = []
    for table, df in rows_written.items():
        for col, limit in SOURCE_LIMITS[table].items():
            parts.append(df.where(trimmed_length(col) > limit).groupBy(F.col(col).alias("value"))
                         .agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                 "value", "row_count"))
    return _union(parts)


# --------------------------------------------------------------------------
# Late rows
# --------------------------------------------------------------------------

# Tables that one load reads together, and so share a mark.
SHARED_MARKS = ((LEVELS,), (DEPOSITS, WITHDRAWALS), (EVENTS,))
# Where each source row's arrival is found, and the columns that name the row there.
ARRIVALS = {
    LEVELS: ("level_arrivals", ["user_id", "jurisdiction", "level", "event_timestamp"]),
    DEPOSITS: ("deposit_arrivals", ["deposit_id", "tx_status"]),
    WITHDRAWALS: ("withdrawal_arrivals", ["withdrawal_id", "tx_status"]),
    EVENTS: ("event_arrivals", ["event_id"]),
}


def nightly_marks(s: Sources, tables: tuple[str, ...], how: str = "inner") -> dict[str, DataFrame]:
    """Source rows of ``tables``, which share a mark, as nightly loads met them.

    A load runs every midnight and takes the rows that have arrived by then and
    are newer than its table's mark; the mark is the newest time among all rows
    that earlier loads could see. Adds ``arrived_at``, ``loaded_at`` (the first
    midnight after the arrival) and ``passed_by`` (the mark that load started
    from, null for the first one). Copies share their row's arrival; rows
    without a usable time or an arrival are left out. With ``how="left"`` those without an
    arrival stay, and these three columns are null.
    """
    arrived = {}
    for table in tables:
        name, keys = ARRIVALS[table]
        # As one struct, null keys equal each other and the arrivals stay as they are grouped.
        key = F.struct(*keys).alias("_key")
        arrivals = s.table(name).groupBy(key).agg(F.min("arrived_at").alias("arrived_at"))
        others = [c for c in s.table(table).columns if c not in keys]
        rows = s.table(table).where(usable_time()).select(key, *others).join(arrivals, "_key", how)
        arrived[table] = rows.select("_key.*", *others, "arrived_at").withColumn(
            "loaded_at", (F.date_trunc("day", "arrived_at") + F.expr("INTERVAL 1 DAY")).cast("timestamp_ntz"))
    newest = _union([df.select("loaded_at", "event_timestamp") for df in arrived.values()])
    # One row per night: the window over them is small at any size of the tables.
    earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = (newest.where("loaded_at is not null").groupBy("loaded_at").agg(F.max("event_timestamp").alias("newest"))
             .select("loaded_at", F.max("newest").over(earlier).alias("passed_by")))
    return {table: df.join(F.broadcast(marks), "loaded_at", how) for table, df in arrived.items()}


def taken_nightly(s: Sources, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    """Source rows of ``tables``, which share a mark, that nightly loads took (see :func:`nightly_marks`).

    Only keys and times meet the arrivals. They tell which rows were not taken, usually few.
    """
    keys = {t: list(dict.fromkeys([*ARRIVALS[t][1], "event_timestamp"])) for t in tables}
    narrow = Sources(s.spark, frames={t: s.table(t).select(*keys[t]) for t in tables} | {ARRIVALS[t][0]: s.table(ARRIVALS[t][0]) for t in tables})
    taken = {}
    for table, rows in nightly_marks(narrow, tables, "left").items():
        left_out = rows.where("loaded_at is null or event_timestamp <= passed_by").select(*keys[table]).distinct().checkpoint(eager=True)
        taken[table] = sieve.left_anti(s.table(table).where(usable_time()), left_out, keys[table])
    return taken


def late_rows_skipped(spark: SparkSession, source) -> DataFrame:
    """Source rows that nightly loads never took, because they came too late.

    See :func:`nightly_marks`; ``hours_behind`` says how far behind the mark a
    row was.
    """
    s = _src(spark, source)
    parts = []
    for tables in SHARED_MARKS:
        for table, rows in nightly_marks(s, tables).items():
            parts.append(rows.where("event_timestamp <= passed_by").select(
                F.lit(table).alias("table_name"),
                F.col(ID_COLUMNS[table]).cast("bigint").alias("id") if table in ID_COLUMNS else F.lit(None).cast("bigint").alias("id"),
                "user_id", "event_timestamp", "arrived_at", "loaded_at", "passed_by",
                (F.expr("timestampdiff(MICROSECOND, event_timestamp, passed_by)") / 3.6e9).alias("hours_behind")))
    return _union(parts)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the five source tables; the tests
# compare the jobs above with these statements.
# --------------------------------------------------------------------------

def _profile_sql(table: str, timed: bool) -> str:
    if not timed:
        return (f"SELECT '{table}' AS table_name, count(*) AS raw_rows, "
                f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d) AS distinct_rows, "
                "CAST(NULL AS BIGINT) AS null_timestamps, CAST(NULL AS BIGINT) AS placeholder_timestamps, "
                "CAST(NULL AS TIMESTAMP) AS min_timestamp, CAST(NULL AS TIMESTAMP) AS max_timestamp "
                f"FROM {table}")
    epoch = "TIMESTAMP '1970-01-01 00:00:00'"
    return (f"SELECT '{table}', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d), "
            "count(*) FILTER (WHERE event_timestamp IS NULL), "
            f"count(*) FILTER (WHERE event_timestamp = {epoch}), "
            f"min(event_timestamp) FILTER (WHERE event_timestamp > {epoch}), "
            f"max(event_timestamp) FILTER (WHERE event_timestamp > {epoch}) FROM {table}")


SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(t, t != USERS) for t in SOURCE_TABLES)

CONFLICTING_SOURCE_VERSIONS_SQL = """
SELECT 'deposit_sample_data' AS table_name, deposit_id AS id, count(*) AS versions,
       string_agg(DISTINCT tx_status, '|' ORDER BY tx_status) AS statuses
FROM (SELECT DISTINCT * FROM deposit_sample_data) d GROUP BY deposit_id HAVING count(*) > 1
UNION ALL
SELECT 'withdrawals_sample', withdrawal_id, count(*), string_agg(DISTINCT tx_status, '|' ORDER BY tx_status)
FROM (SELECT DISTINCT * FROM withdrawals_sample) w GROUP BY withdrawal_id HAVING count(*) > 1
UNION ALL
SELECT 'event_sample', event_id, count(*), CAST(NULL AS VARCHAR)
FROM (SELECT DISTINCT * FROM event_sample) e GROUP BY event_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = """
WITH listed AS (SELECT DISTINCT user_id FROM user_id_sample WHERE user_id IS NOT NULL),
rows_written AS (
  SELECT 'dim_userlevel' AS t, 'effective_date' AS dc, user_id, event_timestamp FROM user_level_sample
  WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' AND jurisdiction IS NOT NULL
  UNION ALL
  SELECT 'fact_transactions', 'transaction_date', user_id, event_timestamp FROM deposit_sample_data
  WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00'
  UNION ALL
  SELECT 'fact_transactions', 'transaction_date', user_id, event_timestamp FROM withdrawals_sample
  WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00'
  UNION ALL
  SELECT 'fact_events', 'event_date', user_id, event_timestamp FROM event_sample
  WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00')
SELECT t AS table_name, 'user_id' AS column_name, user_id AS value, count(*) AS row_count
FROM rows_written WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM listed)
GROUP BY 1, 2, 3
UNION ALL
SELECT t, dc, strftime(CAST(event_timestamp AS DATE), '%Y-%m-%d'), count(*)
FROM rows_written
WHERE CAST(event_timestamp AS DATE) < DATE '2010-01-01' OR CAST(event_timestamp AS DATE) > DATE '2024-07-01'
GROUP BY 1, 2, 3
"""

CHECK_REQUIRED_VALUES_SQL = """
SELECT * FROM (
  SELECT 'user_id_sample' AS table_name, 'user_id' AS column_name,
         count(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM user_id_sample
  UNION ALL
  SELECT 'user_level_sample', 'jurisdiction', count(*) FILTER (WHERE jurisdiction IS NULL)
  FROM user_level_sample) t
WHERE null_rows > 0
"""


def _length_sql(table: str, col: str, limit: int, where: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS value, count(*) AS row_count "
            f"FROM {table} WHERE {where} AND length(rtrim({col}, ' ')) > {limit} GROUP BY {col}")


_WRITTEN = {
    USERS: "TRUE",
    LEVELS: "jurisdiction IS NOT NULL",
    DEPOSITS: "event_timestamp > TIMESTAMP '1970-01-01 00:00:00'",
    WITHDRAWALS: "event_timestamp > TIMESTAMP '1970-01-01 00:00:00'",
    EVENTS: "event_timestamp > TIMESTAMP '1970-01-01 00:00:00'",
}

CHECK_STRING_LENGTHS_SQL = "\nUNION ALL\n".join(
    _length_sql(t, c, n, _WRITTEN[t]) for t, limits in SOURCE_LIMITS.items() for c, n in limits.items())
