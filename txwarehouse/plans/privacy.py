"""Privacy requests: replace users' ids throughout a warehouse, for good.

Every user gets one random id, the same in all tables. The pairs of old and new
ids are stored under the warehouse only while the run lasts, so a run that
stops is finished by the next one with the same new ids. What stays is a salted
digest of each old id. It tells later loads, backfills and streams to leave that
user's rows out, and it doesn't lead to the new id.

Only folders that hold a row of these users are read whole and written again.
Nothing else may read or write the warehouse meanwhile. Earlier exports,
checkpoints of streams and the sources themselves keep the old ids.
"""

from __future__ import annotations

import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import sieve
from ..operators.keys import CODEC
from ..sources.files import Sources
from .analytics import DORMANT_USERS_SQL, dormant_users
from .warehouse import DEFAULT_NOW, Warehouse, load_warehouse, new_work_folder, remove_folder, user_digest

USER_TABLES = [spec for spec in S.TABLES.values() if "user_id" in spec.columns]
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def _complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` ran to its end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def _replace_in(wh: Warehouse, spec: S.TableSpec, ids: DataFrame, copy: str) -> tuple[str, int, int]:
    """Replace the ids in one table; returns its name, its rows and the rows that now have a new id.

    The changed folders are written to ``copy`` first and from there over the old
    ones, so that a stop in between loses nothing.
    """
    spark, path, parts = wh.spark, wh.path(spec.name), spec.partition_columns
    if not _complete(spark, copy):
        # One row per folder at most, which listing the table's files brings to the driver anyway.
        touched = sieve.may_match(wh.stored(spec.name), "user_id", ids, "old_id")[0].join(ids, F.col("user_id") == F.col("old_id"), "left_semi").select(*parts).distinct().collect()
        folders = ["/".join([path, *(f"{c}={NULL_FOLDER if row[c] is None else row[c]}" for c in parts)]) for row in touched]
        rows = (spark.read.schema(spec.stored_schema).option("basePath", path).parquet(*folders) if folders
                else spark.createDataFrame([], spec.stored_schema))
        # Other users' rows go from file to file without a shuffle.
        theirs, others = sieve.may_match(rows, "user_id", ids, "old_id")
        changed = (theirs.join(ids, F.col("user_id") == F.col("old_id"), "left").withColumn("user_id", F.coalesce("new_id", "user_id"))
                   .select(*spec.stored_schema.names).repartitionByRange(S.LOAD_ID, spec.key))
        others.unionByName(changed).write.mode("overwrite").partitionBy(*parts).parquet(copy, compression=CODEC)
    (spark.read.schema(spec.stored_schema).parquet(copy).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path, compression=CODEC))
    stored = wh.table(spec.name)
    changed = sieve.may_match(stored, "user_id", ids, "new_id")[0].join(ids, F.col("user_id") == F.col("new_id"), "left_semi")
    return spec.name, stored.count(), changed.count()


def _replace(wh: Warehouse, work: str) -> list[tuple[str, int, int]]:
    ids = wh.spark.read.parquet(f"{work}/ids")
    if not ids.isEmpty():
        salt = wh.erased_salt() or secrets.token_hex(16)
        (ids.select(F.lit(salt).alias("salt"), user_digest(salt, F.col("old_id")).alias("digest"))
         .write.mode("append").parquet(wh.path(S.ERASED_USERS)))
    with ThreadPoolExecutor(max_workers=len(USER_TABLES)) as pool:
        report = list(pool.map(lambda spec: _replace_in(wh, spec, ids, f"{work}/{spec.name}"), USER_TABLES))
    remove_folder(wh.spark, work)
    return report


def anonymize_users(wh: Warehouse, users: DataFrame) -> DataFrame:
    """Give every listed ``user_id`` that ``wh`` knows a new random id in all tables.

    Users that the warehouse doesn't know are ignored, so a second run changes
    nothing. Returns ``table_name, row_count, rows_changed``.
    """
    work = f"{wh.root}/_new_ids"
    if _complete(wh.spark, f"{work}/ids"):
        _replace(wh, work)  # finish the run that stopped
    known = wh.table("dim_user").join(users.select("user_id"), "user_id", "left_semi")
    known.select(F.col("user_id").alias("old_id"), F.expr("uuid()").alias("new_id")).write.mode("overwrite").parquet(f"{work}/ids")
    return wh.spark.createDataFrame(_replace(wh, work), "table_name string, row_count long, rows_changed long")


def anonymize_users_in_warehouse(spark: SparkSession, source, users: DataFrame | None = None, now=DEFAULT_NOW,
                                 root: str | None = None) -> DataFrame:
    """Load a warehouse, then replace the ids of ``users`` (default: the dormant ones) in it.

    ``fact_activities``, which no load fills, is left out of the report.
    """
    wh = Warehouse(spark, root or new_work_folder(spark, "privacy"))
    load_warehouse(wh, Sources.of(spark, source), now)
    report = anonymize_users(wh, dormant_users(spark, source) if users is None else users)
    return report.where(F.col("table_name") != S.FACT_ACTIVITIES.name)


# Reference SQL (DuckDB dialect) over the source tables.
ANONYMIZE_USERS_IN_WAREHOUSE_SQL = f"""
WITH gone AS (SELECT user_id FROM ({DORMANT_USERS_SQL}) d WHERE user_id IN (SELECT user_id FROM user_id_sample)),
     stored AS (SELECT 'dim_user' AS table_name, user_id FROM (SELECT DISTINCT user_id FROM user_id_sample) u
                UNION ALL
                SELECT 'dim_userlevel', user_id FROM user_level_sample
                WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' AND jurisdiction IS NOT NULL
                UNION ALL
                SELECT 'fact_transactions', user_id FROM (SELECT DISTINCT * FROM deposit_sample_data) d
                WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00'
                UNION ALL
                SELECT 'fact_transactions', user_id FROM (SELECT DISTINCT * FROM withdrawals_sample) w
                WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00'
                UNION ALL
                SELECT 'fact_events', user_id FROM event_sample WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00')
SELECT table_name, count(*) AS row_count, count(*) FILTER (user_id IN (SELECT user_id FROM gone)) AS rows_changed
FROM stored GROUP BY table_name
"""
