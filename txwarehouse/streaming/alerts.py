"""Alerts while payments stream in: several failures on one network within a short time.

Each micro-batch stores its failures, then works out alerts anew where they can have
changed: from each new failure on, for as long as it counts. Only the stored failures
around those times are read. An alert is stored with the micro-batch that raised it, and
again if late failures raise its number.

Nothing is lost or repeated by a restart. The stream's checkpoint decides what belongs
to a micro-batch, a batch that runs again replaces its own files, and it compares its
alerts with those of earlier batches alone. There is no watermark, so a failure that
arrives days late still counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import usable_time
from ..plans.warehouse import new_work_folder
from ..sources.files import DEPOSITS, WITHDRAWALS
from .jobs import _read_or_empty, _run, newest, read_stream, run_until_caught_up, store_changes

FAILED = "failed"
ALERT = "network string, alert_at timestamp_ntz, failed_payments bigint"
_STORED = "network string, event_timestamp timestamp_ntz, n bigint, batch bigint, day date"


def crowded_moments(failures: DataFrame, touched: DataFrame, least: int, window: dt.timedelta) -> DataFrame:
    """Times of failure with at least ``least`` failures on the network in the ``window`` up to them.

    ``failures`` has ``network, event_timestamp, n``. Time is cut into cells as long as
    the window, and a failure is sent to its own cell and to the next one, which it can
    reach. So a busy network is spread over its cells. Only the cells in ``touched``
    (``network, cell``) are answered.
    """
    length = int(window.total_seconds() * 1_000_000)
    moments = (failures.groupBy("network", "event_timestamp").agg(F.sum("n").alias("n"))
               .withColumn("at", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', event_timestamp)"))
               .withColumn("own", F.floor(F.col("at") / length)).withColumn("cell", F.explode(F.array(F.col("own"), F.col("own") + 1))))
    same = F.col("m.network").eqNullSafe(F.col("t.network")) & (F.col("m.cell") == F.col("t.cell"))
    recent = Window.partitionBy("network", "cell").orderBy("at").rangeBetween(-length, 0)
    return (moments.alias("m").join(touched.alias("t"), same, "left_semi")
            .withColumn("failed_payments", F.sum("n").over(recent)).where((F.col("own") == F.col("cell")) & (F.col("failed_payments") >= least))
            .select("network", F.col("event_timestamp").alias("alert_at"), "failed_payments"))


def watch_failures(spark: SparkSession, folder: str, root: str, failures: int = 3, window: dt.timedelta = dt.timedelta(hours=1),
                   files_per_trigger: int | None = None, available_now: bool = True):
    """Start or resume the stream; its alerts are read with :func:`raised_alerts`."""
    def failed(table: str) -> DataFrame:
        return (read_stream(spark, folder, table, files_per_trigger).where(usable_time() & (F.col("tx_status") == FAILED))
                .dropDuplicates().select("network", "event_timestamp"))

    store, out = f"{root}/failures", f"{root}/alerts"
    length = int(window.total_seconds() * 1_000_000)

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("network", "event_timestamp").agg(F.count(F.lit(1)).alias("n")).withColumn("day", F.to_date("event_timestamp"))
         .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{store}/batch={batch_id}"))
        known = _read_or_empty(spark, store, _STORED).where(F.col("batch") <= batch_id)
        new = known.where(F.col("batch") == batch_id)
        cell = F.floor(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', event_timestamp)") / length)
        touched = new.select("network", F.explode(F.array(cell, cell + 1)).alias("cell")).distinct()
        # Failures up to two windows around the new ones decide; their days are few, and prune the stored files.
        reach = F.sequence(F.to_date(F.col("event_timestamp") - 2 * window), F.to_date(F.col("event_timestamp") + 2 * window))
        days = [r[0] for r in new.select(F.explode(reach)).distinct().collect()]
        alerts = crowded_moments(known.where(F.col("day").isin(days)), touched, failures, window)
        before = newest(spark, out, ALERT, ["network", "alert_at"], before=batch_id)
        same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("network", "alert_at", "failed_payments")]
        store_changes(out, alerts.alias("a").join(before.alias("b"), same, "left_anti"), batch_id)

    return _run(failed(DEPOSITS).unionByName(failed(WITHDRAWALS)), f"{root}/_checkpoint", sink, available_now=available_now)


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far, at their latest number of failures."""
    return newest(spark, f"{root}/alerts", ALERT, ["network", "alert_at"])


def payment_failure_alerts(spark: SparkSession, folder: str, failures: int = 3, window: dt.timedelta = dt.timedelta(hours=1),
                           root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Stream both money feeds until caught up; returns the alerts."""
    root = root or new_work_folder(spark, "failure-alerts")
    run_until_caught_up(watch_failures(spark, folder, root, failures, window, files_per_trigger))
    return raised_alerts(spark, root)


# Reference SQL (DuckDB dialect) for the alerts once both tables have been read whole.
PAYMENT_FAILURE_ALERTS_SQL = """
WITH f AS (SELECT network, event_timestamp AS t, count(*) AS n
           FROM (SELECT network, event_timestamp FROM (SELECT DISTINCT * FROM deposit_sample_data) d WHERE tx_status = 'failed'
                 UNION ALL
                 SELECT network, event_timestamp FROM (SELECT DISTINCT * FROM withdrawals_sample) w WHERE tx_status = 'failed') x
           WHERE event_timestamp > TIMESTAMP '1970-01-01 00:00:00' GROUP BY ALL)
SELECT a.network, a.t AS alert_at, CAST(sum(b.n) AS BIGINT) AS failed_payments
FROM f a JOIN f b ON b.network = a.network AND b.t BETWEEN a.t - INTERVAL 1 HOUR AND a.t
GROUP BY ALL HAVING sum(b.n) >= 3
"""
