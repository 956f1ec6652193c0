"""Failure alerts: the final state, and a stop in the middle of a micro-batch."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txwarehouse.streaming import alerts

from support import compare


# Failures are rare in the small tables, so the tests ask for fewer in a longer time.
RULE = {"failures": 2, "window": dt.timedelta(hours=6)}
SQL = alerts.PAYMENT_FAILURE_ALERTS_SQL.replace("INTERVAL 1 HOUR", "INTERVAL 6 HOUR").replace(">= 3", ">= 2")


def test_alerts_match_sql_over_the_whole_tables(spark, sf_mid, tmp_path):
    got = alerts.payment_failure_alerts(spark, sf_mid, root=str(tmp_path / "run"), **RULE)
    assert compare(got, SQL, sf_mid) > 0


def test_a_restart_neither_loses_nor_repeats_an_alert(spark, sf_mid, tmp_path, monkeypatch):
    parts = str(tmp_path / "parts")
    for table in ("deposit_sample_data", "withdrawals_sample"):  # files in random order: many failures arrive late
        spark.read.parquet(f"{sf_mid}/{table}.parquet").where("tx_status = 'failed'").repartition(2, F.xxhash64("user_id")).write.parquet(f"{parts}/{table}.parquet")
    root, runs, store = str(tmp_path / "run"), [], alerts.store_changes

    def breaks_once(path, changes, batch_id):
        store(path, changes, batch_id)
        runs.append(batch_id)
        if runs == [0, 1]:  # stored, but the stream doesn't learn of it
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(alerts, "store_changes", breaks_once)
    with pytest.raises(Exception, match="stopped for the test"):
        alerts.payment_failure_alerts(spark, parts, root=root, files_per_trigger=1, **RULE)
    got = alerts.payment_failure_alerts(spark, parts, root=root, files_per_trigger=1, **RULE)
    assert runs[:3] == [0, 1, 1]
    assert compare(got, SQL, sf_mid) > 0
    raised = spark.read.parquet(f"{root}/alerts").groupBy("network", "alert_at", "failed_payments").count()
    assert raised.where("count > 1").count() == 0
