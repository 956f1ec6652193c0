"""Warehouse loads on hand-written sources: counts, marks, increments,
failures, recovery and export."""

from __future__ import annotations

import datetime as dt
import decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from txwarehouse.operators import keys
from txwarehouse.operators.integrity import ConstraintViolation
from txwarehouse.plans import warehouse as W
from txwarehouse.schema import TABLES
from txwarehouse.sources.files import Sources

import handmade

RUN1 = dt.datetime(2024, 1, 6, 12, 0)
RUN2 = dt.datetime(2024, 1, 9, 12, 0)


def _load(spark, root, batch, now, extra=None, **kw):
    wh = W.Warehouse(spark, root)
    res = W.load_warehouse(wh, Sources(spark, frames=handmade.sources(spark, batch, extra)), now, **kw)
    return wh, {r.table_name: r for r in res}


def _counts(wh):
    return {r[0]: r[1] for r in wh.row_counts().collect()}


def test_first_run_counts_and_marks(spark, tmp_path):
    wh, res = _load(spark, str(tmp_path / "wh"), 1, RUN1)
    counts = _counts(wh)
    assert counts["dim_date"] == 5119
    assert counts["dim_jurisdiction"] == 4
    assert counts["dim_user"] == 5
    assert counts["dim_userlevel"] == 8
    assert counts["fact_transactions"] == 14
    assert counts["fact_events"] == 7
    assert counts["etl_metadata"] == 5
    assert res["dim_userlevel"].mark == dt.datetime(2024, 1, 5)
    assert res["fact_transactions"].mark == dt.datetime(2024, 1, 6, 8)
    assert res["fact_events"].mark == dt.datetime(2024, 1, 6)
    ids = sorted(r[0] for r in wh.table("fact_transactions").select("transaction_id").collect())
    assert ids == list(range(1, 15))


def test_second_run_resumes_from_marks(spark, tmp_path):
    root = str(tmp_path / "wh")
    _load(spark, root, 1, RUN1)
    wh, res = _load(spark, root, 2, RUN2)
    counts = _counts(wh)
    assert counts["fact_transactions"] == 15  # deposits 12 and 13 are not newer than the mark
    assert res["fact_transactions"].mark == dt.datetime(2024, 1, 9, 9)
    assert counts["dim_user"] == 6
    users = {r[0]: r[1] for r in wh.table("dim_user").collect()}
    assert users["u6"] == dt.date(2024, 1, 9) and users["u1"] == dt.date(2024, 1, 6)
    assert res["dim_userlevel"].rows_added == 0 and res["dim_userlevel"].mark == dt.datetime(2024, 1, 5)
    # No new country: nothing is added, but the dimension is stamped with the run's time.
    assert res["dim_jurisdiction"].rows_added == 0 and res["dim_jurisdiction"].mark == RUN2
    assert wh.mark("Dim_Jurisdiction") == RUN2 and wh.mark("Dim_User") == RUN2
    assert counts["dim_date"] == 5122
    ids = sorted(r[0] for r in wh.table("fact_transactions").select("transaction_id").collect())
    assert ids == list(range(1, 16))


def test_no_staged_copy_outlives_a_load(spark, tmp_path):
    def staged():
        return set(Path(W.shared_work_dir(spark).removeprefix("file:")).glob("txwarehouse/batch-*"))

    before = staged()
    _load(spark, str(tmp_path / "good"), 1, RUN1)
    # Made up for the test: an account that the user list lacks stops the load.
    bad = {"event_sample": [{"event_timestamp": "2024-01-03 00:00:00", "user_id": "nobody", "event_name": "login"}]}
    with pytest.raises(ConstraintViolation):
        _load(spark, str(tmp_path / "bad"), 1, RUN1, bad)
    assert staged() == before


def test_rerun_adds_nothing(spark, tmp_path):
    root = str(tmp_path / "wh")
    wh, _ = _load(spark, root, 1, RUN1)
    before = _counts(wh)
    wh, res = _load(spark, root, 1, RUN1)
    assert _counts(wh) == before
    assert all(r.rows_added == 0 for r in res.values())


def test_unlisted_user_blocks_transactions_and_later_tables(spark, tmp_path):
    bad = {"deposit_sample_data": [{"deposit_id": 50, "event_timestamp": "2024-01-03 00:00:00",
                                    "user_id": "nobody", "amount": 1, "currency": "usd",
                                    "tx_status": "complete"}]}
    root = str(tmp_path / "wh")
    with pytest.raises(ConstraintViolation):
        _load(spark, root, 1, RUN1, bad)
    wh = W.Warehouse(spark, root)
    assert wh.table("fact_transactions").count() == 0
    assert wh.table("fact_events").count() == 0
    assert wh.mark("Fact_Transactions") is None
    assert wh.table("dim_userlevel").count() == 8


@pytest.mark.parametrize("extra", [
    {"deposit_sample_data": [{"deposit_id": 51, "event_timestamp": "2024-01-03 00:00:00", "user_id": "u1",
                              "amount": 1, "currency": "usdollarsxx", "tx_status": "complete"}]},
    {"deposit_sample_data": [{"deposit_id": 52, "event_timestamp": "2009-12-31 00:00:00", "user_id": "u1",
                              "amount": 1, "currency": "usd", "tx_status": "complete"}]},
    {"user_level_sample": [{"user_id": "u1", "level": 1, "event_timestamp": "2024-01-02 00:00:00"}]},
    {"user_id_sample": [{}]},
], ids=["long-currency", "date-before-calendar", "null-country", "null-user"])
def test_rule_violations_fail_before_writing(spark, tmp_path, extra):
    with pytest.raises(ConstraintViolation):
        _load(spark, str(tmp_path / "wh"), 1, RUN1, extra)


def test_placeholder_time_is_skipped(spark, tmp_path):
    extra = {"deposit_sample_data": [{"deposit_id": 53, "event_timestamp": "1970-01-01 00:00:00",
                                      "user_id": "u1", "amount": 1, "currency": "usd",
                                      "tx_status": "complete"}]}
    wh, _ = _load(spark, str(tmp_path / "wh"), 1, RUN1, extra)
    assert wh.table("fact_transactions").count() == 14


def test_stop_between_write_and_mark_is_invisible_and_recoverable(spark, tmp_path):
    root = str(tmp_path / "wh")
    with pytest.raises(W.LoadInterrupted):
        _load(spark, root, 1, RUN1, interrupt_after_write="fact_transactions")
    wh = W.Warehouse(spark, root)
    assert wh.table("fact_transactions").count() == 0
    assert wh.stored("fact_transactions").count() == 14
    assert wh.mark("Fact_Transactions") is None
    wh, _ = _load(spark, root, 1, RUN1)
    assert _counts(wh)["fact_transactions"] == 14
    assert wh.stored("fact_transactions").count() == 14
    ids = sorted(r[0] for r in wh.table("fact_transactions").select("transaction_id").collect())
    assert ids == list(range(1, 15))


def test_schema_mismatch_stops_before_anything_is_written(spark, tmp_path):
    from txwarehouse.sources.files import SchemaMismatch
    src = handmade.sources(spark, 1)
    src["event_sample"] = src["event_sample"].drop("event_name")
    root = str(tmp_path / "wh")
    with pytest.raises(SchemaMismatch):
        W.load_warehouse(W.Warehouse(spark, root), Sources(spark, frames=src), RUN1)
    assert not (tmp_path / "wh").exists()


def test_stored_and_staged_rows_are_packed_tightly(spark, tmp_path):
    users = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("user_id"))
    keys.stage(users, str(tmp_path / "staged"))
    _load(spark, str(tmp_path / "wh"), 1, RUN1)
    for folder, text in ((tmp_path / "staged", 64 * 20_000), (tmp_path / "wh" / "fact_events" / "load_id=1", None)):
        files = list(folder.rglob("*.parquet"))
        assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}
        assert text is None or sum(f.stat().st_size for f in files) < 0.7 * text  # hex digits hold half a byte each
