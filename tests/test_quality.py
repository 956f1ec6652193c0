"""Data-quality jobs find injected problems and match brute force."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from txwarehouse.plans import quality
from txwarehouse.sources.files import Sources, source_path

import handmade

# Made-up bad rows, one per rule.
BAD = {
    "deposit_sample_data": [
        {"deposit_id": 90, "event_timestamp": "2024-01-02 00:00:00", "user_id": "ghost", "amount": 1,
         "currency": "usd", "tx_status": "complete"},
        {"deposit_id": 91, "event_timestamp": "2009-12-31 10:00:00", "user_id": "u1", "amount": 1,
         "currency": "usd", "tx_status": "complete"},
        {"deposit_id": 92, "event_timestamp": "2024-01-02 00:00:00", "user_id": "u1", "amount": 1,
         "currency": "elevenchars", "tx_status": "complete"},
        {"deposit_id": 93, "event_timestamp": "2024-01-02 00:00:00", "user_id": "u1", "amount": 1,
         "currency": "tencharsxx   ", "tx_status": "complete"},
    ],
    "user_level_sample": [{"user_id": "u2", "level": 1, "event_timestamp": "2024-01-02 00:00:00"}],
    "user_id_sample": [{}],
}


def test_injected_violations_are_found(spark):
    src = handmade.sources(spark, 1, BAD)
    fk = {tuple(r) for r in quality.check_foreign_keys(spark, src, now=dt.datetime(2024, 1, 6)).collect()}
    assert ("fact_transactions", "user_id", "ghost", 1) in fk
    assert ("fact_transactions", "transaction_date", "2009-12-31", 1) in fk
    lengths = {tuple(r) for r in quality.check_string_lengths(spark, src).collect()}
    assert lengths == {("deposit_sample_data", "currency", "elevenchars", 1)}
    required = {tuple(r) for r in quality.check_required_values(spark, src).collect()}
    assert required == {("user_id_sample", "user_id", 1), ("user_level_sample", "jurisdiction", 1)}


def test_schema_validation_flags_missing_and_lossy_columns(spark):
    src = handmade.sources(spark, 1)
    src["deposit_sample_data"] = src["deposit_sample_data"].withColumn("amount", F.col("amount").cast("double"))
    src["event_sample"] = src["event_sample"].drop("event_name")
    rows = {(r.table_name, r.column_name): (r.found_type, r.ok)
            for r in quality.validate_source_schemas(spark, src).collect()}
    assert rows[("deposit_sample_data", "amount")] == ("double", False)
    assert rows[("event_sample", "event_name")] == (None, False)
    assert rows[("withdrawals_sample", "amount")] == ("decimal(38,18)", True)
    assert sum(1 for _, ok in rows.values() if not ok) == 2


def test_late_rows_match_replayed_nightly_loads(spark, sf_mid):
    """Each midnight in turn loads what has arrived and is newer than the mark."""
    got = sorted((r.table_name, r.id, r.event_timestamp) for r in quality.late_rows_skipped(spark, Sources(spark, sf_mid)).collect()
                 if r.table_name != "user_level_sample")
    want, epoch = [], dt.datetime(1970, 1, 1)
    for tables in ((("deposit_sample_data", "deposit_id", "deposit_arrivals"), ("withdrawals_sample", "withdrawal_id", "withdrawal_arrivals")),
                   (("event_sample", "event_id", "event_arrivals"),)):
        nights = {}
        for table, id_col, arrivals in tables:
            keys = [id_col] if table == "event_sample" else [id_col, "tx_status"]
            when = {tuple(r[k] for k in keys): r["arrived_at"] for r in pq.read_table(source_path(sf_mid, arrivals)).to_pylist()}
            for row in pq.read_table(source_path(sf_mid, table), columns=[*keys, "event_timestamp"]).to_pylist():
                arrived = when.get(tuple(row[k] for k in keys))
                if arrived and row["event_timestamp"] and row["event_timestamp"] > epoch:
                    nights.setdefault(arrived.date(), []).append((table, row[id_col], row["event_timestamp"]))
        mark = None
        for night in sorted(nights):
            skipped = [r for r in nights[night] if mark and r[2] <= mark]
            want += skipped
            mark = max([r[2] for r in nights[night]] + ([mark] if mark else []))
    assert want and got == sorted(want)


def test_primary_key_check_finds_nulls_and_repeats(spark):
    from txwarehouse.operators.integrity import check_primary_key
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert {tuple(r) for r in check_primary_key(df, "k").collect()} == {("a", 2), (None, 1)}
