"""Streaming sinks survive stop and restart without loss or duplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from txwarehouse.plans import warehouse as W
from txwarehouse.sources.files import Sources, source_path
from txwarehouse.streaming import jobs as J

from txwarehouse.plans.answers import LATEST_USER_LEVEL_SQL

from support import assert_same_rows, compare

NOW = dt.datetime(2024, 7, 1)


def _split_copy(spark, src_dir, dst_dir, table, key):
    """Write a source table into ``dst_dir`` as two arrivals of files."""
    df = spark.read.parquet(source_path(src_dir, table))
    first = df.where(F.col(key) % 2 == 0)
    second = df.where(F.col(key) % 2 == 1)
    first.write.parquet(source_path(dst_dir, table))
    return second


def _rows(df, cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_other_live_aggregates_resume_and_compact(spark, sf_small, tmp_path):
    src = str(tmp_path / "src")
    for table, key in (("event_sample", "event_id"), ("deposit_sample_data", "deposit_id"), ("user_level_sample", "level")):
        later = _split_copy(spark, sf_small, src, table, key)
        later = later if key != "level" else spark.read.parquet(source_path(sf_small, table)).where("level is null or level % 2 = 1")
        later.write.parquet(str(tmp_path / "later" / table))
    jobs = {"event_sample": (J.stream_hourly_logins, J.STREAM_HOURLY_LOGINS_SQL),
            "deposit_sample_data": (J.stream_deposit_volume_sliding, J.STREAM_DEPOSIT_VOLUME_SLIDING_SQL),
            "user_level_sample": (J.stream_latest_level_upsert, LATEST_USER_LEVEL_SQL)}
    for table, (job, sql) in jobs.items():
        job(spark, src, root=str(tmp_path / table))
        spark.read.parquet(str(tmp_path / "later" / table)).write.mode("append").parquet(source_path(src, table))
        compare(job(spark, src, root=str(tmp_path / table)), sql, sf_small, table)
    levels = ("user_id string, jurisdiction string, level int", ["user_id", "jurisdiction"])
    totals, small = str(tmp_path / "user_level_sample" / "totals"), str(tmp_path / "small")
    J.compact(spark, totals, small, *levels)
    assert_same_rows(map(tuple, J.newest(spark, small, *levels).collect()), map(tuple, J.newest(spark, totals, *levels).collect()))


def test_events_stream_resumes_exactly_once(spark, sf_small, tmp_path):
    src = str(tmp_path / "src")
    spark.read.parquet(source_path(sf_small, "user_id_sample")).write.parquet(source_path(src, "user_id_sample"))
    later = _split_copy(spark, sf_small, src, "event_sample", "event_id")
    root = str(tmp_path / "wh")
    wh = W.Warehouse(spark, root)
    wh.create()
    ckpt = f"{root}/_checkpoints/events"
    J.run_until_caught_up(J.stream_events(spark, src, wh, ckpt))
    later.write.mode("append").parquet(source_path(src, "event_sample"))
    # A new run with the same checkpoint: only the new files are read.
    wh2 = W.Warehouse(spark, root)
    J.run_until_caught_up(J.stream_events(spark, src, wh2, ckpt))
    streamed = W.Warehouse(spark, root).table("fact_events")

    batch_wh = W.Warehouse(spark, str(tmp_path / "batch"))
    W.load_warehouse(batch_wh, Sources(spark, sf_small), NOW)
    cols = ["user_id", "event_type", "event_date", "event_timestamp"]
    assert_same_rows(_rows(streamed, cols), _rows(batch_wh.table("fact_events"), cols), "events")
    ids = [r[0] for r in streamed.select("event_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 1


def test_transactions_stream_drops_copies_across_batches(spark, sf_small, tmp_path):
    src = str(tmp_path / "src")
    spark.read.parquet(source_path(sf_small, "user_id_sample")).write.parquet(source_path(src, "user_id_sample"))
    dep = spark.read.parquet(source_path(sf_small, "deposit_sample_data"))
    # The whole feed arrives twice, in two separate files: every row is a copy.
    dep.write.parquet(source_path(src, "deposit_sample_data"))
    spark.read.parquet(source_path(sf_small, "withdrawals_sample")).write.parquet(
        source_path(src, "withdrawals_sample"))
    root = str(tmp_path / "wh")
    wh = W.Warehouse(spark, root)
    wh.create()
    ckpt = f"{root}/_checkpoints/tx"
    J.run_until_caught_up(J.stream_transactions(spark, src, wh, ckpt, files_per_trigger=1))
    dep.write.mode("append").parquet(source_path(src, "deposit_sample_data"))
    J.run_until_caught_up(J.stream_transactions(spark, src, W.Warehouse(spark, root), ckpt, files_per_trigger=1))
    streamed = W.Warehouse(spark, root).table("fact_transactions")

    batch_wh = W.Warehouse(spark, str(tmp_path / "batch"))
    W.load_warehouse(batch_wh, Sources(spark, sf_small), NOW)
    cols = ["user_id", "amount", "currency", "transaction_type", "transaction_date", "transaction_timestamp",
            "tx_status"]
    assert_same_rows(_rows(streamed, cols), _rows(batch_wh.table("fact_transactions"), cols), "transactions")


def test_live_counts_resume_and_match_batch(spark, sf_small, tmp_path):
    from txwarehouse.plans import analytics
    src = str(tmp_path / "src")
    later_dep = _split_copy(spark, sf_small, src, "deposit_sample_data", "deposit_id")
    later_wd = _split_copy(spark, sf_small, src, "withdrawals_sample", "withdrawal_id")
    root = str(tmp_path / "dau")
    J.stream_daily_active_users(spark, src, root=root).count()
    later_dep.write.mode("append").parquet(source_path(src, "deposit_sample_data"))
    later_wd.write.mode("append").parquet(source_path(src, "withdrawals_sample"))
    resumed = J.stream_daily_active_users(spark, src, root=root)
    assert_same_rows(_rows(resumed, ["transaction_date", "active_users"]),
                     _rows(analytics.daily_active_users(spark, sf_small), ["transaction_date", "active_users"]),
                     "daily active users")


def test_sessions_rebuild_only_what_new_events_reach(spark, sf_small, tmp_path):
    from txwarehouse.streaming.jobs import STREAM_LOGIN_SESSIONS_SQL
    from support import duck
    src = str(tmp_path / "src")
    later = _split_copy(spark, sf_small, src, "event_sample", "event_id")
    root = str(tmp_path / "sessions")
    J.stream_login_sessions(spark, src, root=root).count()
    later.write.mode("append").parquet(source_path(src, "event_sample"))
    resumed = J.stream_login_sessions(spark, src, root=root)
    expected = duck(sf_small).execute(STREAM_LOGIN_SESSIONS_SQL).fetchall()
    assert_same_rows([tuple(r) for r in resumed.collect()], expected, "sessions")


def test_a_batch_of_events_is_stored_as_few_spans(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "sessions")
    # One user who acts each minute for three days, in two arrivals: even minutes, then odd ones and copies.
    day = dt.datetime(2024, 1, 1)
    for minutes in (range(0, 4320, 2), [*range(1, 4320, 2), *range(0, 60, 2)]):
        rows = [(m, "u", day + dt.timedelta(minutes=m), "login") for m in minutes]
        spark.createDataFrame(rows, "event_id long, user_id string, event_timestamp timestamp_ntz, event_name string").write.mode(
            "append").parquet(source_path(src, "event_sample"))
        sessions = J.stream_login_sessions(spark, src, root=root).collect()
    assert [tuple(r) for r in sessions] == [("u", day, day + dt.timedelta(minutes=4319), 4320)]
    stored = [f for f in (tmp_path / "sessions").rglob("*.parquet") if "_checkpoint" not in f.parts]
    assert sum(spark.read.parquet(str(f)).count() for f in stored) == 2 * 3 * 48  # a row per half hour and arrival
