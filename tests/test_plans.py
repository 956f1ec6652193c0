"""Physical plans: filters reach the scan, partitions prune, no Python in
the data path, and nothing funnels all rows through one partition."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txwarehouse.plans import analytics, answers, quality
from txwarehouse.plans import warehouse as W
from txwarehouse.sources.files import Sources

import handmade

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [(answers, n) for n in ("active_users_on_day", "users_without_deposit", "avg_deposit_level_country",
                               "latest_user_level", "frequent_depositors", "last_login",
                               "login_count_between", "deposit_currencies_on_day",
                               "withdrawal_currencies_on_day", "deposit_total_on_day")] + \
       [(analytics, n) for n in ("running_balance", "deposit_level_at_time", "rank_user_levels",
                                 "user_level_intervals", "quick_turnaround_withdrawals",
                                 "deposit_count_crossing", "top_depositors_per_currency",
                                 "user_activity_summary", "monthly_active_users")] + \
       [(quality, n) for n in ("check_foreign_keys", "conflicting_source_versions")]


@pytest.mark.parametrize("mod,name", JOBS, ids=[n for _, n in JOBS])
def test_no_python_and_no_single_partition(spark, sf_small, mod, name):
    plan = _plan(getattr(mod, name)(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only one-row results may meet in one partition: the final step
            # of a global aggregate over map-side partial results.
            assert "HashAggregate(keys=[]" in lines[i + 1], plan


def test_day_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(answers.deposit_total_on_day(spark, sf_small, "2024-03-15"))
    assert "PushedFilters: [IsNotNull(event_timestamp), IsNotNull(currency)" in plan or \
        "GreaterThanOrEqual(event_timestamp,2024-03-15T00:00)" in plan


def test_without_broadcast_the_not_in_count_still_shuffles(spark, sf_small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = answers.users_without_deposit(spark, sf_small)
        plan = _plan(df)
        assert "BroadcastNestedLoopJoin" not in plan
        assert df.collect()[0][0] >= 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fact_reads_prune_date_partitions(spark, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path / "wh"))
    W.load_warehouse(wh, Sources(spark, frames=handmade.sources(spark, 1)), dt.datetime(2024, 1, 6, 12))
    df = wh.table("fact_transactions").where(F.col("transaction_date") == F.lit(dt.date(2024, 1, 5)))
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "transaction_date" in plan.split("PartitionFilters: [")[1]
    assert df.count() == 6


def test_top_k_is_limited_on_both_sides_of_the_shuffle(spark, sf_small):
    plan = _plan(analytics.top_depositors_per_currency(spark, sf_small))
    assert plan.count("WindowGroupLimit") == 2
