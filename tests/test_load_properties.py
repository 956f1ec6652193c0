"""Loading in two runs split at a cut equals loading once, apart from
generated ids and load dates; so does loading with more partitions."""

from __future__ import annotations

import datetime as dt

import pytest

from txwarehouse.plans import warehouse as W
from txwarehouse.sources.files import Sources

from support import assert_same_rows

NOW = dt.datetime(2024, 7, 1)
CONTENT = {
    "fact_transactions": ["user_id", "amount", "currency", "transaction_type", "transaction_date",
                          "transaction_timestamp", "tx_status"],
    "fact_events": ["user_id", "event_type", "event_date", "event_timestamp"],
    "dim_userlevel": ["user_id", "level", "effective_date", "effective_timestamp"],
    "dim_user": ["user_id"],
    "dim_date": ["date", "year", "month", "quarter"],
}


def _content(wh, table):
    return [tuple(r) for r in wh.table(table).select(*CONTENT[table]).collect()]


@pytest.fixture(scope="module")
def one_run(spark, sf_small, tmp_path_factory):
    wh = W.Warehouse(spark, str(tmp_path_factory.mktemp("one") / "wh"))
    W.load_warehouse(wh, Sources(spark, sf_small), NOW)
    return wh


@pytest.mark.parametrize("cut", [dt.datetime(2024, 2, 10, 13, 37), dt.datetime(2024, 5, 31, 23, 59, 59)])
def test_two_runs_equal_one(spark, sf_small, tmp_path, one_run, cut):
    wh = W.Warehouse(spark, str(tmp_path / "wh"))
    src = Sources(spark, sf_small)
    W.load_warehouse(wh, W.sources_until(src, cut), cut)
    W.load_warehouse(wh, src, NOW)
    for table in CONTENT:
        assert_same_rows(_content(wh, table), _content(one_run, table), table)
    ids = [r[0] for r in wh.table("fact_events").select("event_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_partitioning_changes_nothing(spark, sf_small, tmp_path, one_run):
    wh = W.Warehouse(spark, str(tmp_path / "wh"), stage_partitions=3)
    W.load_warehouse(wh, Sources(spark, sf_small), NOW)
    for table in ("fact_transactions", "fact_events", "dim_userlevel"):
        full = [tuple(r) for r in wh.table(table).collect()]
        assert_same_rows(full, [tuple(r) for r in one_run.table(table).collect()], table)
