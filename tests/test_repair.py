"""Backfill, restoring from CSV, and answers from the stored warehouse."""

from __future__ import annotations

import datetime as dt

import pytest
from txwarehouse.plans import answers, repair
from txwarehouse.plans import warehouse as W
from txwarehouse.sources.files import Sources

import handmade
from support import normalize

RUN1 = dt.datetime(2024, 1, 6, 12, 0)
FACTS = {"dim_userlevel": "user_level_id", "fact_transactions": "transaction_id", "fact_events": "event_id"}


def _rows(df):
    return normalize(map(tuple, df.collect()))


def test_day_questions_prune_date_partitions(spark, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path / "wh"))
    W.load_warehouse(wh, Sources(spark, frames=handmade.sources(spark, 1)), RUN1)
    plan = answers.deposit_total_on_day(spark, wh, "2024-01-05")._jdf.queryExecution().executedPlan().toString()
    assert "transaction_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_backfill_equals_a_first_load_and_adds_nothing_twice(spark, sf_small, tmp_path):
    sources = Sources(spark, sf_small)
    wh, whole = W.Warehouse(spark, str(tmp_path / "nightly")), W.Warehouse(spark, str(tmp_path / "whole"))
    repair.load_as_nightly(wh, sources)
    marks = _rows(wh.marks())
    report = {r.table_name: r for r in repair.backfill(wh, sources).collect()}
    assert all(r.rows_added > 0 for r in report.values())
    W.load_warehouse(whole, sources, W.DEFAULT_NOW)
    for table, key in FACTS.items():
        assert _rows(wh.table(table).drop(key)) == _rows(whole.table(table).drop(key))
        assert wh.table(table).select(key).distinct().count() == wh.table(table).count() == report[table].rows_after
    assert _rows(wh.marks()) == marks
    assert all(r.rows_added == 0 for r in repair.backfill(wh, sources).collect())
