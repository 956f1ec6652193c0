"""Reconciliation finds planted differences and agrees with a plain comparison."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from txwarehouse.plans import reconcile as rc
from txwarehouse.plans.warehouse import Warehouse, event_batch, load_warehouse, transaction_batch
from txwarehouse.sources.files import Sources


def plain(source, stored):
    sides = [Counter(tuple(r) for r in rows.select(*rc.FACT).collect()) for rows in (source, stored)]
    return {(*fact, sides[0][fact], sides[1][fact]) for fact in sides[0] | sides[1] if sides[0][fact] != sides[1][fact]}


def test_planted_changes_are_found_and_other_days_left_alone(spark, sf_small, monkeypatch):
    facts = rc._transactions(transaction_batch(Sources.of(spark, sf_small), None)).persist()
    days = [r[0] for r in facts.select("day").distinct().orderBy("day").collect()]
    one = facts.where(F.col("day") == days[3]).limit(1).persist()
    changed = (facts.where(F.col("day") != days[10])  # a whole day is lost
               .withColumn("amount", F.when(F.col("day") == days[20], F.lit(1).cast("decimal(38,18)")).otherwise(F.col("amount")))
               .withColumn("user_id", F.when(F.col("day") != days[30], F.col("user_id")))  # a day's ids are lost
               .unionByName(one))
    assert {tuple(r) for r in rc.differing_rows(facts, changed).collect()} == plain(facts, changed)

    met = []
    nodes = rc.differing_nodes
    monkeypatch.setattr(rc, "differing_nodes", lambda a, b, node: met.append((a, node)) or nodes(a, b, node))
    got = rc.differing_rows(facts, facts.unionByName(one)).collect()
    assert len(got) == 1 and got[0]["warehouse_rows"] == got[0]["source_rows"] + 1
    assert [r[0] for r in met[1][0].select("day").distinct().collect()] == [days[3]]
    assert rc.differing_rows(facts, facts).collect() == []


def test_skipped_rows_are_listed(spark, sf_small):
    wh_rows = {}
    load = rc.load_as_nightly

    def keep(wh, sources, now):
        load(wh, sources, now)
        wh_rows.update({t: wh.table(t) for t in ("fact_transactions", "fact_events")})

    try:
        rc.load_as_nightly = keep
        got = {tuple(r) for r in rc.reconcile_warehouse_with_sources(spark, sf_small).collect()}
    finally:
        rc.load_as_nightly = load
    s = Sources.of(spark, sf_small)
    expected = {("fact_transactions", *r) for r in plain(rc._transactions(transaction_batch(s, None)), rc._transactions(wh_rows["fact_transactions"]))}
    expected |= {("fact_events", *r) for r in plain(rc._events(event_batch(s, None)), rc._events(wh_rows["fact_events"]))}
    assert got == expected and got


def test_a_complete_warehouse_has_no_differences(spark, sf_small, tmp_path):
    wh, sources = Warehouse(spark, str(tmp_path / "wh")), Sources.of(spark, sf_small)
    load_warehouse(wh, sources, "2024-07-01 00:00:00")
    assert rc.reconcile(wh, sources).collect() == []
