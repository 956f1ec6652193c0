"""Matching of withdrawals with deposits, and shifts of deposit volumes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from txwarehouse.operators import ordered
from txwarehouse.operators.matching import match_first_in_first_out
from txwarehouse.plans import money

SCHEMA = "user string, at int, id long, amount decimal(38,18), incoming boolean"


def pay_in_turn(rows):
    """A plain loop over each user's queue of deposits."""
    out, queues = set(), {}
    for user, _, id_, amount, incoming in sorted(rows, key=lambda r: (r[0], r[1])):
        queue = queues.setdefault(user, [])
        if incoming:
            queue.append([id_, amount])
            continue
        while amount > 0 and queue:
            part = min(amount, queue[0][1])
            out.add((user, id_, queue[0][0], part))
            amount -= part
            queue[0][1] -= part
            if not queue[0][1]:
                queue.pop(0)
        if amount > 0:
            out.add((user, id_, None, amount))
    return out


def test_matching_equals_a_loop_and_spreads_a_hot_account(spark, monkeypatch):
    rng = np.random.default_rng(1)
    rows = [("hot" if i % 10 else f"u{i % 7}", i, i, Decimal(int(rng.integers(1, 10**6))) / 10**18 * 10**int(rng.integers(0, 20)), bool(rng.random() < 0.55))
            for i in range(900)]
    tasks = []
    plain = ordered.in_buckets

    def watched(df, keys, order):
        cut = plain(df, keys, order)
        tasks.append(cut.where(F.col(f"{ordered.GROUP}.user") == "hot").select(ordered.BUCKET).distinct().count())
        return cut

    monkeypatch.setattr(ordered, "in_buckets", watched)
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small test rows would end up in one partition
    try:
        got = match_first_in_first_out(spark.createDataFrame(rows, SCHEMA), ["user"], ["at"], F.col("incoming")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == pay_in_turn(rows)
    assert min(tasks) > 2


def test_change_points_are_found_where_planted_and_nowhere_else(spark):
    rng = np.random.default_rng(2)
    first = dt.date(2024, 1, 1)
    levels = {"shift": [100] * 40 + [400] * 30 + [50] * 30, "flat": [100] * 100, "noise": [100] * 100, "short": [1, 900] * 6}
    rows = []
    for currency, days in levels.items():
        for n, level in enumerate(days):
            amount = level if currency in ("flat", "short") else level * float(rng.uniform(0.9, 1.1))
            day = dt.datetime.combine(first + dt.timedelta(days=n), dt.time(12))
            rows.append((len(rows), day, "u", Decimal(f"{amount:.4f}"), currency, "complete", "n"))
    deposits = spark.createDataFrame(rows, "deposit_id long, event_timestamp timestamp_ntz, user_id string, amount decimal(38,18), currency string, tx_status string, network string")
    got = money.deposit_change_points(spark, {"deposit_sample_data": deposits}).collect()
    assert sorted((r["currency"], (r["change_date"] - first).days) for r in got) == [("shift", 40), ("shift", 70)]
    assert all(abs(r["daily_before"] / want - 1) < 0.05 for r, want in zip(sorted(got, key=lambda r: r["change_date"]), (100, 400)))


@pytest.mark.parametrize("seed", range(3))
def test_splits_are_the_best_of_all(seed):
    y = np.random.default_rng(seed).normal(0, 1, 16) + np.repeat([0, 2], 8)

    def cost(cuts):
        bounds = [0, *cuts, len(y)]
        return sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(bounds, bounds[1:])) + 1.5 * len(cuts)

    options = [[], *[[a] for a in range(3, 14)], *[[a, b] for a in range(3, 11) for b in range(a + 3, 14)],
               *[[a, b, c] for a in range(3, 8) for b in range(a + 3, 11) for c in range(b + 3, 14)],
               *[[3, 6, 9, c] for c in (12, 13)], [3, 6, 10, 13], [3, 7, 10, 13], [4, 7, 10, 13]]
    assert money.best_splits(y, 3, 1.5) == min(options, key=cost)
