"""Risk of addresses against a dense numpy iteration."""

from __future__ import annotations

import numpy as np
import pytest

from txwarehouse.operators import skew
from txwarehouse.plans import risk


def dense(pairs, flagged):
    users, addresses = ({v: n for n, v in enumerate(sorted({p[k] for p in pairs}))} for k in (0, 1))
    links = np.zeros((len(users), len(addresses)))
    for u, a in pairs:
        links[users[u], addresses[a]] = 1
    to_address, to_user = (links / links.sum(axis=1, keepdims=True)).T, links / links.sum(axis=0)
    emitted = np.array([0.15 if a in flagged else 0.0 for a in addresses])
    at_user, at_address = np.zeros(len(users)), np.zeros(len(addresses))
    for _ in range(2000):
        at_user, at_address = 0.85 * to_user @ at_address, emitted + 0.85 * to_address @ at_user
    assert abs(at_user.sum() + at_address.sum() - sum(a in flagged for a in addresses)) < 1e-6
    return {a: (a in flagged, int(links[:, n].sum()), at_address[n]) for a, n in addresses.items()}


def compare(spark, got, pairs, flagged):
    expected = dense(pairs, flagged)
    found = {r["address"]: r for r in got.collect()}
    assert set(found) == set(expected)
    for a, (is_flagged, users, score) in expected.items():
        r = found[a]
        assert (r["flagged"], r["users"]) == (is_flagged, users)
        assert (r["risk"] == 0) if score == 0 else abs(r["risk"] / score - 1) < 1e-6 * 100


@pytest.mark.parametrize("fewest", [3, 100_000])  # the small one cuts busy users and addresses into parts
def test_equals_numpy(spark, monkeypatch, fewest):
    monkeypatch.setattr(skew, "FEWEST", fewest)
    rng = np.random.default_rng(8)
    pairs = {(f"u{int(rng.integers(0, 40))}", f"a{int(rng.integers(0, 60))}") for _ in range(90)}
    pairs |= {("hub", f"a{n}") for n in range(12)} | {(f"v{n}", "popular") for n in range(15)} | {("apart", "safe"), ("alone", "marked")}
    pairs |= {(f"c{n}", f"d{n}") for n in range(12)} | {(f"c{n}", f"d{n + 1}") for n in range(12)}  # a long chain
    flagged = {"a1", "a7", "marked", "d0", "popular"}
    withdrawals = spark.createDataFrame([*pairs, *list(pairs)[:9], (None, "a1"), ("u1", None)], "user_id string, address string")
    compare(spark, risk.address_risk_scores(spark, {"withdrawals_sample": withdrawals}, flagged=[*flagged, "unknown"]), pairs, flagged)


def test_cancelled_withdrawals_flag_their_addresses(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/withdrawals_sample.parquet").where("user_id is not null and address is not null").collect()
    pairs = {(r["user_id"], r["address"]) for r in rows}
    compare(spark, risk.address_risk_scores(spark, sf_small), pairs, {r["address"] for r in rows if r["tx_status"] == "cancelled"})
