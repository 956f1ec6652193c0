"""Estimating jobs stay within their stated error bounds."""

from __future__ import annotations

import pytest

from txwarehouse.plans import analytics
from txwarehouse.operators import feeds
from txwarehouse.sources.files import Sources

from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def folder(sf_mid):
    return sf_mid


def test_daily_active_users_estimate(spark, folder):
    exact = {r[0]: r[1] for r in analytics.daily_active_users(spark, folder).collect()}
    est = {r[0]: r[1] for r in analytics.approx_daily_active_users(spark, folder).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_are_amounts_near_their_rank(spark, folder):
    s = Sources(spark, folder)
    dep = feeds.deposits(s.deposits).where(F.col("currency").isNotNull() & F.col("amount").isNotNull())
    values = {}
    for r in dep.select("currency", "amount").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    for row in analytics.approx_deposit_quantiles(spark, folder).collect():
        vals = sorted(values[row.currency])
        assert row.n == len(vals)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in vals
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1
