"""Bucketed per-key scans equal whole-group windows on random rows with
null keys, timestamp ties and one hot key."""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from txwarehouse.operators import ordered

BASE = dt.datetime(2024, 1, 1)

rows = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.sampled_from(["usd", "btc", None]),
        st.integers(min_value=0, max_value=72 * 60).map(lambda m: BASE + dt.timedelta(minutes=m)),
        st.integers(min_value=-50, max_value=50),
    ),
    min_size=1, max_size=60)


def _df(spark, data):
    return spark.createDataFrame(
        [(i, u, c, t, decimal.Decimal(v) / 7) for i, (u, c, t, v) in enumerate(data)],
        "id long, user_id string, currency string, ts timestamp_ntz, v decimal(20,10)")


@settings(max_examples=6, deadline=None)
@given(rows)
def test_running_sum_matches_range_window(spark, data):
    df = _df(spark, data)
    got = ordered.running_sum(df, ["user_id", "currency"], "ts", F.col("v"), "s")
    w = (Window.partitionBy("user_id", "currency").orderBy("ts")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    want = df.withColumn("s", F.sum("v").over(w))
    norm = lambda d: sorted((r.id, r.s.normalize()) for r in d.select("id", "s").collect())
    assert norm(got) == norm(want)


@settings(max_examples=6, deadline=None)
@given(rows, rows)
def test_asof_max_matches_brute_force(spark, left, right):
    lft = _df(spark, left)
    rgt = _df(spark, right).select("user_id", "ts", F.col("ts").alias("seen"))
    got = {r.id: r.last for r in ordered.asof_max(lft, rgt, ["user_id"], "ts", "seen", "last").collect()}
    for i, (u, _, t, _) in enumerate(left):
        cands = [rt for (ru, _, rt, _) in right if ru == u and rt <= t]
        assert got[i] == (max(cands) if cands else None)
