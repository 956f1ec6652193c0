"""Operators against brute-force versions on small made-up data with a hot key."""

from __future__ import annotations

import datetime as dt
import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from txwarehouse.operators import ordered, skew
from txwarehouse.operators.graph import bipartite_components
from txwarehouse.operators.keys import assign_keys, stage
from txwarehouse.operators.quantiles import exact_median
from txwarehouse.operators.sessions import sessionize


def _rows(seed=7, n=600):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    out = []
    for i in range(n):
        user = "hot" if rnd.random() < 0.4 else f"u{rnd.randint(1, 20)}"
        ts = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 5))
        out.append((i, user, ts, rnd.choice([None, 1, 2, 3])))
    return out


def test_bucketed_row_number_matches_window(spark):
    df = spark.createDataFrame(_rows(), "id long, user_id string, ts timestamp_ntz, v int")
    order = [F.col("ts").desc(), F.col("id").desc()]
    got = ordered.row_number(df, ["user_id"], order, name="rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("user_id").orderBy(*order)))
    assert sorted(map(tuple, got.select("id", "rn").collect())) == sorted(map(tuple, want.select("id", "rn").collect()))


def test_keys_equal_global_row_number(spark, scratch):
    df = spark.createDataFrame(_rows(), "id long, user_id string, ts timestamp_ntz, v int")
    order = [F.col("ts").asc(), F.col("id").asc()]
    keyed = assign_keys(stage(df, f"{scratch}/staged", order, partitions=5), "k", start=100)
    want = df.withColumn("k", F.row_number().over(Window.orderBy(*order)) + 100)
    assert sorted(map(tuple, keyed.select("id", "k").collect())) == sorted(map(tuple, want.select("id", "k").collect()))


def test_exact_median_matches_statistics(spark):
    rnd = random.Random(3)
    data = [("a" if rnd.random() < 0.7 else "b", float(rnd.randint(0, 50))) for _ in range(501)]
    df = spark.createDataFrame(data, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, "k", "v").collect()}
    for key in ("a", "b"):
        assert got[key] == statistics.median([v for k, v in data if k == key])


def test_sessions_match_brute_force(spark):
    rows = _rows(seed=11, n=300)
    df = spark.createDataFrame([(i, u, t) for i, u, t, _ in rows], "event_id long, user_id string, event_timestamp timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df, dt.timedelta(minutes=30)).collect())
    want = []
    by_user = {}
    for i, u, t, _ in rows:
        by_user.setdefault(u, []).append((t, i))
    for u, evs in by_user.items():
        evs.sort()
        start, last, ids = evs[0][0], evs[0][0], {evs[0][1]}
        for t, i in evs[1:]:
            if t - last > dt.timedelta(minutes=30):
                want.append((u, start, last, len(ids)))
                start, ids = t, set()
            last = t
            ids.add(i)
        want.append((u, start, last, len(ids)))
    assert got == sorted(want)


def test_components_match_union_find(spark):
    # Made-up users and destination addresses.
    edges = [("u1", "A"), ("u2", "A"), ("u2", "B"), ("u3", "B"), ("u4", "C"), ("u5", "D"), ("u5", "C"),
             ("u6", "E"), (None, "A"), ("u7", None)]
    df = spark.createDataFrame(edges, "user_id string, address string")
    got = {r[0]: r[1] for r in bipartite_components(df, "user_id", "address").collect()}
    assert got == {"u1": "u1", "u2": "u1", "u3": "u1", "u4": "u4", "u5": "u4", "u6": "u6"}


def test_exact_median_of_distinct_values(spark):
    rnd = random.Random(5)
    data = [("a" if rnd.random() < 0.8 else "b", rnd.random() * 1000) for _ in range(400)]
    df = spark.createDataFrame(data, "k string, v double")
    got = {r.k: r.median for r in exact_median(df, "k", "v").collect()}
    for key in ("a", "b"):
        assert got[key] == statistics.median([v for k, v in data if k == key])


def test_a_long_chain_is_one_cluster(spark):
    df = spark.createDataFrame([(f"u{i:03}", f"a{i + k}") for i in range(300) for k in (0, 1)], "user_id string, address string")
    assert {r["component"] for r in bipartite_components(df, "user_id", "address").collect()} == {"u000"}


def test_links_of_a_hub_are_joined_where_they_are(spark, monkeypatch):
    """Made-up links: one address of 400 users, and chains of users beside it."""
    monkeypatch.setattr(skew, "FEWEST", 50)
    edges = [(f"u{i:03}", "hub") for i in range(400)] + [(f"v{i:03}", f"a{(i + k) // 7}") for i in range(90) for k in (0, 1)]
    df = spark.createDataFrame(edges, "user_id string, address string").repartition(4)
    got = {r["user_id"]: r["component"] for r in bipartite_components(df, "user_id", "address").collect()}
    assert got == {u: f"{u[0]}000" for u, _ in edges}
    sizes = df.groupBy("address").count().withColumnRenamed("count", "n")
    joined = skew.join_hot(df, sizes, "address", "n", len(edges)).where("address = 'hub'")
    assert joined.count() == 400 and joined.select(F.spark_partition_id()).distinct().count() == 4


def test_neighbours_match_window(spark):
    df = spark.createDataFrame(_rows(), "id long, user_id string, ts timestamp_ntz, v int")
    got = ordered.neighbours(df, ["user_id"], ["ts", "id"], "b", "a").select("id", "b.id", "a.id")
    w = Window.partitionBy("user_id").orderBy("ts", "id")
    want = df.select("id", F.lag("id").over(w), F.lead("id").over(w))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want.collect())))


def test_a_hot_key_is_spread_over_partitions(spark):
    # Made-up rows: one account holds half of them, all within one minute.
    rows = [("hot" if i % 2 else f"u{i}", dt.datetime(2024, 1, 1) + dt.timedelta(milliseconds=i)) for i in range(20_000)]
    df = spark.createDataFrame(rows, "user_id string, ts timestamp_ntz")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in ordered.in_buckets(df, ["user_id"], ["ts"]).where("user_id = 'hot'")
                 .groupBy(ordered.BUCKET).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(sizes) >= 4 and max(sizes) <= 5_000
