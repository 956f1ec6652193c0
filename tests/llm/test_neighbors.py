"""Neighbour search against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from txwarehouse.llm import neighbors as nb

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute(rows, k, every):
    ok = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = set()
    for q, a in ok:
        if q % every == 0:
            near = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(near)}
    return out


def test_small_tables_are_searched_in_full_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 3)]) for i in range(60)]  # many ties and equal vectors
    rows += [(100, None), (101, [1.0, None, 0.0]), (102, [float("nan")] * 3), (103, [float("inf"), 0.0, 0.0]), (104, [0.0] * 3), (None, [1.0] * 3)]
    rows += [(105, []), *[(200 + i, [1.0, 1.0, 1.0]) for i in range(40)], rows[7]]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    got = nb.nearest_vectors(df, df.where("vec_id % 5 = 0"), k=6)
    assert {tuple(r) for r in got.collect()} == brute(rows, 6, 5)
    few = df.where("vec_id in (1, 5, 9, 100)")
    assert nb.nearest_vectors(few, few, k=6).groupBy("query_id").count().agg(F.max("count")).first()[0] <= 2
    assert nb.nearest_vectors(df.limit(0), df).collect() == []


def test_recall_over_the_whole_table(spark, monkeypatch):
    monkeypatch.setattr(nb, "LEAF", 64)  # deeper trees than this size would get
    monkeypatch.setattr(nb, "BLOCK", 30)
    rng = np.random.default_rng(2)
    x = rng.normal(0, 1, (3000, 24)) + rng.normal(0, 1, (10, 24))[rng.integers(0, 10, 3000)]
    x = x.astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], SCHEMA)
    got = nb.nearest_vectors(df, df.where("vec_id % 30 = 0"), k=10).collect()
    exact = x[::30].astype(float) @ x.T.astype(float)
    exact[np.arange(100), np.arange(0, 3000, 30)] = -np.inf
    best = np.argsort(-exact, axis=1)[:, :10]
    assert np.mean([r["vec_id"] in best[r["query_id"] // 30] for r in got]) >= 0.9
    assert len(got) == 1000 and all(abs(r["score"] - exact[r["query_id"] // 30, r["vec_id"]]) < 1e-9 for r in got)


def test_a_query_carries_one_bit_for_each_leaf():
    x = np.random.default_rng(3).normal(0, 1, (4096, 8))
    forest = nb.grow_forest(x, 8, float(np.linalg.norm(x, axis=1).max()))
    every = nb.TREES * 2**8
    for leaves in (1, 300, every):
        carried = forest.visited(x[0], leaves)
        assert len(carried) == every // 8
        marked = np.flatnonzero(np.unpackbits(np.frombuffer(carried, dtype=np.uint8)))
        assert marked.tolist() == sorted(t * 2**8 + leaf for t, leaf in forest.search(x[0], leaves))
