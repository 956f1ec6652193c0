"""Mined negatives against a plain search of every range."""

import math

import numpy as np
from pyspark.sql import functions as F

from txwarehouse.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rows string"
EVERY = 4


def plain(rows, positives=5, negatives=10, scale=256):
    best = {}
    for i, v, label, *_ in rows:
        if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v):
            best[i] = min(best.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(scale * float(np.float32(x))) for x in v]) for i, (label, v) in best.items()}
    out = set()
    for a, (label, v) in whole.items():
        if a % EVERY:
            continue
        near = sorted((-sum(x * y for x, y in zip(v, w)), i, k) for i, (k, w) in whole.items() if i != a and len(w) == len(v))
        for ps, p, _ in [n for n in near if n[2] == label][:positives]:
            inside = [(s, i) for s, i, k in near if k != label and 30 * -ps <= 100 * -s <= 90 * -ps]
            out |= {(a, p, r + 1, i, -ps, -s) for r, (s, i) in enumerate(inside[:negatives])}
    return out


def mined(spark, rows, **kw):
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hn.mine_hard_negatives(df, F.col("vec_id") % EVERY == 0, **kw).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_a_search_of_every_range(spark, monkeypatch):
    monkeypatch.setattr(hn, "ROWS", 50)  # several blocks of rows and anchors
    monkeypatch.setattr(hn, "STRIP", 7)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(0, 0.1, 6) + (i % 3 == 0)).round(1).tolist(), i % 4, "x", None) for i in range(220)]
    rows += [(300 + i, [0.5] * 6, i % 2, None, None) for i in range(30)]  # equal vectors
    rows += [rows[8], (12, [0.1] * 6, 0, None, None), (400, None, 1, None, None), (404, [float("nan")] * 6, 1, None, None),
             (408, [None] * 6, 1, None, None), (412, [0.3] * 6, None, None, None), (None, [0.3] * 6, 1, None, None),
             (416, [], 1, None, None), (420, [], 2, None, None), (424, [0.0] * 6, 2, None, None), (428, [1.0, 1.0], 3, None, None)]
    expected = plain(rows)
    assert len(expected) > 1000 and mined(spark, rows) == expected


def test_few_rows_and_none(spark):
    few = [(0, [1.0, 0.0], 1, None, None), (1, [1.0, 0.0], 1, None, None), (2, [0.5, 0.5], 2, None, None)]
    assert mined(spark, few) == plain(few) == {(0, 1, 1, 2, 65536, 32768)}
    assert mined(spark, few[:2]) == set() and mined(spark, []) == set()


def test_products_stay_exact_beyond_doubles():
    a = np.array([[2.0**30 + 1, 1.0]])
    assert hn.exact_products(a, a).tolist() == [[(2**30 + 1) ** 2 + 1]]
