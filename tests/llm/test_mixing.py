"""Budgets against a recursive division, and drawn epochs against their budget."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from txwarehouse.llm import mixing as mx

WEIGHTS = {("a",): 0.5, ("b",): 0.3, ("c",): 0.2, ("a", "x"): 3.0, ("a", "y"): 1.0, ("b", "z"): 0.0}


def divide(tree, budget, path=()):
    """Plain water-filling over {path: capacity}."""
    if path in tree:
        return {path: min(budget, tree[path])}
    children = {p[:len(path) + 1] for p in tree if p[:len(path)] == path}
    capacity = {c: sum(v for p, v in tree.items() if p[:len(c)] == c) for c in children}
    given = dict.fromkeys(children, 0.0)
    open_ = {c for c in children if WEIGHTS.get(c, 1.0) > 0}
    while open_ and budget > 1e-9:
        total = sum(WEIGHTS.get(c, 1.0) for c in open_)
        full = {c for c in open_ if budget * WEIGHTS.get(c, 1.0) / total >= capacity[c] - 1e-9}
        for c in full or open_:
            given[c] = capacity[c] if full else budget * WEIGHTS.get(c, 1.0) / total
        budget = budget - sum(given[c] for c in full) if full else 0
        open_ -= full
    return {p: v for c in children for p, v in divide(tree, given[c], c).items()}


@pytest.mark.parametrize("budget", [0, 10, 100, 300, 1000])
def test_budget_division(spark, budget):
    tree = {("a", "x"): 20.0, ("a", "y"): 200.0, ("b", "z"): 50.0, ("b", "w"): 30.0, ("c", ""): 5.0, ("d", "x"): 90.0}
    leaves = spark.createDataFrame([(*p, c) for p, c in tree.items()], "l0 string, l1 string, capacity double")
    got = {(r["l0"], r["l1"]): r["budget"] for r in mx.divide_budget(leaves, ["l0", "l1"], WEIGHTS, budget).collect()}
    assert got == pytest.approx(divide(tree, budget))


@pytest.mark.parametrize("share,epochs", [(0.5, 1), (1.0, 3)])
def test_epochs_and_prefix(spark, monkeypatch, share, epochs):
    monkeypatch.setattr(mx, "BUCKET_ROWS", 7)
    rows = [(i, "w " * (i % 9), "ab"[i % 5 == 0], "xy"[i % 3 == 0], 1) for i in range(400)] + [(5, "w", None, None, 1), (5, "w", None, None, 1), (None, None, "a", "x", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch int")
    got = mx.mix_documents(df, WEIGHTS, mx.word_count(), share, epochs, levels=("lang", "source"))
    again = mx.mix_documents(df.orderBy(F.desc("doc_id")), WEIGHTS, mx.word_count(), share, epochs, levels=("lang", "source"))
    got = got.collect()
    assert sorted(map(str, got)) == sorted(map(str, again.collect()))
    tokens = {p: sum(len((r[1] or "").split()) for r in rows if (r[2] or "", r[3] or "") == p) for p in {(r[2] or "", r[3] or "") for r in rows}}
    budget = divide({p: float(n * epochs) for p, n in tokens.items()}, share * sum(tokens.values()))
    drawn, times = defaultdict(int), Counter()
    for r in got:
        drawn[r["lang"] or "", r["source"] or ""] += r["tokens"]
        times[r["doc_id"], r["epoch_"]] += 1
    assert all(budget[p] - 9 < drawn[p] <= budget[p] + 1e-3 for p in tokens)
    assert max(n for (d, _), n in times.items() if d != 5) == 1 and max(r["epoch_"] for r in got) < epochs
    assert mx.mix_documents(df.limit(0), WEIGHTS, mx.word_count(), levels=("lang", "source")).collect() == []
