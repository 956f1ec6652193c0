"""Shards: even sizes, copies together, gapless slots."""

import random
from collections import defaultdict

import pytest

from txwarehouse.llm import sharding as sh


def test_best_fit_equals_a_plain_search():
    rng = random.Random(1)
    sizes = [rng.randint(1, 90) for _ in range(3000)]
    rooms, want = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
        if fitting:
            b = min(fitting)[1]
        else:
            b = len(rooms)
            rooms.append(100)
        rooms[b] -= sizes[i]
        want[i] = b
    assert sh.pack(sizes, 100) == [want[i] for i in range(len(sizes))]


def made_up_rows():
    rng = random.Random(5)
    texts = ["w" * rng.randint(0, 400) + str(i) for i in range(900)] + ["copy é"] * 60 + [None, "", None]
    return [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "a", 2, None), (3, "a", 2, None), (3, "a", 2, None)]


@pytest.mark.parametrize("limits", [{"shards": 7}, {"capacity": 20_000}])
def test_shards(spark, monkeypatch, limits):
    monkeypatch.setattr(sh, "SLOT_ROWS", 100)
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int, slot string")
    got = sh.shard_documents(df, **limits).collect()
    assert sorted([tuple(r)[:4] for r in got], key=str) == sorted(rows, key=str)
    size, slots, where = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        size[r["shard_"]] += r["size"]
        slots[r["shard_"]].append(r["slot_"])
        where[r["text"] or ""].add(r["shard_"])
        assert r["size"] == len((r["text"] or "").encode()) + 1
    assert all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if "shards" in limits:
        assert len(size) == 7 and max(size.values()) - min(size.values()) <= 0.01 * max(size.values())
    else:
        assert max(size.values()) <= 20_000 and len(size) == -(-sum(size.values()) // 20_000)
    assert sh.shard_documents(df.limit(0), **limits).collect() == []


def test_a_group_above_the_even_share_fills_its_own_shard(spark):
    df = spark.createDataFrame([(i, "x" * 1000) for i in range(50)] + [(100 + i, str(i)) for i in range(90)], "doc_id long, text string")
    got = sh.shard_documents(df, shards=4).collect()
    big = {r["shard"] for r in got if r["size"] > 1000}
    assert len(big) == 1 and {r["shard"] for r in got if r["size"] < 1000} == {0, 1, 2, 3} - big
