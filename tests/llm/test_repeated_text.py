"""Repeated bytes against a plain search of every window."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from txwarehouse.llm import repeated_text as rt

SCHEMA = "doc_id long, text string, copy int, repeats string, first string"


def plain(rows, width):
    """{(id, text): repeated places} for documents in order of id."""
    seen, out = set(), {}
    for doc, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        data = (text or "").encode()
        hit = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - width + 1):
            if data[i:i + width] in seen:
                hit[i:i + width] = True
            seen.add(data[i:i + width])
        out[doc, text] = np.flatnonzero(hit).tolist()
    return out


def check(spark, rows, width):
    df = spark.createDataFrame([(d, t, 7, "r", None) for d, t in rows], SCHEMA).repartition(3, F.xxhash64("text", "doc_id"))
    got = rt.find_repeats(df, width)
    assert got.columns[:5] == df.columns
    got = got.collect()
    expected = plain(rows, width)
    assert len(got) == len(rows) and all(r["copy"] == 7 and r["repeats"] == "r" for r in got)
    for r in got:
        spans = r[-1] or []
        assert [i for s in spans for i in range(s["first"], s["until"])] == expected[r["doc_id"], r["text"]]
        assert all(a["until"] < b["first"] for a, b in zip(spans, spans[1:]))


@pytest.mark.parametrize("small", [False, True])  # tiny segments, pieces and shards
def test_equals_a_search_of_every_window(spark, monkeypatch, small):
    if small:
        for name, value in (("SEGMENT", 70), ("LONGEST", 9), ("SHARD", 500), ("HELD", 50)):
            monkeypatch.setattr(rt, name, value)
    rng = np.random.default_rng(6)
    words = ["".join(rng.choice(list("abcdeéß"), 5)) for _ in range(300)]
    passage = " ".join(rng.choice(words, 30))
    rows = []
    for i in range(60):
        parts = [" ".join(rng.choice(words, int(rng.integers(0, 40)))) for _ in range(2)]
        rows.append((i, (passage[int(rng.integers(0, 40)):] if i % 3 == 0 else " a shared line of text ").join(parts)))
    rows += [(100, rows[5][1]), (101, rows[6][1]), (102, "x" * 300), (103, "x" * 120), (104, "ab" * 90), (105, None), (106, ""), (107, "short"),
             (None, rows[8][1] + "!"), (108, passage), (108, passage)]
    check(spark, rows, 40)


def test_texts_that_share_only_short_strings_are_not_sorted(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(i, "".join(rng.choice(list("abcdefgh"), 150)) + "a line in every text" + "".join(rng.choice(list("abcdefgh"), 150))) for i in range(200)]
    rows.append((200, rows[7][1]))  # a whole copy is found without sorting
    kept = []
    staged = rt.staged
    monkeypatch.setattr(rt, "staged", lambda df: kept.append(staged(df)) or kept[-1])
    check(spark, rows, 100)
    assert kept[0].where("not later").count() == 0


def test_an_empty_table_gives_no_rows(spark):
    assert rt.find_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_table(spark, sf_small):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    expected = set()
    for (doc, text), hit in plain(rows, 100).items():
        data, gone = (text or "").encode(), set(hit)
        rest = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(1 for i in hit if i - 1 not in gone)
        expected.add((doc, len(data), len(hit), spans, hashlib.sha256(rest).hexdigest()))
    assert {tuple(r) for r in rt.document_repeats(spark, sf_small).collect()} == expected
