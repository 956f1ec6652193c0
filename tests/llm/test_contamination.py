"""Benchmark passages against a brute-force search of every window."""

import hashlib
import random
import re

import numpy as np

from txwarehouse.llm import contamination as c
from txwarehouse.llm.fm_index import FMIndex

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            for i in range(max(1, len(p) - 9) if p else 0):
                window = p[i:i + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        out.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return out


def made_up_tables(seed=2):
    """Invented documents that hold whole items, parts of items and nothing of them."""
    rng = random.Random(seed)
    vocabulary = ["Ab", "b", "É", "d7", "x-y", "f,", "the", "Über"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 11, 20])))) for i in range(12)]
    items += [(90, "Two"), (91, ""), (92, None), (93, "..."), (0, "repeated id with another text")]
    docs = [(1, None), (2, ""), (3, "two TWO twO"), (3, "two TWO twO"), (4, "?!"), (None, "Two")]
    for i in range(60):
        text = rng.choices(vocabulary, k=rng.randint(0, 60))
        if i % 2:
            text[rng.randint(0, len(text)):0] = [rng.choice(items[:12])[1]]
        docs.append((10 + i, "\n".join(text)))
    return docs, items


def test_report_equals_brute_force(spark, monkeypatch):
    docs, items = made_up_tables()
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(brute(docs, items), key=str)
    assert sorted(map(tuple, c.contamination_report(d, b).collect()), key=str) == want
    monkeypatch.setattr(c, "PHRASE_LIMIT", 40)  # several passes
    assert sorted(map(tuple, c.contamination_report(d, b).collect()), key=str) == want


def test_spans_are_cut_out_and_other_columns_kept(spark):
    text = "Keep this. a1 b2 c3 d4 e5 f6 g7 h8 i9 j10, k11 and that é."
    d = spark.createDataFrame([(7, text, "extra")], "n_words int, text string, doc_id string")
    b = spark.createDataFrame([(1, "A1 b2 c3 d4 e5 f6 g7 h8 i9 j10 k11")], "item_id long, text string")
    row = c.find_contamination(d, b).first()
    spans = [(s["first"], s["until"]) for s in row["hit_spans"]]
    assert (row["n_words"], row["doc_id"], row["n_words_"], spans) == (7, "extra", 16, [(2, 13)])
    assert c.remove_spans(text, spans) == "Keep this.  and that é."


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    b = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert c.contamination_report(d.limit(0), b).collect() == []
    assert [r["n_hit"] for r in c.contamination_report(d, b.limit(0)).collect()] == [0]


def test_index_finds_all_positions():
    rng = np.random.default_rng(4)
    text = rng.integers(0, 4, 400)
    text[0] = 0
    index = FMIndex(text)
    for n in (1, 2, 3, 5):
        phrases = rng.integers(1, 5, (30, n))
        phrase, at = index.find(phrases)
        want = {(k, i) for k, p in enumerate(phrases) for i in range(len(text) - n + 1) if (text[i:i + n] == p).all()}
        assert set(zip(phrase.tolist(), at.tolist())) == want and len(phrase) == len(want)
