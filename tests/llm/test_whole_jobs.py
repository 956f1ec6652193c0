"""The jobs over whole tables of a folder, against plain loops over the same rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from txwarehouse.llm import contamination, main_text, mixing, near_duplicates, neighbors, sharding, token_counts


@pytest.fixture(scope="module")
def table(spark, sf_small):
    return lambda name: spark.read.parquet(os.path.join(sf_small, f"{name}.parquet")).collect()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_nearest_vectors(spark, sf_small, table):
    rows = table("embeddings")
    ids = np.array([r["vec_id"] for r in rows])
    vectors = np.array([r["embedding"] for r in rows], dtype=np.float64)
    got, hits = defaultdict(list), 0
    for r in neighbors.embedding_neighbors(spark, sf_small).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(got) == {i for i in ids.tolist() if i % 20 == 0}
    for q, found in got.items():
        scores = vectors @ vectors[ids == q][0]
        score = dict(zip(ids.tolist(), scores.tolist()))
        best = [ids[i] for i in np.lexsort((ids, -scores)) if ids[i] != q][:20]
        assert len(found) == 20 and all(s == pytest.approx(score[v], abs=1e-9) for v, s in found)
        assert found == sorted(found, key=lambda f: (-f[1], f[0]))
        hits += len({v for v, _ in found} & set(best))
    assert hits >= 0.9 * 20 * len(got)


def test_benchmark_passages(spark, sf_small, table):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {r["item_id"]: word.findall(lower(r["text"])) for r in table("benchmark")}
    windows = defaultdict(set)
    for item, words in items.items():
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item)
    want = {}
    for r in table("documents"):
        words, hit, found = word.findall(lower(r["text"])), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        want[r["doc_id"]] = (len(words), len(hit), len(found), digest, bool(hit))
    got = contamination.document_contamination(spark, sf_small).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and any(w[4] for w in want.values())


def test_shards_of_the_documents(spark, sf_small, table):
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in table("documents")}
    got = sharding.document_shards(spark, sf_small).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r["size"], r["text_crc32"]) == (len(texts[r["doc_id"]]) + 1, zlib.crc32(texts[r["doc_id"]]))
        assert (r["law"], r["grown_shard"]) == ("bytes", None) and 0 <= r["shard"] < 16
    assert Counter((r["shard"], r["slot"]) for r in got) == Counter(
        (s, i) for s, n in Counter(r["shard"] for r in got).items() for i in range(n))


def test_near_duplicates_of_the_documents(spark, sf_small, table):
    sets = {}
    for r in table("documents"):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(r["text"]))
        sets[r["doc_id"]] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = near_duplicates.document_near_duplicates(spark, sf_small).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {d: (len(s), group[d]) for d, s in sets.items()}


def test_mixture_of_the_documents(spark, sf_small, table):
    texts = {r["doc_id"]: r["text"] for r in table("documents")}
    got = mixing.document_mixture(spark, sf_small).collect()
    assert got and {r["doc_id"] for r in got} <= set(texts)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_section_tokens_of_the_documents(spark, sf_small, table):
    texts = {r["doc_id"]: r["text"] or "" for r in table("documents")}
    got = token_counts.document_section_tokens(spark, sf_small).collect()
    assert {r["doc_id"] for r in got} == set(texts)
    for r in got:
        assert sum(r["section_tokens"]) == r["n_tokens"]
        assert len(r["section_tokens"]) == len(re.findall(r"[^\n]*\n|[^\n]+\Z", texts[r["doc_id"]]))


def test_main_text_of_the_pages(spark, sf_small, table):
    got = {r["page_id"]: r for r in main_text.page_main_text(spark, sf_small).collect()}
    assert got.keys() == {r["page_id"] for r in table("pages")}
    assert all(r["n_chars"] == len(r["text"]) and not re.search(r"\s\s|^\s|\s$", r["text"]) for r in got.values())
