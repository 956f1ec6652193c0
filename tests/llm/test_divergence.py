"""The audit of sources against plain counting."""

import re
from collections import Counter, defaultdict

import pytest

from txwarehouse.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_docs, top):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    out = set()
    for lang in {k[0] for k in groups}:
        kept = {t for t, n in docs[lang].items() if n >= min_docs}
        sources = {s: c for (k, s), c in groups.items() if k == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for s in sources:
            pair = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            term = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -v, r + 1) for r, (v, item) in enumerate(found)}
    return out


def rows():
    words = "ant Bee cat dog élan ÉLAN 東京 o'clock x1y zebra".split()
    made = [(i, " ".join(words[(i * k) % len(words)] for k in range(1, 3 + i % 9)), "ab"[i % 2], f"s{i % 3}", "x") for i in range(60)]
    return [*made, made[4], (90, None, "a", "s0", None), (91, "", "c", "empty", None), (92, "rare", "d", None, None),
            (93, "1 2 3", None, "s1", None), (None, "ant ant cat", "a", None, None), (94, "ant " * 5000, "b", "s9", None)]


@pytest.mark.parametrize("bits", [64, 3])
def test_equals_plain_counting_also_when_digests_clash(spark, monkeypatch, bits):
    monkeypatch.setattr(divergence, "CELLS", 12)  # several blocks
    monkeypatch.setattr(divergence, "PIECE", 50)
    got = divergence.audit_sources(spark.createDataFrame(rows(), SCHEMA), top=4, bits=bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain(rows(), 3, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_whole_table(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    found = {tuple(r) for r in divergence.source_divergence(spark, sf_small).collect()}
    assert found == plain([tuple(r) for r in table.collect()], 3, 200)
