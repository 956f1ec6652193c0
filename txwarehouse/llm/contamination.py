"""Finding and removing benchmark passages in training documents.

A test item is contaminated text wherever ``WINDOW`` consecutive words of it
occur in a document; an item with fewer words must occur as a whole. Words are
letters and digits (every character beyond ASCII counts as one), with A-Z in
lower case.

Each batch of documents that a task reads is a shard of its own: it is indexed
once (see :mod:`txwarehouse.llm.fm_index`) and all phrases are searched at the
same time. Words that no phrase has can't be part of an occurrence; a run of
them is one separator in the index, and so is a run of known words shorter
than the shortest phrase. That leaves no occurrence out and keeps the index
small.

The phrases are sent to the executors in passes of at most ``PHRASE_LIMIT``
phrases each, split by their hash, so a large benchmark takes more passes
instead of more memory.

Defined results: a null text has no words; repeated documents are judged each;
repeated item ids are one item with all their texts; items without words are
ignored; an empty benchmark hits nothing; extra columns of ``documents`` are
kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwarehouse.llm.fm_index import FMIndex
from txwarehouse.llm.tables import add_columns, free_name, read_table

WINDOW = 10
PHRASE_LIMIT = 200_000
_SHARD_WORDS = 1_000_000

_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split() if text else []


def benchmark_phrases(benchmark: DataFrame) -> DataFrame:
    """``phrase, items``: every window of the benchmark and the items that have it."""
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(item, b" ".join(words[i:i + WINDOW]))
                    for item, words in zip(b["item_id"], map(split_words, b["text"])) if words
                    for i in range(max(1, len(words) - WINDOW + 1))]
            yield pd.DataFrame(rows, columns=["item_id", "phrase"])

    return (benchmark.where(F.col("text").isNotNull())
            .select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
            .mapInPandas(windows, "item_id string, phrase binary")
            .groupBy("phrase").agg(F.collect_set("item_id").alias("items")))


class PhraseBook:
    """Phrases as word numbers, grouped by length."""

    def __init__(self, phrases: list[tuple[bytes, list[str]]]):
        self.items = [items for _, items in phrases]
        self.words: dict[bytes, int] = {}
        by_length: dict[int, tuple[list, list]] = {}
        for k, (phrase, _) in enumerate(phrases):
            numbers = [self.words.setdefault(w, len(self.words) + 1) for w in phrase.split()]
            rows, ids = by_length.setdefault(len(numbers), ([], []))
            rows.append(numbers)
            ids.append(k)
        self.by_length = {n: (np.array(rows), np.array(ids)) for n, (rows, ids) in by_length.items()}
        self.shortest = min(self.by_length, default=0)

    def occurrences(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int, int]]:
        """(text, first word, end word, phrase) of every occurrence in a shard of texts."""
        get = self.words.get
        if not self.words or not texts:
            return
        numbers = np.fromiter((get(w, 0) for text in texts for w in (*text, b"")), dtype=np.int64)
        ends = np.cumsum([len(t) + 1 for t in texts])
        known = np.concatenate(([0], (numbers > 0).astype(np.int8), [0]))
        begin, end = np.flatnonzero(np.diff(known) == 1), np.flatnonzero(np.diff(known) == -1)
        kept = end - begin >= self.shortest
        begin, end = begin[kept], end[kept]
        if not len(begin):
            return
        # The index holds the kept runs, each after a separator.
        size = end - begin + 1
        head = np.concatenate(([0], np.cumsum(size)[:-1]))
        source = np.arange(size.sum()) + np.repeat(begin - 1 - head, size)
        indexed = numbers[source]
        indexed[head] = 0
        index = FMIndex(indexed)
        for length, (phrases, ids) in self.by_length.items():
            phrase, at = index.find(phrases)
            place = source[at]
            text = np.searchsorted(ends, place, side="right")
            first = place - np.concatenate(([0], ends))[text]
            yield from zip(text.tolist(), first.tolist(), (first + length).tolist(), ids[phrase].tolist())


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open spans, as disjoint ascending spans."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``hit_spans`` and ``hit_items``.

    ``hit_spans`` are the disjoint stretches of words to remove (half-open,
    counted in words); ``hit_items`` the ids, as strings, of the items found.
    Columns that already have such a name keep it; the new ones then end in an
    underscore.
    """
    names = [free_name(documents, n) for n in ("n_words", "hit_spans", "hit_items")]
    types = ("long", "array<struct<first:long,until:long>>", "array<string>")
    phrases = benchmark_phrases(benchmark).checkpoint(eager=True)
    passes = max(1, math.ceil(phrases.count() / PHRASE_LIMIT))
    found, earlier = documents, []
    for k in range(passes):
        part = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == k).collect()
        sent = documents.sparkSession.sparkContext.broadcast([(bytes(p), list(i)) for p, i in part])
        found = add_columns(found, ["text", *earlier], dict(zip(names, types)), partial(_start_search, sent)).drop(*earlier)
        if k < passes - 1:
            earlier = [free_name(found, "earlier_spans"), free_name(found, "earlier_items")]
            found = found.drop(names[0]).withColumnsRenamed(dict(zip(names[1:], earlier)))
    return found


def _start_search(phrases):
    """One pass over a task's documents; adds to what earlier passes have found."""
    book = PhraseBook(phrases.value)

    def search(texts: list[str | None], earlier_spans=None, earlier_items=None) -> Iterator[tuple]:
        found: list[tuple[int, list, set]] = []
        shard, size = [], 0
        for text in texts:
            shard.append(split_words(text))
            size += len(shard[-1])
            if size >= _SHARD_WORDS:
                found += _hits(book, shard)
                shard, size = [], 0
        found += _hits(book, shard)
        for k, (n_words, spans, items) in enumerate(found):
            if earlier_spans:
                spans += [(s["first"], s["until"]) for s in earlier_spans[k]]
                items.update(earlier_items[k])
            yield n_words, [{"first": a, "until": b} for a, b in merge_spans(spans)], sorted(items)

    return search


def _hits(book: PhraseBook, shard: list[list[bytes]]) -> list[tuple[int, list, set]]:
    found = [(len(words), [], set()) for words in shard]
    for text, first, until, phrase in book.occurrences(shard):
        found[text][1].append((first, until))
        found[text][2].update(book.items[phrase])
    return found


def remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given stretches of words and what stands between those words."""
    data = text.encode("utf-8", "surrogatepass")
    mask = np.frombuffer(data.translate(_WORD_BYTES), dtype=np.uint8) != 32
    edges = np.diff(np.concatenate(([0], mask.astype(np.int8), [0])))
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    parts, at = [], 0
    for first, until in spans:
        parts.append(data[at:begin[first]])
        at = end[until - 1]
    return b"".join([*parts, data[at:]]).decode("utf-8", "surrogatepass")


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``items_sha256`` is the fingerprint of the found item ids, sorted as strings
    and joined by commas.
    """
    found = find_contamination(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), benchmark)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["until"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", F.array_sort("hit_items")), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document in ``folder``."""
    return contamination_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
