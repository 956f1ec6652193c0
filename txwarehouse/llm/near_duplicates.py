"""Exact self-join of documents on the Jaccard similarity of their word 5-grams.

Two documents are linked when they share at least three quarters of their
combined shingles; documents reachable over links form one component.

1. Every text becomes a set of shingle hashes. Equal sets are one class from
   here on, so any number of copies costs what one document costs.
2. Each class gets ``BANDS`` keys, each made of four min-hashes. Classes that
   share a key form a list, and each list's smallest class leads a block of
   all classes it ever met. Two linked classes share no key with odds below
   (1 - 0.75^4)^48, about 1 in 80 million at the very threshold and far less
   above it.
3. Inside a block, a T-occurrence search finds the links exactly. The block's
   inverted lists map shingles to classes. For a class that needs T common
   shingles, DivideSkip sets the longest lists aside, merges the short ones,
   keeps whoever occurs often enough, and looks those up in the long lists by
   binary search, or merges these too where that is less work.
4. Every pair is verified in one block, that of the smallest leader both classes
   share. A block returns one row per class: how many documents it is linked
   with there, and one class of its component. All pairs are counted, but never
   listed.

A block of more than ``BLOCK_SETS`` classes is cut into slices, and every pair
of slices is a search of its own: memory per task stays bounded and no pair is
missed, whatever the size of a group.

Defined results: null, empty and blank texts have no shingles and are linked
with nothing; repeated rows are copies of each other; rows with a null
``doc_id`` take part, but can't name a component unless all its ids are null;
an empty table gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwarehouse.llm.shingles import ShingleHasher
from txwarehouse.llm.tables import add_columns, read_table
from txwarehouse.operators.graph import connected_components
from txwarehouse.operators.skew import join_hot

BANDS, ROWS = 48, 4
BLOCK_SETS = 512
SIMILARITY = (3, 4)  # as a fraction

_MULTIPLIERS = np.random.default_rng(5).integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = np.random.default_rng(6).integers(0, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The ``BANDS`` keys of a non-empty shingle set, as signed 64-bit numbers."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(lowest, (_MULTIPLIERS[:, None] * low[None, at:at + 4096]).min(axis=1), out=lowest)
    keys = (lowest.reshape(BANDS, ROWS).astype(np.uint64) * _MIX).sum(axis=1, dtype=np.uint64)
    keys = (keys ^ (keys >> np.uint64(29))) * _MIX[0] + np.arange(BANDS, dtype=np.uint64)
    return keys.view(np.int64)


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a whole set, the same for equal sets."""
    h = shingles * np.uint64(0xA24BAED4963EE407)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return int((h ^ (h >> np.uint64(28))).sum(dtype=np.uint64).astype(np.int64))


class _Forest:
    """Which positions are joined already."""

    def __init__(self, n: int):
        self.label = np.arange(n)
        self.members = {i: [i] for i in range(n)}

    def join(self, a: int, b: int) -> None:
        a, b = int(self.label[a]), int(self.label[b])
        if a != b:
            small, large = sorted((a, b), key=lambda x: len(self.members[x]))
            moved = self.members.pop(small)
            self.label[moved] = large
            self.members[large] += moved


def count_links(sets: list[np.ndarray], copies: np.ndarray, slices: np.ndarray | None = None,
                elsewhere: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links of every set to the others, by T-occurrence search.

    Returns how many documents each set is linked with, where a set stands for
    ``copies`` documents, and one member of its component. With ``slices`` (0 or 1
    per set), only pairs across the two slices count. Pairs with a common number in
    ``elsewhere`` are left out.
    """
    n = len(sets)
    num, den = SIMILARITY
    sizes = np.array([len(s) for s in sets])
    shingle = np.concatenate(sets)
    owner = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingle, kind="stable")  # owners stay ascending inside each list
    shingle, postings = shingle[order], owner[order]
    heads = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
    lengths = np.diff(np.append(heads, len(shingle)))
    list_of = np.repeat(np.arange(len(heads)), lengths)
    probes = list_of * n + postings  # ascending: one array to search any list for any owner
    by_owner = list_of[np.argsort(postings, kind="stable")]
    own = np.concatenate(([0], np.cumsum(sizes)))
    left_out = _owners_by_number(elsewhere or [])

    def merged(lists: np.ndarray) -> np.ndarray:
        span = lengths[lists]
        at = np.arange(span.sum()) + np.repeat(heads[lists] - np.concatenate(([0], np.cumsum(span)[:-1])), span)
        return np.bincount(postings[at], minlength=n)

    joined, linked = _Forest(n), np.zeros(n, dtype=np.int64)
    for q in range(n):
        # Partners are taken to be no larger, so that each pair comes up once.
        need = -(-num * sizes[q] // den)
        lists = by_owner[own[q]:own[q + 1]]
        lists = lists[lengths[lists] > 1]
        if len(lists) < need:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        longest = int(lengths[lists[-1]])
        aside = min(int(need / (0.01 * np.log2(longest) + 1)), int(need) - 1)
        short, long = lists[:len(lists) - aside], lists[len(lists) - aside:]
        common = merged(short)
        ok = (common >= need - aside) & (num * sizes[q] <= den * sizes)
        ok &= (sizes < sizes[q]) | ((sizes == sizes[q]) & (np.arange(n) < q))
        if slices is not None:
            ok &= slices != slices[q]
        for number in elsewhere[q].tolist() if elsewhere else ():
            ok[left_out[number]] = False
        found = np.flatnonzero(ok)
        if not len(found):
            continue
        counts = common[found]
        if 4 * len(found) * len(long) > lengths[long].sum():
            counts += merged(long)[found]
        else:
            keys = long[:, None] * n + found[None, :]
            hit = np.searchsorted(probes, keys)
            counts += (probes[np.minimum(hit, len(probes) - 1)] == keys).sum(axis=0)
        near = found[counts * (num + den) >= num * (sizes[q] + sizes[found])]
        linked[q] += copies[near].sum()
        linked[near] += copies[q]
        for p in near[joined.label[near] != joined.label[q]].tolist():
            joined.join(p, q)
    return linked, joined.label


def _owners_by_number(numbers: list[np.ndarray]) -> dict[int, np.ndarray]:
    """The positions in ``numbers`` that hold each number."""
    found: dict[int, list[int]] = {}
    for i, some in enumerate(numbers):
        for x in some.tolist():
            found.setdefault(x, []).append(i)
    return {x: np.array(at) for x, at in found.items()}


def shingle_signatures(documents: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_id, bands`` for every document."""
    def start():
        hasher = ShingleHasher()
        return lambda texts: ((len(s), set_id(s), band_keys(s)) if len(s) else (0, None, None) for s in hasher.sets(texts))

    return add_columns(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text"), ["text"],
                       {"n_shingles": "long", "set_id": "long", "bands": "array<long>"}, start).drop("text")


def _search_blocks(spread: DataFrame) -> DataFrame:
    """``a, b, n`` for each linked set of each (leader, low, high) task.

    ``a`` is linked with ``n`` documents there, and ``b`` is in its component.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, ids, sets, copies, slices, earlier = None, [], [], [], [], []

        def links():
            if len(sets) < 2:
                return []
            linked, label = count_links(sets, np.array(copies), None if task[1] == task[2] else np.array(slices), earlier)
            return [(ids[a], ids[label[a]], int(linked[a])) for a in np.flatnonzero(linked)]

        for b in batches:
            out = []
            for leader, low, high, piece, sid, before, n, blob in zip(*(b[c] for c in b.columns)):
                if (leader, low, high) != task:
                    out += links() if task else []
                    task, ids, sets, copies, slices, earlier = (leader, low, high), [], [], [], [], []
                ids.append(sid)
                sets.append(np.frombuffer(blob, dtype=np.uint64))
                copies.append(n)
                slices.append(piece == high)
                earlier.append(np.asarray(before, dtype=np.int64))
            if out:
                yield pd.DataFrame(out, columns=["a", "b", "n"])
        if task and (out := links()):
            yield pd.DataFrame(out, columns=["a", "b", "n"])

    keys = ["leader", "low", "high"]
    return (spread.repartition(*keys).sortWithinPartitions(*keys)
            .select(*keys, "piece", "set_id", "earlier", "copies", "shingles").mapInPandas(search, "a long, b long, n long"))


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. ``n_links`` counts the other documents that the
    document itself is linked with.
    """
    signed = shingle_signatures(documents).checkpoint(eager=True)
    classes = signed.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"),
                                                                  F.first("bands").alias("bands"))
    keys = classes.select("set_id", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("set_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # A class has at most BANDS leaders; pairs that share an earlier one are searched there.
    blocks = (join_hot(keys, leaders, "key", "n", BANDS * signed.count()).groupBy("set_id").agg(F.collect_set("leader").alias("leaders"))
              .select("set_id", "leaders", F.explode("leaders").alias("leader"))
              .select("leader", "set_id", F.filter("leaders", lambda x: x < F.col("leader")).alias("earlier")).checkpoint(eager=True))

    slices = (blocks.groupBy("leader").agg(F.count(F.lit(1)).alias("n"))
              .select("leader", "n", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("pieces")))
    piece = F.pmod(F.xxhash64("set_id"), F.col("pieces")).cast("int")
    spread = (join_hot(blocks, slices, "leader", "n", blocks.count()).withColumn("piece", piece)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              .select("leader", "set_id", "earlier", "piece", F.least("piece", "other").alias("low"),
                      F.greatest("piece", "other").alias("high")))

    def start():
        hasher = ShingleHasher()
        return lambda texts: ((set_id(s), s.tobytes()) if len(s) else (None, None) for s in hasher.sets(texts))

    met = blocks.select("set_id").distinct()
    firsts = (signed.where("n_shingles > 0").groupBy("set_id")
              .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("doc_id", "text_key")).alias("one"), F.count(F.lit(1)).alias("copies")))
    wanted = firsts.join(met, "set_id")
    # One text per set; the text's own key keeps rows without an id apart.
    sets = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .join(wanted, F.col("doc_id").eqNullSafe(F.col("one.doc_id")) & (F.xxhash64("text") == F.col("one.text_key")))
            .select("set_id", "copies", "text"))
    sets = (add_columns(sets, ["text"], {"found_id": "long", "shingles": "binary"}, start)
            .where("found_id = set_id").select("set_id", "copies", "shingles").dropDuplicates(["set_id"]))  # ids may repeat over texts
    links = _search_blocks(spread.join(sets, "set_id")).checkpoint(eager=True)

    joined = connected_components(links, "a", "b")
    linked = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("n").alias("n"))
    groups = (firsts.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")).join(linked, "set_id", "left")
              .withColumn("n_links", F.col("copies") - 1 + F.coalesce("n", F.lit(0))))
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(named, "component").select("set_id", "component_id", "n_links")
    return (signed.join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of every document in ``folder``."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
