"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

1. Equal vectors become one entry that keeps the smallest ``k + 1`` of their
   ids; ties go to smaller ids, so no other id could ever be returned. A vector
   that a third of all rows share then costs what one row costs.
2. Each tree halves a sample of the vectors again and again, at the median of
   its projections on the difference of two random members. One more coordinate
   evens out the vectors' lengths, which turns largest inner product into
   smallest angle. The trees (a few MB at most) go to all executors, and every
   vector is put into one leaf per tree.
3. A query descends all trees through one shared priority queue: whichever
   unexplored branch, in any tree, has the smallest distance to its split comes
   next. How many leaves that takes is measured: some vectors of the sample are
   searched for, and enough leaves are visited to find ``FOUND`` of their true
   neighbours in the sample.
4. Queries meet the vectors in blocks of both. A query brings one bit for each leaf, as
   it may visit thousands. A vector that shares no leaf with a query is no candidate.
   The others are shortlisted by a matrix product, and exact inner products in double
   precision rank the shortlist. So a block returns one short list for a query, however
   many leaves the query visits.

The trees are fitted on a sample of at most ``SAMPLE`` vectors, with at least
``FEWEST`` of them in each leaf; every row is indexed at any size of the table.

Defined results: vectors that are null, all zeros, not of the most common
length, or that hold a null or non-finite component take no part, neither as
queries nor as candidates; repeated rows count once; with fewer than ``k``
candidates all are returned; an empty table gives no rows; extra columns are
ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwarehouse.llm.tables import add_columns, read_table

TREES = 8
LEAF = 128  # vectors in a leaf, while the sample is large enough to find the splits
SAMPLE = 65_536
FEWEST = 16
TRIED = 64  # vectors of the sample that show how many leaves to visit
FOUND = 0.95
BLOCK = 16_384  # vectors, or queries, in one task
STRIP = 128  # queries scored at once
DENSE = 0.2  # share of candidates above which one product with all vectors costs less than picking them


@dataclass
class Forest:
    """Complete binary trees; the children of node ``i`` are ``2i + 1`` and ``2i + 2``."""

    normals: np.ndarray  # tree, node, coordinate
    splits: np.ndarray  # tree, node
    depth: int
    longest: float  # of the indexed vectors

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        full = self._even(vectors)
        out = np.zeros((len(vectors), len(self.normals)), dtype=np.int64)
        for t, (normals, splits) in enumerate(zip(self.normals, self.splits)):
            node = out[:, t]
            for _ in range(self.depth):
                side = np.einsum("ij,ij->i", full, normals[node]) > splits[node]
                node = 2 * node + 1 + side
            out[:, t] = node - (2**self.depth - 1)
        return out

    def search(self, query: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The first ``leaves`` leaves, as (tree, leaf), in order of the shared queue."""
        side = (self.normals[:, :, :-1] @ (query / np.linalg.norm(query)) * self.longest - self.splits).tolist()
        bottom = 2**self.depth - 1
        queue = [(0.0, t, 0) for t in range(len(side))]
        found = []
        while queue and len(found) < leaves:
            far, t, node = heapq.heappop(queue)
            while node < bottom:
                margin = side[t][node]
                heapq.heappush(queue, (max(far, abs(margin)), t, 2 * node + (1 if margin > 0 else 2)))
                node = 2 * node + (2 if margin > 0 else 1)
            found.append((t, node - bottom))
        return found

    def visited(self, query: np.ndarray, leaves: int) -> bytes:
        """The leaves of :meth:`search`, one bit for each leaf of the forest."""
        marks = np.zeros((len(self.normals), 2**self.depth), dtype=bool)
        trees, places = zip(*self.search(query, leaves))
        marks[trees, places] = True
        return np.packbits(marks).tobytes()

    def _even(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.longest**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack((vectors, np.sqrt(np.maximum(rest, 0))))


def grow_forest(sample: np.ndarray, depth: int, longest: float, trees: int = TREES) -> Forest:
    nodes = 2**depth - 1
    forest = Forest(np.zeros((trees, nodes, sample.shape[1] + 1)), np.zeros((trees, nodes)), depth, longest)
    full, rng = forest._even(sample), np.random.default_rng(17)
    for t in range(trees):
        members = {0: np.arange(len(full))}
        for node in range(nodes):
            inside = members.pop(node)
            if len(inside) > 1:
                a, b = full[rng.choice(inside, 2, replace=False)]
                forest.normals[t, node] = (a - b) / max(float(np.linalg.norm(a - b)), 1e-12)
                place = full[inside] @ forest.normals[t, node]
                forest.splits[t, node] = np.median(place)
                right = place > forest.splits[t, node]
            else:
                right = np.zeros(len(inside), dtype=bool)
            members[2 * node + 1], members[2 * node + 2] = inside[~right], inside[right]
    return forest


def leaves_needed(forest: Forest, sample: np.ndarray, k: int) -> int:
    """How many leaves a search visits to find ``FOUND`` of the ``k`` nearest vectors of the sample."""
    placed, every = forest.leaves(sample), len(forest.normals) * 2**forest.depth
    first = []
    for query in np.random.default_rng(19).choice(len(sample), min(TRIED, len(sample)), replace=False):
        turn = np.zeros((len(forest.normals), 2**forest.depth), dtype=np.int64)
        for n, (t, leaf) in enumerate(forest.search(sample[query], every)):
            turn[t, leaf] = n + 1
        score = sample @ sample[query]
        score[query] = -np.inf
        near = np.argsort(-score)[:min(k, len(sample) - 1)]
        first += turn[np.arange(len(turn)), placed[near]].min(axis=1).tolist()
    return int(np.quantile(first, FOUND)) + 1 if first else every


def shortlist(queries: np.ndarray, visited: list[bytes], vectors: np.ndarray, placed: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the places and exact scores of the ``k`` best candidates, and of those about as good.

    ``visited`` holds each query's leaves as bits, ``placed`` the leaves of each vector (one per tree).
    """
    reach = np.linalg.norm(vectors, axis=1).max()
    for at in range(0, len(queries), STRIP):
        strip, products = queries[at:at + STRIP], None
        for query, own, row in zip(strip, visited[at:at + STRIP], range(len(strip))):
            marked = np.unpackbits(np.frombuffer(own, dtype=np.uint8)).view(bool)
            candidates = np.flatnonzero(marked[placed].any(axis=1))
            if len(candidates) > DENSE * len(vectors):
                products = strip @ vectors.T if products is None else products
                rough = products[row, candidates]
            else:
                rough = vectors[candidates] @ query
            if len(candidates) > k:
                slack = 1e-12 * reach * np.linalg.norm(query)  # more than rounding can change
                candidates = candidates[rough >= np.partition(rough, -k)[-k] - slack]
            yield candidates, (vectors[candidates] * query).sum(axis=1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors found for each query, without the query's own id.

    Both tables have ``vec_id, embedding``. Returns ``query_id, rank, vec_id,
    score``; rank 1 has the largest inner product, ties go to smaller ids.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors).distinct()
    same = Window.partitionBy("hash", "embedding").orderBy("vec_id")
    distinct = (usable.withColumn("hash", F.xxhash64("embedding")).withColumn("n", F.row_number().over(same))
                .where(F.col("n") <= k + 1)
                .groupBy("hash", "embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                .withColumn("length", F.size("embedding")).checkpoint(eager=True))
    size = distinct.groupBy("length").agg(F.count(F.lit(1)).alias("n"), F.max(_squares("embedding")).alias("s")).orderBy(F.desc("n"), "length").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    distinct = distinct.where(F.col("length") == size["length"])
    sample = _matrix(distinct.orderBy("hash").limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks())
    depth = int(max(0, min(np.log2(size["n"] / LEAF), np.log2(len(sample) / FEWEST))))
    grown = grow_forest(sample, depth, float(np.sqrt(size["s"])))
    wanted = leaves_needed(grown, sample, k)
    forest = spark.sparkContext.broadcast(grown)

    def place():
        def number(embeddings):
            if embeddings:
                found = forest.value.leaves(np.array(embeddings, dtype=np.float64)) + np.arange(TREES) * 2**depth
                yield from ((x,) for x in found.tolist())
        return number

    def route():
        def search(embeddings):
            for e in embeddings:
                yield (forest.value.visited(np.array(e, dtype=np.float64), wanted),)
        return search

    asked = _usable(queries).distinct().withColumn("hash", F.xxhash64("embedding"))
    asked = asked.join(distinct.select("hash", "embedding", F.element_at("ids", 1).alias("entry")), ["hash", "embedding"], "left")
    # Queries that are no rows of the table have no entry; they stand for themselves.
    asked = (asked.withColumn("entry", F.coalesce(F.col("entry"), -F.col("vec_id") - 1)).where(F.size("embedding") == size["length"])
             .checkpoint(eager=True))
    entries = asked.groupBy("entry").agg(F.first("embedding").alias("embedding"))
    blocks = [int(np.ceil(n / BLOCK)) or 1 for n in (size["n"], asked.count())]

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = (add_columns(distinct.select("ids", "embedding"), ["embedding"], {"leaves": "array<long>"}, place)
               .withColumn("block", F.pmod(F.xxhash64("ids"), F.lit(blocks[0])).cast("int")).withColumn("part", every(blocks[1])))
    routed = (add_columns(entries, ["embedding"], {"leaves": "binary"}, route)
              .withColumn("part", F.pmod(F.xxhash64("entry"), F.lit(blocks[1])).cast("int")).withColumn("block", every(blocks[0])))

    def rank(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _NOTHING
        ids = right["ids"].to_pylist()
        first = np.array([i[0] for i in ids])
        wanted_, known, placed = (_matrix(t.combine_chunks()) for t in (left["embedding"], right["embedding"], right["leaves"]))
        visited = left["leaves"].to_pylist()
        out = []
        for entry, (places, scores) in zip(left["entry"].to_pylist(), shortlist(wanted_, visited, known, placed.astype(np.int64), k + 1)):
            best = np.lexsort((first[places], -scores))[:k + 1]
            out.append((entry, [ids[i] for i in places[best].tolist()], scores[best].tolist()))
        return pa.Table.from_arrays([pa.array([r[c] for r in out], t) for c, t in enumerate(_NOTHING.schema.types)], schema=_NOTHING.schema)

    found = (routed.groupBy("part", "block").cogroup(indexed.groupBy("part", "block"))
             .applyInArrow(rank, "entry long, ids array<array<long>>, scores array<double>"))
    # Each block sends at most k + 1 entries for a query.
    ranked = Window.partitionBy("entry").orderBy(F.desc("score"), "vec_id")
    best = (found.select("entry", F.explode(F.arrays_zip("ids", "scores")).alias("c"))
            .select("entry", F.col("c.scores").alias("score"), F.explode("c.ids").alias("vec_id"))
            .withColumn("n", F.row_number().over(ranked)).where(F.col("n") <= k + 1)
            .groupBy("entry").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near")))
    return (asked.select(F.col("vec_id").alias("query_id"), "entry").join(best, "entry")
            .select("query_id", F.posexplode(F.slice(F.filter("near", lambda c: c["vec_id"] != F.col("query_id")), 1, k)).alias("at", "c"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("c.vec_id").alias("vec_id"), F.col("c.score").alias("score")))


_NOTHING = pa.table({"entry": pa.array([], pa.int64()), "ids": pa.array([], pa.list_(pa.list_(pa.int64()))),
                     "scores": pa.array([], pa.list_(pa.float64()))})


def _squares(column: str):
    return F.aggregate(column, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & (_squares("embedding") > 0)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def embedding_neighbors(spark: SparkSession, folder: str, every: int = 20) -> DataFrame:
    """The 20 nearest rows of ``embeddings`` for each row whose id is a multiple of ``every``."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % every == 0))
