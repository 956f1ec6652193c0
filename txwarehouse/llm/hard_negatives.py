"""Hard negatives for contrastive training: near an anchor, but of another label.

An anchor's positives are its nearest rows of the same label. A good negative scores
below a positive, but not far below: between ``low`` and ``high`` percent of the
positive's score. These ranges overlap, so searching each of them would score the
same rows again and again. Instead one pass serves all positives of an anchor:

1. The upper limits of the ranges cut the scores into disjoint slots.
2. Anchors meet all rows block by block. Each block keeps only the best few rows of
   every slot, and so does the shuffle that brings the blocks together.
3. Per anchor, slots are merged from the lowest up. What has been merged when a
   positive's own slot is done are the best rows below its upper limit; those above
   the lower limit are its negatives.

Components are scaled and rounded down to whole numbers first, so scores are exact and
ties are real ones. They go to the smaller id.

Defined results: rows without an id, a label or a vector, and those whose vector holds
a missing or non-finite component, take no part; rows only meet rows with as many
components; of rows that share an id, the one with the smallest label (then vector)
counts; an anchor with fewer positives or negatives gives what there is; positives
with a negative score have no negatives; scores must fit into 64 bits; an empty table
gives no rows; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwarehouse.llm.tables import staged

ROWS = 8192  # rows and anchors in one block
STRIP = 256  # anchors scored at once
CELL = ["length", "rows", "anchors"]


def _whole(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).reshape(len(vectors), -1)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers held as doubles."""
    if not a.shape[1] or not len(a) or not len(b):
        return np.zeros((len(a), len(b)), dtype=np.int64)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)  # no partial sum is rounded
    wide = [np.array([[int(x) for x in row] for row in m], dtype=object) for m in (a, b)]
    return (wide[0] @ wide[1].T).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _score_blocks(anchors: DataFrame, rows: DataFrame, counts: tuple[int, int], scale: int,
                  pick: Callable[..., list], schema: str) -> DataFrame:
    """Every anchor against every row: ``pick`` gets an anchor and its scores for one block of rows."""
    row_blocks, anchor_blocks = (max(1, -(-n // ROWS)) for n in counts)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])  # both sides may come from one table
    left = anchors.withColumn("anchors", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks)).cast("int")).withColumn("rows", every(row_blocks))
    right = rows.withColumn("rows", F.pmod(F.xxhash64("vec_id"), F.lit(row_blocks)).cast("int")).withColumn("anchors", every(anchor_blocks))
    types = [f.type for f in pa.schema([(n, pa.int64()) for n in schema.replace(" long", "").split(", ")])]

    def score(asked: pa.Table, known: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(known):
            ids, labels = (known[c].to_numpy() for c in ("vec_id", "label"))
            vectors, wanted, given = _whole(known["embedding"], scale), _whole(asked["embedding"], scale), asked.drop_columns(["embedding"]).to_pylist()
            for at in range(0, len(asked), STRIP):
                for anchor, scores in zip(given[at:at + STRIP], exact_products(wanted[at:at + STRIP], vectors)):
                    out += pick(anchor, ids, labels, scores)
        return pa.table([pa.array([r[i] for r in out], t) for i, t in enumerate(types)], names=schema.replace(" long", "").split(", "))

    return left.groupBy(*CELL).cogroup(right.groupBy(*CELL)).applyInArrow(score, schema)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` rows for each positive of the rows that ``anchors`` selects.

    ``vectors`` has ``vec_id, embedding, label``. Returns ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = staged(usable.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
                  .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
                  .select("vec_id", "row.*", F.size("row.embedding").alias("length")))
    chosen = rows.where(anchors)
    counts = rows.count(), chosen.count()

    def same_label(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list:
        others = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        best = others[_best(scores[others], ids[others], positives)]
        return [(anchor["vec_id"], i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]

    nearest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = (_score_blocks(chosen, rows, counts, scale, same_label, "anchor_id long, vec_id long, score long")
             .withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= positives)
             .groupBy("anchor_id").agg(F.collect_list(F.struct("score", "vec_id")).alias("positives")))
    found = staged(found.withColumn("limits", F.array_sort(F.array_distinct(F.transform(
        F.filter("positives", lambda p: p["score"] >= 0), lambda p: F.call_function("div", p["score"] * high, F.lit(100)))))))
    asked = chosen.join(found.select(F.col("anchor_id").alias("vec_id"), "limits"), "vec_id").where(F.size("limits") > 0)

    def by_slot(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list:
        limits, out = np.array(anchor["limits"]), []
        others = np.flatnonzero((labels != anchor["label"]) & (scores <= limits[-1]) & (scores >= 0))
        slots = np.searchsorted(limits, scores[others])
        for slot in np.unique(slots).tolist():
            inside = others[slots == slot]
            best = inside[_best(scores[inside], ids[inside], negatives)]
            out += [(anchor["vec_id"], slot, i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist())]
        return out

    in_slot = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    slots = (_score_blocks(asked, rows, counts, scale, by_slot, "anchor_id long, slot long, vec_id long, score long")
             .withColumn("n", F.row_number().over(in_slot)).where(F.col("n") <= negatives)
             .groupBy("anchor_id").agg(F.collect_list(F.struct("slot", "score", "vec_id")).alias("slots")))

    def merge(batches):
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(4)]
            out = list(chain.from_iterable(_ranges(*row, negatives, low, high) for row in zip(*columns)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(_TYPES)], names=_NAMES)

    return found.join(slots, "anchor_id").select("anchor_id", "positives", "limits", "slots").mapInArrow(merge, _RESULT)


def _ranges(anchor: int, positives: list[dict], limits: list[int], slots: list[dict], k: int, low: int, high: int) -> list[tuple]:
    """The negatives of each positive, from slots merged from the lowest up."""
    below: list[tuple[int, int]] = []  # (-score, id) of the best rows up to the current limit
    up_to = {}
    for n, limit in enumerate(limits):
        below = sorted([*below, *((-s["score"], s["vec_id"]) for s in slots if s["slot"] == n)])[:k]
        up_to[limit] = below
    out = []
    for p in positives:
        inside = [(-s, i) for s, i in up_to.get(p["score"] * high // 100, []) if low * p["score"] <= -100 * s]
        out += [(anchor, p["vec_id"], n + 1, i, p["score"], s) for n, (s, i) in enumerate(inside)]
    return out


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_NAMES = [c.split()[0] for c in _RESULT.split(", ")]
_TYPES = [pa.int32() if c.endswith(" int") else pa.int64() for c in _RESULT.split(", ")]
