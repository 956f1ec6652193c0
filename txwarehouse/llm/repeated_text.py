"""Finds passages that occur again, byte for byte, anywhere in a corpus.

A byte is repeated if it lies in a stretch of ``width`` bytes that also starts
earlier: in a document with a smaller id, or further ahead in the same one. Every such
stretch is found, however often it occurs.

1. Every window of ``width`` bytes has a *route*, the least hash of the 16-byte strings
   in it. Equal windows have equal routes, wherever they are. Consecutive windows with
   one route form a piece of text.
2. Pieces that equal an earlier one are repeated as a whole. Each task keeps only the
   first of its equal pieces, so a passage that a third of all documents share crosses
   the network once per task. A window reaches at least ``(width - 16) / 2`` bytes beyond the
   string of its route, to the left or to the right. Pieces that share neither of these
   two surroundings with a different piece are dropped, unless they repeat text within
   themselves.
3. The text of each different piece goes to a shard by its route. The shard sorts all
   suffixes of its text (see :mod:`txwarehouse.llm.suffix_order`, which works on disk).
   Suffixes that share ``width`` bytes are neighbours then, and all but the first to
   start are repeated.

Strings that very many documents share are taken as routes only where a window holds
nothing else, as their surroundings would all meet in one shard. A sample of ``SAMPLE``
documents shows which these are; it affects how evenly work is spread, not the result.

Defined results: a missing text counts as empty; documents without an id come first;
different texts under one id are ordered by a hash; repeated rows are one document, and
each gets its result; texts shorter than ``width`` have no repeated bytes; long texts
are handled in segments; an empty table gives no rows; all columns are kept, whatever
their names.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwarehouse.llm.suffix_order import descending_suffixes, space
from txwarehouse.llm.tables import add_columns, free_name, read_table, staged

WIDTH = 100
GRAM = 16
SAMPLE = 500
COMMON = 0.01  # share of the sampled documents that makes a string common
SEGMENT = 1 << 20  # bytes hashed at once
LONGEST = 4096  # windows in a piece
SHARD = 3 << 20  # bytes of text in a shard, so that most fit into memory
HELD = 1 << 22  # suffixes that a shard keeps in memory
_MARKS = 1 << 20
_PLACE = 22  # bits for a place in a block of texts, which has less than two segments and a window

_U = np.uint64
_MIX = [_U(0x9E3779B97F4A7C15), _U(0xC2B2AE3D27D4EB4F), _U(0xD6E8FEB86659FD93)]
_RADIX = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(23).integers(0, 2**64, 256, dtype=np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 63-bit hash of the 16 bytes from each place on."""
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    h = words[:-8] * _MIX[0] + (words[8:] ^ (words[8:] >> _U(29))) * _MIX[1]
    h ^= h >> _U(32)
    h *= _MIX[2]
    return (h ^ (h >> _U(32))) >> _U(1)


class Cutter:
    """Cuts texts into pieces: windows that follow each other and share a route."""

    def __init__(self, width: int, common: np.ndarray):
        self.width, self.common = width, common
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def pieces(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """Per block of texts, for each piece in order: text, first byte, windows, route, digest,
        whether it may hold two equal windows, whether its windows have the string of their route
        in different places, and hashes of that string's surroundings to the left and right (0 if
        they leave the piece).
        """
        parts, size = [], 0
        for i, text in enumerate(texts):
            for at in range(0, len(text) - self.width + 1, SEGMENT):
                parts.append((i, at, text[at:at + SEGMENT + self.width - 1]))
                size += len(parts[-1][2])
                if size >= SEGMENT:
                    yield self._cut(parts)
                    parts, size = [], 0
        if parts:
            yield self._cut(parts)

    def _cut(self, parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        data = np.frombuffer(b"".join(p[2] for p in parts), dtype=np.uint8)
        ends = np.cumsum([len(p[2]) for p in parts])
        begins = np.concatenate(([0], ends[:-1]))
        grams = gram_hashes(data)
        h = grams | self.common[(grams & _U(_MARKS - 1)).astype(np.int64)]
        h = (h >> _U(_PLACE) << _U(_PLACE)) | np.arange(len(h), dtype=np.uint64)  # of equal hashes the first one counts
        span, need = 1, self.width - GRAM + 1
        while span < need:  # the least of ``need`` hashes in a row
            step = min(span, need - span)
            h = np.minimum(h[:-step], h[step:])
            span += step
        anchor, h = (h & _U((1 << _PLACE) - 1)).astype(np.int64), h >> _U(_PLACE)
        new = np.concatenate(([True], h[1:] != h[:-1]))
        new[begins] = True
        outside = np.concatenate([np.arange(e - self.width + 1, min(e, len(h))) for e in ends])
        new[ends[:-1] - self.width + 1] = True  # windows from here on leave their text
        valid = np.ones(len(h), dtype=bool)
        valid[outside] = False
        first = np.flatnonzero(new)
        windows = np.diff(np.append(first, len(h)))
        first, windows = first[valid[first]], windows[valid[first]]
        cuts = -(-windows // LONGEST)
        if len(cuts) and cuts.max() > 1:
            place = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            first, left = np.repeat(first, cuts) + place * LONGEST, np.repeat(windows, cuts) - place * LONGEST
            windows = np.minimum(left, LONGEST)

        if len(self.up) < len(data):
            self.up, self.down = (_powers(b, len(data)) for b in (_RADIX, pow(_RADIX, -1, 2**64)))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[data] * self.up[:len(data)], out=sums[1:])
        until = first + windows + self.width - 1
        digest = (sums[until] - sums[first]) * self.down[first] + windows.astype(np.uint64)
        at, reach = anchor[first], (self.width - GRAM + 1) // 2
        around = []
        for a, b in ((at - reach, at + GRAM), (at, at + GRAM + reach)):
            inside = (a >= first) & (b <= until)
            a, b = np.where(inside, a, 0), np.where(inside, b, 0)
            around.append(((sums[b] - sums[a]) * self.down[a]).view(np.int64))
        # Equal windows in a short piece overlap. Then the string that its last window starts with also starts earlier in it.
        opens = np.cumsum(windows) - windows
        inside = np.arange(windows.sum()) + np.repeat(first - opens, windows)
        alike = grams[inside] == np.repeat(grams[first + windows - 1], windows)
        loops = (np.add.reduceat(alike, opens, dtype=np.int64) > 1) | (windows > self.width - GRAM + 1)
        part = np.searchsorted(ends, first, side="right")
        owner, base = (np.array([p[k] for p in parts])[part] for k in (0, 1))
        return (owner, first - begins[part] + base, windows, h[first].view(np.int64), (digest ^ (digest >> _U(31))).view(np.int64), loops,
                at != anchor[first + windows - 1], *around)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _common_strings(docs: DataFrame) -> np.ndarray:
    """Marks for the hashes of strings that many of the sampled documents have."""
    def hashes(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
                if len(data) > GRAM:
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(gram_hashes(data)).view(np.int64))], names=["gram"])

    texts = docs.where(F.length("text").between(WIDTH, 100_000)).select("text")
    n = texts.count()
    sample = texts.sample(min(1.0, SAMPLE / max(n, 1)), seed=5)
    found = (sample.mapInArrow(hashes, "gram long").groupBy("gram").count()
             .where(F.col("count") >= max(3, SAMPLE * COMMON)).orderBy(F.desc("count"), "gram").limit(_MARKS // 16))
    marks = np.zeros(_MARKS, dtype=np.uint64)
    marks[[r["gram"] & (_MARKS - 1) for r in found.select("gram").collect()]] = _U(1 << 63)
    return marks


PIECE = "doc_id long, copy long, first long, windows long, route long, digest long, loops boolean, moves boolean, left long, right long"


def _cut_documents(docs: DataFrame, width: int) -> DataFrame:
    """The pieces of all documents; a later copy in the same task has no digest, and neighbours are joined."""
    marks = docs.sparkSession.sparkContext.broadcast(_common_strings(docs))
    names = [c.split()[0] for c in PIECE.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = Cutter(width, marks.value)
        for batch in batches:
            rows = {(d is not None, d or 0, c): t for d, c, t in zip(*(batch.column(i).to_pylist() for i in range(3)))}
            order = sorted(rows)
            cut = list(cutter.pieces([rows[k].encode("utf-8", "surrogatepass") for k in order]))
            if not cut:
                continue
            owner, first, windows, route, digest, loops, *others = (np.concatenate(c) for c in zip(*cut))
            once = np.zeros(len(owner), dtype=bool)
            once[np.unique(route * 31 + digest, return_index=True)[1]] = True
            # Later copies next to each other become one row; its random route spreads them.
            opens = once | np.concatenate(([True], once[:-1] | (owner[1:] != owner[:-1]) | (first[1:] != first[:-1] + windows[:-1])))
            at = np.flatnonzero(opens)
            total = np.add.reduceat(windows, at)
            doc = [order[i] for i in owner[at].tolist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([d if known else None for known, d, _ in doc], pa.int64()), pa.array([c for _, _, c in doc], pa.int64()),
                pa.array(first[at]), pa.array(total), pa.array(np.where(once[at], route[at], digest[at] + first[at])),
                pa.array(digest[at], mask=~once[at]), pa.array(loops[at]), *[pa.array(o[at]) for o in others]], names=names)

    return docs.mapInArrow(run, PIECE)


def _sort_shard(width: int):
    """Repeated stretches of one shard; its rows arrive in order of their place in the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: list[pa.RecordBatch] = []
        last = None
        with tempfile.TemporaryFile() as file:
            for batch in batches:
                rows = [last, *zip(*(batch.column(i).to_pylist() for i in range(3)))]
                last = rows[-1]
                batch = batch.filter(pa.array([a != b for a, b in zip(rows, rows[1:])], pa.bool_()))  # repeated documents count once
                for piece in batch.column(3).to_pylist():
                    file.write((np.frombuffer(piece, dtype=np.uint8).astype(np.uint16) + 2).tobytes() + b"\1\0")
                places.append(batch.select([0, 1, 2, 4]))
            if not places:
                return
            file.write(b"\0\0")
            file.flush()
            text = np.memmap(file, dtype=np.uint16, mode="r")
        if len(text) <= HELD:
            text = np.array(text)
        table = pa.Table.from_batches(places)
        windows = table["windows"].to_numpy()
        begins = np.concatenate(([0], np.cumsum(windows + width)))  # a piece has width - 1 more bytes and a mark
        again = space(len(text), np.bool_, 8 * HELD)
        earliest = None  # the first place of the current group of equal windows
        for positions, shared in descending_suffixes(text, width, HELD):
            if earliest is not None:
                positions, shared = np.append(earliest, positions), np.append(0, shared)
            groups = np.flatnonzero(np.append(True, shared[1:] < width))
            least = np.minimum.reduceat(positions, groups)
            again[positions] = positions != np.repeat(least, np.diff(np.append(groups, len(positions))))
            earliest = least[-1]
        for n in range(0, len(table), 10_000):
            here = table.slice(n, 10_000)
            base = begins[n:n + len(here) + 1]
            part = np.array(again[base[0]:base[-1]])
            inside = np.arange(len(part)) + base[0]
            piece = np.searchsorted(base, inside, side="right") - 1
            part &= inside - base[piece] < windows[n:n + len(here)][piece]  # others run into the next piece
            opens = np.flatnonzero(part & ~np.append(False, part[:-1]))
            closes = np.flatnonzero(part & ~np.append(part[1:], False)) + 1
            row = here.take(piece[opens])
            first = row["first"].to_numpy() + opens + base[0] - base[piece[opens]]
            yield from pa.table({"doc_id": row["doc_id"], "copy": row["copy"], "first": first,
                                 "until": first + closes - opens + width - 1}).to_batches()
    return run


def _fetch(width: int):
    """The text of each asked piece of a document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, copy, text, asked in zip(*(batch.column(i).to_pylist() for i in range(4))):
                data = (text or "").encode("utf-8", "surrogatepass")
                columns = [[a[k] for a in asked] for k in ("first", "windows", "route")]
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc] * len(asked), pa.int64()), pa.array([copy] * len(asked), pa.int64()), pa.array(columns[0], pa.int64()),
                    pa.array([data[a:a + n + width - 1] for a, n in zip(*columns[:2])], pa.binary()),
                    pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
                    names=["doc_id", "copy", "first", "piece", "windows", "route"])
    return run


def _merged():
    """Spans in order, those that touch joined."""
    def run(spans: list[list[dict]]) -> Iterator[tuple[list[dict]]]:
        for found in spans:
            bounds = np.array([(s["first"], s["until"]) for s in found])
            bounds = bounds[np.argsort(bounds[:, 0], kind="stable")]
            reach = np.maximum.accumulate(bounds[:, 1])
            opens = np.flatnonzero(np.append(True, bounds[1:, 0] > reach[:-1]))
            closes = reach[np.append(opens[1:] - 1, len(reach) - 1)]
            yield ([{"first": a, "until": b} for a, b in zip(bounds[opens, 0].tolist(), closes.tolist())],)
    return run


def find_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` with one more column: spans of bytes (UTF-8) that repeat earlier text.

    The new column is the last one, an array of ``first, until`` (exclusive), in order;
    null if nothing is repeated. ``width`` is at most 255 bytes.
    """
    copy, spans = free_name(docs, "copy"), free_name(docs, "repeats")
    docs = docs.withColumn(copy, F.xxhash64(F.coalesce("text", F.lit(""))))
    texts = docs.where(F.octet_length("text") >= width).select(F.col("doc_id").cast("long").alias("doc_id"), F.col(copy).alias("copy"), "text")

    place = F.struct("doc_id", "copy", "first")

    def shared(side: str):
        same = Window.partitionBy("route", side)
        return (F.col(side) != 0) & (F.min("digest").over(same) != F.max("digest").over(same))

    route = Window.partitionBy("route")
    pieces = (_cut_documents(texts, width)
              .withColumn("n", F.count(F.lit(1)).over(route)).withColumn("moves", F.max("moves").over(route))
              .where(F.col("digest").isNull() | F.col("loops") | (F.col("n") > 1))
              .withColumn("original", F.min(place).over(Window.partitionBy("route", "digest")))
              .withColumn("later", F.col("digest").isNull() | (F.col("original") != place))
              .withColumn("meets", F.coalesce(shared("left") | shared("right"), F.lit(False)))
              .where(F.col("later") | F.col("loops") | F.col("moves") | F.col("meets")))
    pieces = staged(pieces.select("doc_id", "copy", "first", "windows", "route", "later"))
    known = pieces.where("later").select("doc_id", "copy", "first", (F.col("first") + F.col("windows") + width - 1).alias("until"))

    asked = pieces.where("not later").distinct()
    size = asked.agg(F.sum(F.col("windows") + width)).first()[0] or 0
    wanted = asked.groupBy("doc_id", "copy").agg(F.collect_list(F.struct("first", "windows", "route")).alias("asked"))

    def joined(side: DataFrame, how: str) -> DataFrame:
        same = F.col("d.doc_id").cast("long").eqNullSafe(F.col("s.doc_id")) & (F.col(f"d.`{copy}`") == F.col("s.copy"))
        return docs.alias("d").join(side.alias("s"), same, how)

    # Documents are shuffled the same way for both joins, so Spark does it once if no other column is kept.
    fetched = (joined(wanted, "inner").select("s.doc_id", "s.copy", "d.text", "s.asked")
               .mapInArrow(_fetch(width), "doc_id long, copy long, first long, piece binary, windows long, route long"))
    sorted_ = (fetched.repartition(int(size // SHARD) + 1, "route").sortWithinPartitions("doc_id", "copy", "first")
               .select("doc_id", "copy", "first", "piece", "windows").mapInArrow(_sort_shard(width), "doc_id long, copy long, first long, until long"))

    found = known.unionByName(sorted_).groupBy("doc_id", "copy").agg(F.collect_list(F.struct("first", "until")).alias("found"))
    found = add_columns(found, ["found"], {"spans": "array<struct<first:long,until:long>>"}, _merged)
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c != copy]
    return joined(found, "left").select(*kept, F.col("s.spans").alias(spans))


def without_spans(text: str | None, spans: list[dict] | None) -> bytes:
    """The bytes of ``text`` outside ``spans``."""
    data = (text or "").encode("utf-8", "surrogatepass")
    ends = [0, *(s["until"] for s in spans or [])]
    return b"".join(data[a:b] for a, b in zip(ends, [*(s["first"] for s in spans or []), len(data)]))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of the ``documents`` repeats earlier text, and a digest of the rest."""
    def start():
        def run(texts, spans):
            for text, found in zip(texts, spans):
                rest = without_spans(text, found)
                removed = sum(s["until"] - s["first"] for s in found or [])
                yield len(rest) + removed, removed, len(found or []), hashlib.sha256(rest).hexdigest()
        return run

    found = find_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    added = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"}
    return add_columns(found, ["text", found.columns[-1]], added, start).select("doc_id", *added)
