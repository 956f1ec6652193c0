"""Packing documents into shards of near-equal size, copies of a text together.

Groups of equal texts are indivisible. Best-fit decreasing takes them from large
to small and puts each into the shard whose remaining room is the tightest that
still holds it; shards are found by remaining room in a balanced tree.

The packing runs in two rounds, because no single task can see all groups. Each
task packs its groups into parcels, a small fraction of a shard each; then the
parcels, whose number depends on the number of shards and tasks but not on the
data, are packed into shards on the driver.

Either the number of shards is given, and the smallest capacity that suffices is
found, or the capacity, and as few shards as best fit needs are used. A group
larger than an even share can't be divided, so it fills a shard of its own.

Defined results: a null text counts as an empty one; a document's size is the
bytes of its text plus one; repeated rows are copies of each other; an empty
table gives no rows; extra columns are kept.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwarehouse.llm.tables import free_name, read_table

SHARDS = 16
PARCELS = 256  # per shard
SLOT_ROWS = 50_000
_LEAF_KEYS = 512


class RoomTree:
    """Bins by remaining room: a B-tree of height two, whose leaves split when full."""

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.largest: list[tuple[int, int]] = []

    def add(self, room: int, bin_: int) -> None:
        key = (room, bin_)
        at = min(bisect_left(self.largest, key), len(self.leaves) - 1)
        leaf = self.leaves[at]
        insort(leaf, key)
        if len(leaf) > _LEAF_KEYS:
            half = len(leaf) // 2
            self.leaves[at:at + 1] = [leaf[:half], leaf[half:]]
        self.largest = [x[-1] for x in self.leaves] if len(leaf) > _LEAF_KEYS or not self.largest else self.largest
        self.largest[at] = self.leaves[at][-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the (room, bin) with the least room of at least ``size``."""
        at = bisect_left(self.largest, (size, -1))
        if at == len(self.largest):
            return None
        leaf = self.leaves[at]
        key = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.largest[at] = leaf[-1]
        else:
            del self.largest[at]
            if len(self.leaves) > 1:
                del self.leaves[at]
        return key


class BestFit:
    """Puts sizes, given in falling order, into bins of one capacity."""

    def __init__(self, capacity: int):
        self.capacity, self.bins, self.tree = capacity, 0, RoomTree()

    def place(self, size: int) -> int:
        found = self.tree.take_tightest(size)
        if found is None:
            room, bin_ = max(self.capacity, size), self.bins
            self.bins += 1
        else:
            room, bin_ = found
        if room > size:
            self.tree.add(room - size, bin_)
        return bin_


def pack(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size."""
    fit, bins = BestFit(capacity), [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        bins[i] = fit.place(sizes[i])
    return bins


def pack_into(sizes: list[int], bins: int) -> list[int]:
    """The bin of each size, for the smallest capacity found with which ``bins`` bins suffice.

    A size above an even share of what is left gets a bin of its own first.
    """
    placed = [0] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    left, total, alone = bins, sum(sizes), 0
    while left > 1 and alone < len(order) and sizes[order[alone]] * left > total:
        left -= 1
        placed[order[alone]] = left
        total -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    low, high = -(-total // left), total
    while low <= high:
        middle = (low + high) // 2
        tried = pack([sizes[i] for i in rest], middle)
        if max(tried, default=0) < left:
            for i, b in zip(rest, tried):
                placed[i] = b
            high = middle - 1
        else:
            low = middle + 1
    return placed


def shard_documents(documents: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """``documents`` with ``size``, ``shard`` and ``slot``.

    Give either ``shards`` or ``capacity`` (bytes). Slots number the rows of a
    shard from 0 without gaps. New columns get underscores where their name is taken.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    spark = documents.sparkSession
    size, shard, slot, key = (free_name(documents, n) for n in ("size", "shard", "slot", "text_key"))
    text = F.coalesce("text", F.lit(""))
    keyed = documents.withColumn(size, F.octet_length(text).cast("long") + 1).withColumn(key, F.unhex(F.md5(text)))

    groups = keyed.groupBy(F.col(key).alias("key")).agg(F.sum(size).alias("bytes"))
    total = keyed.agg(F.sum(size)).first()[0] or 0
    parcel_bytes = max(1, (capacity or -(-total // shards)) // PARCELS)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fit = BestFit(parcel_bytes)
        for b in batches:
            yield pd.DataFrame({"key": b["key"], "bytes": b["bytes"], "parcel": [t << 33 | fit.place(s) for t, s in zip(b["task"], b["bytes"].tolist())]})

    parceled = (groups.sortWithinPartitions(F.desc("bytes"), "key").withColumn("task", F.spark_partition_id().cast("long"))
                .mapInPandas(fill, "key binary, bytes long, parcel long").checkpoint(eager=True))
    parcels = [tuple(r) for r in parceled.groupBy("parcel").agg(F.sum("bytes")).orderBy("parcel").collect()]
    sizes = [b for _, b in parcels]
    bins = pack_into(sizes, shards) if shards else pack(sizes, capacity)
    # A few hundred parcels per shard and one more per task: small at any size of the table.
    placed = F.broadcast(spark.createDataFrame([(p, s) for (p, _), s in zip(parcels, bins)], f"parcel long, `{shard}` int"))
    placed = parceled.join(placed, "parcel").select(F.col("key").alias(key), shard)

    # Slots: rows are numbered within buckets, which start where the ones before them end.
    rows = keyed.count()
    bucket, start = free_name(keyed, "bucket"), free_name(keyed, "bucket_start")
    order = [F.xxhash64(*[c for c in documents.columns if c.lower() == "doc_id"], key), F.col(key)]
    spread = keyed.withColumn(bucket, F.pmod(order[0], F.lit(1 + rows // SLOT_ROWS))).join(placed, key)
    before = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (spread.groupBy(shard, bucket).agg(F.count(F.lit(1)).alias("n"))
              .withColumn(start, F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    numbered = F.row_number().over(Window.partitionBy(shard, bucket).orderBy(*order))
    return (spread.join(starts, [shard, bucket]).withColumn(slot, (F.col(start) + numbered - 1).cast("long"))
            .select(*documents.columns, size, shard, slot))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` in ``SHARDS`` shards of near-equal bytes.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``; the law
    is ``bytes``, and ``grown_shard`` is null, as one more shard would move rows
    between all shards.
    """
    documents = read_table(spark, folder, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (shard_documents(documents.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
