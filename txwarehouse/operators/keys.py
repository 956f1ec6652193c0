"""Generated keys: dense, gap-free integer ids in a stated row order.

Parquet tables have no identity columns. A global ``row_number()`` would
pull every row into one task, so ids are assigned the way ``zipWithIndex``
does it, expressed on DataFrames:

1. range-partition the batch on the full order and sort each partition; the
   partitioner splits by sampled bounds of the whole composite order, so a
   hot user or a busy day is spread over many partitions;
2. write that once as Parquet, each row with its partition and its position
   in it, so every later job sees the same places however it reads the files;
3. count rows per partition (one number per partition reaches the driver),
   turn the counts into starting offsets, and add each row's position.

The result equals ``row_number() OVER (ORDER BY order)`` plus ``start``;
rows equal in every ordering column get consecutive ids in some order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids and times of most rows differ, so only a codec with entropy coding shrinks them.
CODEC = "zstd"
_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def stage(df: DataFrame, folder: str, order: Sequence[Column] = (), partitions: int | None = None,
          tell_apart: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the new ``folder`` and read it back, with each row's place.

    With ``tell_apart``, rows equal in all columns are kept once, and those columns are
    dropped. Equal rows share a range, so this needs no shuffle of its own.

    With an ``order``, rows are range-partitioned and sorted by it. Without an
    explicit ``partitions`` the range shuffle uses the session's shuffle
    partitions and adaptive execution may merge neighbouring small ranges
    (merging contiguous ranges keeps the global order), so a small batch is not
    spread over many tiny files.
    """
    if order:
        df = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    if tell_apart:
        df = df.distinct().drop(*tell_apart)
    if order:
        df = df.sortWithinPartitions(*order)
    part = F.spark_partition_id()
    placed = df.select("*", part.alias("_pid"),
                       (F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _POS_BITS)).alias("_pos"))
    placed.write.parquet(folder, compression=CODEC)
    return df.sparkSession.read.schema(placed.schema).parquet(folder)


def partition_counts(staged: DataFrame, max_col: str | None = None) -> list[tuple[int, int, object]]:
    """``(partition, rows, max of max_col)`` for each partition of ``staged``.

    One small row per partition reaches the driver.
    """
    agg = [F.count(F.lit(1)).alias("n")]
    agg.append(F.max(max_col).alias("m") if max_col else F.lit(None).alias("m"))
    rows = staged.groupBy("_pid").agg(*agg).collect()
    return sorted(((r["_pid"], r["n"], r["m"]) for r in rows), key=lambda r: r[0])


def assign_keys(staged: DataFrame, id_col: str, start: int = 0,
                counts: list[tuple[int, int, object]] | None = None) -> DataFrame:
    """Number the rows of a batch from :func:`stage` ``start + 1, start + 2, ...``."""
    spark = staged.sparkSession
    counts = counts if counts is not None else partition_counts(staged)
    offsets, running = [], start
    for pid, n, _ in counts:
        offsets.append((pid, running))
        running += n
    if not offsets:
        return staged.withColumn(id_col, F.lit(None).cast("bigint")).drop("_pid", "_pos")
    # One row per partition: bounded by the partition count, not by the data.
    off_df = spark.createDataFrame(offsets, "_pid int, _off long")
    return (staged.join(F.broadcast(off_df), "_pid")
            .withColumn(id_col, F.col("_off") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_off"))
