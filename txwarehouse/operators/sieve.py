"""Joins that leave most rows where they are, because few of them can match.

A shuffled join moves every row of both sides, also if only a few have a partner.
Here the wanted rows' hashes are kept as bits, 64 to a word. However many there are,
the words stay few enough to go to every executor. A row whose bit isn't set can't
match and needn't move. Rows that share a bit with a wanted one by chance are sorted out by
the join or count that follows, so results are exact. With very many wanted rows most
bits are set, and most rows move as in a plain join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20  # sent to every executor, at most


def row_hash(columns: Sequence[str]) -> Column:
    # Hashes skip nulls, so which values are missing is hashed too.
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _word(hashed: Column) -> Column:
    return F.pmod(F.shiftright(hashed, 6), F.lit(WORDS))


def bits(hashes: DataFrame, column: str) -> DataFrame:
    """The set of the hashes in ``column``: ``_word, _bits``, at most :data:`WORDS` rows."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.col(column), F.lit(64)).cast("int"))
    return hashes.groupBy(_word(F.col(column)).alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def split(rows: DataFrame, hashed: Column, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose hash may be in the set ``found`` of :func:`bits`, and those whose hash isn't."""
    marked = (rows.withColumn("_hash", hashed).withColumn("_word", _word(F.col("_hash"))).join(F.broadcast(found), "_word", "left")
              .withColumn("_set", F.coalesce(F.getbit("_bits", F.pmod(F.col("_hash"), F.lit(64)).cast("int")), F.lit(0)) == 1))
    return tuple(marked.where(F.col("_set") == inside).select(*rows.columns) for inside in (True, False))


def left_anti(rows: DataFrame, few: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` that equal no row of ``few`` in the columns ``on``; nulls equal nulls.

    Both inputs are read twice.
    """
    hits, others = split(rows, row_hash(on), bits(few.select(row_hash(on).alias("_hash")), "_hash"))
    keys = few.select(F.struct(*on).alias("_key"))
    return others.unionByName(hits.withColumn("_key", F.struct(*on)).join(keys, "_key", "left_anti").drop("_key"))


def may_match(rows: DataFrame, column: str, few: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` may equal a ``key`` of ``few``, and those where it doesn't."""
    return split(rows, F.xxhash64(column), bits(few.select(F.xxhash64(key).alias("_hash")), "_hash"))


def unequal(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides without nearly all that they hold equally often.

    Every row that one side has more often stays, with all its copies on both sides.
    Columns must have the same names and types. Both inputs are read twice.
    """
    hashed = row_hash(left.columns)
    counts = left.select(hashed.alias("_hash"), F.lit(1).alias("n")).unionByName(right.select(hashed.alias("_hash"), F.lit(-1).alias("n")))
    found = bits(counts.groupBy("_hash").agg(F.sum("n").alias("n")).where("n <> 0"), "_hash").checkpoint(eager=True)
    return split(left, hashed, found)[0], split(right, hashed, found)[0]
