"""Joins that a very common key doesn't slow down.

A shuffled join sends all rows of a key to one task. Keys with more than a thousandth
of all rows can only number a thousand, so their side of the join is small enough to
go to every executor, and their rows needn't move. All other keys are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_HOT = 1000  # keys that are sent to every executor, at most
FEWEST = 100_000  # rows that one task takes in any case


def hot_limit(total: int) -> int:
    """Keys with more rows than this are hot, given ``total`` rows."""
    return max(FEWEST, total // MOST_HOT)


def join_hot(many: DataFrame, few: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``many`` rows with ``few``, which has one row per ``key``.

    ``size`` is the column of ``few`` that tells how many of the ``total`` rows of
    ``many`` have the key. It isn't returned. ``total`` may also be too high.
    """
    if total <= FEWEST:
        return many.join(few.drop(size), key)
    hot = F.col(size) > hot_limit(total)
    common = F.broadcast(few.where(hot).drop(size))
    rest = many.join(common.select(key), key, "left_anti").join(few.where(~hot).drop(size), key)
    return rest.unionByName(many.join(common, key))


def parts(rows: Column) -> Column:
    """How many parts a key with ``rows`` rows is cut into, so that none is large."""
    return F.ceil(rows / FEWEST).cast("int")


def part_of(other: str, rows: Column) -> Column:
    """The part in which a row lies, by the hash of its ``other`` column."""
    return F.pmod(F.xxhash64(other), parts(rows)).cast("int")
