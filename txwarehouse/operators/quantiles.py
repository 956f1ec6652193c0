"""Exact order statistics per group without holding a group in one task.

``percentile``/``median`` aggregates buffer every value of a group, so a hot
group (one currency can carry a large share of all deposits) would sit whole
in one task's memory. Instead equal values are counted, the counts are added
up in order of value by :func:`txwarehouse.operators.ordered.running_sum`,
which spreads a group over range partitions, and the k-th smallest value is
the first whose running total reaches k.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import ordered


def kth_smallest(df: DataFrame, key: str, value: str, ranks: Mapping[str, Column]) -> DataFrame:
    """Per ``key``, the values at 1-based ascending positions ``ranks``.

    Each rank is an expression over the group's number of values ``n`` (for
    example ``floor((n + 1) / 2)``). Returns ``key, n`` and one column per rank
    name. Null values don't count, and rows without a key are left out.
    """
    counts = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
              .groupBy(key, value).agg(F.count(F.lit(1)).alias("_m")))
    totals = ordered.running_sum(counts, [key], value, F.col("_m"), "_upto").checkpoint(eager=True)
    sizes = totals.groupBy(key).agg(F.max("_upto").alias("n"))
    return totals.join(sizes, key).groupBy(key, "n").agg(*[
        F.min(F.when(F.col("_upto") >= rank, F.col(value))).alias(name) for name, rank in ranks.items()])


def exact_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median per ``key``: the middle value, or the mean of the two
    middle values when the count is even. Returns ``key, n, median``."""
    picked = kth_smallest(df, key, value, {"lo": F.floor((F.col("n") + 1) / 2), "hi": F.floor(F.col("n") / 2) + 1})
    return picked.select(key, "n", ((F.col("lo").cast("double") + F.col("hi").cast("double")) / 2).alias("median"))
