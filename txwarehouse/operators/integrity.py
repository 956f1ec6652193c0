"""Integrity rules a warehouse database would enforce, as DataFrame jobs.

Parquet tables accept any row, so every load checks its batch first and
refuses to write when a rule is broken. Each check returns the violating
rows (empty means clean); the loaders turn a non-empty result into
:class:`ConstraintViolation` before anything is written.

Checks aggregate before they join: a batch is reduced to its distinct
values with their row counts (partial aggregation absorbs hot values), and
only those are compared with the parent table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import trimmed_length


class ConstraintViolation(Exception):
    """A batch breaks a key, not-null, length or foreign-key rule."""

    def __init__(self, table: str, rule: str, sample: list):
        self.table, self.rule, self.sample = table, rule, sample
        super().__init__(f"{table}: {rule} violated, e.g. {sample}")


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are null or appear more than once, with their count."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col(key).isNull() | (F.col("row_count") > 1)))


def check_lengths(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Values longer than their column's limit once trailing spaces are cut:
    ``column_name, value, row_count``. All columns are checked in one pass."""
    texts = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), (trimmed_length(c) > n).alias("long"))
                      for c, n in limits.items()])
    return (df.select(F.explode(F.filter(texts, lambda t: t["long"])).alias("t"))
            .groupBy("t.column_name", "t.value").agg(F.count(F.lit(1)).alias("row_count")))


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child values missing from the parent: ``value, row_count``.

    Null foreign keys are allowed, as in SQL.
    """
    values = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(parent_column).alias("value")).distinct()
    return values.join(keys, "value", "left_anti")


def raise_if_any(violations: DataFrame, table: str, rule: str, sample: int = 5) -> None:
    rows = violations.limit(sample).collect()
    if rows:
        raise ConstraintViolation(table, rule, [tuple(r) for r in rows])
