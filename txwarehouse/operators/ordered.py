"""Per-key ordered scans that stay balanced when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(ts)`` sends every row of a key to
one task; one automated account can hold a large share of all rows. These
helpers cut each key into buckets instead:

1. rows are range-partitioned on key and order, and the partition a row falls
   in is its bucket, so buckets hold about equally many rows however a key's
   rows are spread over time, and more partitions make smaller buckets;
2. a small aggregate per (key, bucket) gives what earlier buckets contribute
   (row counts, sums, maxima); a window over that aggregate, with one row per
   bucket, turns it into a carry-in per bucket;
3. the rows are joined to their carry-in on (key, bucket) and finished with a
   window partitioned by (key, bucket), which reuses the join's partitioning.

Rows equal in key and order share a bucket. Keys are packed into one non-null
struct column, so null key values form their own group and the join and the
window share the same partitioning.

The partitioned rows are read twice (once for the carry-ins, once for the
result), so they are checkpointed first: buckets stay as they are, and a lost
executor recomputes from the checkpoint, not from the sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

GROUP = "_grp"
BUCKET = "_bkt"


def in_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """``df`` with its key struct and bucket; buckets ascend along ``order``."""
    return (df.withColumn(GROUP, F.struct(*[F.col(k) for k in keys])).repartitionByRange(GROUP, *order)
            .withColumn(BUCKET, F.spark_partition_id()).checkpoint(eager=True))


def _earlier() -> Window:
    return Window.partitionBy(GROUP).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)


def row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rnum") -> DataFrame:
    """``row_number()`` per key in ``order``."""
    g = in_buckets(df, keys, order)
    counts = g.groupBy(GROUP, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(GROUP, BUCKET, F.coalesce(F.sum("_n").over(_earlier()), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(GROUP, BUCKET).orderBy(*order)
    return (g.join(offsets, [GROUP, BUCKET])
            .withColumn(name, (F.row_number().over(inner) + F.col("_off")).cast("int"))
            .drop(GROUP, BUCKET, "_off"))


def running_sums(df: DataFrame, keys: Sequence[str], by: str, values: Mapping[str, Column]) -> DataFrame:
    """Sums of ``values`` (name to column) over rows of the same key at or before
    each row's ``by`` (a timestamp, say), rows tied on it included (a RANGE frame)."""
    g = in_buckets(df, keys, [by]).withColumns({f"_val_{n}": v for n, v in values.items()})
    sums = g.groupBy(GROUP, BUCKET).agg(*[F.sum(f"_val_{n}").alias(f"_s_{n}") for n in values])
    offsets = sums.select(GROUP, BUCKET, *[F.sum(f"_s_{n}").over(_earlier()).alias(f"_off_{n}") for n in values])
    inner = (Window.partitionBy(GROUP, BUCKET).orderBy(by)
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))

    def total(name: str) -> Column:
        vtype = g.schema[f"_val_{name}"].dataType
        # Adding two decimal(38, s) values would widen past 38 digits and drop a
        # digit of scale; one digit less of headroom keeps the sum exact.
        if isinstance(vtype, DecimalType) and vtype.precision >= 38:
            vtype = DecimalType(37, vtype.scale)
        elif not isinstance(vtype, DecimalType):
            vtype = sums.schema[f"_s_{name}"].dataType
        zero = F.lit(0).cast(vtype)
        return (F.coalesce(F.sum(f"_val_{name}").over(inner).cast(vtype), zero)
                + F.coalesce(F.col(f"_off_{name}").cast(vtype), zero))

    return (g.join(offsets, [GROUP, BUCKET]).withColumns({n: total(n) for n in values})
            .drop(GROUP, BUCKET, *[f"{p}_{n}" for n in values for p in ("_off", "_val")]))


def running_sum(df: DataFrame, keys: Sequence[str], by: str, value: Column, name: str) -> DataFrame:
    """:func:`running_sums` of a single value."""
    return running_sums(df, keys, by, {name: value})


def max_before(df: DataFrame, keys: Sequence[str], by: Sequence[str], value: Column, name: str) -> DataFrame:
    """The greatest ``value`` of the rows of the same key before each row, null for the first.

    ``by`` must order the rows of a key without ties.
    """
    g = in_buckets(df, keys, by).withColumn("_val", value)
    carry = (g.groupBy(GROUP, BUCKET).agg(F.max("_val").alias("_top"))
             .select(GROUP, BUCKET, F.max("_top").over(_earlier()).alias("_carry")))
    inner = Window.partitionBy(GROUP, BUCKET).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    return (g.join(carry, [GROUP, BUCKET]).withColumn(name, F.greatest(F.max("_val").over(inner), "_carry"))
            .drop(GROUP, BUCKET, "_carry", "_val"))


def last_known(df: DataFrame, keys: Sequence[str], by: Sequence[str], values: Mapping[str, Column]) -> DataFrame:
    """Adds the latest non-null value of each of ``values``, up to and including each row.

    ``by`` must order the rows of a key without ties.
    """
    g = in_buckets(df, keys, by).withColumns({f"_val_{n}": v for n, v in values.items()})
    latest = g.groupBy(GROUP, BUCKET).agg(*[
        F.max_by(f"_val_{n}", F.when(F.col(f"_val_{n}").isNotNull(), F.struct(*by))).alias(f"_end_{n}") for n in values])
    carry = latest.select(GROUP, BUCKET, *[F.last(f"_end_{n}", ignorenulls=True).over(_earlier()).alias(f"_carry_{n}") for n in values])
    inner = Window.partitionBy(GROUP, BUCKET).orderBy(*by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (g.join(carry, [GROUP, BUCKET])
            .withColumns({n: F.coalesce(F.last(f"_val_{n}", ignorenulls=True).over(inner), f"_carry_{n}") for n in values})
            .drop(GROUP, BUCKET, *[f"{p}_{n}" for n in values for p in ("_carry", "_val")]))


def neighbours(df: DataFrame, keys: Sequence[str], by: Sequence[str], before: str, after: str) -> DataFrame:
    """Adds the ``by`` columns of the rows just before and after, as structs.

    Rows of a key are taken in ascending order of ``by``, nulls first. A key's
    first row has a null ``before``, its last row a null ``after``.
    """
    g = in_buckets(df, keys, by)
    here, along = F.struct(*by), Window.partitionBy(GROUP).orderBy(BUCKET)
    ends = g.groupBy(GROUP, BUCKET).agg(F.min(here).alias("_first"), F.max(here).alias("_last"))
    ends = ends.select(GROUP, BUCKET, F.lag("_last").over(along).alias("_left"),
                       F.lead("_first").over(along).alias("_right"))
    inner = Window.partitionBy(GROUP, BUCKET).orderBy(*by)
    return (g.join(ends, [GROUP, BUCKET])
            .withColumns({before: F.coalesce(F.lag(here).over(inner), "_left"),
                          after: F.coalesce(F.lead(here).over(inner), "_right")})
            .drop(GROUP, BUCKET, "_left", "_right"))


def asof_max(left: DataFrame, right: DataFrame, keys: Sequence[str], ts_col: str,
             value: str, name: str) -> DataFrame:
    """For each ``left`` row, the greatest ``right.value`` among ``right`` rows
    of the same key timed at or before it (an as-of join with a max).

    ``value`` is an orderable column of ``right`` (usually a struct led by the
    timestamp, so the greatest is the latest). Rows of both sides are ordered
    together, right rows first on equal timestamps, and a running max is
    carried across buckets; no pair of rows is ever formed.
    """
    vtype = right.schema[value].dataType
    lft = left.withColumn("_side", F.lit(1)).withColumn("_v", F.lit(None).cast(vtype))
    rgt = right.select(*keys, ts_col, F.col(value).alias("_v"), F.lit(0).alias("_side"))
    u = in_buckets(lft.unionByName(rgt, allowMissingColumns=True), keys, [ts_col, "_side"])
    per_bucket = u.groupBy(GROUP, BUCKET).agg(F.max("_v").alias("_bv"))
    carry = per_bucket.select(GROUP, BUCKET, F.max("_bv").over(_earlier()).alias("_carry"))
    inner = (Window.partitionBy(GROUP, BUCKET).orderBy(ts_col, "_side")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (u.join(carry, [GROUP, BUCKET])
            .withColumn(name, F.greatest(F.max("_v").over(inner), F.col("_carry")))
            .where(F.col("_side") == 1)
            .drop(GROUP, BUCKET, "_carry", "_v", "_side"))
