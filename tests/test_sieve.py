"""Joins through bits give what plain joins give, and leave other rows where they are."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from txwarehouse.operators import sieve
from txwarehouse.operators.keys import stage
from txwarehouse.plans import warehouse as w
from txwarehouse.sources.files import Sources


def exchanges(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange hashpartitioning")


def rows(spark, n, step=1):
    """Rows with repeats and nulls."""
    return spark.range(0, n, step).select(F.when(F.col("id") % 7 > 0, F.col("id") % 500).alias("a"),
                                          F.when(F.col("id") % 5 > 0, (F.col("id") % 3).cast("string")).alias("b"))


def test_anti_join_matches_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 4)  # many rows share a bit by chance
    many, few = rows(spark, 3000), rows(spark, 3000, 41)
    gone = {tuple(r) for r in few.collect()}
    expected = Counter(tuple(r) for r in many.collect() if tuple(r) not in gone)
    assert Counter(tuple(r) for r in sieve.left_anti(many, few, ["a", "b"]).collect()) == expected and expected


def test_unequal_keeps_every_difference_with_its_copies(spark):
    left, right = rows(spark, 3000), rows(spark, 2990)
    found = [Counter(tuple(r) for r in side.collect()) for side in sieve.unequal(left, right)]
    whole = [Counter(tuple(r) for r in side.collect()) for side in (left, right)]
    differ = {r for r in whole[0] | whole[1] if whole[0][r] != whole[1][r]}
    assert differ and all(found[k][r] == whole[k][r] for k in (0, 1) for r in differ)
    assert sum(found[0].values()) < 200


def test_rows_without_a_match_are_not_shuffled(spark):
    found = sieve.bits(spark.range(3).select(F.xxhash64("id").alias("h")), "h").checkpoint()
    hits, others = sieve.split(spark.range(1000), F.xxhash64("id"), found)
    assert hits.count() + others.count() == 1000 and exchanges(others) == 0


def test_copies_are_dropped_within_the_ranges_of_a_batch(spark, sf_small, scratch, monkeypatch):
    batch = w.transaction_rows(Sources.of(spark, sf_small), None)
    written = []
    monkeypatch.setattr(type(batch.write), "parquet", lambda self, *a, **kw: written.append(self._df))
    try:
        stage(batch, f"{scratch}/batch", [F.col(c).asc_nulls_first() for c in w.TRANSACTION_ORDER], tell_apart=w.UNSTORED)
    except Exception:  # nothing was written that could be read
        pass
    assert exchanges(written[0]) == 0
    assert written[0].count() == w.transaction_batch(Sources.of(spark, sf_small), None).count() < batch.count()


def test_rows_of_other_users_stay_where_they_are(spark):
    users = spark.range(2000).select(F.when(F.col("id") > 9, F.concat(F.lit("u"), F.col("id") % 300)).alias("user_id"))
    few = spark.createDataFrame([("u3",), ("u4",), ("unknown",)], "old_id string")
    theirs, others = sieve.may_match(users, "user_id", few, "old_id")
    assert theirs.count() + others.count() == 2000
    assert {"u3", "u4"} <= {r[0] for r in theirs.collect()} and theirs.count() < 100
    assert exchanges(others) <= 1  # of the few ids alone
