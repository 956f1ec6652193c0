"""Mixing documents to target weights over a tree of domains, languages and sources.

A token budget flows down the tree. At every node it is divided among the
children by weight; a child that can't fill its share keeps what it has, and its
shortage goes to its siblings. Since no node gets more than its whole subtree
can give, only what all siblings together lack reaches the node's own siblings.

Every leaf is then read in seeded random epochs: as many whole epochs as its
budget pays for, and of the next epoch the longest prefix that fits.

No document text is shuffled for this. The prefix is found as a cut-off of the
random order: token sums of small buckets tell in which bucket the budget ends,
and only that bucket's documents are added up one by one.

Defined results: null levels are the empty string; a null text has no tokens and
comes along with the documents around it, while a leaf without any tokens gives
nothing; repeated rows are documents of their own; nodes without a weight weigh
1, with weight 0 they get nothing; an empty table gives no rows; extra columns
are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txwarehouse.llm.tables import free_name, read_table

LEVELS = ("domain", "lang", "source")
LONG_FORM_WORDS = 300
BUCKET_ROWS = 20_000
BROADCAST_LEAVES = 10_000

# The default mixture: a path in the tree and its weight among its siblings.
WEIGHTS: dict[tuple[str, ...], float] = {
    ("long",): 0.7, ("short",): 0.3,
    ("long", "en"): 0.4, ("long", "de"): 0.2, ("long", "es"): 0.2, ("long", "fr"): 0.2,
    ("short", "en"): 0.4, ("short", "de"): 0.2, ("short", "es"): 0.2, ("short", "fr"): 0.2,
}


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def divide_budget(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple[str, ...], float], budget: float) -> DataFrame:
    """``leaves`` (levels and ``capacity``) with each leaf's ``budget``."""
    spark = leaves.sparkSession
    above = leaves.select(F.lit(float(budget)).alias("budget")).distinct()
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        given = [(*k, float(v)) for k, v in weights.items() if len(k) == depth]
        schema = ", ".join([*(f"`{c}` string" for c in path), "weight double"])
        nodes = (leaves.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
                 .join(F.broadcast(spark.createDataFrame(given, schema)), path, "left").fillna(1.0, "weight"))
        nodes = nodes.join(above, path[:-1]) if depth > 1 else nodes.crossJoin(above)  # one row above the top level
        siblings = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        filling = siblings.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), *path)
        earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
        # Children that fill up first leave the rest of the budget to the others' weights.
        rate = F.try_divide(F.col("budget") - F.coalesce(F.sum("capacity").over(earlier), F.lit(0)),
                            F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        above = (nodes.withColumn("rate", rate).withColumn("rate", F.max("rate").over(siblings))
                 .select(*path, F.greatest(F.lit(0.0), F.least("capacity", F.coalesce(F.col("rate") * F.col("weight"), F.lit(0.0)))).alias("budget")))
    return leaves.join(above, list(levels))


def mix_documents(documents: DataFrame, weights: Mapping[tuple[str, ...], float], tokens: Column, share: float = 1.0,
                  max_epochs: int = 4, seed: int = 0, levels: Sequence[str] = LEVELS) -> DataFrame:
    """``documents`` as drawn, with ``tokens, epoch, draw_order``.

    The budget is ``share`` of all tokens there are. A document comes once for
    each epoch it is drawn in, up to ``max_epochs`` times; read each leaf's
    epochs in turn and rows by ``draw_order``. New columns get underscores where
    their name is taken.
    """
    names = [free_name(documents, n) for n in ("tokens", "epoch", "draw_order")]
    row = F.xxhash64(*[c for c in documents.columns if c.lower() in ("doc_id", "text")])
    kept = [f"kept_{i}" for i in range(len(documents.columns))]
    drawn = documents.select(*(F.col(f"`{c}`").alias(k) for c, k in zip(documents.columns, kept)), row.alias("row"), tokens.alias("tokens"),
                             *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"level_{i}") for i, c in enumerate(levels)))
    path = [f"level_{i}" for i in range(len(levels))]

    def order(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch.cast("int"), "row")

    # Tokens are counted twice: here, into narrow rows that every sum reads, and for the documents drawn.
    counted = drawn.select(*path, "row", "tokens").checkpoint(eager=True)
    leaves = (counted.groupBy(*path).agg(F.sum("tokens").alias("size"), F.count(F.lit(1)).alias("rows"))
              .withColumn("capacity", (F.col("size") * max_epochs).cast("double")).checkpoint(eager=True))
    total, count = leaves.agg(F.sum("size"), F.count(F.lit(1))).first()
    leaves = (divide_budget(leaves, path, weights, (total or 0) * share)
              .withColumn("epochs", F.coalesce(F.floor(F.try_divide(F.col("budget") + 1e-6, "size")), F.lit(0)).cast("int"))
              .withColumn("rest", F.col("budget") + 1e-6 - F.col("epochs") * F.col("size"))
              .select(*path, "epochs", "rest", F.ceil(F.col("rows") / BUCKET_ROWS).alias("buckets")).checkpoint(eager=True))
    leaves = F.broadcast(leaves) if count <= BROADCAST_LEAVES else leaves

    # The cut-off: the last place in the random order that the rest of the budget reaches.
    last = (counted.join(leaves, path).select(*path, "rest", "tokens", order(F.col("epochs")).alias("place"), "buckets")
            .withColumn("bucket", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("buckets"))))
    earlier = Window.partitionBy(*path).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ends = (last.groupBy(*path, "bucket", "rest").agg(F.sum("tokens").alias("n"), F.max("place").alias("final"))
            .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
            .where("rest >= 1").checkpoint(eager=True))
    whole = ends.where("before + n <= rest").select(*path, F.col("final").alias("place"))
    split = ends.where("before <= rest and before + n > rest").select(*path, "bucket", "before")
    within = Window.partitionBy(*path).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    partly = (last.join(split, [*path, "bucket"]).withColumn("sum", F.col("before") + F.sum("tokens").over(within))
              .where("sum <= rest").select(*path, "place"))
    cut = whole.union(partly).groupBy(*path).agg(F.max("place").alias("cut")).checkpoint(eager=True)
    cut = F.broadcast(cut) if count <= BROADCAST_LEAVES else cut

    taken = (drawn.join(leaves.select(*path, "epochs"), path).join(cut, path, "left")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), "epochs"))).withColumn("place", order(F.col("epoch")))
             .where((F.col("epoch") < F.col("epochs")) | (F.col("place") <= F.col("cut"))))
    return taken.select(*(F.col(k).alias(c) for k, c in zip(kept, documents.columns)),
                        *(F.col(c).alias(n) for c, n in zip(("tokens", "epoch", "place"), names)))


def with_domain(documents: DataFrame) -> DataFrame:
    """Adds two last columns, ``words`` and ``domain``: ``long`` for texts of ``LONG_FORM_WORDS`` words or more, else ``short``.

    They get underscores where their names are taken.
    """
    words, domain = free_name(documents, "words"), free_name(documents, "domain")
    return documents.withColumn(words, word_count()).withColumn(domain, F.when(F.col(words) >= LONG_FORM_WORDS, "long").otherwise("short"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The default mixture drawn from all documents of ``folder``.

    Returns ``doc_id, domain, lang, source, tokens, epoch, draw_order``.
    """
    documents = with_domain(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    return mix_documents(documents.drop("text").checkpoint(eager=True), WEIGHTS, F.col("words")).drop("words")
