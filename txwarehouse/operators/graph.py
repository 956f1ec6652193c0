"""Connected components as iterative DataFrame jobs.

Links are rewired towards the smallest reachable node until every node points
straight at it. Each round has two steps. First every node hands its larger
neighbours to the smallest node it knows; then it does the same with its
smaller neighbours and itself. Distances halve, so even a long chain settles
after a number of rounds that grows with the logarithm of its length. The loop
ends only when a round changes nothing.

Each step is one partial-then-final minimum and one join. A node with very many
links is reduced before the first shuffle, and its links stay where they are in
the join, so no task gathers them. Links
are checkpointed to the cluster's checkpoint folder after every round: the plan
doesn't grow, and a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .skew import join_hot


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node of an undirected graph.

    ``component`` is the smallest node that can be reached. ``links`` holds
    pairs of nodes; pairs with a null are ignored, a node paired with itself
    stands alone.
    """
    pairs = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.col(a).alias("u"), F.col(b).alias("v"))
    alone = pairs.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    pairs = (pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint(eager=True))
    seen = None
    while (state := _fingerprint(pairs)) != seen:
        seen = state
        ends = 2 * state[0]
        pairs = _to_smallest(_to_smallest(pairs, ends, larger=True), ends, larger=False).checkpoint(eager=True)
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (stars.union(pairs.select(F.col("v").alias("node"), F.col("v").alias("component"))).union(alone)
            .groupBy("node").agg(F.min("component").alias("component")))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every left node: ``left, component`` (the smallest left node).

    Left nodes (e.g. users) are linked through shared right values (e.g.
    addresses). Nulls are ignored. Each right value links its left nodes to the
    smallest of them, not to each other.
    """
    e = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(left, right).distinct().checkpoint(eager=True)
    smallest = e.groupBy(right).agg(F.min(left).alias("_smallest"), F.count(F.lit(1)).alias("_size"))
    return connected_components(join_hot(e, smallest, right, "_size", e.count()), left, "_smallest").withColumnRenamed("node", left)


def _to_smallest(pairs: DataFrame, ends: int, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it knows.

    ``pairs`` and the result hold each link once, as (larger, smaller). The links
    have at most ``ends`` ends in all.
    """
    if larger:
        near = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = pairs
    least = near.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n")).select("u", F.least("u", "m").alias("m"), "n")
    moved = join_hot(near, least, "u", "n", ends)
    if larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").union(least.select("u", F.col("m").alias("v")))
    return moved.distinct()


def _fingerprint(pairs: DataFrame) -> tuple:
    """Differs, but for a hash collision, whenever two sets of links differ."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
