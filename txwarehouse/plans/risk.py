"""Risk that spreads from flagged addresses to others through the users who send to both.

Every flagged address emits risk. Users and addresses pass most of their risk on to all
they are linked to, in equal shares, again and again (a personalised PageRank).

Most addresses have a single user. What such an address gets from its user and gives
back follows from the user's own risk, so these addresses leave the iteration: they
turn into constants of their user, and only shared addresses go round. Risks start at 0
and only grow, so a node that no chain of links connects to a flagged address stays at
exactly 0.

The rows of a very busy user or address are cut into parts, and its risk is sent to
each of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import join_hot, part_of, parts
from ..sources.files import Sources

PASSED_ON = 0.85
AT_ONCE = 4  # rounds between two checkpoints
PRECISE = 1e-7  # the greatest relative growth in a round that ends the iteration


def _send(links: DataFrame, risks: DataFrame, source: str, target: str, degree: str) -> DataFrame:
    """What each ``target`` gets from its linked ``source`` nodes."""
    part = f"{source}_part"
    copies = risks.withColumn(part, F.explode(F.sequence(F.lit(0), parts(F.col(degree)) - 1)))
    return (links.join(copies.select(source, part, (F.col("risk") / F.col(degree)).alias("share")), [source, part])
            .groupBy(target).agg(F.sum("share").alias("got")))


def spread_risk(links: DataFrame, flagged: DataFrame) -> DataFrame:
    """``address, flagged, users, risk`` for every address.

    ``links`` has ``user, address`` pairs, ``flagged`` the flagged ``address`` values.
    """
    pairs = links.where(F.col("user").isNotNull() & F.col("address").isNotNull()).select("user", "address").distinct().checkpoint(eager=True)
    total = pairs.count()
    emits = flagged.select("address").distinct().withColumn("flag", F.lit(True))
    addresses = (pairs.groupBy("address").agg(F.count(F.lit(1)).alias("users")).join(emits, "address", "left")
                 .withColumn("flag", F.coalesce("flag", F.lit(False))).checkpoint(eager=True))
    with_address = join_hot(pairs, addresses.withColumn("n", F.col("users")), "address", "n", total)

    private = F.col("users") == 1
    users = with_address.groupBy("user").agg(
        F.count(F.lit(1)).alias("addresses"), F.count(F.when(private, 1)).alias("own"), F.count(F.when(private & F.col("flag"), 1)).alias("own_flagged"))
    # A user's risk is base + gain * (what shared addresses send): its private addresses send back a fixed share of it.
    kept = 1 - PASSED_ON**2 * F.col("own") / F.col("addresses")
    users = users.select("user", "addresses", (PASSED_ON * (1 - PASSED_ON) * F.col("own_flagged") / kept).alias("base"),
                         (PASSED_ON / kept).alias("gain")).checkpoint(eager=True)
    shared = (join_hot(with_address.where("users > 1"), users.select("user", "addresses", F.col("addresses").alias("n")), "user", "n", total)
              .withColumns({"user_part": part_of("address", F.col("addresses")), "address_part": part_of("user", F.col("users"))})
              .select("user", "address", "user_part", "address_part").checkpoint(eager=True))

    emitted = F.when(F.col("flag"), 1 - PASSED_ON).otherwise(0.0)
    known = addresses.where("users > 1").select("address", "users", emitted.alias("emitted"), F.lit(0.0).alias("risk"))

    def user_risks(current: DataFrame) -> DataFrame:
        got = _send(shared, current, "address", "user", "users")
        return users.join(got, "user", "left").select("user", "addresses", (F.col("base") + F.col("gain") * F.coalesce("got", F.lit(0.0))).alias("risk"))

    growth = 1.0
    while growth > PRECISE:
        for _ in range(AT_ONCE):
            got = _send(shared, user_risks(known), "user", "address", "addresses")
            risk: Column = F.col("emitted") + PASSED_ON * F.coalesce("got", F.lit(0.0))
            known = known.drop("before").withColumnRenamed("risk", "before").join(got, "address", "left").select("address", "users", "emitted", risk.alias("risk"), "before")
        known = known.checkpoint(eager=True)
        growth = known.where("risk > 0").agg(F.max(1 - F.col("before") / F.col("risk"))).first()[0] or 0.0
        known = known.drop("before")

    # A private address gets its share of its user's risk.
    own = join_hot(with_address.where("users = 1"), user_risks(known).withColumn("n", F.col("addresses")), "user", "n", total)
    own = own.select("address", F.col("flag").alias("flagged"), "users", (emitted + PASSED_ON * F.col("risk") / F.col("addresses")).alias("risk"))
    return own.unionByName(known.select("address", (F.col("emitted") > 0).alias("flagged"), "users", "risk"))


def address_risk_scores(spark: SparkSession, source, flagged: Sequence[str] | None = None) -> DataFrame:
    """Risk of every withdrawal address; by default those of cancelled withdrawals are flagged."""
    withdrawals = Sources.of(spark, source).withdrawals
    sent = withdrawals.where(F.col("user_id").isNotNull() & F.col("address").isNotNull())
    if flagged is None:
        marked = sent.where(F.col("tx_status") == "cancelled").select("address")
    else:
        marked = spark.createDataFrame([(a,) for a in flagged], "address string")
    return spread_risk(sent.select(F.col("user_id").alias("user"), "address"), marked)
