"""Matches what leaves an account with what came in, first in, first out.

Incoming amounts, laid end to end, fill a line; outgoing amounts use the line up from
its start. What an outgoing amount takes is therefore a range on the line, and so is
every incoming one. Three balanced steps find where the ranges overlap:

1. Running sums give each range. An outgoing amount can find less than it needs. What
   was missing so far is the greatest lead that the outgoing sum ever had over the
   incoming one, and no later range includes it.
2. The starts of all ranges cut the line into stretches. Each belongs to the incoming
   and the outgoing amount that started last.
3. A stretch ends where the first of the two does.

No pair of rows is ever tried, and no account has to fit into one task (see
:mod:`txwarehouse.operators.ordered`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import ordered

# One digit less than the widest decimal, so that sums and differences stay exact.
MONEY = "decimal(37,18)"


def _money(value: Column) -> Column:
    return value.cast(MONEY)


def match_first_in_first_out(flows: DataFrame, keys: Sequence[str], order: Sequence[str], incoming: Column) -> DataFrame:
    """Which incoming amount paid for which outgoing one, and how much of it.

    ``flows`` has ``*keys, *order, id, amount``, amounts above 0, and ``order`` leaves
    no ties within a key. Returns ``*keys, outgoing_id, incoming_id, amount``; what
    nothing paid for has a null ``incoming_id``. Incoming amounts only pay for later
    outgoing ones.
    """
    none = F.lit(0).cast(MONEY)
    flows = flows.select(*keys, F.struct(*order).alias("place"), "id", _money(F.col("amount")).alias("amount"), incoming.alias("incoming"))
    sums = ordered.running_sums(flows, keys, "place", {
        "into": _money(F.when(F.col("incoming"), F.col("amount"))), "out": _money(F.when(~F.col("incoming"), F.col("amount")))})
    sums = sums.withColumns({c: _money(F.col(c)) for c in ("into", "out")})
    lead = _money(F.col("out") - F.col("into"))
    rows = ordered.max_before(sums.withColumn("lead", lead), keys, ["place"], F.col("lead"), "missing")
    rows = rows.withColumn("missing", F.greatest("missing", none))  # a null counts as 0
    uncovered = F.when(F.col("incoming"), none).otherwise(F.greatest(_money(F.col("lead") - F.col("missing")), none))
    rows = rows.withColumn("uncovered", uncovered)
    start = F.when(F.col("incoming"), F.col("into")).otherwise(_money(F.col("out") - F.col("missing")))
    rows = (rows.withColumn("start", _money(start - F.col("amount")))
            .withColumn("until", _money(_money(F.col("start") + F.col("amount")) - F.col("uncovered"))).checkpoint(eager=True))

    range_ = F.struct("id", "until")
    starts = rows.where(F.col("until") > F.col("start")).groupBy(*keys, "start").agg(
        F.max(F.when(F.col("incoming"), range_)).alias("source"), F.max(F.when(~F.col("incoming"), range_)).alias("use"))
    both = ordered.last_known(starts, keys, ["start"], {"source": F.col("source"), "use": F.col("use")})
    paid = both.where(F.col("start") < F.col("use.until")).select(
        *keys, F.col("use.id").alias("outgoing_id"), F.col("source.id").alias("incoming_id"),
        (F.least("use.until", "source.until") - F.col("start")).alias("amount"))
    missing = rows.where("uncovered > 0").select(*keys, F.col("id").alias("outgoing_id"), F.lit(None).cast("long").alias("incoming_id"), F.col("uncovered").alias("amount"))
    return paid.unionByName(missing).withColumn("amount", F.col("amount").cast("decimal(38,18)"))
