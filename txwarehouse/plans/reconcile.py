"""Compares the stored facts with the sources they came from.

Both sides are summed up. A day has a checksum, and only where these differ does the
comparison go on: from days to the hashes of their facts, and from hashes to rows. So rows
of unchanged days are read for their day's checksum alone, and of the others only those
meet that may differ.

A checksum is the number of rows and the sum of their hashes, so neither order nor
repeated rows go unnoticed, and it adds up in parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sieve
from ..operators.keys import stage
from ..sources.files import Sources
from .repair import load_as_nightly
from .warehouse import DEFAULT_NOW, Warehouse, event_batch, new_work_folder, transaction_batch

FACT = ["user_id", "fact_type", "fact_timestamp", "amount", "currency", "tx_status"]
COUNTS = ["source_rows", "warehouse_rows"]


def _transactions(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("transaction_date").alias("day"), "user_id", F.col("transaction_type").alias("fact_type"),
                       F.col("transaction_timestamp").alias("fact_timestamp"), F.col("amount").cast("decimal(38,18)").alias("amount"), "currency", "tx_status")


def _events(rows: DataFrame) -> DataFrame:
    none = {"amount": "decimal(38,18)", "currency": "string", "tx_status": "string"}
    return rows.select(F.col("event_date").alias("day"), "user_id", F.col("event_type").alias("fact_type"), F.col("event_timestamp").alias("fact_timestamp"),
                       *[F.lit(None).cast(t).alias(c) for c, t in none.items()])


def differing_nodes(source: DataFrame, stored: DataFrame, node: list[str]) -> DataFrame:
    """Values of ``node`` whose rows don't add up to the same checksum on both sides."""
    hashed = sieve.row_hash(FACT).cast("decimal(20,0)")
    sums = {"n": F.sum("sign")} if "fact" in node else {"n": F.sum("sign"), "hashes": F.sum(F.col("sign") * hashed)}
    both = source.withColumn("sign", F.lit(1)).unionByName(stored.withColumn("sign", F.lit(-1)))
    return both.groupBy(*node).agg(*[v.alias(k) for k, v in sums.items()]).where(" or ".join(f"{k} <> 0" for k in sums)).select(*node)


def differing_rows(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct facts that one side has more often: ``*FACT, source_rows, warehouse_rows``."""
    days = [r["day"] for r in differing_nodes(source, stored, ["day"]).collect()]  # at most one per day of the calendar
    sides = [rows.where(F.col("day").isin(days)).withColumn("fact", sieve.row_hash(FACT)) for rows in (source, stored)]
    found = sieve.bits(differing_nodes(*sides, ["fact"]), "fact").checkpoint(eager=True)
    counted = [sieve.split(rows, F.col("fact"), found)[0].select(*FACT, *[F.lit(int(n == name)).alias(n) for n in COUNTS])
               for rows, name in zip(sides, COUNTS)]
    return (counted[0].unionByName(counted[1]).groupBy(*FACT).agg(*[F.sum(n).alias(n) for n in COUNTS])
            .where("source_rows <> warehouse_rows"))


def reconcile(wh: Warehouse, sources: Sources) -> DataFrame:
    """Every transaction and event that ``wh`` lacks, has too often or holds in another form.

    The sources stand for what a first load would take. Returns ``table_name, *FACT,
    source_rows, warehouse_rows``; a changed fact gives two rows. Nothing is altered.
    """
    # The comparison reads its sources several times, so copies of transactions are dropped once before.
    transactions = stage(transaction_batch(sources, None), new_work_folder(wh.spark, "source-transactions"))
    tables = [("fact_transactions", _transactions, transactions), ("fact_events", _events, event_batch(sources, None))]
    found = [differing_rows(shape(rows), shape(wh.table(name))).select(F.lit(name).alias("table_name"), "*") for name, shape, rows in tables]
    return found[0].unionByName(found[1])


def reconcile_warehouse_with_sources(spark: SparkSession, source, now=DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Load as months of nightly runs did, then list what the facts lack or have too much."""
    wh = Warehouse(spark, root or new_work_folder(spark, "reconcile"))
    sources = Sources.of(spark, source)
    load_as_nightly(wh, sources, now)
    return reconcile(wh, sources)
