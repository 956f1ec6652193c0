"""Prepares a training corpus: from raw documents to balanced shards.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. :func:`run`
writes each stage's result as Parquet in the cluster's checkpoint folder, and the
next stage reads it from there, so a lost executor repeats one stage at most. A
result is deleted when the next one is written; the last stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwarehouse.llm import contamination, language, mixing, near_duplicates, sharding
from txwarehouse.llm.tables import free_name, read_table
from txwarehouse.plans.warehouse import remove_folder

MIN_FAMILIAR = 0.5
SHARE_KEPT = 0.9


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a known language.

    These are texts without letters and those in a language that no document
    names: less than ``MIN_FAMILIAR`` of their letter groups occur in the texts that
    the languages are learned from. A missing ``lang`` is filled in.
    """
    texts = language.training_texts(docs)
    found = language.identify_languages(docs, language.fit([t for t, _ in texts], [k for _, k in texts]), MIN_FAMILIAR)
    predicted = found.columns[-2]
    return (found.where(F.col(predicted) != language.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", predicted)).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Rows are told apart by id and text together, so ids may be missing or repeat:
    different texts under one id each count for their own group.
    """
    row = free_name(docs, "row_key")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))  # the same whenever it is computed again
    groups = near_duplicates.near_duplicate_components(keyed.select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(row), "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first")
    kept = keyed.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first).select(F.col(f"first.{row}").alias(row))
    return keyed.join(kept.distinct(), row).dropDuplicates([row, "doc_id", "text"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = contamination.find_contamination(docs, read_table(spark, folder, "benchmark"))
    return found.where(F.size(found.columns[-2]) == 0).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw ``SHARE_KEPT`` of the tokens by the default weights, no document twice."""
    counted = mixing.with_domain(docs)
    words, domain = counted.columns[-2:]
    mixed = mixing.mix_documents(counted, mixing.WEIGHTS, F.col(words), SHARE_KEPT, max_epochs=1, levels=(domain, *mixing.LEVELS[1:]))
    return mixed.select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents into shards of near-equal size."""
    return sharding.shard_documents(docs, sharding.SHARDS)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_to_weights),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = read_table(spark, folder, "documents")
    work = f"{base.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
        if k:
            remove_folder(spark, f"{work}/{k - 1}")
    return docs
