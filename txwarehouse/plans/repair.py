"""Repairing and restoring a warehouse: late rows that the marks skipped, and CSV exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import integrity, sieve
from ..operators.keys import stage
from ..sources.export import read_csv
from ..sources.files import Sources
from .loads import export_warehouse
from .quality import SHARED_MARKS, taken_nightly
from .warehouse import (
    DEFAULT_NOW, EVENT_ORDER, LEVEL_ORDER, TRANSACTION_ORDER, Warehouse, event_batch, fact_checks, level_batch,
    load_calendar, load_events, load_jurisdictions, load_transactions, load_user_levels, load_users, load_warehouse,
    new_work_folder, remove_folder, transaction_batch,
)


def backfill(wh: Warehouse, sources: Sources) -> DataFrame:
    """Add every source row that a first load would take and ``wh`` lacks.

    Tables are compared as a whole, copies counted, so nothing is doubled and a
    second run adds nothing. Marks and ids given earlier stay. Returns
    ``table_name, rows_before, rows_added, rows_after``.
    """
    # Batches are read twice, so copies of transactions are dropped once before.
    folder = new_work_folder(wh.spark, "source-transactions")
    whole = [(S.DIM_USERLEVEL, level_batch(wh, sources, None), LEVEL_ORDER),
             (S.FACT_TRANSACTIONS, stage(transaction_batch(sources, None), folder), TRANSACTION_ORDER),
             (S.FACT_EVENTS, event_batch(sources, None), EVENT_ORDER)]
    report = []
    for spec, batch, order in whole:
        columns = [c for c in spec.columns if c != spec.key]
        sides = [rows.select(*[F.col(c).cast(spec.schema[c].dataType).alias(c) for c in columns]) for rows in (batch, wh.table(spec.name))]
        source, stored = sieve.unequal(*sides)
        missing = source.exceptAll(stored).withColumn(spec.key, F.lit(None))
        before = wh.committed(spec.name)["total_rows"]
        added = wh.commit_batch(spec, missing, order, fact_checks(wh, spec), None).rows_added
        report.append((spec.name, before, added, before + added))
    remove_folder(wh.spark, folder)
    return wh.spark.createDataFrame(report, "table_name string, rows_before long, rows_added long, rows_after long")


def load_as_nightly(wh: Warehouse, sources: Sources, now=DEFAULT_NOW) -> None:
    """Fill ``wh`` with what months of nightly loads would have taken.

    Which rows those are follows from the arrival tables alone, so they are
    loaded at once; users, countries and the calendar are complete.
    """
    nightly = Sources(wh.spark, frames={t: rows for tables in SHARED_MARKS for t, rows in taken_nightly(sources, tables).items()})
    wh.create()
    load_calendar(wh, now)
    load_jurisdictions(wh, sources, now)
    load_users(wh, sources, now)
    load_user_levels(wh, nightly)
    load_transactions(wh, nightly)
    load_events(wh, nightly)


def backfill_skipped_rows(spark: SparkSession, source, now=DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Load as months of nightly runs did, then add the late rows that their marks skipped."""
    wh = Warehouse(spark, root or new_work_folder(spark, "backfill"))
    sources = Sources.of(spark, source)
    load_as_nightly(wh, sources, now)
    return backfill(wh, sources)


# Parents before children, so that references can be checked.
RESTORE_ORDER = ("dim_date", "dim_jurisdiction", "dim_user", "dim_product", "dim_userlevel", "fact_transactions",
                 "fact_events", "fact_activities")
# The column whose newest value is the mark from which a table's next load resumes.
MARK_COLUMNS = {"dim_userlevel": "effective_timestamp", "fact_transactions": "transaction_timestamp",
                "fact_events": "event_timestamp"}


def _misfits(text: DataFrame, spec: S.TableSpec) -> DataFrame:
    """Values that are no value of their column's type, and missing required ones."""
    required = {spec.key, *spec.not_null}
    found = F.array(*[F.struct(
        F.lit(f"{f.name} is {f.dataType.simpleString()}" + (", required" if f.name in required else "")).alias("rule"),
        F.col(f.name).alias("value"),
        (F.col(f.name).try_cast(f.dataType).isNull() & (F.col(f.name).isNotNull() | F.lit(f.name in required))).alias("bad"))
        for f in spec.schema.fields])
    return (text.select(F.explode(F.filter(found, lambda v: v["bad"])).alias("v"))
            .groupBy("v.rule", "v.value").agg(F.count(F.lit(1)).alias("row_count")))


def restore_warehouse(wh: Warehouse, exported: str) -> DataFrame:
    """Fill the new warehouse ``wh`` from the CSV folders under ``exported``.

    Each table is checked before it is written: types, required values, keys,
    text lengths and references. A breach stops the run, and that table and all
    later ones stay empty. Returns ``table_name, row_count, mark``.
    """
    wh.create()
    report = []
    for name in RESTORE_ORDER:
        spec = S.TABLES[name]
        text = read_csv(wh.spark, f"{exported}/{name}", reduce(lambda s, c: s.add(c, "string"), spec.columns, S.StructType()))
        integrity.raise_if_any(_misfits(text, spec), name, "types and required values")
        references = fact_checks(wh, spec)

        def checks(staged: DataFrame) -> DataFrame | None:
            keys = integrity.check_primary_key(staged, spec.key).select(
                F.lit(f"{spec.key} is unique").alias("rule"), F.col(spec.key).cast("string").alias("value"), "row_count")
            others = references(staged)
            return keys if others is None else keys.unionByName(others)

        done = wh.commit_prepared(wh.prepare_batch(spec, text, (), checks, MARK_COLUMNS.get(name), has_ids=True))
        report.append((name, done.rows_added, done.mark))
    return wh.spark.createDataFrame(report, "table_name string, row_count long, mark timestamp_ntz")


def restore_warehouse_from_csv(spark: SparkSession, source, now=DEFAULT_NOW, root: str | None = None) -> DataFrame:
    """Load and export a warehouse, then rebuild a second one from the CSV files alone."""
    root = root or new_work_folder(spark, "restore")
    first = Warehouse(spark, f"{root}/first")
    load_warehouse(first, Sources.of(spark, source), now)
    export_warehouse(first, f"{root}/csv")
    return restore_warehouse(Warehouse(spark, f"{root}/restored"), f"{root}/csv")
