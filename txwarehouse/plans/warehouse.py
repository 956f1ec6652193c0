"""The dimensional warehouse: create, load incrementally, read, report.

Storage is plain Parquet under one root folder, one folder per table, so a
warehouse outlives the Spark application that loaded it and any later job
(another application, an export, a streaming sink) can pick it up.

How a table load commits
------------------------
Each load of a table gets the next ``load_id`` and writes its rows into the
folder ``load_id=<n>`` (facts also by date), replacing it as a whole. It then appends one record to the load log (``etl_metadata``):
the table's new mark, the load id, the greatest generated id and the row
count. Readers only see loads up to the latest logged ``load_id``.

* A load that stops after writing and before logging leaves rows nobody
  sees. The retry gets the same ``load_id`` (the log did not move), reads
  the same batch again from the same mark (a superset if more rows arrived)
  and replaces that folder.
* Rows and mark become visible together, with one append to the log.
* Generated ids continue from the greatest committed id in the log, so a
  retry reuses the ids of its abandoned attempt and never leaves gaps.

One writer at a time per warehouse is assumed, as with the original
single-process loader.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from .. import schema as S
from ..functions.columns import CALENDAR_START, newer_than, to_date, to_datetime, ts_literal, usable_time
from ..operators import feeds, integrity
from ..operators.keys import CODEC, assign_keys, partition_counts, stage
from ..sources.files import Sources, require_valid_schemas

DEFAULT_NOW = dt.datetime(2024, 7, 1, 0, 0, 0)


class LoadInterrupted(Exception):
    """Raised by a fault-injection point between a table's write and its log record."""


@dataclass
class LoadResult:
    table_name: str
    rows_added: int
    mark: dt.datetime | None


SUMMARY_SCHEMA = "table_name string, rows_added bigint, mark timestamp_ntz"


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs keep their state."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the shared work folder."""
    return f"{shared_work_dir(spark)}/txwarehouse/{purpose}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder on whatever file system it is; a missing one is fine."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def user_digest(salt: str, user: F.Column) -> F.Column:
    return F.sha2(F.concat(F.lit(salt), user), 256)


class Warehouse:
    """A warehouse rooted at ``root`` (any Hadoop-compatible path).

    ``stage_partitions`` sets how many range partitions a batch is staged in
    before ids are assigned (default: ``spark.sql.shuffle.partitions``).
    Raise it for a first backfill so each partition stays a few hundred MB;
    daily increments are well served by the default.

    Only aggregates of the load log (one row per table and per mark name)
    are read into the driver, once, and kept current as this writer appends.
    """

    def __init__(self, spark: SparkSession, root: str, stage_partitions: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stage_partitions = stage_partitions
        self._state: dict | None = None
        self._lock = threading.Lock()

    # ----------------------------------------------------------------- paths
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ---------------------------------------------------------------- create
    def _exists(self, table: str, schema) -> bool:
        try:
            self.spark.read.schema(schema).parquet(self.path(table))
            return True
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return False

    def create(self, skip: tuple[str, ...] = ()) -> None:
        """Create every missing table (but those in ``skip``); existing
        tables are left untouched."""
        todo = [(spec.name, spec.stored_schema, spec.partition_columns) for spec in S.TABLES.values()
                if spec.name not in skip]
        if S.ETL_METADATA not in skip:
            todo.append((S.ETL_METADATA, S.LOAD_LOG_SCHEMA, []))
        missing = [t for t in todo if not self._exists(t[0], t[1])]

        def make(item) -> None:
            name, schema, parts = item
            (self.spark.createDataFrame([], schema).coalesce(1).write.mode("ignore")
             .partitionBy(*parts).parquet(self.path(name)))

        if missing:
            with ThreadPoolExecutor(max_workers=min(8, len(missing))) as pool:
                list(pool.map(make, missing))

    # ------------------------------------------------------------- load log
    def _read(self, name: str, schema) -> DataFrame:
        """A stored table, or an empty frame while it is not created yet."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def load_log(self) -> DataFrame:
        return self._read(S.ETL_METADATA, S.LOAD_LOG_SCHEMA)

    def _records(self) -> dict:
        """Latest state per table and per mark name.

        Only aggregates reach the driver: one row per table and per name. They
        are kept until the log has other files than it had then, so loads by
        another ``Warehouse`` object are seen at once.
        """
        with self._lock:
            log = self.load_log()
            files = set(log.inputFiles())
            if self._state is None or self._state["files"] != files:
                tables = (log.groupBy("table")
                          .agg(F.max_by(F.struct("load_id", "max_id"), "version").alias("s"),
                               F.sum("rows").alias("total_rows"))
                          .select("table", "s.load_id", "s.max_id", "total_rows").collect())
                names = (log.where(F.col("last_updated").isNotNull()).groupBy("table_name")
                         .agg(F.max_by("last_updated", "version").alias("m")).collect())
                top = log.agg(F.max("version")).collect()[0][0] or 0
                self._state = {
                    "tables": {r["table"]: {"load_id": r["load_id"], "max_id": r["max_id"] or 0,
                                            "total_rows": r["total_rows"] or 0} for r in tables},
                    "marks": {r["table_name"]: r["m"] for r in names},
                    "version": top,
                    "files": files,
                }
            return self._state

    def committed(self, table: str) -> dict:
        """Latest log record of a physical table, plus its total rows."""
        return dict(self._records()["tables"].get(table, {"load_id": 0, "max_id": 0, "total_rows": 0}))

    def marks(self) -> DataFrame:
        """``etl_metadata`` as users see it: one mark per table name."""
        return (self.load_log().where(F.col("last_updated").isNotNull())
                .groupBy("table_name").agg(F.max_by("last_updated", "version").alias("last_updated")))

    def mark(self, name: str) -> dt.datetime | None:
        return self._records()["marks"].get(name)

    def has_source_batch(self, source_batch: str) -> bool:
        return self.load_log().where(F.col("source_batch") == source_batch).limit(1).count() > 0

    def _log(self, table: str, mark_name: str | None, mark, load_id: int, max_id, rows: int,
             source_batch: str | None = None) -> None:
        state = self._records()
        version = state["version"] + 1
        rec = (mark_name or table, mark, table, load_id, max_id, rows, version, source_batch)
        (self.spark.createDataFrame([rec], S.LOAD_LOG_SCHEMA).coalesce(1).write.mode("append")
         .parquet(self.path(S.ETL_METADATA)))
        with self._lock:
            state["files"] = set(self.load_log().inputFiles())
            state["version"] = version
            prev = state["tables"].get(table, {"total_rows": 0})
            state["tables"][table] = {"load_id": load_id, "max_id": max_id or 0,
                                      "total_rows": prev["total_rows"] + rows}
            if mark is not None:
                state["marks"][mark_name or table] = mark

    # ----------------------------------------------------------------- read
    def stored(self, table: str) -> DataFrame:
        """Every stored row of ``table`` with its ``load_id``, committed or not."""
        spec = S.TABLES[table]
        return self._read(table, spec.stored_schema)

    def table(self, name: str) -> DataFrame:
        """Committed rows of a table (for ``etl_metadata``, the marks)."""
        if name == S.ETL_METADATA:
            return self.marks()
        spec = S.TABLES[name]
        visible = F.col(S.LOAD_ID) <= F.lit(self.committed(name)["load_id"])
        return self.stored(name).where(visible).select(*spec.columns)

    def erased_salt(self) -> str | None:
        """The salt of the erased users' digests, or None while no user was erased."""
        first = self._read(S.ERASED_USERS, S.ERASED_SCHEMA).first() if self._exists(S.ERASED_USERS, S.ERASED_SCHEMA) else None
        return first and first["salt"]

    def without_erased_users(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those that carry the old id of an erased user (see ``plans.privacy``)."""
        salt = self.erased_salt() if "user_id" in rows.columns else None
        if salt is None:
            return rows
        erased = self._read(S.ERASED_USERS, S.ERASED_SCHEMA).select("digest")
        return rows.join(erased, user_digest(salt, F.col("user_id")) == F.col("digest"), "left_anti")

    def row_counts(self) -> DataFrame:
        """Committed rows per table (the load log counts its marks)."""
        names = list(S.TABLES) + [S.ETL_METADATA]
        with ThreadPoolExecutor(max_workers=4) as pool:
            counts = list(pool.map(lambda n: (n, self.table(n).count()), names))
        return self.spark.createDataFrame(counts, "table_name string, row_count bigint")

    # ----------------------------------------------------------------- write
    def prepare_batch(self, spec: S.TableSpec, batch: DataFrame, order: tuple[str, ...],
                      checks: Callable[[DataFrame], DataFrame | None], mark_col: str | None,
                      fixed_mark=None, has_ids: bool = False, tell_apart: tuple[str, ...] = ()) -> "PreparedBatch":
        """Materialise and check one batch of ``spec``; nothing is written.

        Columns are cast to the table's types, and rows of erased users are left
        out. With ``has_ids`` the rows bring their generated ids along and keep them.
        ``tell_apart`` names columns that aren't stored: rows equal in these, too, are copies and count once.

        The batch is staged once as Parquet (range-partitioned and sorted when
        the table has a generated key), so the checks, the id assignment and the
        write all read the same copy, each only the columns it needs. The copy
        is deleted when it is written or fails a check. ``checks(staged)`` returns violations
        as ``rule, value, row_count`` rows; any row raises
        :class:`~txwarehouse.operators.integrity.ConstraintViolation`. The
        mark is ``fixed_mark`` when given (the load time of a dimension, stamped
        even if there is nothing new), else the newest ``mark_col`` value of the
        batch or the stored mark, whichever is newer: late rows never move a
        mark back. Without either, an empty batch leaves the stored mark as it is.
        """
        batch = self.without_erased_users(
            batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields], *tell_apart))
        ordered_by = [F.col(c).asc_nulls_first() for c in order] if spec.generated_key and not has_ids else []
        folder = new_work_folder(self.spark, f"batch-{spec.name}")
        try:
            staged = stage(batch, folder, ordered_by, self.stage_partitions, tell_apart)
            per_part = partition_counts(staged, mark_col)
            violations = checks(staged)
            if violations is not None:
                integrity.raise_if_any(violations, spec.name, "integrity")
        except Exception:
            remove_folder(self.spark, folder)
            raise
        rows = sum(n for _, n, _ in per_part)
        new_mark = fixed_mark
        if rows and new_mark is None and mark_col is not None:
            stored = self.mark(spec.mark_name or spec.name)
            new_mark = max(m for m in (stored, *(m for _, _, m in per_part)) if m is not None)
        return PreparedBatch(spec, staged, folder, per_part, rows, new_mark, has_ids)

    def write_prepared(self, p: "PreparedBatch") -> "WrittenBatch":
        """Number and write a prepared batch under the table's next load id.

        The rows stay invisible until :meth:`log_written` records them. The
        staged copy is deleted, whether or not the write succeeds.
        """
        try:
            return self._write(p)
        finally:
            self.discard(p)

    def discard(self, p: "PreparedBatch") -> None:
        """Delete the staged copy of a batch, if it is still there."""
        remove_folder(self.spark, p.folder)

    def _write(self, p: "PreparedBatch") -> "WrittenBatch":
        spec, state = p.spec, self.committed(p.spec.name)
        if p.rows == 0:
            return WrittenBatch(p, state["load_id"], state["max_id"])
        load_id = state["load_id"] + 1
        max_id = state["max_id"]
        staged = p.staged
        if spec.generated_key and p.has_ids:
            max_id = max(max_id, staged.agg(F.max(spec.key)).first()[0])
        elif spec.generated_key:
            staged = assign_keys(staged, spec.key, state["max_id"], p.per_part)
            max_id = state["max_id"] + p.rows
        # The load's own folder is replaced as a whole, with all that an interrupted attempt left there.
        (staged.select(*spec.columns).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*spec.partition_columns[1:]).parquet(f"{self.path(spec.name)}/{S.LOAD_ID}={load_id}", compression=CODEC))
        return WrittenBatch(p, load_id, max_id)

    def log_written(self, w: "WrittenBatch", source_batch: str | None = None) -> LoadResult:
        """One log record makes a written batch and its mark visible."""
        p = w.prepared
        if p.rows or p.mark is not None or source_batch is not None:
            self._log(p.spec.name, p.spec.mark_name, p.mark, w.load_id, w.max_id, p.rows, source_batch)
        return LoadResult(p.spec.name, p.rows, p.mark)

    def commit_prepared(self, p: "PreparedBatch", interrupt_after_write: bool = False,
                        source_batch: str | None = None) -> LoadResult:
        """Write a prepared batch, then log it."""
        written = self.write_prepared(p)
        if interrupt_after_write and p.rows:
            raise LoadInterrupted(p.spec.name)
        return self.log_written(written, source_batch)

    def commit_batch(self, spec: S.TableSpec, batch: DataFrame, order: tuple[str, ...],
                     checks: Callable[[DataFrame], DataFrame | None], mark_col: str | None,
                     fixed_mark=None, interrupt_after_write: bool = False,
                     source_batch: str | None = None) -> LoadResult:
        """Prepare and commit one batch (see :meth:`prepare_batch`)."""
        return self.commit_prepared(self.prepare_batch(spec, batch, order, checks, mark_col, fixed_mark),
                                    interrupt_after_write, source_batch)


@dataclass
class PreparedBatch:
    spec: S.TableSpec
    staged: DataFrame
    folder: str
    per_part: list
    rows: int
    mark: object
    has_ids: bool = False


@dataclass
class WrittenBatch:
    prepared: PreparedBatch
    load_id: int
    max_id: int


# --------------------------------------------------------------------------
# Loaders
# --------------------------------------------------------------------------

def _violations(parts: list[DataFrame]) -> DataFrame | None:
    """Union of violation frames (``rule, value, row_count``) checked in one job."""
    parts = [p for p in parts if p is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _length_violations(spec: S.TableSpec, staged: DataFrame) -> DataFrame | None:
    limits = {c: n for c, n in spec.limits.items() if c in staged.columns}
    if not limits:
        return None
    v = integrity.check_lengths(staged, limits)
    return v.select(F.concat(F.lit("length of "), F.col("column_name")).alias("rule"),
                    F.col("value").cast("string").alias("value"), "row_count")


def _fk_violations(wh: Warehouse, spec: S.TableSpec, staged: DataFrame) -> list[DataFrame]:
    out = []
    for fk in spec.foreign_keys:
        if fk.column not in staged.columns:
            continue
        v = integrity.check_foreign_key(staged, fk.column, wh.table(fk.parent), fk.parent_column)
        out.append(v.select(F.lit(f"{fk.column} references {fk.parent}.{fk.parent_column}").alias("rule"),
                            F.col("value").cast("string").alias("value"), "row_count"))
    return out


def _null_violations(staged: DataFrame, col: str) -> DataFrame:
    return (staged.where(F.col(col).isNull()).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 0)
            .select(F.lit(f"{col} is required").alias("rule"), F.lit(None).cast("string").alias("value"),
                    "row_count"))


def _key_violations(staged: DataFrame, key: str) -> DataFrame:
    return integrity.check_primary_key(staged, key).select(
        F.lit(f"{key} is unique and required").alias("rule"), F.col(key).cast("string").alias("value"), "row_count")


def prepare_calendar(wh: Warehouse, now=DEFAULT_NOW) -> PreparedBatch:
    """Every missing day from 2010-01-01 to the day of ``now``.

    A first load creates the whole range; later loads fill any gap, so a
    skipped day never leaves facts without their date. No mark is kept.
    """
    spark = wh.spark
    end = to_date(now)
    days = max((end - CALENDAR_START).days + 1, 0)
    span = spark.range(days).select(
        F.date_add(F.lit(CALENDAR_START), F.col("id").cast("int")).alias("date"))
    new = span.join(wh.table("dim_date").select("date"), "date", "left_anti").select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"),
        F.quarter("date").alias("quarter"))
    return wh.prepare_batch(S.DIM_DATE, new, (), lambda staged: _key_violations(staged, "date"), None)


def load_calendar(wh: Warehouse, now=DEFAULT_NOW, **kw) -> LoadResult:
    return wh.commit_prepared(prepare_calendar(wh, now), **kw)


def prepare_jurisdictions(wh: Warehouse, sources: Sources, now=DEFAULT_NOW) -> PreparedBatch:
    """Unseen country codes from the level source, each to get a new id.

    Every source row counts, whatever its time; a null or over-long code
    fails the load before anything is written.
    """
    spec = S.DIM_JURISDICTION
    now = to_datetime(now)
    countries = sources.countries.select(F.col("jurisdiction").alias("country")).distinct()
    new = countries.join(wh.table(spec.name).select("country"), "country", "left_anti").select(
        F.lit(None).cast("bigint").alias("jurisdiction_id"), "country",
        F.lit(now.date()).alias("creation_date"))

    def checks(staged: DataFrame) -> DataFrame | None:
        return _violations([_null_violations(staged, "country"), _length_violations(spec, staged)])

    return wh.prepare_batch(spec, new, ("country",), checks, None, fixed_mark=now)


def load_jurisdictions(wh: Warehouse, sources: Sources, now=DEFAULT_NOW, **kw) -> LoadResult:
    old = wh.mark(S.DIM_JURISDICTION.mark_name)
    return _keep_old_mark(wh.commit_prepared(prepare_jurisdictions(wh, sources, now), **kw), old)


def prepare_users(wh: Warehouse, sources: Sources, now=DEFAULT_NOW) -> PreparedBatch:
    """Unseen user ids from the user list, stamped with the load date.

    Existing users never change. A null or over-long id fails the load.
    """
    spec = S.DIM_USER
    now = to_datetime(now)
    users = sources.users.select("user_id").distinct()
    new = users.join(wh.table(spec.name).select("user_id"), "user_id", "left_anti").select(
        "user_id", F.lit(now.date()).alias("creation_date"))

    def checks(staged: DataFrame) -> DataFrame | None:
        return _violations([_key_violations(staged, "user_id"), _length_violations(spec, staged)])

    return wh.prepare_batch(spec, new, (), checks, None, fixed_mark=now)


def load_users(wh: Warehouse, sources: Sources, now=DEFAULT_NOW, **kw) -> LoadResult:
    old = wh.mark(S.DIM_USER.mark_name)
    return _keep_old_mark(wh.commit_prepared(prepare_users(wh, sources, now), **kw), old)


# Dimensions up to this many rows are broadcast to the fact side of a join.
BROADCAST_ROWS = 1_000_000


def level_batch(wh: Warehouse, sources: Sources, mark) -> DataFrame:
    """Level records newer than ``mark`` with their jurisdiction id.

    Records whose country has no id are dropped (so are null countries).
    The jurisdiction dimension is broadcast only while its committed row
    count, known from the load log, stays under :data:`BROADCAST_ROWS`.
    """
    dims = wh.table("dim_jurisdiction").select("jurisdiction_id", F.col("country").alias("jurisdiction"))
    if wh.committed("dim_jurisdiction")["total_rows"] <= BROADCAST_ROWS:
        dims = F.broadcast(dims)
    raw = sources.levels.where(newer_than("event_timestamp", mark))
    return raw.join(dims, "jurisdiction").select(
        F.lit(None).cast("bigint").alias("user_level_id"), "user_id", "jurisdiction_id", "level",
        F.to_date("event_timestamp").alias("effective_date"),
        F.col("event_timestamp").alias("effective_timestamp"))


def fact_checks(wh: Warehouse, spec: S.TableSpec):
    def checks(staged: DataFrame) -> DataFrame | None:
        return _violations([_length_violations(spec, staged)] + _fk_violations(wh, spec, staged))
    return checks


def _keep_old_mark(res: LoadResult, old) -> LoadResult:
    """An empty batch without a mark of its own reports the stored one."""
    return res if res.mark is not None else LoadResult(res.table_name, res.rows_added, old)


LEVEL_ORDER = ("effective_timestamp", "user_id", "jurisdiction_id", "level")


def prepare_user_levels(wh: Warehouse, sources: Sources) -> PreparedBatch:
    """Level records newer than the Dim_UserLevel mark."""
    spec = S.DIM_USERLEVEL
    return wh.prepare_batch(spec, level_batch(wh, sources, wh.mark(spec.mark_name)), LEVEL_ORDER,
                            fact_checks(wh, spec), "effective_timestamp")


def load_user_levels(wh: Warehouse, sources: Sources, **kw) -> LoadResult:
    old = wh.mark(S.DIM_USERLEVEL.mark_name)
    return _keep_old_mark(wh.commit_prepared(prepare_user_levels(wh, sources), **kw), old)


# What each feed holds besides the stored columns.
UNSTORED = ("_deposit", "_withdrawal")


def transaction_rows(sources: Sources, mark) -> DataFrame:
    """Deposits and withdrawals newer than ``mark`` as fact rows, copies included.

    The columns :data:`UNSTORED` hold whatever else a source row has, as columns
    that the fact does not store still tell rows apart.
    """
    def feed(raw: DataFrame, label: str, rest: str) -> DataFrame:
        stored = ("user_id", "amount", "currency", "tx_status", "event_timestamp")
        return raw.where(newer_than("event_timestamp", mark) & usable_time()).select(
            F.lit(None).cast("bigint").alias("transaction_id"), "user_id", "amount", "currency", F.lit(label).alias("transaction_type"),
            F.to_date("event_timestamp").alias("transaction_date"), F.col("event_timestamp").alias("transaction_timestamp"), "tx_status",
            F.struct(F.lit(label), *[c for c in raw.columns if c not in stored]).alias(rest))

    return feeds.union_feeds(feed(sources.deposits, feeds.DEPOSIT, UNSTORED[0]), feed(sources.withdrawals, feeds.WITHDRAWAL, UNSTORED[1]))


def transaction_batch(sources: Sources, mark) -> DataFrame:
    """Deposits and withdrawals newer than ``mark`` as fact rows, exact copies of a source row once."""
    return transaction_rows(sources, mark).distinct().drop(*UNSTORED)


TRANSACTION_ORDER = ("transaction_timestamp", "transaction_type", "user_id", "currency", "amount",
                     "tx_status")


def prepare_transactions(wh: Warehouse, sources: Sources) -> PreparedBatch:
    """Deposits and withdrawals newer than their shared mark.

    Both feeds resume from the one Fact_Transactions mark, so rows of the
    slower feed that arrive behind the faster one's newest row are skipped;
    ``late_rows_skipped`` reports such rows.
    """
    spec = S.FACT_TRANSACTIONS
    return wh.prepare_batch(spec, transaction_rows(sources, wh.mark(spec.mark_name)), TRANSACTION_ORDER,
                            fact_checks(wh, spec), "transaction_timestamp", tell_apart=UNSTORED)


def load_transactions(wh: Warehouse, sources: Sources, **kw) -> LoadResult:
    old = wh.mark(S.FACT_TRANSACTIONS.mark_name)
    return _keep_old_mark(wh.commit_prepared(prepare_transactions(wh, sources), **kw), old)


def event_batch(sources: Sources, mark) -> DataFrame:
    """Events newer than ``mark`` as fact rows; copies are kept."""
    ev = sources.events.where(newer_than("event_timestamp", mark))
    return ev.select(F.lit(None).cast("bigint").alias("event_id"), "user_id",
                     F.col("event_name").alias("event_type"),
                     F.to_date("event_timestamp").alias("event_date"), "event_timestamp")


EVENT_ORDER = ("event_timestamp", "user_id", "event_type")


def prepare_events(wh: Warehouse, sources: Sources) -> PreparedBatch:
    """Events newer than the Fact_Events mark, copies kept."""
    spec = S.FACT_EVENTS
    return wh.prepare_batch(spec, event_batch(sources, wh.mark(spec.mark_name)), EVENT_ORDER,
                            fact_checks(wh, spec), "event_timestamp")


def load_events(wh: Warehouse, sources: Sources, **kw) -> LoadResult:
    old = wh.mark(S.FACT_EVENTS.mark_name)
    return _keep_old_mark(wh.commit_prepared(prepare_events(wh, sources), **kw), old)


LOAD_ORDER = ["dim_date", "dim_jurisdiction", "dim_user", "dim_userlevel", "fact_transactions",
              "fact_events"]


def load_warehouse(wh: Warehouse, sources: Sources, now=None,
                   interrupt_after_write: str | None = None) -> list[LoadResult]:
    """Initial or incremental refresh, parents before children.

    The sources' columns and types are validated first; a mismatch stops
    the run before anything is created or written. Tables that do
    not depend on each other (calendar, countries and users; then levels,
    transactions and events) are staged, checked and written at the same time. Written rows stay invisible until logged, and the log
    records are appended one by one in dependency order, so readers see what
    a sequential run would show: at the first failure the tables before it
    are loaded and the failing table and every later one are as they were.
    ``interrupt_after_write`` names a table after whose write the run stops
    before logging it, to rehearse recovery. ``now`` (default: the current
    time) dates the calendar and stamps new dimension rows.
    """
    # The load time is read once, so every table of the run gets the same stamp.
    now = to_datetime(now) if now is not None else dt.datetime.now()
    require_valid_schemas(sources)
    olds = {name: wh.mark(S.TABLES[name].mark_name) for name in
            ("dim_jurisdiction", "dim_user", "dim_userlevel", "fact_transactions", "fact_events")}
    phases = [
        {"dim_date": lambda: prepare_calendar(wh, now),
         "dim_jurisdiction": lambda: prepare_jurisdictions(wh, sources, now),
         "dim_user": lambda: prepare_users(wh, sources, now)},
        {"dim_userlevel": lambda: prepare_user_levels(wh, sources),
         "fact_transactions": lambda: prepare_transactions(wh, sources),
         "fact_events": lambda: prepare_events(wh, sources)},
    ]
    results = []
    for number, phase in enumerate(phases):
        prepared = {}
        try:
            with ThreadPoolExecutor(max_workers=len(phase) + 1) as pool:
                prepared.update({name: pool.submit(fn) for name, fn in phase.items()})
                # Tables this phase does not write are created alongside it.
                creating = pool.submit(wh.create, tuple(phase)) if number == 0 else None
                if creating is not None:
                    creating.result()
                written = {}
                for name, fut in prepared.items():
                    try:
                        ready = fut.result()
                    except Exception:
                        # Write nothing after a failed check; earlier tables still commit below.
                        break
                    written[name] = pool.submit(wh.write_prepared, ready)
                for name in phase:
                    if name not in written:
                        prepared[name].result()  # re-raise the failure of this table
                    w = written[name].result()
                    if interrupt_after_write == name:
                        raise LoadInterrupted(name)
                    res = wh.log_written(w)
                    if name in olds:
                        res = _keep_old_mark(res, olds[name])
                    if name == "dim_date":
                        res = LoadResult(name, res.rows_added, None)
                    results.append(res)
        finally:
            for batch in prepared.values():  # those that were never written, after a failure
                if batch.exception() is None:
                    wh.discard(batch.result())
        if number == 0:
            wh.create()  # whatever phase one left unwritten
    return results


def summary(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.rows_added, r.mark) for r in results], SUMMARY_SCHEMA)


def log_report(wh: Warehouse) -> DataFrame:
    """Rows committed per table over all loads, with each table's mark."""
    log = wh.load_log()
    per_table = log.groupBy("table").agg(F.sum("rows").alias("rows_added"),
                                         F.max_by("last_updated", "version").alias("mark"))
    names = wh.spark.createDataFrame([(n,) for n in LOAD_ORDER], "table string")
    return (names.join(per_table, "table", "left")
            .select(F.col("table").alias("table_name"),
                    F.coalesce(F.col("rows_added"), F.lit(0)).cast("bigint").alias("rows_added"),
                    F.col("mark").cast("timestamp_ntz").alias("mark")))


def sources_until(sources: Sources, cut) -> Sources:
    """The sources as they stood at ``cut``: timed rows at or before it (rows
    without a usable time are kept, as they would already be present)."""
    cut_lit = ts_literal(to_datetime(cut))

    def view(name: str, df: DataFrame) -> DataFrame:
        if "event_timestamp" not in df.columns:
            return df
        return df.where(F.col("event_timestamp").isNull() | (F.col("event_timestamp") <= cut_lit))
    return sources.map(view)

