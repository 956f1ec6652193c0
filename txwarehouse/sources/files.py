"""The five operational source tables, read from Parquet.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Tables are read lazily, so Catalyst prunes columns and pushes time filters
into each scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType, DataType, DateType, DecimalType, IntegerType, LongType, ShortType, StringType,
    TimestampNTZType,
)

USERS = "user_id_sample"
LEVELS = "user_level_sample"
DEPOSITS = "deposit_sample_data"
WITHDRAWALS = "withdrawals_sample"
EVENTS = "event_sample"
COUNTRIES = "countries"

SOURCE_TABLES = (USERS, LEVELS, DEPOSITS, WITHDRAWALS, EVENTS)

# Columns each load needs from each source, with the type the warehouse
# expects. Extra columns are allowed; for money feeds they still take part in
# deciding which rows are exact copies.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    USERS: [("user_id", "string")],
    LEVELS: [
        ("user_id", "string"),
        ("jurisdiction", "string"),
        ("level", "int"),
        ("event_timestamp", "timestamp_ntz"),
    ],
    DEPOSITS: [
        ("event_timestamp", "timestamp_ntz"),
        ("user_id", "string"),
        ("amount", "decimal(38,18)"),
        ("currency", "string"),
        ("tx_status", "string"),
    ],
    WITHDRAWALS: [
        ("event_timestamp", "timestamp_ntz"),
        ("user_id", "string"),
        ("amount", "decimal(38,18)"),
        ("currency", "string"),
        ("tx_status", "string"),
    ],
    EVENTS: [
        ("event_timestamp", "timestamp_ntz"),
        ("user_id", "string"),
        ("event_name", "string"),
    ],
}


def source_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


class Sources:
    """Name-to-DataFrame access to the five source tables.

    Build it from a folder of Parquet files, or from DataFrames already in
    hand (for example rows extracted over JDBC, or rows a test builds).
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Sources | Mapping[str, DataFrame]") -> "Sources":
        if isinstance(source, Sources):
            return source
        if isinstance(source, str):
            return cls(spark, folder=source)
        return cls(spark, frames=source)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"source table {name} was not given")
            self._frames[name] = self.spark.read.parquet(source_path(self.folder, name))
        return self._frames[name]

    def map(self, fn) -> "Sources":
        """Apply ``fn(name, df)`` to every table."""
        mapped = {n: fn(n, self.table(n)) for n in SOURCE_TABLES}
        return Sources(self.spark, self.folder, {**self._frames, **mapped})

    @property
    def users(self) -> DataFrame:
        return self.table(USERS)

    @property
    def levels(self) -> DataFrame:
        return self.table(LEVELS)

    @property
    def countries(self) -> DataFrame:
        """``jurisdiction`` of every level record: a table of its own if one is
        given, as extracted level records may be only the new ones."""
        return self._frames.get(COUNTRIES, self.levels).select("jurisdiction")

    @property
    def deposits(self) -> DataFrame:
        return self.table(DEPOSITS)

    @property
    def withdrawals(self) -> DataFrame:
        return self.table(WITHDRAWALS)

    @property
    def events(self) -> DataFrame:
        return self.table(EVENTS)


_WIDTH = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


def lossless(found: DataType | None, required: str) -> bool:
    """Whether a value of type ``found`` converts to ``required`` exactly."""
    if found is None:
        return False
    if required == "string":
        return isinstance(found, StringType)
    if required == "int":
        return isinstance(found, (ByteType, ShortType, IntegerType))
    if required == "timestamp_ntz":
        return isinstance(found, (TimestampNTZType, DateType))
    if required.startswith("decimal"):
        p, sc = (int(x) for x in required[8:-1].split(","))
        if isinstance(found, DecimalType):
            return found.scale <= sc and found.precision - found.scale <= p - sc
        if type(found) in _WIDTH:
            return _WIDTH[type(found)] <= p - sc
        return False
    return found.simpleString() == required


def schema_report(sources: Sources) -> list[tuple[str, str, str | None, bool]]:
    """``(table, column, found type, ok)`` for every column a load needs.

    Reads only the tables' schemas, never their rows.
    """
    rows = []
    for table in SOURCE_TABLES:
        fields = {f.name: f.dataType for f in sources.table(table).schema.fields}
        for col, required in REQUIRED_COLUMNS[table]:
            found = fields.get(col)
            rows.append((table, col, found.simpleString().lower() if found is not None else None,
                         lossless(found, required)))
    return rows


class SchemaMismatch(ValueError):
    """A source lacks a column a load needs, or has a type that loses data."""


def require_valid_schemas(sources: Sources) -> None:
    bad = [r for r in schema_report(sources) if not r[3]]
    if bad:
        raise SchemaMismatch(f"sources lack required columns or types: {bad}")
