"""Warehouse table specifications: columns, keys, length limits, partitioning.

Every table is stored as Parquet under ``<root>/<table>``. Besides its
public columns each table has an internal ``load_id`` partition column: the
load that wrote the rows. Readers only see loads recorded as committed in the
load log, which is how a load's rows and its mark become visible together.
Facts are also partitioned by their date column so date filters prune
whole folders; the level history is small and stays in one folder per load.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

LOAD_ID = "load_id"
AMOUNT = DecimalType(38, 18)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: str | None = None
    generated_key: bool = False
    not_null: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)
    date_partition: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    # Name under which the table's load mark is recorded, if it has one.
    mark_name: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def stored_schema(self) -> StructType:
        return StructType(list(self.schema.fields) + [StructField(LOAD_ID, LongType(), False)])

    @property
    def partition_columns(self) -> list[str]:
        return [LOAD_ID] + ([self.date_partition] if self.date_partition else [])


def _s(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


DIM_JURISDICTION = TableSpec(
    "dim_jurisdiction",
    _s(("jurisdiction_id", LongType(), False), ("country", StringType(), False),
       ("creation_date", DateType(), True)),
    key="jurisdiction_id", generated_key=True, not_null=("country",), limits={"country": 10},
    mark_name="Dim_Jurisdiction")

DIM_USER = TableSpec(
    "dim_user",
    _s(("user_id", StringType(), False), ("creation_date", DateType(), True)),
    key="user_id", limits={"user_id": 50}, mark_name="Dim_User")

DIM_DATE = TableSpec(
    "dim_date",
    _s(("date", DateType(), False), ("year", IntegerType(), True), ("month", IntegerType(), True),
       ("quarter", IntegerType(), True)),
    key="date", mark_name=None)

DIM_USERLEVEL = TableSpec(
    "dim_userlevel",
    _s(("user_level_id", LongType(), False), ("user_id", StringType(), True),
       ("jurisdiction_id", LongType(), True), ("level", IntegerType(), True),
       ("effective_date", DateType(), True), ("effective_timestamp", TimestampNTZType(), True)),
    key="user_level_id", generated_key=True, limits={"user_id": 50},
    foreign_keys=(ForeignKey("user_id", "dim_user", "user_id"),
                  ForeignKey("effective_date", "dim_date", "date"),
                  ForeignKey("jurisdiction_id", "dim_jurisdiction", "jurisdiction_id")),
    mark_name="Dim_UserLevel")

DIM_PRODUCT = TableSpec(
    "dim_product",
    _s(("product_id", LongType(), False), ("product_name", StringType(), True),
       ("product_type", StringType(), True), ("jurisdiction_availability", StringType(), True)),
    key="product_id", generated_key=True,
    limits={"product_name": 100, "product_type": 50, "jurisdiction_availability": 255})

FACT_TRANSACTIONS = TableSpec(
    "fact_transactions",
    _s(("transaction_id", LongType(), False), ("user_id", StringType(), True),
       ("amount", AMOUNT, True), ("currency", StringType(), True),
       ("transaction_type", StringType(), True), ("transaction_date", DateType(), True),
       ("transaction_timestamp", TimestampNTZType(), True), ("tx_status", StringType(), True)),
    key="transaction_id", generated_key=True,
    limits={"user_id": 50, "currency": 10, "transaction_type": 50, "tx_status": 20},
    date_partition="transaction_date",
    foreign_keys=(ForeignKey("user_id", "dim_user", "user_id"),
                  ForeignKey("transaction_date", "dim_date", "date")),
    mark_name="Fact_Transactions")

FACT_EVENTS = TableSpec(
    "fact_events",
    _s(("event_id", LongType(), False), ("user_id", StringType(), True),
       ("event_type", StringType(), True), ("event_date", DateType(), True),
       ("event_timestamp", TimestampNTZType(), True)),
    key="event_id", generated_key=True, limits={"user_id": 50, "event_type": 50},
    date_partition="event_date",
    foreign_keys=(ForeignKey("user_id", "dim_user", "user_id"),
                  ForeignKey("event_date", "dim_date", "date")),
    mark_name="Fact_Events")

FACT_ACTIVITIES = TableSpec(
    "fact_activities",
    _s(("activity_id", LongType(), False), ("user_id", StringType(), True),
       ("product_id", LongType(), True), ("activity_type", StringType(), True),
       ("activity_date", DateType(), True), ("jurisdiction_id", LongType(), True)),
    key="activity_id", generated_key=True, limits={"user_id": 50, "activity_type": 50},
    date_partition="activity_date",
    foreign_keys=(ForeignKey("user_id", "dim_user", "user_id"),
                  ForeignKey("product_id", "dim_product", "product_id"),
                  ForeignKey("jurisdiction_id", "dim_jurisdiction", "jurisdiction_id"),
                  ForeignKey("activity_date", "dim_date", "date")))

# The load log. Public view: (table_name, last_updated), one row per name.
ETL_METADATA_PUBLIC = _s(("table_name", StringType(), False),
                         ("last_updated", TimestampNTZType(), True))
LOAD_LOG_SCHEMA = _s(("table_name", StringType(), False),
                     ("last_updated", TimestampNTZType(), True),
                     ("table", StringType(), False),
                     (LOAD_ID, LongType(), False),
                     ("max_id", LongType(), True),
                     ("rows", LongType(), False),
                     ("version", LongType(), False),
                     # Set by streaming sinks: the micro-batch this load came from.
                     ("source_batch", StringType(), True))

TABLES: dict[str, TableSpec] = {t.name: t for t in (
    DIM_JURISDICTION, DIM_USER, DIM_DATE, DIM_USERLEVEL, DIM_PRODUCT,
    FACT_TRANSACTIONS, FACT_EVENTS, FACT_ACTIVITIES)}

ETL_METADATA = "etl_metadata"

# Salted digests of user ids that were replaced on request. Loads leave these users out.
ERASED_USERS = "erased_users"
ERASED_SCHEMA = _s(("salt", StringType(), False), ("digest", StringType(), False))

# Tables in export order, as the warehouse hands them to analysts.
EXPORT_ORDER = ["dim_user", "dim_jurisdiction", "dim_userlevel", "dim_product", "dim_date",
                "fact_transactions", "fact_events", "fact_activities"]
