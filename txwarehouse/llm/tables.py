"""Reading the text tables and adding columns that Python computes."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txwarehouse.sources.files import source_path

_SPAN = pa.struct([("first", pa.int64()), ("until", pa.int64())])

# The column types that add_columns can make: SQL name and Arrow type.
ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
    "array<struct<first:long,until:long>>": pa.list_(_SPAN),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``, e.g. ``documents``."""
    return spark.read.parquet(source_path(folder, name))


def staged(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the cluster's checkpoint folder, and read from there.

    What follows starts from the files: nothing before them runs again, a lost
    executor repeats only its own tasks, and later reads take just the columns they use.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{base.rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with underscores added until no column of ``df`` has it.

    Column names are compared without regard to case, as Spark does.
    """
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def add_columns(df: DataFrame, sources: Sequence[str], columns: Mapping[str, str],
                start: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """``df`` with new ``columns`` (name to SQL type), computed from ``sources``.

    ``start`` runs once in each task and returns a function that takes one list
    per source column for a batch of rows, and gives one tuple of new values per
    row. All other columns pass through as Arrow data, untouched.
    """
    places = [next(i for i, c in enumerate(df.columns) if c.lower() == s.lower()) for s in sources]
    types = [ARROW_TYPES[t] for t in columns.values()]
    names = [*df.columns, *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            rows = list(compute(*(batch.column(i).to_pylist() for i in places)))
            made = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=names)

    added = StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns.items()))
    return df.mapInArrow(run, StructType([*df.schema.fields, *added.fields]))
