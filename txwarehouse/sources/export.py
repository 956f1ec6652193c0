"""CSV export of warehouse tables.

Each table becomes one folder of CSV part files written in parallel by the
executors (no rows pass through the driver), each part with a header line
of the column names in table order. Options make the files round-trip:
decimals are written in plain notation, timestamps to the microsecond,
dates as yyyy-MM-dd, nulls as empty fields and empty strings as ``""``,
quotes escaped by doubling, and no spaces trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _plain_decimals(df: DataFrame) -> DataFrame:
    """Decimals as plain digit strings: the CSV writer would use an exponent
    for small values (``1E-18``), a cast to string never does."""
    return df.select(*[
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
        for f in df.schema.fields])


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a CSV folder at ``path``, replacing earlier output.

    Returns the number of rows, counted while they are written.
    """
    written = Observation()
    _plain_decimals(df).observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return written.get["rows"]


def read_csv(spark, path: str, schema: StructType) -> DataFrame:
    """Read an exported folder back with the types it was written with."""
    # An unquoted empty field is a null, a quoted one an empty text; no text is a lone NUL.
    opts = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\0", "emptyValue": ""}
    return spark.read.options(**opts).schema(schema).csv(path)
