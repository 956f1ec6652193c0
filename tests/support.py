"""Helpers to compare a Spark result with DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from txwarehouse.plans.quality import ARRIVALS
from txwarehouse.sources.files import SOURCE_TABLES, source_path


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in (*SOURCE_TABLES, *(name for name, _ in ARRIVALS.values())):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_path(folder, t)}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v)
    return ("s", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) if v is not None else None for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalize(spark_rows), normalize(duck_rows)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(b)} expected; extra {extra}; missing {missing}")


def compare(df, sql: str, folder: str, label: str = "") -> int:
    rows = [tuple(r) for r in df.collect()]
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(rows, expected, label)
    return len(rows)
