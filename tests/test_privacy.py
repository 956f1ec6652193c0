"""Replacing users' ids: totals stay, old ids are gone and don't come back."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from txwarehouse.plans import privacy, repair
from txwarehouse.plans import warehouse as W
from txwarehouse.sources.files import Sources

import handmade
from support import compare, normalize

RUN1, RUN2 = dt.datetime(2024, 1, 6, 12, 0), dt.datetime(2024, 1, 10)
TABLES = ("dim_user", "dim_userlevel", "fact_transactions", "fact_events")


@pytest.fixture()
def loaded(spark, tmp_path):
    wh = W.Warehouse(spark, str(tmp_path / "wh"))
    W.load_warehouse(wh, Sources(spark, frames=handmade.sources(spark, 1)), RUN1)
    return wh


def contents(wh, new_ids=None):
    """All rows of the user tables, with ``new_ids`` turned back into the old ones."""
    back = {new: old for old, new in (new_ids or {}).items()}
    return {t: normalize(tuple(back.get(v, v) for v in row) for row in wh.table(t).collect()) for t in TABLES}


def ids_by_key(wh):
    return {r["user_level_id"]: r["user_id"] for r in wh.table("dim_userlevel").collect()}


def test_only_ids_change_and_later_loads_leave_the_users_out(spark, loaded):
    before, levels = contents(loaded), ids_by_key(loaded)
    users = spark.createDataFrame([("u1",), ("u1",), ("u4",), ("nobody",), (None,)], "user_id string")
    report = {r.table_name: (r.row_count, r.rows_changed) for r in privacy.anonymize_users(loaded, users).collect()}
    assert report["dim_user"] == (5, 2)
    assert {t: n for t, (n, _) in report.items() if t in TABLES} == {t: len(rows) for t, rows in before.items()}
    assert all(report[t][1] == sum(("s", "u1") in row or ("s", "u4") in row for row in before[t]) for t in TABLES)

    new = {old: user for key, user in ids_by_key(loaded).items() if (old := levels[key]) == "u1"}
    new["u4"] = next(u for u in (r["user_id"] for r in loaded.table("dim_user").collect()) if u not in {"u2", "u3", "u5", new["u1"]})
    assert contents(loaded, new) == before and all(len(u) <= 50 for u in new.values())
    for file in glob.glob(f"{loaded.root}/**/*.parquet", recursive=True):  # whatever lies under the warehouse
        strings = [F.col(f.name) for f in spark.read.parquet(file).schema if f.dataType.simpleString() == "string"]
        if strings:
            assert spark.read.parquet(file).where(F.arrays_overlap(F.array(*strings), F.array(F.lit("u1"), F.lit("u4")))).isEmpty()

    after = contents(loaded)
    assert all(r.rows_changed == 0 for r in privacy.anonymize_users(loaded, users).collect())
    W.load_warehouse(loaded, Sources(spark, frames=handmade.sources(spark, 1)), RUN1)
    repair.backfill(loaded, Sources(spark, frames=handmade.sources(spark, 1)))
    assert contents(loaded) == after
    # New rows of u4 stay out, those of the new user u6 are loaded.
    W.load_warehouse(loaded, Sources(spark, frames=handmade.sources(spark, 2)), RUN2)
    assert {r["user_id"] for r in loaded.table("dim_user").collect()} == {r[0][1] if r[0][0] == "s" else r[1][1] for r in after["dim_user"]} | {"u6"}
    assert loaded.table("fact_transactions").count() == len(after["fact_transactions"]) + 1


def test_a_stopped_run_is_finished_with_the_same_new_ids(spark, loaded, monkeypatch):
    before = contents(loaded)
    users = spark.createDataFrame([("u1",)], "user_id string")
    plain = privacy._replace_in

    def stops(wh, spec, ids, copy):
        if spec.name in ("dim_user", "fact_events"):
            raise RuntimeError("stopped")
        return plain(wh, spec, ids, copy)

    monkeypatch.setattr(privacy, "_replace_in", stops)
    with pytest.raises(RuntimeError):
        privacy.anonymize_users(loaded, users)
    monkeypatch.setattr(privacy, "_replace_in", plain)
    privacy.anonymize_users(loaded, spark.createDataFrame([], "user_id string"))
    new = {r["user_id"] for r in loaded.table("dim_user").collect()} - {"u2", "u3", "u4", "u5"}
    assert len(new) == 1 and contents(loaded, {"u1": new.pop()}) == before


def test_report_matches_sql(spark, sf_small, tmp_path):
    report = privacy.anonymize_users_in_warehouse(spark, sf_small, root=str(tmp_path / "wh"))
    assert compare(report, privacy.ANONYMIZE_USERS_IN_WAREHOUSE_SQL, sf_small) == 4
