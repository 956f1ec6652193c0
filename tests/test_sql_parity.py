"""Every job that has a SQL statement of its result matches DuckDB on the same tables.

Runs on the sf0.01 tables and on the small ``odd`` copy (nulls, repeated
rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from txwarehouse.plans import analytics, answers, behaviour, marts, money, quality
from txwarehouse.streaming import jobs as streaming

from support import compare

BATCH = [(mod, name[:-4].lower()) for mod in (answers, analytics, marts, quality, money, behaviour)
         for name in dir(mod) if name.endswith("_SQL") and not name.startswith("_")]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("mod,name", BATCH, ids=[n for _, n in BATCH])
def test_batch_job_matches_sql(spark, folder, mod, name):
    compare(getattr(mod, name)(spark, folder), getattr(mod, name.upper() + "_SQL"), folder, name)


STREAM = [
    ("stream_daily_active_users", analytics.DAILY_ACTIVE_USERS_SQL),
    ("stream_hourly_logins", streaming.STREAM_HOURLY_LOGINS_SQL),
    ("stream_login_sessions", streaming.STREAM_LOGIN_SESSIONS_SQL),
    ("stream_latest_level_upsert", answers.LATEST_USER_LEVEL_SQL),
    ("stream_deposit_volume_sliding", streaming.STREAM_DEPOSIT_VOLUME_SLIDING_SQL),
]


@pytest.mark.parametrize("name,sql", STREAM, ids=[n for n, _ in STREAM])
def test_stream_final_state_matches_sql(spark, sf_small, name, sql, tmp_path):
    df = getattr(streaming, name)(spark, sf_small, root=str(tmp_path / "run"))
    compare(df, sql, sf_small, name)
