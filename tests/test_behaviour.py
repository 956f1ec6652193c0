"""Funnels, rolling activity and open sessions against plain loops."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from txwarehouse.plans import behaviour
from txwarehouse.sources.files import Sources

START = dt.datetime(2024, 1, 1)


def active_by_day(spark, folder):
    rows = [r for t in ("deposit_sample_data", "withdrawals_sample") for r in spark.read.parquet(f"{folder}/{t}.parquet").select("event_timestamp", "user_id").collect()]
    days = {}
    for at, user in rows:
        if at is not None and at > dt.datetime(1970, 1, 1):
            days.setdefault(at.date(), set()).add(user)
    return days


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rolling_users_are_close_to_exact(spark, data_root, name):
    folder = os.path.join(data_root, name)
    days = active_by_day(spark, folder)
    got = {r["activity_date"]: r for r in behaviour.rolling_active_users(spark, folder).collect()}
    assert sorted(got) == [min(days) + dt.timedelta(days=n) for n in range((max(days) - min(days)).days + 1)]
    for day, r in got.items():
        for column, n in behaviour.WINDOWS.items():
            exact = len(set().union(*(days.get(day - dt.timedelta(days=k), set()) for k in range(n))) - {None})
            assert r[column] == exact if exact < 100 else abs(r[column] / exact - 1) <= 0.05


def test_a_new_day_reads_only_its_own_rows(spark, sf_small, tmp_path):
    store = str(tmp_path / "days")
    whole = Sources.of(spark, sf_small)
    behaviour.add_active_users(spark, whole, store, "2024-01-01", "2024-06-29")
    last_day = {t: whole.table(t).where("event_timestamp >= timestamp_ntz '2024-06-30'") for t in ("deposit_sample_data", "withdrawals_sample")}
    behaviour.add_active_users(spark, last_day, store, "2024-06-30", "2024-06-30")
    first = sorted(map(tuple, behaviour.rolling_estimates(spark, store).collect()))
    assert first == sorted(map(tuple, behaviour.rolling_active_users(spark, sf_small).collect()))
    behaviour.add_active_users(spark, last_day, store, "2024-06-30", "2024-06-30")  # again: nothing changes
    assert first == sorted(map(tuple, behaviour.rolling_estimates(spark, store).collect()))


def furthest(rows, days=7):
    """Follows every login of one user for ``days``."""
    reached = {}
    for login in [t for t, step in rows if step == 0]:
        inside = sorted((t, step) for t, step in rows if login <= t <= login + dt.timedelta(days=days))
        reached[0] = min(reached.get(0, login), login)
        deposit = next((t for t, step in inside if step == 1), None)
        if deposit is not None:
            reached[1] = min(reached.get(1, deposit), deposit)
            withdrawal = next((t for t, step in inside if step == 2 and t >= deposit), None)
            if withdrawal is not None:
                reached[2] = min(reached.get(2, withdrawal), withdrawal)
    return (behaviour.STEPS[max(reached)], reached[max(reached)]) if reached else None


def test_funnel_equals_a_loop_over_each_user(spark):
    rng = np.random.default_rng(5)
    users = {f"u{k}": [(START + dt.timedelta(hours=12 * int(h)), int(rng.integers(0, 3))) for h in rng.integers(0, 120, int(rng.integers(1, 9)))] for k in range(150)}
    users["busy"] = [(START + dt.timedelta(hours=int(h)), int(rng.integers(0, 3))) for h in rng.integers(0, 2000, 600)]
    tables = {}
    for step, (table, name) in enumerate((("event_sample", "login"), ("deposit_sample_data", "x"), ("withdrawals_sample", "x"))):
        rows = [(u, t, name) for u, moves in users.items() for t, s in moves if s == step]
        rows += [(None, START, name), ("late", None, name), ("old", dt.datetime(1970, 1, 1), name), *rows[:5]]
        tables[table] = spark.createDataFrame(rows, "user_id string, event_timestamp timestamp_ntz, event_name string")
    got = {r["user_id"]: (r["furthest_step"], r["reached_at"]) for r in behaviour.deposit_funnel(spark, tables).collect()}
    assert got == {u: f for u, moves in users.items() if (f := furthest(moves))}


def events_of(spark, moments):
    rows = [(n, user, START + dt.timedelta(minutes=m)) for n, (user, m) in enumerate(moments)]
    return {"event_sample": spark.createDataFrame(rows, "event_id long, user_id string, event_timestamp timestamp_ntz")}


def test_peaks_equal_a_loop_over_each_moment(spark):
    rng = np.random.default_rng(3)
    # Half minutes, so that sessions also start and end on the hour, with quiet hours and one long session.
    moments = [(f"u{int(u)}", float(m) / 2) for u, m in zip(rng.integers(0, 12, 150), rng.integers(0, 2400, 150))]
    moments += [("long", 3000 + 30 * n) for n in range(12)] + [("a", 4020), ("b", 4050), ("c", 4080), ("late", 9000)]
    sessions = []
    for user in {u for u, _ in moments}:
        times = sorted(m for u, m in moments if u == user)
        for t in times:
            if sessions and sessions[-1][0] == user and t - sessions[-1][2] <= 30:
                sessions[-1][2] = t
            else:
                sessions.append([user, t, t])
    peaks = {}
    for half in range(2 * 9100):
        n = sum(a <= half / 2 < b + 30 for _, a, b in sessions)
        if n:
            peaks[half // 120] = max(peaks.get(half // 120, 0), n)
    got = behaviour.peak_concurrent_sessions(spark, events_of(spark, moments)).collect()
    assert {r["hour"]: r["peak_sessions"] for r in got} == {START + dt.timedelta(hours=h): n for h, n in peaks.items()}
    assert len(got) == len(peaks)


def test_open_sessions_are_ordered_by_minute_not_by_event(spark, monkeypatch):
    ordered_rows, in_buckets = [], behaviour.ordered.in_buckets

    def counted(df, *args):
        cut = in_buckets(df, *args)
        ordered_rows.append(cut.count())
        return cut
    monkeypatch.setattr(behaviour.ordered, "in_buckets", counted)
    behaviour.peak_concurrent_sessions(spark, events_of(spark, [(f"u{n}", n / 500) for n in range(2000)])).collect()
    assert ordered_rows and max(ordered_rows) <= 8  # all sessions start within four minutes and end within four others
