"""Time slices for JDBC extraction cover every newer row exactly once."""

from __future__ import annotations

import datetime as dt

from txwarehouse.sources.jdbc import time_slices


def test_slices_start_after_mark_and_end_open():
    mark = dt.datetime(2024, 1, 1)
    preds = time_slices("event_timestamp", mark, dt.datetime(2024, 1, 5), 4)
    assert len(preds) == 4
    assert preds[0].startswith("event_timestamp > TIMESTAMP '2024-01-01 00:00:00.000000'")
    assert preds[-1] == "event_timestamp > TIMESTAMP '2024-01-04 00:00:00.000000'"
    for a, b in zip(preds, preds[1:]):
        upper = a.split("<= ")[1]
        assert b.startswith(f"event_timestamp > {upper}")


def test_no_mark_means_epoch_and_one_slice_is_open():
    assert time_slices("ts", None, dt.datetime(2024, 1, 1), 1) == [
        "ts > TIMESTAMP '1970-01-01 00:00:00.000000'"]
