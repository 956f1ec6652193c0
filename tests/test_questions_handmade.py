"""The ten business questions on hand-written rows with known answers."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from txwarehouse.plans import answers, analytics

import handmade


@pytest.fixture(scope="module")
def src(spark):
    return handmade.sources(spark, upto_batch=1)


def test_active_users_counts_each_user_once(spark, src):
    assert answers.active_users_on_day(spark, src, "2024-01-05").collect()[0][0] == 3


def test_no_activity_day_gives_zero_or_no_row(spark, src):
    assert answers.active_users_on_day(spark, src, "2023-12-31").collect()[0][0] == 0
    assert answers.frequent_depositors(spark, src, "2023-12-31").count() == 0
    assert answers.deposit_currencies_on_day(spark, src, "2023-12-31").count() == 0
    assert answers.deposit_total_on_day(spark, src, "2023-12-31").count() == 0


def test_users_without_deposit(spark, src):
    assert answers.users_without_deposit(spark, src).collect()[0][0] == 3
    listed = {r[0] for r in answers.users_without_deposit_list(spark, src).collect()}
    assert listed == {"u3", "u4", "u5"}


def test_a_null_depositor_empties_the_answer(spark):
    src = handmade.sources(spark, 1, {"deposit_sample_data": [
        {"deposit_id": 99, "event_timestamp": "2024-01-02 00:00:00", "amount": 1, "currency": "usd",
         "tx_status": "complete"}]})
    assert answers.users_without_deposit(spark, src).collect()[0][0] == 0
    assert answers.users_without_deposit_list(spark, src).count() == 0


def test_average_counts_each_matching_level_record(spark, src):
    assert answers.avg_deposit_level_country(spark, src).collect()[0][0] == pytest.approx(57.5)


def test_latest_level_breaks_ties_to_greater_level(spark, src):
    rows = {tuple(r) for r in answers.latest_user_level(spark, src).collect()}
    assert rows == {("u1", 1, "ar"), ("u1", 2, "mx"), ("u2", 3, "mx"), ("u3", 2, "br")}


def test_frequent_depositors_needs_more_than_five(spark, src):
    assert [r[0] for r in answers.frequent_depositors(spark, src, "2024-01-05").collect()] == ["u1"]


def test_last_login_is_a_date_and_name_is_exact(spark, src):
    rows = {tuple(r) for r in answers.last_login(spark, src).collect()}
    assert rows == {("u1", dt.date(2024, 1, 6)), ("u3", dt.date(2024, 1, 2))}
    assert answers.last_login(spark, src, user="u3").count() == 1


def test_login_count_includes_both_ends_and_copies(spark, src):
    rows = {tuple(r) for r in answers.login_count_between(spark, src, "2024-01-01", "2024-01-05").collect()}
    assert rows == {("u1", 3), ("u3", 1)}
    assert answers.login_count_between(spark, src, "2024-01-05", "2024-01-01").count() == 0


def test_currencies_and_totals(spark, src):
    assert answers.deposit_currencies_on_day(spark, src, "2024-01-05").collect()[0][1] == 2
    assert answers.withdrawal_currencies_on_day(spark, src, "2024-01-05").collect()[0][1] == 1
    total = answers.deposit_total_on_day(spark, src, "2024-01-05", "usd").collect()[0][1]
    assert total == decimal.Decimal("250")


def test_running_balance_includes_ties(spark, src):
    rows = analytics.running_balance(spark, src).collect()
    u2 = sorted((r.event_timestamp, r.balance) for r in rows if r.user_id == "u2")
    # Deposits 8 and 9 share a timestamp, so both see the balance after both.
    assert [b for _, b in u2] == [decimal.Decimal(x) for x in ("100", "300", "300", "500")]
