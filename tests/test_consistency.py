"""Jobs that answer the same question in two shapes agree with each other."""

from __future__ import annotations

import datetime as dt

import pytest

from txwarehouse.plans import analytics, answers


def test_list_and_count_of_users_without_deposit_agree(spark, sf_mid):
    n = answers.users_without_deposit(spark, sf_mid).collect()[0][0]
    assert answers.users_without_deposit_list(spark, sf_mid).count() == n


def test_average_per_pair_matches_single_pair(spark, sf_mid):
    rows = {(r.jurisdiction, r.level): r.avg_deposite
            for r in answers.avg_deposit_by_level_country(spark, sf_mid).collect()}
    for country, level in (("mx", 2), ("br", 1)):
        single = answers.avg_deposit_level_country(spark, sf_mid, level=level, country=country).collect()[0][0]
        assert rows[(country, level)] == pytest.approx(single, rel=1e-12)


def test_daily_totals_match_single_day(spark, sf_mid):
    day = dt.date(2024, 3, 15)
    totals = {r.currency: r.total_amount for r in analytics.daily_deposit_totals(spark, sf_mid).collect()
              if r.transaction_date == day}
    single = answers.deposit_total_on_day(spark, sf_mid, day, "usd").collect()
    assert single and totals["usd"] == single[0][1]


def test_daily_active_users_match_single_day(spark, sf_mid):
    day = dt.date(2024, 3, 15)
    daily = {r.transaction_date: r.active_users for r in analytics.daily_active_users(spark, sf_mid).collect()}
    assert daily[day] == answers.active_users_on_day(spark, sf_mid, day).collect()[0][0]


def test_crossing_day_agrees_with_frequent_depositors(spark, sf_mid):
    day = dt.date(2024, 3, 15)
    crossed = {r.user_id for r in analytics.deposit_count_crossing(spark, sf_mid).collect()
               if r.qualified_on <= day}
    frequent = {r.user_id for r in answers.frequent_depositors(spark, sf_mid, day).collect()}
    assert crossed == frequent
