"""Results do not depend on the session time zone: timestamps carry none."""

from __future__ import annotations

from txwarehouse.plans import analytics, answers

import handmade


def test_answers_are_the_same_in_any_session_zone(spark):
    src = handmade.sources(spark, 1)
    base = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append((
                answers.active_users_on_day(spark, src, "2024-01-05").collect()[0][0],
                sorted(map(tuple, answers.login_count_between(spark, src, "2024-01-01", "2024-01-05").collect())),
                sorted(map(tuple, analytics.running_balance(spark, src).collect())),
                sorted(map(tuple, analytics.level_snapshot_month_end(spark, src, "2024-01", "2024-02").collect())),
            ))
    finally:
        spark.conf.set("spark.sql.session.timeZone", base)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == 3
