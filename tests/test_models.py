"""Segments, churn scores and anomaly scores: brute-force and held-out checks."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from txwarehouse.operators import feeds
from txwarehouse.plans import models
from txwarehouse.sources.files import Sources


def test_every_user_sits_in_its_nearest_segment(spark, sf_small):
    s = Sources(spark, sf_small)
    model, scored = models.fit_segments(s, k=4, seed=3)
    centers = np.array(model.stages[-1].clusterCenters())
    rows = scored.select("user_id", "segment", vector_to_array("features").alias("f")).collect()
    listed = {r[0] for r in s.users.collect() if r[0] is not None}
    assert {r.user_id for r in rows} == listed and len(rows) == len(listed)
    for r in rows:
        d = ((centers - np.array(r.f)) ** 2).sum(axis=1)
        assert d[r.segment] <= d.min() + 1e-9
    out = models.user_activity_segments(spark, sf_small, k=4, seed=3)
    assert out.count() == len(listed)


def test_churn_model_beats_chance_on_held_out_users(spark, sf_mid):
    df = models.churn_propensity(spark, sf_mid)
    held_out = df.where(~F.col("in_training")).select(
        F.col("churned").cast("double").alias("label"), F.col("churn_probability").alias("rawPrediction"))
    assert held_out.count() > 50
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(held_out)
    assert auc > 0.65


def test_anomaly_parts_match_pandas(spark, sf_small):
    s = Sources(spark, sf_small)
    got = models.withdrawal_anomaly_scores(spark, sf_small).toPandas()
    wd = feeds.withdrawals(s.withdrawals).where(F.col("user_id").isNotNull() & F.col("amount").isNotNull()) \
        .select("withdrawal_id", "tx_status", "user_id", "currency", "address", "event_timestamp",
                F.col("amount").cast("double").alias("amount")).toPandas()
    logins = feeds.logins(s.events).where(F.col("user_id").isNotNull()) \
        .select("user_id", "event_timestamp").toPandas()
    wd["la"] = np.log1p(wd["amount"].clip(lower=0))
    key = ["user_id", "currency"]
    wd["mu_u"] = wd.groupby(key, dropna=False)["la"].transform("mean")
    wd["sd_u"] = wd.groupby(key, dropna=False)["la"].transform("std")
    wd["mu_c"] = wd.groupby("currency", dropna=False)["la"].transform("mean")
    wd["sd_c"] = wd.groupby("currency", dropna=False)["la"].transform("std")
    wd["first_at"] = wd.groupby(["user_id", "address"], dropna=False)["event_timestamp"].transform("min")
    users_per_addr = wd.dropna(subset=["address"]).groupby("address")["user_id"].nunique()
    merged = got.merge(wd, on=["withdrawal_id", "tx_status"], suffixes=("", "_b"))
    assert len(merged) == len(got) == len(wd)
    for _, r in merged.iterrows():
        z_u = (r.la - r.mu_u) / r.sd_u if r.sd_u and r.sd_u > 0 else 0.0
        z_c = (r.la - r.mu_c) / r.sd_c if r.sd_c and r.sd_c > 0 else 0.0
        assert r.z_user == pytest.approx(z_u, abs=1e-9)
        assert r.z_peer == pytest.approx(z_c, abs=1e-9)
        assert r.shared_address == (r.address is not None and users_per_addr.get(r.address, 0) > 1)
        before = logins[(logins.user_id == r.user_id) & (logins.event_timestamp <= r.event_timestamp)]
        if before.empty:
            assert r.hours_since_login is None or math.isnan(r.hours_since_login)
        else:
            hours = (r.event_timestamp - before.event_timestamp.max()).total_seconds() / 3600
            assert r.hours_since_login == pytest.approx(hours, abs=1 / 3600)
        expect_new = r.address is not None and pd.notna(r.address) and r.event_timestamp == r.first_at
        assert bool(r.new_address) == bool(expect_new)
