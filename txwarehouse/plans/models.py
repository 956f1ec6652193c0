"""Learned and statistical scores over user behaviour.

* ``user_activity_segments``: k-means segments of listed users from their
  deposit, withdrawal, login and level activity.
* ``churn_propensity``: a logistic model, trained on behaviour before the
  final 30 days, scoring the chance of no transaction or login within them;
  users are split by a hash of their id so the held-out part measures it.
* ``withdrawal_anomaly_scores``: how unusual each withdrawal is in amount
  (against the user's own history and all users of the currency),
  destination (first use, shared with other users) and timing (no login in
  the preceding day).

Features are built with aggregates keyed by user (partial aggregation
absorbs hot accounts), and the models are Spark ML estimators, which train
with distributed passes over the feature rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import ts_literal
from ..operators import feeds, history, ordered
from ..sources.files import Sources

SEGMENT_FEATURES = ["log_deposits", "log_withdrawals", "log_logins", "active_days", "currencies",
                    "current_level", "days_since_active"]


def _src(spark: SparkSession, source) -> Sources:
    return Sources.of(spark, source)


def _activity(s: Sources, until: dt.datetime | None = None) -> DataFrame:
    """One row per activity (deposit, withdrawal, login) with its kind."""
    def cut(df: DataFrame) -> DataFrame:
        return df if until is None else df.where(F.col("event_timestamp") < ts_literal(until))
    dep = cut(feeds.deposits(s.deposits)).select("user_id", "event_timestamp", "currency",
                                                 F.lit("deposit").alias("kind"))
    wd = cut(feeds.withdrawals(s.withdrawals)).select("user_id", "event_timestamp", "currency",
                                                      F.lit("withdrawal").alias("kind"))
    lg = cut(feeds.logins(s.events)).select("user_id", "event_timestamp",
                                            F.lit(None).cast("string").alias("currency"),
                                            F.lit("login").alias("kind"))
    return dep.unionByName(wd).unionByName(lg).where(F.col("user_id").isNotNull())


def user_features(s: Sources, as_of: dt.datetime | None = None) -> DataFrame:
    """Behaviour features of every listed user, from activity before ``as_of``
    (all activity when ``None``)."""
    act = _activity(s, as_of)
    if as_of is None:
        # Measure recency from the newest activity in the data (one value).
        as_of_end = act.agg(F.max("event_timestamp")).collect()[0][0]
    else:
        as_of_end = as_of
    ref = ts_literal(as_of) if as_of is not None else None
    per_user = act.groupBy("user_id").agg(
        F.count(F.when(F.col("kind") == "deposit", 1)).alias("deposits"),
        F.count(F.when(F.col("kind") == "withdrawal", 1)).alias("withdrawals"),
        F.count(F.when(F.col("kind") == "login", 1)).alias("logins"),
        F.count_distinct(F.to_date("event_timestamp")).alias("active_days"),
        F.count_distinct("currency").alias("currencies"),
        F.max("event_timestamp").alias("last_active"))
    levels = feeds.level_records(s.levels)
    if as_of is not None:
        levels = levels.where(F.col("event_timestamp") < ref)
    level = (history.latest_level(levels).groupBy("user_id")
             .agg(F.max("level").alias("current_level")))
    listed = s.users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    out = (listed.join(per_user, "user_id", "left").join(level, "user_id", "left")
           .fillna(0, ["deposits", "withdrawals", "logins", "active_days", "currencies", "current_level"]))
    horizon = ts_literal(as_of_end) if as_of_end is not None else F.lit(None).cast("timestamp_ntz")
    return out.select(
        "user_id", "deposits", "withdrawals", "logins", "active_days", "currencies", "current_level",
        F.log1p("deposits").alias("log_deposits"), F.log1p("withdrawals").alias("log_withdrawals"),
        F.log1p("logins").alias("log_logins"),
        F.coalesce(F.datediff(F.to_date(horizon), F.to_date("last_active")), F.lit(365)).cast("double")
        .alias("days_since_active"))


def fit_segments(s: Sources, k: int = 5, seed: int = 42):
    """Fit the segment model; returns it with every user's scaled features
    (``features``) and segment."""
    feats = user_features(s).checkpoint(eager=True)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ]).fit(feats)
    return model, model.transform(feats)


def user_activity_segments(spark: SparkSession, source, k: int = 5, seed: int = 42) -> DataFrame:
    """Listed users clustered into ``k`` behaviour segments (k-means on
    standardised features); ``distance`` is to the segment's centre."""
    model, scored = fit_segments(_src(spark, source), k, seed)
    centers = model.stages[-1].clusterCenters()
    center_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    pairs = F.arrays_zip(vector_to_array("features").alias("f"),
                         F.element_at(center_arr, F.col("segment") + 1).alias("c"))
    dist = F.sqrt(F.aggregate(pairs, F.lit(0.0), lambda acc, z: acc + (z["f"] - z["c"]) * (z["f"] - z["c"])))
    return scored.select("user_id", F.col("segment").cast("int").alias("segment"),
                         "deposits", "withdrawals", "logins", "active_days", "currencies", "current_level",
                         "days_since_active", dist.alias("distance"))


CHURN_FEATURES = SEGMENT_FEATURES + ["recent_activity"]


def churn_propensity(spark: SparkSession, source, window_days: int = 30, train_share: float = 0.8,
                     seed: int = 7) -> DataFrame:
    """Chance that a listed user, active before the final ``window_days``,
    has no transaction or login within them.

    The final window ends at the newest activity in the data. Features come
    from behaviour before the window, the label from the window itself.
    ``in_training`` marks the users (by hash of id) the model learned from;
    the rest measure it. The chance is worked out from the model's coefficients
    with column expressions, so the result's plan holds no model objects.
    """
    s = _src(spark, source)
    act = _activity(s)
    end = act.agg(F.max("event_timestamp")).collect()[0][0]
    if end is None:
        return spark.createDataFrame([], "user_id string, churned boolean, churn_probability double, "
                                         "in_training boolean")
    end_day = end.date()
    start = dt.datetime.combine(end_day - dt.timedelta(days=window_days - 1), dt.time())
    feats = user_features(s, start)
    recent = (act.where((F.col("event_timestamp") < ts_literal(start))
                        & (F.col("event_timestamp") >= ts_literal(start - dt.timedelta(days=window_days))))
              .groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("recent_activity")))
    in_window = (act.where(F.col("event_timestamp") >= ts_literal(start)).select("user_id").distinct()
                 .withColumn("active_in_window", F.lit(True)))
    data = (feats.where((F.col("deposits") + F.col("withdrawals") + F.col("logins")) > 0)
            .join(recent, "user_id", "left").fillna(0.0, ["recent_activity"])
            .join(in_window, "user_id", "left")
            .withColumn("churned", F.col("active_in_window").isNull())
            .withColumn("label", F.col("churned").cast("double"))
            .withColumn("in_training", (F.abs(F.xxhash64("user_id", F.lit(seed))) % 100) < int(train_share * 100))
            .checkpoint(eager=True))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(data.where("in_training"))
    return data.select("user_id", "churned", _chance(model).alias("churn_probability"), "in_training")


def _chance(model: PipelineModel) -> Column:
    """The probability that a fitted churn model gives, as a column of its features."""
    _, scaler, regression = model.stages
    margin = F.lit(float(regression.intercept))
    for name, weight, mean, spread in zip(CHURN_FEATURES, regression.coefficients, scaler.mean, scaler.std):
        if spread > 0:  # the scaler turns a constant feature into 0
            margin = margin + (F.col(name) - F.lit(float(mean))) * F.lit(float(weight / spread))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def withdrawal_anomaly_scores(spark: SparkSession, source) -> DataFrame:
    """How unusual each withdrawal is, with the parts of its score.

    ``z_user``: log amount against the user's withdrawals of the currency;
    ``z_peer``: against all withdrawals of the currency; ``new_address``:
    the user's first use of the destination; ``shared_address``: other users
    also send there; ``hours_since_login``: since the user's latest login at
    or before it (null when none). The score adds the absolute z values, one
    point per address flag, and one point when no login came in the day
    before.

    Withdrawals are joined per user and currency, and per user and address, never
    on a currency or an address alone: few currencies hold most rows, and many
    rows have no address. The figures of a currency or an address are added to
    the aggregated rows before that.
    """
    s = _src(spark, source)
    wd = feeds.withdrawals(s.withdrawals).where(F.col("user_id").isNotNull() & F.col("amount").isNotNull())
    wd = wd.withColumn("la", F.log1p(F.greatest(F.col("amount").cast("double"), F.lit(0.0))))
    peers = wd.groupBy("currency").agg(F.avg("la").alias("mu_c"), F.stddev("la").alias("sd_c"))
    by_currency = (wd.groupBy("user_id", "currency").agg(F.avg("la").alias("mu_u"), F.stddev("la").alias("sd_u"))
                   .join(peers, "currency", "left"))
    first_use = (wd.where(F.col("address").isNotNull()).groupBy("user_id", "address")
                 .agg(F.min("event_timestamp").alias("first_at")))
    by_address = first_use.join(first_use.groupBy("address").agg(F.count(F.lit(1)).alias("address_users")), "address")
    logins = feeds.logins(s.events).where(F.col("user_id").isNotNull()).select(
        "user_id", "event_timestamp", F.col("event_timestamp").alias("_login_at"))
    base = (wd.join(by_currency, ["user_id", "currency"], "left")
            .join(by_address, ["user_id", "address"], "left"))
    with_login = ordered.asof_max(base, logins, ["user_id"], "event_timestamp", "_login_at", "last_login_at")

    def z(mu: str, sd: str) -> F.Column:
        return F.when(F.col(sd) > 0, (F.col("la") - F.col(mu)) / F.col(sd)).otherwise(F.lit(0.0))

    hours = F.expr("timestampdiff(SECOND, last_login_at, event_timestamp)") / 3600.0
    out = with_login.select(
        "withdrawal_id", "tx_status", "user_id", "currency", "event_timestamp", "amount",
        z("mu_u", "sd_u").alias("z_user"), z("mu_c", "sd_c").alias("z_peer"),
        (F.col("address").isNotNull() & (F.col("first_at") == F.col("event_timestamp"))).alias("new_address"),
        (F.coalesce(F.col("address_users"), F.lit(0)) > 1).alias("shared_address"),
        hours.alias("hours_since_login"))
    score = (F.abs("z_user") + F.abs("z_peer") + F.col("new_address").cast("double")
             + F.col("shared_address").cast("double")
             + F.when(F.col("hours_since_login").isNull() | (F.col("hours_since_login") > 24), 1.0).otherwise(0.0))
    return out.withColumn("anomaly_score", score)


