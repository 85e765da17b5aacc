"""Learning jobs on tick features: spike scoring, direction, forecast, clustering.

Features are built with the same skew-safe sequence operators as the
analytics jobs; models are Spark ML estimators, so training runs as
distributed aggregations over the feature table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.decode import is_finite
from tickflow.operators.sequence import previous_values
from tickflow.operators.ticks import decode_distinct
from tickflow.plans.analytics import returns, ticks
from tickflow.plans.base import load
from tickflow.session import materialize


def _abs_log_ratio(a: Column, b: Column) -> Column:
    ok = is_finite(a) & is_finite(b) & (a > 0) & (b > 0)
    return F.when(ok, F.abs(F.log(a / b)))


def message_features(messages: DataFrame) -> DataFrame:
    """Per distinct message: how far its price sits from its neighbours and its vwap.

    Neighbours are the same symbol's previous and next priced messages in log
    order, found in parallel hourly pieces of each symbol's history.
    """
    decoded = decode_distinct(messages, keep=["topic", "partition", "offset", "log_time"])
    priced = decoded.where(
        F.col("symbol").isNotNull() & is_finite(F.col("priceUsd")) & (F.col("priceUsd") > 0)
    ).select("topic", "partition", "offset", "log_time", "symbol", "priceUsd", "vwap24Hr")
    order = ["log_time", "offset", "partition"]
    before = previous_values(priced, ["symbol"], order, ["priceUsd"], F.date_trunc("hour", "log_time"))
    reverse = before.select(
        "*",
        (-F.unix_micros("log_time")).alias("r_t"),
        (-F.col("offset")).alias("r_o"),
        (-F.col("partition")).alias("r_p"),
    )
    both = previous_values(
        reverse, ["symbol"], ["r_t", "r_o", "r_p"], ["priceUsd"], F.floor(F.col("r_t") / 3_600_000_000), prefix="next_"
    )
    jump_prev = _abs_log_ratio(F.col("priceUsd"), F.col("prev_priceUsd"))
    jump_next = _abs_log_ratio(F.col("priceUsd"), F.col("next_priceUsd"))
    vwap_gap = _abs_log_ratio(F.col("priceUsd"), F.col("vwap24Hr"))
    return both.select(
        "topic",
        "partition",
        "offset",
        F.coalesce(jump_prev, F.lit(0.0)).alias("jump_prev"),
        F.coalesce(jump_next, F.lit(0.0)).alias("jump_next"),
        F.coalesce(F.least(jump_prev, jump_next), F.lit(0.0)).alias("jump_both"),
        F.coalesce(vwap_gap, F.lit(0.0)).alias("vwap_gap"),
        vwap_gap.isNull().cast("double").alias("no_vwap"),
    )


SPIKE_FEATURES = ["jump_prev", "jump_next", "jump_both", "vwap_gap", "no_vwap"]


def spike_classifier(spark: SparkSession, tables: str, holdout_mod: int = 5) -> DataFrame:
    """Score reviewed messages as price spikes with a logistic model.

    Trained on reviews whose ``review_id % holdout_mod`` is not 0; scores the
    held-out reviews.  Messages without a usable price get neutral features.
    """
    reviews = load(spark, tables, "tick_reviews")
    features = message_features(load(spark, tables, "topic_messages"))
    labeled = reviews.join(features, ["topic", "partition", "offset"], "left").select(
        "review_id",
        (F.col("verdict") == "spike").cast("double").alias("label"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SPIKE_FEATURES],
    )
    labeled = materialize(labeled)
    train = labeled.where(F.col("review_id") % holdout_mod != 0)
    test = labeled.where(F.col("review_id") % holdout_mod == 0)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=SPIKE_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    ).fit(train)
    scored = model.transform(test)
    return scored.select("review_id", vector_to_array("probability")[1].alias("score"))


def hourly_table(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol and UTC hour: close, hourly return, tick return volatility and next close."""
    t = ticks(spark, tables)
    r = returns(t)
    vol = r.groupBy("symbol", F.date_trunc("hour", "tick_time").alias("hour")).agg(
        F.coalesce(F.stddev_samp("log_return"), F.lit(0.0)).alias("tick_vol"),
        F.count(F.lit(1)).alias("n_returns"),
    )
    closes = (
        t.where(is_finite(F.col("priceUsd")) & (F.col("priceUsd") > 0))
        .groupBy("symbol", F.date_trunc("hour", "tick_time").alias("hour"))
        .agg(F.max_by("priceUsd", "tick_time").alias("close"))
    )
    seq = previous_values(closes, ["symbol"], ["hour"], ["close", "hour"], F.to_date("hour"))
    nxt = previous_values(
        seq.withColumn("r_h", -F.unix_micros("hour")),
        ["symbol"],
        ["r_h"],
        ["close", "hour"],
        F.floor(F.col("r_h") / 86_400_000_000),
        prefix="next_",
    )
    hourly = nxt.select(
        "symbol",
        "hour",
        "close",
        F.log(F.col("close") / F.col("prev_close")).alias("ret_1"),
        ((F.unix_micros("hour") - F.unix_micros("prev_hour")) / 3.6e9).alias("gap_hours"),
        "next_close",
        ((F.unix_micros("next_hour") - F.unix_micros("hour")) / 3.6e9).alias("ahead_hours"),
    )
    lagged = previous_values(hourly, ["symbol"], ["hour"], ["ret_1"], F.to_date("hour"), prefix="lag_")
    return lagged.join(vol, ["symbol", "hour"], "left").select(
        "symbol",
        "hour",
        "close",
        "next_close",
        "ahead_hours",
        F.coalesce("ret_1", F.lit(0.0)).alias("ret_1"),
        F.coalesce("lag_ret_1", F.lit(0.0)).alias("ret_2"),
        F.coalesce("tick_vol", F.lit(0.0)).alias("tick_vol"),
        F.coalesce("n_returns", F.lit(0)).cast("double").alias("n_returns"),
    )


HOURLY_FEATURES = ["ret_1", "ret_2", "tick_vol", "n_returns"]


def _time_split(df: DataFrame, fraction: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Train on the earliest ``fraction`` of hours, evaluate on the rest."""
    cutoff = df.agg(F.percentile_approx(F.unix_micros("hour"), fraction)).scalar()
    return df.where(F.unix_micros("hour") <= cutoff), df.where(F.unix_micros("hour") > cutoff)


def price_direction_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict whether each asset's next hourly close is higher than the current one.

    Logistic model on recent hourly returns and volatility, trained on the
    earlier 80% of hours; returns predictions for the later hours with the
    outcome for evaluation.
    """
    hourly = hourly_table(spark, tables).withColumn("next_close", F.when(F.col("ahead_hours") == 1, F.col("next_close")))
    data = materialize(hourly.withColumn("label", (F.col("next_close") > F.col("close")).cast("double")))
    train, test = _time_split(data)
    train = train.where("label IS NOT NULL")  # an hour without a next close is predicted, not learned from
    if train.isEmpty():
        return test.select(
            "symbol", "hour", F.lit(None).cast("double").alias("prob_up"),
            F.lit(None).cast("boolean").alias("predicted_up"), (F.col("label") == 1).alias("actual_up"),
        )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=HOURLY_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    ).fit(train)
    out = model.transform(test)
    return out.select(
        "symbol",
        "hour",
        vector_to_array("probability")[1].alias("prob_up"),
        (F.col("prediction") == 1).alias("predicted_up"),
        (F.col("label") == 1).alias("actual_up"),
    )


def price_forecast_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each asset's next hourly close from its recent hourly returns.

    A linear model predicts the next hour's log return; the forecast is the
    current close grown by it.  Trained on the earlier 80% of hours.
    """
    hourly = hourly_table(spark, tables).withColumn("next_close", F.when(F.col("ahead_hours") == 1, F.col("next_close")))
    data = materialize(hourly.withColumn("label", F.log(F.col("next_close") / F.col("close"))))
    train, test = _time_split(data)
    train = train.where("label IS NOT NULL")  # an hour without a next close is predicted, not learned from
    if train.isEmpty():
        return test.select(
            "symbol", "hour", "close", F.lit(None).cast("double").alias("forecast_close"),
            F.col("next_close").alias("actual_close"),
        )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=HOURLY_FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.01),
        ]
    ).fit(train)
    out = model.transform(test)
    return out.select(
        "symbol",
        "hour",
        "close",
        (F.col("close") * F.exp("prediction")).alias("forecast_close"),
        F.col("next_close").alias("actual_close"),
    )


def asset_return_clustering(spark: SparkSession, tables: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster assets by the mean, spread and size of their tick returns (k-means).

    Every asset with a return has a row; a single return has spread 0.
    """
    r = returns(ticks(spark, tables))
    stats = r.groupBy("symbol").agg(
        F.avg("log_return").alias("mean_return"),
        F.coalesce(F.stddev_samp("log_return"), F.lit(0.0)).alias("volatility"),
        F.avg(F.abs("log_return")).alias("mean_abs_return"),
        F.count(F.lit(1)).alias("returns"),
    ).where("returns > 0")
    stats = materialize(stats)
    cols = ["mean_return", "volatility", "mean_abs_return"]
    assets = stats.count()
    if assets < 2:
        return stats.select("symbol", F.lit(0).alias("cluster"), *cols, "returns")
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=min(k, assets), seed=seed),
        ]
    ).fit(stats)
    return model.transform(stats).select("symbol", "cluster", *cols, "returns")
