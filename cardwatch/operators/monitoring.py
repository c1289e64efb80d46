"""Monitoring of the running system: alert write lag and feature drift on the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.features import finite_features, usable_features
from cardwatch.operators.history import long_features
from cardwatch.operators.store import has_key
from cardwatch.schema import FEATURES


def capture_start(decoded: DataFrame) -> DataFrame:
    """One row, ``start_epoch``: the capture start in epoch seconds, from the topic itself.

    A record's create time is roughly capture start + ``Time``; late
    deliveries only push it later, so the median of the difference,
    floored to a whole second, is a robust estimate.
    """
    d = F.unix_micros(F.col("timestamp")) / F.lit(1e6) - F.col("Time")
    return decoded.where(F.col("Time").isNotNull() & (F.abs(F.col("Time")) < F.lit(float("inf")))).agg(
        F.floor(F.percentile_approx(d, 0.5, 10000)).cast("long").alias("start_epoch")
    )


def _lag(start_epoch: int | None) -> Column:
    return F.unix_micros(F.col("write_ts")) / F.lit(1e6) - (F.lit(start_epoch).cast("double") + F.col("time"))


def write_lag(writes: DataFrame, start_epoch: int | None, late_after: float = 600.0) -> DataFrame:
    """Per hour of the capture window: writes, lag percentiles, maximum lag and late writes.

    The lag of a write is ``write_ts`` minus (capture start + ``time``), in
    seconds; a write is late when its lag exceeds ``late_after``.  Without a known
    start, lags are null and no write is late.
    """
    keyed = writes.where(has_key()).select(F.floor(F.col("time") / 3600).cast("long").alias("hour"), _lag(start_epoch).alias("lag"))
    return keyed.groupBy("hour").agg(
        F.count(F.lit(1)).alias("writes"),
        F.percentile_approx("lag", 0.5, 10000).alias("median_lag"),
        F.percentile_approx("lag", 0.99, 10000).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > F.lit(late_after)).alias("late_writes"),
    )


def late_writes(writes: DataFrame, start_epoch: int | None, late_after: float = 600.0) -> DataFrame:
    """Each write applied more than ``late_after`` seconds after its transaction, with its lag."""
    return writes.where(has_key()).select(
        "write_id", "batch_id", "time", "amount", "write_ts", "prediction", _lag(start_epoch).alias("lag_seconds")
    ).where(F.col("lag_seconds") > F.lit(late_after))


def feature_drift(decoded: DataFrame, history: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per hour of the capture window and feature: the topic's mean against the training history.

    ``shift`` is the hourly mean's distance from the history mean in
    history standard deviations, over finite values on both sides.  The
    history side is one row per feature, so its join is bounded by the
    schema, not the data.
    """
    inf = F.lit(float("inf"))
    ref = (
        long_features(history.where(finite_features(features)), features)
        .groupBy("name")
        .agg(F.avg("value").alias("history_mean"), F.stddev_samp("value").alias("history_std"))
    )
    topic = decoded.where(usable_features(features) & (F.abs(F.col("Time")) < inf)).withColumn(
        "hour", F.floor(F.col("Time") / 3600).cast("long")
    )
    v = F.col("value")
    hourly = (
        long_features(topic, features, ["hour"])
        .where(F.abs(v) < inf)
        .groupBy("hour", "name")
        .agg(F.count(F.lit(1)).alias("records"), F.avg(v).alias("mean"))
    )
    joined = hourly.join(F.broadcast(ref), "name")
    return joined.select(
        "hour",
        "name",
        "records",
        "mean",
        "history_mean",
        F.when(F.col("history_std") > 0, (F.col("mean") - F.col("history_mean")) / F.col("history_std")).alias("shift"),
    )


def score_by_hour(scored: DataFrame, high_risk: float = 0.8) -> DataFrame:
    """Per hour of the capture window: scored records, mean probability, predicted, high-risk and labelled fraud.

    Records without a finite ``Time`` have no hour and are left out.
    """
    p = F.col("fraud_probability")
    return (
        scored.where(F.abs(F.col("Time")) < F.lit(float("inf")))
        .groupBy(F.floor(F.col("Time") / 3600).cast("long").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg(p).alias("avg_probability"),
            F.count_if(F.col("prediction") == 1.0).alias("predicted_fraud"),
            F.count_if(p > F.lit(high_risk)).alias("high_risk"),
            F.count_if(F.col("Class") == 1.0).alias("labelled_fraud"),
        )
    )
