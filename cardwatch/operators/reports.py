"""Reports over the resolved alert store and its predicted-fraud feed.

All of these are aggregations or filters over the store.  None collects
rows to the driver; listings that need a 1-based position use
``with_position`` (a distributed global sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.bands import (
    HIGH_RISK_THRESHOLD,
    SWEEP_THRESHOLDS,
    display_probability,
    probability_band,
)
from cardwatch.functions.ordering import with_position
from cardwatch.operators.store import has_key
from cardwatch.schema import ALERT_FIELDS, ALERT_KEY, ALERT_OUTCOMES


def chronological(feed: DataFrame, cols: list[str] = ALERT_FIELDS, descending: bool = False) -> DataFrame:
    """The feed ordered by time, then amount, with a 1-based ``pos``."""
    if descending:
        order = [F.col("time").desc(), F.col("amount").desc()]
    else:
        order = [F.col("time").asc(), F.col("amount").asc()]
    return with_position(feed.select(*cols), order).select("pos", *cols)


def high_risk_flag(threshold: float = HIGH_RISK_THRESHOLD):
    """True when the unrounded probability is strictly above the threshold; null is not high risk."""
    return F.coalesce(F.col("fraud_probability") > F.lit(threshold), F.lit(False))


def dashboard_summary(feed: DataFrame) -> DataFrame:
    """The dashboard's five figures in one pass: count, two means and two maxima floored at 0.

    An empty feed gives 0, null, null, 0, 0.
    """
    return feed.agg(
        F.count(F.lit(1)).alias("total"),
        F.avg("fraud_probability").alias("avg_probability"),
        F.avg("amount").alias("avg_amount"),
        F.greatest(F.max("amount"), F.lit(0.0)).alias("max_amount"),
        F.greatest(F.max("time"), F.lit(0.0)).alias("last_time"),
    )


def recent_alerts(feed: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Newest-first listing with a 3-decimal display probability and the high-risk flag."""
    listed = chronological(feed, ["time", "amount", "fraud_probability"], descending=True)
    return listed.select(
        "pos",
        "time",
        "amount",
        display_probability("fraud_probability", 3).alias("probability_text"),
        high_risk_flag(threshold).alias("high_risk"),
    )


def probability_series(feed: DataFrame) -> DataFrame:
    """One chart point per feed row in time order; no bucketing, equal times kept."""
    return chronological(feed, ["time", "amount", "fraud_probability"]).select("pos", "time", "fraud_probability")


def high_risk_alerts(feed: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Feed rows with probability strictly above the threshold."""
    return feed.where(F.col("fraud_probability") > F.lit(threshold)).select("time", "amount", "fraud_probability", "clazz")


def outcome_counts(store: DataFrame) -> DataFrame:
    """Stored rows by prediction against label; all five outcomes listed, zeros included."""
    pred, clazz = F.col("prediction"), F.col("clazz")
    outcome = (
        F.when((pred == 1.0) & (clazz == 1.0), "true_positive")
        .when((pred == 1.0) & (clazz == 0.0), "false_positive")
        .when((pred == 0.0) & (clazz == 1.0), "missed_fraud")
        .when((pred == 1.0) & clazz.isNull(), "unlabelled_positive")
        .otherwise("other")
    )
    # One global aggregate with a counter per outcome, then a fixed five-row unpivot.
    counts = store.agg(*[F.count_if(outcome == F.lit(o)).alias(o) for o in ALERT_OUTCOMES])
    return counts.unpivot([], ALERT_OUTCOMES, "outcome", "rows").select("outcome", F.col("rows").cast("long"))


def probability_bands(feed: DataFrame) -> DataFrame:
    """Feed rows per probability band of 0.1, with labelled fraud and mean amount."""
    return (
        feed.groupBy(probability_band("fraud_probability").alias("band"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("clazz") == 1.0).alias("labelled_fraud"),
            F.avg("amount").alias("avg_amount"),
        )
    )


def threshold_sweep(store: DataFrame, thresholds: list[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Alert volume and outcomes at each threshold, from one pass over the store.

    Conditional counters per threshold in a single aggregate, then an
    unpivot to one row per threshold; no join against the threshold list.
    """
    scored = store.where(F.col("fraud_probability").isNotNull())
    p, y = F.col("fraud_probability"), F.col("clazz")
    aggs = []
    for i, t in enumerate(thresholds):
        above = p > F.lit(t)
        aggs += [
            F.count_if(above).alias(f"f{i}"),
            F.count_if(above & (y == 1.0)).alias(f"ff{i}"),
            F.count_if(above & (y == 0.0)).alias(f"fg{i}"),
            F.count_if(~above & (y == 1.0)).alias(f"m{i}"),
        ]
    wide = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(t).alias("threshold"),
                F.col(f"f{i}").alias("flagged"),
                F.col(f"ff{i}").alias("flagged_fraud"),
                F.col(f"fg{i}").alias("flagged_genuine"),
                F.col(f"m{i}").alias("missed_fraud"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return wide.select(F.inline(rows))


def hourly_summary(feed: DataFrame, threshold: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Feed rows per hour of the capture window (``floor(time / 3600)``)."""
    return feed.groupBy(F.floor(F.col("time") / 3600).cast("long").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("fraud_probability").alias("avg_probability"),
        F.max("amount").alias("max_amount"),
        F.count_if(F.col("fraud_probability") > F.lit(threshold)).alias("high_risk"),
    )


def dropped_by_overwrite(writes: DataFrame, order: list[str] = ("write_ts", "write_id")) -> DataFrame:
    """Keys once in the predicted feed whose stored row now has prediction 0.

    One aggregate per key finds both the holding write and the latest write
    with prediction 1 (``max_by`` ignores rows whose ordering is null).
    """
    order = list(order)
    ordering = F.struct(*[F.col(c) for c in order])
    positive = F.col("prediction") == 1.0
    per_key = writes.where(has_key()).groupBy(*ALERT_KEY).agg(
        F.max_by(F.struct("fraud_probability", "prediction", "clazz"), ordering).alias("_s"),
        F.max_by(F.col("fraud_probability"), F.when(positive, ordering)).alias("last_positive_probability"),
        F.max(positive.cast("int")).alias("_had_positive"),
    )
    return per_key.where((F.col("_s.prediction") == 0.0) & (F.col("_had_positive") == 1)).select(
        "time",
        "amount",
        "last_positive_probability",
        F.col("_s.fraud_probability").alias("stored_probability"),
        F.col("_s.clazz").alias("stored_clazz"),
    )


def key_collisions(writes: DataFrame, order: list[str] = ("write_ts", "write_id")) -> DataFrame:
    """Keys written more than once: write and batch counts, first/last write time, stored prediction.

    Distinct batches are counted in two aggregation levels (key and batch,
    then key) instead of collecting a set of batch ids per key.
    """
    order = list(order)
    ordering = F.struct(*[F.col(c) for c in order])
    per_batch = writes.where(has_key()).groupBy(*ALERT_KEY, "batch_id").agg(
        F.count(F.lit(1)).alias("_w"),
        F.min("write_ts").alias("_first"),
        F.max("write_ts").alias("_last"),
        F.max_by(F.struct(ordering.alias("o"), F.col("prediction").alias("p")), ordering).alias("_top"),
    )
    per_key = per_batch.groupBy(*ALERT_KEY).agg(
        F.sum("_w").alias("writes"),
        F.count(F.lit(1)).alias("batches"),
        F.min("_first").alias("first_write_ts"),
        F.max("_last").alias("last_write_ts"),
        F.max_by(F.col("_top.p"), F.col("_top.o")).alias("stored_prediction"),
    )
    return per_key.where(F.col("writes") >= 2)


def batch_stats(writes: DataFrame, order: list[str] = ("write_ts", "write_id")) -> DataFrame:
    """Per micro-batch: writes, first writes of a key, overwrites and predicted-fraud writes."""
    order = list(order)
    keyed = writes.where(has_key())
    first_batch = keyed.groupBy(*ALERT_KEY).agg(
        F.min_by(F.col("batch_id"), F.struct(*[F.col(c) for c in order])).alias("batch_id")
    )
    new_keys = first_batch.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_keys"))
    per_batch = keyed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("writes"), F.count_if(F.col("prediction") == 1.0).alias("predicted")
    )
    out = per_batch.join(new_keys, "batch_id", "left").withColumn("new_keys", F.coalesce("new_keys", F.lit(0)))
    return out.select(
        "batch_id",
        "writes",
        F.col("new_keys").cast("long").alias("new_keys"),
        (F.col("writes") - F.col("new_keys")).cast("long").alias("overwrites"),
        "predicted",
    )


def rewritten_batches(writes: DataFrame) -> DataFrame:
    """Batches holding repeated rows (written again after a restart)."""
    tuple_cols = ["time", "amount", "fraud_probability", "prediction", "clazz"]
    per_tuple = writes.groupBy("batch_id", *tuple_cols).agg(
        F.count(F.lit(1)).alias("_w"), F.min("write_ts").alias("_first"), F.max("write_ts").alias("_last")
    )
    per_batch = per_tuple.groupBy("batch_id").agg(
        F.sum("_w").alias("writes"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("_first").alias("first_write_ts"),
        F.max("_last").alias("last_write_ts"),
    )
    return per_batch.where(F.col("writes") > F.col("distinct_rows"))
