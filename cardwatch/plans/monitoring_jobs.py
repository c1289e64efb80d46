"""Monitoring jobs: how late alerts reach the store, and how the topic drifts from training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.functions.messages import decode_transactions
from cardwatch.operators import monitoring as Mon
from cardwatch.operators.messages import decoded_records
from cardwatch.plans.history_jobs import _finite
from cardwatch.plans.message_jobs import DECODED_CTE
from cardwatch.schema import FEATURES
from cardwatch.sources.tables import read_table
from cardwatch.sources.topic import RECORD_ID

ALERT_WRITE_LAG_SQL = (
    "WITH "
    + DECODED_CTE
    + """,
s AS (SELECT floor(median(epoch(timestamp) - "Time"))::BIGINT AS start_epoch FROM out WHERE "Time" IS NOT NULL AND isfinite("Time")),
w AS (SELECT floor(time / 3600)::BIGINT AS hour, epoch(write_ts) - (s.start_epoch + time) AS lag
      FROM alert_writes, s WHERE time IS NOT NULL AND amount IS NOT NULL)
SELECT hour, count(*)::BIGINT AS writes, max(lag) AS max_lag, count(*) FILTER (WHERE lag > 600)::BIGINT AS late_writes
FROM w GROUP BY hour"""
)


def _capture_start(spark: SparkSession, data_dir: str) -> int | None:
    """Epoch second at which the capture began, from the topic's records; None without a usable one."""
    columns = [*RECORD_ID, "timestamp"]
    records = read_table(spark, data_dir, "txn_messages").select(*columns, "value")
    timed = decode_transactions(records, keep=columns, fields=["Time"]).dropDuplicates(RECORD_ID)
    return Mon.capture_start(timed).first()["start_epoch"]


def alert_write_lag(spark: SparkSession, data_dir: str, late_after: float = 600.0) -> DataFrame:
    """Per hour of the capture window: how long alert writes took to reach the store.

    The capture start is estimated from the topic (median of record create
    time minus ``Time``); one number reaches the driver.
    """
    return Mon.write_lag(read_table(spark, data_dir, "alert_writes"), _capture_start(spark, data_dir), late_after)


LATE_ALERT_WRITES_SQL = (
    "WITH "
    + DECODED_CTE
    + """,
s AS (SELECT floor(median(epoch(timestamp) - "Time"))::BIGINT AS start_epoch FROM out WHERE "Time" IS NOT NULL AND isfinite("Time")),
w AS (SELECT write_id, batch_id, time, amount, write_ts, prediction, epoch(write_ts) - (s.start_epoch + time) AS lag_seconds
      FROM alert_writes, s WHERE time IS NOT NULL AND amount IS NOT NULL)
SELECT * FROM w WHERE lag_seconds > 600"""
)


def late_alert_writes(spark: SparkSession, data_dir: str, late_after: float = 600.0) -> DataFrame:
    """The individual alert writes applied more than ``late_after`` seconds after their transaction."""
    return Mon.late_writes(read_table(spark, data_dir, "alert_writes"), _capture_start(spark, data_dir), late_after)


_FEATURE_LIST = ", ".join(f'"{f}"' for f in FEATURES)

FEATURE_DRIFT_BY_HOUR_SQL = (
    "WITH "
    + DECODED_CTE
    + ",\nhist AS (SELECT "
    + _FEATURE_LIST
    + " FROM txn_history WHERE "
    + " AND ".join(_finite(x) for x in FEATURES)
    + "),\nhist_long AS (UNPIVOT hist ON "
    + _FEATURE_LIST
    + " INTO NAME name VALUE value),\n"
    + "ref AS (SELECT name, avg(value) AS history_mean, stddev_samp(value) AS history_std FROM hist_long GROUP BY name),\n"
    + "topic AS (SELECT floor(\"Time\" / 3600)::BIGINT AS hour, "
    + _FEATURE_LIST
    + " FROM out WHERE outcome IN ('scorable', 'null_key') AND isfinite(\"Time\")),\n"
    + "topic_long AS (UNPIVOT topic ON "
    + _FEATURE_LIST
    + " INTO NAME name VALUE value),\n"
    + "hourly AS (SELECT hour, name, count(*)::BIGINT AS records, avg(value) AS mean FROM topic_long WHERE isfinite(value) GROUP BY hour, name)\n"
    + "SELECT hour, name, records, mean, history_mean, (mean - history_mean) / history_std AS shift FROM hourly JOIN ref USING (name)"
)


def feature_drift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and feature, the topic's mean against the training history, in history standard deviations."""
    decoded = decoded_records(read_table(spark, data_dir, "txn_messages"))
    return Mon.feature_drift(decoded, read_table(spark, data_dir, "txn_history"))


def model_score_by_hour(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved model on the topic, per hour: volume, mean probability, predicted, high-risk and labelled fraud.

    A falling share of predicted among labelled fraud, or a shifting mean
    probability, flags a model that no longer fits the stream.
    """
    from cardwatch.functions.features import usable_features
    from cardwatch.operators import model as Mo
    from cardwatch.plans.model_jobs import saved_model

    model = saved_model(spark, data_dir, model_path)
    decoded = decoded_records(read_table(spark, data_dir, "txn_messages")).where(usable_features())
    return Mon.score_by_hour(Mo.score(model, decoded, keep=["Time", "Class"]))
