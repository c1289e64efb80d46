"""Monitoring jobs against reference SQL (exact columns) and the percentile columns against their bounds."""

from __future__ import annotations

import os

import pytest

from cardwatch.plans import monitoring_jobs as J
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_write_lag(spark, root, sf):
    data = os.path.join(root, sf)
    df = J.alert_write_lag(spark, data)
    assert_same(df.select("hour", "writes", "max_lag", "late_writes"), duck(data), J.ALERT_WRITE_LAG_SQL, rel=1e-6)
    assert df.where("median_lag > p99_lag OR p99_lag > max_lag").count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_feature_drift(spark, root, sf):
    data = os.path.join(root, sf)
    assert_same(J.feature_drift_by_hour(spark, data), duck(data), J.FEATURE_DRIFT_BY_HOUR_SQL, rel=1e-6)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_late_writes(spark, root, sf):
    data = os.path.join(root, sf)
    assert_same(J.late_alert_writes(spark, data), duck(data), J.LATE_ALERT_WRITES_SQL, rel=1e-6)


def test_model_score_by_hour(spark, root, scratch):
    from pyspark.sql import functions as F

    from cardwatch.functions.features import usable_features
    from cardwatch.operators import model as Mo
    from cardwatch.operators.messages import decoded_records
    from cardwatch.plans.model_jobs import train_fraud_model
    from cardwatch.sources.tables import read_table

    data = os.path.join(root, "sf0.01")
    path = os.path.join(scratch, "m")
    train_fraud_model(spark, data, path)
    got = {r.hour: r for r in J.model_score_by_hour(spark, data, path).collect()}
    # Brute force: score every usable record once and bucket the rows in Python.
    rows = Mo.score(Mo.load_model(path), decoded_records(read_table(spark, data, "txn_messages")).where(usable_features()), keep=["Time", "Class"]).where(F.abs(F.col("Time")) < float("inf")).collect()
    hours = {}
    for r in rows:
        hours.setdefault(int(r.Time // 3600), []).append(r)
    assert set(hours) == set(got)
    for h, rs in hours.items():
        g = got[h]
        assert g.records == len(rs)
        assert g.predicted_fraud == sum(r.prediction == 1.0 for r in rs)
        assert g.high_risk == sum(r.fraud_probability > 0.8 for r in rs)
        assert g.labelled_fraud == sum(r.Class == 1.0 for r in rs)
        assert abs(g.avg_probability - sum(r.fraud_probability for r in rs) / len(rs)) < 1e-12


def test_lags_are_unknown_without_a_usable_record(spark, root, scratch):
    for table, rows in (("txn_messages", 0), ("alert_writes", 50)):
        spark.read.parquet(f"{root}/sf0.001/{table}.parquet").limit(rows).write.parquet(f"{scratch}/{table}.parquet")
    hours = J.alert_write_lag(spark, scratch).collect()
    assert hours and all((r.median_lag, r.max_lag, r.late_writes) == (None, None, 0) for r in hours)
    assert J.late_alert_writes(spark, scratch).isEmpty()
