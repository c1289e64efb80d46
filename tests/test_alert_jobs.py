"""Alert-store jobs against their reference SQL, on clean and dirty tables."""

from __future__ import annotations

import os

import pytest

from cardwatch.plans import alert_jobs as J
from cardwatch.sources.external_store import read_alerts
from tests.oracle import assert_same, duck

CASES = [
    (J.resolve_alert_store, J.RESOLVED_STORE_SQL),
    (J.null_key_writes, J.NULL_KEY_WRITES_SQL),
    (J.fraud_dashboard_summary, J.FRAUD_DASHBOARD_SUMMARY_SQL),
    (J.export_fraud_feed, J.EXPORT_FRAUD_FEED_SQL),
    (J.recent_alerts_table, J.RECENT_ALERTS_TABLE_SQL),
    (J.probability_series, J.PROBABILITY_SERIES_SQL),
    (J.high_risk_alerts, J.HIGH_RISK_ALERTS_SQL),
    (J.missed_fraud_alerts, J.MISSED_FRAUD_ALERTS_SQL),
    (J.labelled_fraud_feed, J.LABELLED_FRAUD_FEED_SQL),
    (J.alert_outcome_counts, J.ALERT_OUTCOME_COUNTS_SQL),
    (J.alert_probability_bands, J.ALERT_PROBABILITY_BANDS_SQL),
    (J.alert_threshold_sweep, J.ALERT_THRESHOLD_SWEEP_SQL),
    (J.hourly_feed_summary, J.HOURLY_FEED_SUMMARY_SQL),
    (J.feed_dropped_by_overwrite, J.FEED_DROPPED_BY_OVERWRITE_SQL),
    (J.key_collision_report, J.KEY_COLLISION_REPORT_SQL),
    (J.alert_batch_stats, J.ALERT_BATCH_STATS_SQL),
    (J.rewritten_batches, J.REWRITTEN_BATCHES_SQL),
    (J.alert_store_history, J.ALERT_STORE_HISTORY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, sf, job, sql):
    data_dir = os.path.join(root, sf)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_external_store_by_format_and_options(spark, root, scratch):
    data = os.path.join(root, "odd")
    options = {"path": os.path.join(scratch, "alerts"), "compression": "none"}
    assert read_alerts(spark, "orc", options).count() == 0
    for _ in range(2):
        assert_same(J.sync_external_alert_store(spark, data, "orc", options), duck(data), J.EXTERNAL_ALERTS_SQL)
    with pytest.raises(Exception, match="no_such_format"):
        read_alerts(spark, "no_such_format", options)
