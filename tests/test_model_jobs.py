"""Model jobs: training floor, save/load equality, scoring rules and evaluation."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from cardwatch.functions.auc import exact_auc
from cardwatch.operators import model as Mo
from cardwatch.plans import model_jobs as J
from tests.oracle import duck


@pytest.fixture(scope="module")
def sf(root):
    return os.path.join(root, "sf0.1")


def test_train_reports_sizes_and_auc_floor(spark, sf, scratch):
    row = J.train_fraud_model(spark, sf, os.path.join(scratch, "m")).collect()[0]
    usable = duck(sf).execute(
        'SELECT count(*) FROM txn_history WHERE "Class" IS NOT NULL AND '
        + " AND ".join(f'isfinite("V{i}")' for i in range(1, 29))
    ).fetchone()[0]
    n = row.train_rows + row.test_rows
    assert n == usable
    assert abs(row.test_rows / n - 0.3) <= 5 * math.sqrt(0.21 / n)
    assert row.auc is not None and row.auc >= 0.85


def test_reload_scores_identically(spark, root, scratch):
    row = J.model_reload_consistency(spark, os.path.join(root, "sf0.01"), os.path.join(scratch, "m")).collect()[0]
    assert row.rows > 0 and row.mismatches == 0


def test_batch_scores_every_usable_row(spark, sf, scratch):
    path = os.path.join(scratch, "m")
    J.train_fraud_model(spark, sf, path)
    scored = J.batch_score_history(spark, sf, path)
    usable = duck(sf).execute(
        "SELECT count(*) FROM txn_history WHERE "
        + " AND ".join(f"\"V{i}\" IS NOT NULL AND \"V{i}\"::VARCHAR NOT IN ('nan', '-nan')" for i in range(1, 29))
    ).fetchone()[0]
    assert scored.count() == usable
    bad = scored.where(
        (F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1) | (F.col("prediction") != (F.col("fraud_probability") > 0.5).cast("double"))
    ).count()
    assert bad == 0
    auc = exact_auc(scored, "fraud_probability", "Class").collect()[0].auc
    assert auc >= 0.85


def test_confusion_counts_sum_to_test_rows(spark, root, scratch):
    data = os.path.join(root, "sf0.01")
    path = os.path.join(scratch, "m")
    c = J.holdout_confusion_counts(spark, data, path).collect()[0]
    fraud = J.holdout_rows(spark, path).where("Class = 1").count()
    assert (c.tp + c.fn, c.tp + c.fp + c.fn + c.tn) == (fraud, J.holdout_rows(spark, path).count())


def test_holdout_holds_the_rows_that_did_not_train(spark, root, scratch, monkeypatch):
    seen = {}
    fit = Mo.fit_model

    def watched(*args, **kwargs):
        fitted = fit(*args, **kwargs)
        seen["test"] = sorted(map(tuple, Mo.score(fitted.model, fitted.test, keep=["Class"]).collect()))
        return fitted

    monkeypatch.setattr(Mo, "fit_model", watched)
    path = os.path.join(scratch, "m")
    size = J.train_fraud_model(spark, os.path.join(root, "sf0.01"), path).first().test_rows
    kept = sorted(map(tuple, J.holdout_rows(spark, path).collect()))
    assert len(kept) == size and kept == seen["test"]


def test_probability_drift_shares_sum_to_one(spark, root, scratch):
    rows = J.model_probability_drift(spark, os.path.join(root, "sf0.01"), os.path.join(scratch, "m")).collect()
    hours = {}
    for r in rows:
        hours.setdefault(r.hour, []).append(r)
    assert hours
    for bands in hours.values():
        assert sorted(r.band for r in bands) == [i / 10 for i in range(10)]
        assert sum(r.records for r in bands) == bands[0].hour_records
        assert math.isclose(sum(r.share for r in bands), 1) and math.isclose(sum(r.holdout_share for r in bands), 1)


def test_evaluation_on_messages(spark, sf, scratch):
    path = os.path.join(scratch, "m")
    J.train_fraud_model(spark, sf, path)
    r = J.evaluate_model_on_messages(spark, sf, path).collect()[0]
    assert r.tp + r.fp + r.fn + r.tn == r.rows and r.tp + r.fn == r.positives
    assert r.auc >= 0.85


def test_score_histogram_sums_to_scorable(spark, root, scratch):
    data = os.path.join(root, "sf0.01")
    rows = J.model_score_histogram(spark, data, os.path.join(scratch, "m")).collect()
    assert all(r.band in [i / 10 for i in range(10)] for r in rows)
    from cardwatch.plans.message_jobs import MESSAGE_PARSE_OUTCOMES_SQL

    scorable = {o: n for o, n in duck(data).execute(MESSAGE_PARSE_OUTCOMES_SQL).fetchall()}
    assert sum(r.records for r in rows) == scorable["scorable"] + scorable["null_key"]


def test_one_class_training_is_rejected(spark):
    rows = [tuple([float(i)] + [0.1 * i] * 28 + [1.0, 0]) for i in range(20)]
    cols = ", ".join(["Time double"] + [f"V{i} double" for i in range(1, 29)] + ["Amount double", "Class int"])
    with pytest.raises(ValueError):
        Mo.fit_model(spark.createDataFrame(rows, cols))


def test_tie_at_half_predicts_genuine(spark):
    # One tree without a split gives every row the class shares of its training rows: half and half, then 3 to 2.
    columns = ", ".join([*(f"V{i} double" for i in range(1, 29)), "Class double"])
    rows = lambda labels: spark.createDataFrame([(*[1.0] * 28, y) for y in labels], columns)
    for labels, want in (([0.0, 1.0, 0.0, 1.0], (0.5, 0.0)), ([1.0, 1.0, 1.0, 0.0, 0.0], (0.6, 1.0))):
        forest = Mo.build_pipeline([f"V{i}" for i in range(1, 29)], numTrees=1, maxDepth=0)
        forest.getStages()[-1].setBootstrap(False)
        scored = Mo.score(forest.fit(rows(labels)), rows([0.0]), keep=[]).first()
        assert tuple(scored) == pytest.approx(want)


def test_flagged_report_is_newest_first(spark, root, scratch):
    rows = J.flagged_transactions_report(spark, os.path.join(root, "sf0.01"), os.path.join(scratch, "m")).orderBy("pos").collect()
    keys = [(r.time, r.amount) for r in rows]
    assert keys == sorted(keys, reverse=True)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.high_risk == (r.fraud_probability > 0.8) for r in rows)


def test_backfill_keeps_every_labelled_fraud_key(spark, root, scratch):
    data = os.path.join(root, "sf0.01")
    store = J.backfill_history_alerts(spark, data, os.path.join(scratch, "m"), os.path.join(scratch, "store"))
    keys = {(r.time, r.amount) for r in store.collect()}
    fraud = duck(data).execute(
        'SELECT DISTINCT "Time", "Amount" FROM txn_history WHERE "Class" = 1 AND "Time" IS NOT NULL AND "Amount" IS NOT NULL AND '
        + " AND ".join(f"\"V{i}\" IS NOT NULL AND \"V{i}\"::VARCHAR NOT IN ('nan', '-nan')" for i in range(1, 29))
    ).fetchall()
    assert set(fraud) <= keys
    assert store.count() == len(keys)
