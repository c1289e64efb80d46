"""Training data from several sources, and the jobs that try out new models."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import model as Mo
from cardwatch.operators import training as Tr
from cardwatch.plans import history_jobs, model_jobs
from cardwatch.plans import training_jobs as J
from cardwatch.schema import FEATURES, TRANSACTION_FIELDS
from cardwatch.streaming.alert_store import RECORD_ORDER, AlertStore
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def data(root):
    return os.path.join(root, "sf0.01")


@pytest.fixture(scope="module")
def model_path(spark, data, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "m")
    model_jobs.train_fraud_model(spark, data, path)
    return path


def _trees(path: str) -> str:
    return Mo.load_model(path).stages[-1].toDebugString


def _transactions(spark, rows):
    """Made-up transactions: (time, value of every feature, class)."""
    schema = ", ".join(f"{c} double" for c in TRANSACTION_FIELDS)
    return spark.createDataFrame([(t, *[v] * 28, 1.0, y) for t, v, y in rows], schema)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_training_set_matches_reference_sql(spark, root, sf):
    assert_same(J.build_training_set(spark, os.path.join(root, sf)), duck(os.path.join(root, sf)), J.TRAINING_SET_SQL)


def test_equal_rows_merge_across_sources(spark):
    nan = float("nan")
    a = _transactions(spark, [(None, 1.0, 1.0), (None, 1.0, 1.0), (nan, 2.0, 0.0), (3.0, nan, 0.0), (4.0, 1.0, None), (5.0, 1.0, 2.0)])
    b = _transactions(spark, [(None, 1.0, 1.0), (nan, 2.0, 0.0), (nan, 2.0, 1.0), (0.0, 0.0, 0.0), (-0.0, -0.0, 0.0)])
    merged = Tr.merge_sources({"a": a, "b": b}).select(F.col("Time").cast("string"), "V1", "Class", "a_rows", "b_rows")
    assert sorted(map(tuple, merged.fillna("null").collect())) == sorted(
        [("null", 1.0, 1, 2, 1), ("NaN", 2.0, 0, 1, 1), ("NaN", 2.0, 1, 0, 1), ("0.0", 0.0, 0, 0, 2)]
    )


def test_training_keeps_the_side_that_the_split_gave_each_row(spark, data):
    fitted = Mo.fit_model(spark.read.parquet(f"{data}/txn_history.parquet"))
    split = history_jobs.random_train_test_split(spark, data)
    for is_train, side in ((True, fitted.train), (False, fitted.test)):
        want = Mo.training_rows(split.where(F.col("is_train") == is_train).drop("is_train"), fitted.features)
        assert want.count() == side.count() > 0
        assert want.select("Time", "V1", "V28").exceptAll(side.select("Time", "V1", "V28")).isEmpty()
    fitted.release()


def test_tuning_keeps_copies_in_one_fold(spark, scratch, monkeypatch):
    rows = _transactions(spark, [(float(i % 40), float(i % 40), float(i % 40 > 30)) for i in range(200)])
    tested = []
    score = Mo.score

    def watched(model, df, keep=None):
        tested.append({r.V1 for r in df.select("V1").collect()})
        return score(model, df, keep)

    monkeypatch.setattr(Mo, "score", watched)
    areas = Tr.cross_validate(rows, [{"numTrees": 3, "maxDepth": 2}], f"{scratch}/a")
    assert areas[0] > 0.9 and sum(map(len, tested)) == 40 == len(set().union(*tested))
    # Without fraud no fold counts.
    assert Tr.cross_validate(rows.where("Class = 0"), [{}, {}], f"{scratch}/b") == [None, None]


def test_best_forest_is_saved_apart(spark, data, scratch, monkeypatch):
    monkeypatch.setattr(J, "TREES", (3, 5))
    monkeypatch.setattr(J, "DEPTHS", (2, 3))
    out = J.tune_fraud_forest(spark, data, f"{scratch}/tuned").collect()
    assert [(r.trees, r.max_depth) for r in out] == [(3, 2), (3, 3), (5, 2), (5, 3)]
    (best,) = [r for r in out if r.best]
    assert best == max(out, key=lambda r: (r.avg_auc, -r.trees, -r.max_depth)) and best.avg_auc > 0.7
    forest = Mo.load_model(f"{scratch}/tuned").stages[-1]
    assert forest.getNumTrees == best.trees and max(t.depth for t in forest.trees) <= best.max_depth


def test_backtest_trains_on_earlier_rows_only(spark, root, data, scratch):
    out = J.backtest_fraud_model(spark, data).collect()
    sql = duck(data).execute(
        f"SELECT \"Time\", \"Class\" FROM txn_history WHERE {J._TRAINABLE} AND isfinite(\"Time\")"
    ).fetchall()
    for r, end in zip(sorted(out), [*J.HALF_DAYS[1:], float("inf")]):
        tested = [y for t, y in sql if r.cut <= t < end]
        assert (r.train_rows, r.test_rows, r.test_fraud) == (sum(t < r.cut for t, _ in sql), len(tested), sum(tested))
        assert r.caught <= r.test_fraud and r.false_alarms <= r.test_rows - r.test_fraud
    # A class is missing before the first cut, and after the last one.
    rows = _transactions(spark, [(float(t), float(t % 7), float(t % 7 == 3 and 10 < t < 30)) for t in range(40)])
    first, second, third = Tr.backtest(rows, [10.0, 20.0, 30.0], f"{scratch}/scored").collect()
    assert tuple(first) == (10.0, 10, 10, 1, None, None, None)
    assert second.test_fraud == 1 and second.auc is not None
    assert third.auc is None and third.caught == 0 and third.test_rows == 10


def test_retrained_model_is_compared_on_new_rows(spark, data, model_path, scratch):
    before = _trees(model_path)
    (r,) = J.retrain_with_stream_labels(spark, data, model_path, f"{scratch}/new").collect()
    old, new = duck(data).execute(
        "WITH " + J.DECODED_CTE + f", n AS (SELECT DISTINCT {J._FIELDS} FROM out WHERE {J._TRAINABLE})"
        f" SELECT (SELECT count(*) FROM txn_history WHERE {J._TRAINABLE}), count(*) FROM n"
    ).fetchone()
    assert (r.old_rows, r.new_rows) == (old, new)
    assert abs(r.test_rows / new - 0.3) <= 5 * (0.21 / new) ** 0.5
    assert min(r.current_auc, r.retrained_auc) > 0.8 and r.replace == (r.retrained_auc > r.current_auc)
    assert _trees(model_path) == before != _trees(f"{scratch}/new")


def test_recovered_records_were_unusable_and_are_complete(spark, data, model_path, scratch):
    out = model_jobs.recover_quarantined_messages(spark, data, model_path, f"{scratch}/out").collect()
    from cardwatch.plans.message_jobs import QUARANTINE_BAD_MESSAGES_SQL

    bad = {(p, o): (reason, text) for p, o, reason, text in duck(data).execute(QUARANTINE_BAD_MESSAGES_SQL).fetchall()}
    found = {(r.partition, r.offset) for r in out}
    assert found and len(found) == len(out) and found < bad.keys()
    assert not [k for k in found if bad[k][0] == "tombstone"]
    assert all(None not in (r.time, r.amount) and r.prediction == float(r.fraud_probability > 0.5) for r in out)
    left = {(r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert left == bad.keys() - found
    alerts = {(r.time, r.amount) for r in out if r.prediction == 1 or r.clazz == 1}
    store = AlertStore(spark, f"{scratch}/out/alert_store", order=RECORD_ORDER).read()
    assert {(r.time, r.amount) for r in store.collect()} == alerts


def test_calibration_never_falls(spark, root, scratch):
    data = os.path.join(root, "sf0.1")
    model_jobs.train_fraud_model(spark, data, f"{scratch}/m")
    before = _trees(f"{scratch}/m")
    rows = model_jobs.calibrate_fraud_probability(spark, data, f"{scratch}/m").toPandas().sort_values("fraud_probability")
    assert rows.calibrated_probability.between(0, 1).all() and (rows.calibrated_probability.diff().dropna() >= 0).all()
    labelled = rows[rows.Class.isin([0, 1])]
    error = lambda column: ((labelled[column] - labelled.Class) ** 2).mean()
    assert error("calibrated_probability") <= error("fraud_probability")
    assert _trees(f"{scratch}/m") == before
    assert Mo.fit_calibration(model_jobs.holdout_rows(spark, f"{scratch}/m").limit(0)) is None


def test_auc_lies_in_its_interval(spark, data, model_path):
    (r,) = model_jobs.model_auc_interval(spark, data, model_path).collect()
    whole = model_jobs.evaluate_model_on_messages(spark, data, model_path).first()
    assert (r.rows, r.positives, r.auc) == (whole.rows, whole.positives, whole.auc) and r.lower < r.auc < r.upper <= 1


def test_effects_are_what_a_typical_value_changes(spark, data, model_path):
    out = model_jobs.explain_fraud_alerts(spark, data, model_path).toPandas()
    assert len(out) and out.groupby(["partition", "offset"]).size().eq(28).all() and out.fraud_probability.gt(0.5).all()
    means = duck(data).execute("SELECT " + ", ".join(f'avg("{c}") FILTER (isfinite("{c}"))' for c in FEATURES) + ' FROM txn_history WHERE "Class" = 0').fetchone()
    # Score one record again by hand, with each feature changed in turn.
    rows = out[(out.partition == out.partition[0]) & (out.offset == out.offset[0])].sort_values("rank")
    values, typical = dict(zip(rows.feature, rows.value)), dict(zip(FEATURES, means))
    changed = spark.createDataFrame([(c, *({**values, c: typical[c]}[f] for f in FEATURES)) for c in FEATURES], ["feature", *FEATURES])
    found = {r.feature: r.fraud_probability for r in Mo.score(Mo.load_model(model_path), changed).collect()}
    assert rows["rank"].tolist() == list(range(1, 29))
    order = sorted(FEATURES, key=lambda c: (found[c], FEATURES.index(c)))
    assert rows.feature.tolist() == order
    assert all(abs(r.effect - (r.fraud_probability - found[r.feature])) < 1e-9 and abs(r.typical_value - typical[r.feature]) < 1e-9 for r in rows.itertuples())
