"""Jobs that train, save, reload and apply the fraud model."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.bands import probability_band
from cardwatch.functions.features import usable_features
from cardwatch.functions.auc import auc_interval, exact_auc
from cardwatch.functions.messages import repair_transactions
from cardwatch.operators import messages as M
from cardwatch.operators import model as Mo
from cardwatch.operators.messages import decoded_records, has_usable_features
from cardwatch.operators.reports import chronological, high_risk_flag
from cardwatch.operators.store import has_key, latest_per_key
from cardwatch.schema import ALERT_FIELDS
from cardwatch.session import default_model_path, run_dir
from cardwatch.sources.tables import read_table
from cardwatch.streaming.alert_store import RECORD_ORDER, AlertStore


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_history")


def _model_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(f"{path}/metadata").limit(1).collect()
        return True
    except AnalysisException:
        return False


def train_model(spark: SparkSession, history: DataFrame, model_path: str, label: str = "Class") -> tuple[Mo.FittedModel, DataFrame]:
    """Fit the forest on ``history``, save it (overwriting) before evaluation, report hold-out AUC.

    The scored hold-out rows are kept beside the model (``holdout_rows``), since
    a split computed anew need not put every row on the same side.

    Returns the fitted model and a one-row DataFrame: ``train_rows``,
    ``test_rows`` and ``auc`` (exact, ties half; null with one class).
    The AUC is printed to 4 decimals.
    """
    fitted = Mo.fit_model(history, label=label)
    Mo.save_model(fitted.model, model_path)
    try:
        Mo.score(fitted.model, fitted.test, keep=[label]).write.mode("overwrite").parquet(f"{model_path}_holdout")
    finally:
        fitted.release()
    auc_row = exact_auc(holdout_rows(spark, model_path), "fraud_probability", label).first()
    auc = auc_row["auc"] if auc_row is not None else None
    sizes = fitted.train_rows, fitted.test_rows
    print(f"hold-out ROC AUC: {auc:.4f}" if auc is not None else "hold-out ROC AUC: n/a (one class in test rows)")
    result = spark.createDataFrame([(int(sizes[0]), int(sizes[1]), auc)], "train_rows bigint, test_rows bigint, auc double")
    return fitted, result


def holdout_rows(spark: SparkSession, model_path: str) -> DataFrame:
    """The rows that the model at ``model_path`` was tested on: label, fraud_probability, prediction."""
    return spark.read.parquet(f"{model_path}_holdout")


def train_fraud_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the labelled history, save the model, and report its hold-out ROC AUC."""
    path = model_path or default_model_path(spark, data_dir)
    _, result = train_model(spark, _history(spark, data_dir), path)
    return result


def saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> PipelineModel:
    """The model saved for this data folder, trained first if none is saved yet."""
    path = model_path or default_model_path(spark, data_dir)
    if not _model_exists(spark, path):
        train_model(spark, _history(spark, data_dir), path)
    return Mo.load_model(path)


def batch_score_history(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every usable history row with the saved model in one batch job."""
    model = saved_model(spark, data_dir, model_path)
    return Mo.score(model, _history(spark, data_dir), keep=["Time", "Amount", "Class"])


def model_reload_consistency(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, save (overwriting), load back, and count rows the two models score differently."""
    path = model_path or run_dir(spark, "model_reload_consistency") + "/fraud_model"
    history = _history(spark, data_dir)
    fitted, _ = train_model(spark, history, path)
    loaded = Mo.load_model(path)
    rows = history.where(usable_features(fitted.features))
    # Score both models in the same pass over the rows: the second transform
    # works on the first one's output columns, renamed out of its way.
    first = fitted.model.transform(rows).select(
        *rows.columns,
        F.get(Mo.vector_to_array(F.col("probability")), 1).alias("_p1"),
        F.col("prediction").alias("_y1"),
    )
    both = loaded.transform(first).select(
        "_p1", "_y1", F.get(Mo.vector_to_array(F.col("probability")), 1).alias("_p2"), F.col("prediction").alias("_y2")
    )
    return both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("_p1").eqNullSafe(F.col("_p2")) | ~F.col("_y1").eqNullSafe(F.col("_y2"))).alias("mismatches"),
    )


def holdout_confusion_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Hold-out rows by predicted and true class for the forest just trained."""
    path = model_path or default_model_path(spark, data_dir)
    train_model(spark, _history(spark, data_dir), path)
    return Mo.evaluate(holdout_rows(spark, path)).select("tp", "fp", "fn", "tn")


def _scorable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decoded_records(read_table(spark, data_dir, "txn_messages"))
    return decoded.where(has_usable_features())


def evaluate_model_on_messages(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved model on labelled topic records: exact ROC AUC and confusion counts."""
    model = saved_model(spark, data_dir, model_path)
    labelled = _scorable_messages(spark, data_dir).where(F.col("Class").isin(0.0, 1.0))
    return Mo.evaluate(Mo.score(model, labelled, keep=["Class"]))


def model_auc_interval(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved model's AUC on labelled topic records, with the range that chance alone would give it in 95 % of cases."""
    model = saved_model(spark, data_dir, model_path)
    labelled = _scorable_messages(spark, data_dir).where(F.col("Class").isin(0.0, 1.0))
    scored = Mo.score(model, labelled, keep=["Class"]).persist()
    try:
        exact = exact_auc(scored, "fraud_probability", "Class").first()
        low, high = auc_interval(scored, "fraud_probability", "Class") or (None, None)
    finally:
        scored.unpersist()
    row = (exact.rows, exact.positives, exact.auc, low, high) if exact else (0, 0, None, None, None)
    return spark.createDataFrame([row], "rows bigint, positives bigint, auc double, lower double, upper double")


def calibrate_fraud_probability(
    spark: SparkSession, data_dir: str, model_path: str | None = None, calibration_path: str | None = None
) -> DataFrame:
    """Correct the fraud probability of topic records by how often the model was right on its hold-out rows.

    The calibration is saved beside the model, for later scoring.
    """
    path = model_path or default_model_path(spark, data_dir)
    model = saved_model(spark, data_dir, path)
    calibration = Mo.fit_calibration(holdout_rows(spark, path))
    if calibration is not None:
        calibration.write().overwrite().save(calibration_path or f"{path}_calibration")
    scored = Mo.score(model, _scorable_messages(spark, data_dir), keep=["partition", "offset", "Time", "Amount", "Class"])
    return Mo.calibrated(scored.drop("prediction"), calibration)


def explain_fraud_alerts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """For every topic record that the saved model flags, how much each feature raised its fraud probability.

    A feature's typical value is its mean over genuine history rows.
    """
    model = saved_model(spark, data_dir, model_path)
    features = model.stages[0].getInputCols()
    finite = lambda c: F.when(F.abs(F.col(c)) < float("inf"), F.col(c))
    typical = _history(spark, data_dir).where("Class = 0").agg(*(F.avg(finite(c)).alias(c) for c in features)).first().asDict()
    scored = Mo.score(model, _scorable_messages(spark, data_dir), keep=["partition", "offset", "Time", "Amount", *features])
    flagged = scored.where("prediction = 1").drop("prediction").withColumnsRenamed({"Time": "time", "Amount": "amount"})
    return Mo.feature_effects(model, flagged, typical, ["partition", "offset"])


def model_score_histogram(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The saved model's fraud probability over scorable topic records, in bands of 0.1."""
    model = saved_model(spark, data_dir, model_path)
    scored = Mo.score(model, _scorable_messages(spark, data_dir), keep=[])
    return scored.groupBy(probability_band("fraud_probability").alias("band")).agg(F.count(F.lit(1)).alias("records"))


def model_probability_drift(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Per hour, how the fraud probabilities of topic records spread over bands, beside those of the hold-out rows."""
    path = model_path or default_model_path(spark, data_dir)
    model = saved_model(spark, data_dir, path)
    timed = _scorable_messages(spark, data_dir).where(F.abs("Time") < float("inf"))
    band = probability_band("fraud_probability").alias("band")
    hour = F.floor(F.col("Time") / 3600).alias("hour")
    found = Mo.score(model, timed, keep=["Time"]).groupBy(hour, band).agg(F.count("*").alias("records"))
    held = holdout_rows(spark, path).groupBy(band).agg(F.count("*").alias("held"))
    # One column per band: every hour then lists all ten, and the hold-out table has one row.
    bands = [i / 10 for i in range(10)]
    in_band = lambda value: F.array(*(F.coalesce(F.sum(F.when(F.col("band") == b, F.col(value))), F.lit(0)) for b in bands))
    held = held.agg(in_band("held").alias("held"), F.sum("held").alias("all_held"))
    hours = found.groupBy("hour").agg(in_band("records").alias("records"), F.sum("records").alias("hour_records"))
    rows = hours.join(F.broadcast(held)).select("*", F.posexplode(F.array(*map(F.lit, bands))).alias("at", "band"))
    records = F.get("records", F.col("at"))
    return rows.select(
        "hour", "band", records.alias("records"), "hour_records",
        (records / F.col("hour_records")).alias("share"),
        F.try_divide(F.get("held", F.col("at")), F.col("all_held")).alias("holdout_share"),
    )


def recover_quarantined_messages(
    spark: SparkSession, data_dir: str, model_path: str | None = None, out: str | None = None
) -> DataFrame:
    """Repair and score quarantined records whose faults are only in how fields were written.

    Under ``out``, ``alert_store`` gets the predicted or labelled fraud among
    them, and ``quarantine`` keeps the records that are still unusable.
    """
    model = saved_model(spark, data_dir, model_path)
    base = out or run_dir(spark, "recover_quarantined_messages")
    M.rejected_records(read_table(spark, data_dir, "txn_messages"), keep=["timestamp"]).write.parquet(f"{base}/rejected")
    rejected = spark.read.parquet(f"{base}/rejected")

    repaired = repair_transactions(rejected, keep=RECORD_ORDER + ["topic"]).where("Time is not null and Amount is not null")
    scored = Mo.score(model, repaired, keep=[*RECORD_ORDER, "topic", "Time", "Amount", "Class"])
    scored.withColumnsRenamed({"Time": "time", "Amount": "amount", "Class": "clazz"}).write.parquet(f"{base}/recovered")
    recovered = spark.read.parquet(f"{base}/recovered")

    store = AlertStore(spark, f"{base}/alert_store", order=RECORD_ORDER)
    store.write_batch(recovered.where("prediction = 1 or clazz = 1"), 0)
    left = rejected.join(recovered, M.RECORD_ID, "left_anti")
    M.quarantine(left).write.parquet(f"{base}/quarantine")
    return recovered.select("partition", "offset", *ALERT_FIELDS)


def _history_alerts(scored: DataFrame) -> DataFrame:
    alerts = scored.where((F.col("prediction") == 1.0) | (F.col("Class") == 1))
    return alerts.select(
        F.col("Time").alias("time"),
        F.col("Amount").alias("amount"),
        "fraud_probability",
        "prediction",
        F.col("Class").cast("double").alias("clazz"),
    )


def flagged_transactions_report(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train, score all usable history, keep one alert per key and list the flagged ones newest first.

    History has no write order, so among alerts sharing a key the one with
    the highest probability holds (a deterministic choice).
    """
    path = model_path or default_model_path(spark, data_dir)
    history = _history(spark, data_dir)
    fitted, _ = train_model(spark, history, path)
    alerts = _history_alerts(Mo.score(fitted.model, history)).where(has_key())
    kept = latest_per_key(alerts, ["time", "amount"], ["fraud_probability", "prediction", "clazz"], ["fraud_probability", "prediction", "clazz"])
    listed = chronological(kept.where(F.col("prediction") == 1.0), ["time", "amount", "fraud_probability"], descending=True)
    return listed.select("pos", "time", "amount", "fraud_probability", high_risk_flag().alias("high_risk"))


def backfill_history_alerts(spark: SparkSession, data_dir: str, model_path: str | None = None, store: str | None = None) -> DataFrame:
    """Score the history in batch and load its alerts into the keyed store, as the stream would.

    Null-key alerts are counted (printed) and skipped; the rest are written
    to the store's write log as one batch and the store is read back
    resolved.  Without a write order, the alert with the highest
    probability holds a shared key.
    """
    model = saved_model(spark, data_dir, model_path)
    alerts = _history_alerts(Mo.score(model, _history(spark, data_dir)))
    store_path = store or run_dir(spark, "backfill_history_alerts") + "/alert_store"
    log = AlertStore(spark, store_path, order=["fraud_probability", "prediction", "clazz"])
    skipped = log.write_batch(alerts, 0)
    print(f"backfill: {skipped} null-key alerts skipped")
    return log.read().select(*ALERT_FIELDS)
