"""Streaming jobs run over the data folder's tables as file-stream sources.

Each job starts its Structured Streaming query over the table's Parquet
file, lets it consume everything available (``availableNow``, or a
processing-time trigger for the dashboard refresh), and returns the table
the sink leaves.  The same builders in ``cardwatch.streaming.queries``
take a Kafka source in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.messages import encode_transactions
from cardwatch.operators.reports import chronological, dashboard_summary
from cardwatch.operators.store import predicted_feed
from cardwatch.plans.alert_jobs import STORE_CTE
from cardwatch.plans.message_jobs import DECODED_CTE, MESSAGE_PARSE_OUTCOMES_SQL
from cardwatch.plans.model_jobs import saved_model, train_model
from cardwatch.schema import ALERT_FIELDS, ALERT_WRITE_SCHEMA, TRANSACTION_FIELDS
from cardwatch.session import run_dir
from cardwatch.sources.tables import read_table
from cardwatch.sources.topic import ANY_AGE, stream_topic, write_topic_files
from cardwatch.streaming import queries as Q
from cardwatch.streaming.alert_store import AlertStore
from cardwatch.streaming.follow_up import followed_frauds, start_follow_up
from cardwatch.streaming.payments import payment_profile, start_payment_summaries
from cardwatch.streaming.record_log import RecordLog

TOPIC_FILE = "txn_messages.parquet"
WRITES_FILE = "alert_writes.parquet"
FILES_PER_BATCH = 500
"""Bounds each micro-batch when a large backlog is waiting."""


def _log_or_empty(spark: SparkSession, path: str, columns: list[str], schema: str) -> DataFrame:
    """The record table at ``path`` projected to ``columns``; empty with ``schema`` before any batch."""
    rows = RecordLog(spark, path).read()
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*columns)


_FIELDS_SCHEMA = ", ".join(f"{c} double" for c in TRANSACTION_FIELDS)


def _topic_stream(spark: SparkSession, data_dir: str, **limits) -> DataFrame:
    # The glob matches the table whether it is one file or a folder of part files.
    return stream_topic(spark, path=f"{data_dir}/{TOPIC_FILE}*", **{"max_files_per_trigger": FILES_PER_BATCH, **limits})


def _writes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    reader = spark.readStream.schema(ALERT_WRITE_SCHEMA).option("maxFilesPerTrigger", FILES_PER_BATCH).option("maxFileAge", ANY_AGE)
    return reader.parquet(f"{data_dir}/{WRITES_FILE}*")


def score_transaction_stream(spark: SparkSession, data_dir: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Score the topic as a stream with the saved model into the keyed alert store; return the store."""
    model = saved_model(spark, data_dir, model_path)
    base = out or run_dir(spark, "score_transaction_stream")
    q = Q.start_alert_scoring(_topic_stream(spark, data_dir), model, f"{base}/alert_store", f"{base}/checkpoint")
    q.awaitTermination()
    return AlertStore(spark, f"{base}/alert_store", order=Q.RECORD_ORDER).read().select(*ALERT_FIELDS)


def account_for_stream_records(spark: SparkSession, data_dir: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Score the topic into the alert store and tell what became of every record, and of the labelled fraud."""
    base = out or run_dir(spark, "account_for_stream_records")
    score_transaction_stream(spark, data_dir, model_path, base)
    return Q.record_accounts(spark, f"{base}/alert_store")


def live_payment_profile(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Hourly percentiles of amounts and distinct transaction keys, from summaries that the stream keeps."""
    base = out or run_dir(spark, "live_payment_profile")
    start_payment_summaries(_topic_stream(spark, data_dir), f"{base}/summaries", f"{base}/checkpoint").awaitTermination()
    return payment_profile(spark, f"{base}/summaries")


def follow_up_fraud_alerts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each labelled fraud on the topic with the first alert written for it within six hours, or none."""
    base = out or run_dir(spark, "follow_up_fraud_alerts")
    q = start_follow_up(_topic_stream(spark, data_dir), _writes_stream(spark, data_dir), f"{base}/frauds", f"{base}/checkpoint")
    q.awaitTermination()
    return followed_frauds(spark, f"{base}/frauds").drop("topic")


def stream_upsert_alert_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the alert writes as a stream to the keyed store; return the final store."""
    base = out or run_dir(spark, "stream_upsert_alert_store")
    q = Q.start_alert_upserts(_writes_stream(spark, data_dir), f"{base}/alert_store", f"{base}/checkpoint")
    q.awaitTermination()
    return AlertStore(spark, f"{base}/alert_store", order=Q.WRITE_ORDER).read().select(*ALERT_FIELDS)


def refresh_dashboard_stream(spark: SparkSession, data_dir: str, out: str | None = None, every: str = "3 seconds") -> DataFrame:
    """Refresh the dashboard figures at most every ``every`` while writes stream in; return the last figures."""
    base = out or run_dir(spark, "refresh_dashboard_stream")
    q = Q.start_dashboard_refresh(
        _writes_stream(spark, data_dir), f"{base}/alert_store", f"{base}/figures", f"{base}/checkpoint", every=every
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return Q.latest_figures(spark, f"{base}/figures")


def stream_decode_to_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Continuously parse topic records into a typed table (each record once); return the table."""
    base = out or run_dir(spark, "stream_decode_to_table")
    q = Q.start_decode_to_table(_topic_stream(spark, data_dir), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint")
    q.awaitTermination()
    return _log_or_empty(spark, f"{base}/table", ["partition", "offset", *TRANSACTION_FIELDS], f"partition int, offset bigint, {_FIELDS_SCHEMA}")


def stream_message_quality_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running counts of distinct topic records per parse outcome; return the totals."""
    base = out or run_dir(spark, "stream_message_quality_counts")
    q = Q.start_quality_counts(_topic_stream(spark, data_dir), f"{base}/seen", f"{base}/counts", f"{base}/checkpoint")
    q.awaitTermination()
    return Q.running_counts(spark, f"{base}/counts")


def stream_score_messages(spark: SparkSession, data_dir: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Score every scorable record as it streams in, with the model loaded once at start."""
    model = saved_model(spark, data_dir, model_path)
    base = out or run_dir(spark, "stream_score_messages")
    q = Q.start_record_scoring(_topic_stream(spark, data_dir), model, f"{base}/scored", f"{base}/checkpoint")
    q.awaitTermination()
    return _log_or_empty(
        spark,
        f"{base}/scored",
        ["partition", "offset", "Time", "Amount", "Class", "fraud_probability", "prediction"],
        "partition int, offset bigint, Time double, Amount double, Class double, fraud_probability double, prediction double",
    )


def stream_alert_candidates(spark: SparkSession, data_dir: str, model_path: str | None = None, out: str | None = None) -> DataFrame:
    """Stream the alert candidates (predicted or labelled fraud) projected to the alert fields."""
    model = saved_model(spark, data_dir, model_path)
    base = out or run_dir(spark, "stream_alert_candidates")
    q = Q.start_record_scoring(_topic_stream(spark, data_dir), model, f"{base}/alerts", f"{base}/checkpoint", alerts_only=True)
    q.awaitTermination()
    return _log_or_empty(
        spark,
        f"{base}/alerts",
        ["partition", "offset", *ALERT_FIELDS],
        "partition int, offset bigint, " + ", ".join(f"{c} double" for c in ALERT_FIELDS),
    )


def replay_history_to_topic(spark: SparkSession, data_dir: str, out: str | None = None, topic: str = "transactions") -> DataFrame:
    """Publish every history row as one keyless JSON message to the file transport.

    Returns the published ``(key, value)`` messages, read back from the
    topic folder.
    """
    path = out or run_dir(spark, "replay_history_to_topic") + "/topic"
    write_topic_files(encode_transactions(read_table(spark, data_dir, "txn_history")), path, topic)
    return spark.read.parquet(path).select("key", "value")


def end_to_end_fraud_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Train, replay history into a topic, score the topic stream into the store, export feed and figures.

    The stream reads the given topic's records and the replayed history
    together.  Returns one row: training sizes and AUC, messages
    published, alerts stored, the exported feed's length and the five
    dashboard figures.
    """
    base = out or run_dir(spark, "end_to_end_fraud_run")
    history = read_table(spark, data_dir, "txn_history")
    fitted, trained = train_model(spark, history, f"{base}/fraud_model")
    replay = f"{base}/replayed_topic"
    write_topic_files(encode_transactions(history), replay, "replayed-history")
    model = saved_model(spark, data_dir, f"{base}/fraud_model")
    records = _topic_stream(spark, data_dir).unionByName(stream_topic(spark, path=replay))
    q = Q.start_alert_scoring(records, model, f"{base}/alert_store", f"{base}/checkpoint", preview_rows=0)
    q.awaitTermination()
    store = AlertStore(spark, f"{base}/alert_store", order=Q.RECORD_ORDER).read().select(*ALERT_FIELDS)
    feed = predicted_feed(store)
    listed = chronological(feed)
    listed.drop("pos").write.mode("overwrite").option("ignoreNullFields", "false").json(f"{base}/feed_json")
    figures = dashboard_summary(feed)
    published = spark.read.parquet(replay).agg(F.count(F.lit(1)).alias("published"))
    stored = store.agg(F.count(F.lit(1)).alias("alerts_stored"))
    exported = spark.read.json(f"{base}/feed_json").agg(F.count(F.lit(1)).alias("feed_rows"))
    one = F.lit(1).alias("_k")
    parts = [trained, published, stored, exported, figures]
    row = parts[0].select("*", one)
    for p in parts[1:]:
        row = row.join(p.select("*", one), "_k")
    return row.drop("_k")


# Reference SQL for the stream jobs whose final table is fixed by the input.
STREAM_UPSERT_ALERT_STORE_SQL = "WITH " + STORE_CTE + "SELECT time, amount, fraud_probability, prediction, clazz FROM store"

STREAM_DECODE_TO_TABLE_SQL = (
    "WITH " + DECODED_CTE + "SELECT partition, \"offset\", " + ", ".join(f'"{n}"' for n in TRANSACTION_FIELDS) + " FROM out WHERE is_obj"
)

STREAM_MESSAGE_QUALITY_COUNTS_SQL = MESSAGE_PARSE_OUTCOMES_SQL

FOLLOW_UP_FRAUD_ALERTS_SQL = "WITH " + DECODED_CTE + """
SELECT partition, "offset", "Time" AS time, "Amount" AS amount, timestamp AS sent_at,
       (SELECT min(write_ts) FROM alert_writes w WHERE w.time = o."Time" AND w.amount = o."Amount"
        AND w.write_ts BETWEEN o.timestamp AND o.timestamp + INTERVAL 6 HOUR) AS alerted_at
FROM out o WHERE outcome = 'scorable' AND "Class" = 1"""
