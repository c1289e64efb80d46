"""The streaming queries: scoring, alert upserts, dashboard refresh, decoding and quality counts.

Each builder takes a streaming DataFrame of source rows and the sink
locations, and returns a started ``StreamingQuery``.  Every query keeps a
checkpoint, so a restart resumes from the last committed micro-batch; the
sinks are idempotent per ``batch_id`` so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.messages import decode_transactions, record_outcome, scorable
from cardwatch.operators import model as Mo
from cardwatch.operators.reports import dashboard_summary
from cardwatch.operators.store import has_key, predicted_feed
from cardwatch.schema import ALERT_FIELDS, OUTCOMES, TRANSACTION_FIELDS
from cardwatch.session import with_settings
from cardwatch.sources.tables import read_if_written
from cardwatch.sources.topic import RECORD_ID
from cardwatch.streaming.alert_store import RECORD_ORDER, AlertStore
from cardwatch.streaming.record_log import RecordLog

# What a stream must remember is kept on disk, with copies in the checkpoint.
_STATE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.allowFAllocate": "false",
}

# Order of writes in the alert write log.
WRITE_ORDER = ["write_ts", "write_id"]


def start_batches(df: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``handler``, by default until all that is there is read."""
    writer = df.writeStream.foreachBatch(handler).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    with with_settings(df.sparkSession, STATE_ON_DISK):
        return writer.start()


def distinct_decoded(records: DataFrame, where: Column | None = None) -> DataFrame:
    """Each record of a stream once, decoded, however often and in whichever batch it is delivered.

    The stream's state holds the ids of all records seen, or of those that meet
    ``where``.  Values are decoded first, so that raw payloads aren't shuffled.
    """
    decoded = decode_transactions(records, keep=[*RECORD_ID, "timestamp"])
    return (decoded if where is None else decoded.where(where)).dropDuplicates(RECORD_ID)


def append_metrics(spark: SparkSession, path: str, batch_id: int, values: dict) -> None:
    """Write down some figures of one micro-batch; a batch that is run again replaces its own."""
    cols = ", ".join(f"{k} bigint" for k in values)
    row = spark.createDataFrame([(int(batch_id), *[int(v) for v in values.values()])], f"batch_id bigint, {cols}")
    row.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


def alert_candidates(decoded: DataFrame, model: PipelineModel) -> DataFrame:
    """Score decoded records and keep predicted or labelled fraud, projected to alert fields.

    The record's identity and create time are kept to order writes to the keyed store.
    """
    scored = Mo.score(model, decoded, keep=[*RECORD_ID, "timestamp", "Time", "Amount", "Class"])
    alerts = scored.where((F.col("prediction") == 1.0) | (F.col("Class") == 1.0))
    return alerts.select(
        *RECORD_ID,
        "timestamp",
        F.col("Time").alias("time"),
        F.col("Amount").alias("amount"),
        "fraud_probability",
        "prediction",
        F.col("Class").alias("clazz"),
    )


def start_alert_scoring(
    records: DataFrame,
    model: PipelineModel,
    store_path: str,
    checkpoint: str,
    preview_rows: int = 20,
    trigger: dict | None = None,
    name: str | None = None,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Score the topic stream and upsert alerts into the keyed store at ``store_path``.

    Per micro-batch: print up to ``preview_rows`` alerts when there are any,
    record those with a key in the store's write log, and write down what became of
    the batch's records (see ``record_accounts``).  The last alert per (time,
    amount) by record time, partition and offset holds.  A record that is delivered
    again, in whichever batch, is left out by the stream's state.  The model is
    loaded once, by the caller, before the stream starts.
    """
    spark = records.sparkSession
    store = AlertStore(spark, store_path, order=RECORD_ORDER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        alerts = alert_candidates(batch, model).persist()
        try:
            if preview_rows and not alerts.isEmpty():
                alerts.select(*ALERT_FIELDS).show(preview_rows, truncate=False)
            store.write_batch(alerts, batch_id)
            append_metrics(spark, f"{store_path}/metrics", batch_id, _batch_accounts(batch, alerts))
            _maybe_compact(store, batch_id, compact_every)
        finally:
            alerts.unpersist()
            batch.unpersist()

    return start_batches(distinct_decoded(records.select(*RECORD_ID, "timestamp", "value")), handle, checkpoint, trigger, name)


def _batch_accounts(batch: DataFrame, alerts: DataFrame) -> dict[str, int]:
    """How many of a batch's records were unscorable, alerts without a key and alerts with one, and the fraud among them."""
    fraud, unusable = F.col("Class") == 1, ~scorable()
    read = batch.agg(
        F.count("*").alias("records"), F.count_if(unusable).alias("unscorable"), F.count_if(unusable & fraud).alias("unscorable_fraud")
    )
    fraud = F.col("clazz") == 1
    found = alerts.agg(
        F.count_if(~has_key()).alias("null_key_alerts"), F.count_if(~has_key() & fraud).alias("null_key_fraud"),
        F.count_if(has_key()).alias("keyed_alerts"), F.count_if(has_key() & fraud).alias("keyed_fraud"),
    )
    return read.first().asDict() | found.first().asDict()


def record_accounts(spark: SparkSession, store_path: str) -> DataFrame:
    """What became of every record that ``start_alert_scoring`` read: outcome, records, labelled_fraud.

    ``unscorable``: a feature is missing.  ``cleared``: no alert.  ``null_key``: an
    alert that the store can't hold.  ``stored``: it holds its key's row in the store.
    ``overwritten``: a later alert took its key.
    """
    batches = read_if_written(spark, f"{store_path}/metrics")
    names = ["records", "unscorable", "unscorable_fraud", "null_key_alerts", "null_key_fraud", "keyed_alerts", "keyed_fraud"]
    total = batches.agg(*(F.sum(n).alias(n) for n in names)).first().asDict() if batches is not None else dict.fromkeys(names, 0)
    store = AlertStore(spark, store_path, order=RECORD_ORDER).read()
    stored, stored_fraud = store.agg(F.count("*"), F.count_if(F.col("clazz") == 1)).first()
    rows = [
        ("unscorable", total["unscorable"], total["unscorable_fraud"]),
        ("cleared", total["records"] - total["unscorable"] - total["null_key_alerts"] - total["keyed_alerts"], 0),
        ("null_key", total["null_key_alerts"], total["null_key_fraud"]),
        ("stored", stored, stored_fraud),
        ("overwritten", total["keyed_alerts"] - stored, total["keyed_fraud"] - stored_fraud),
    ]
    return spark.createDataFrame(rows, "outcome string, records bigint, labelled_fraud bigint")


def _maybe_compact(store: AlertStore, batch_id: int, every: int | None) -> None:
    # Fold the log into a new snapshot version every ``every`` batches, so
    # reads of the store scan one snapshot plus fewer than ``every`` batches.
    if every and (int(batch_id) + 1) % every == 0:
        store.compact(int(batch_id))


def start_alert_upserts(
    writes: DataFrame,
    store_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Apply a stream of alert writes to the keyed store; null-key writes are dropped and counted."""
    spark = writes.sparkSession
    store = AlertStore(spark, store_path, order=WRITE_ORDER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        skipped = store.write_batch(batch, batch_id)
        append_metrics(spark, f"{store_path}/metrics", batch_id, {"null_key_writes": skipped})
        _maybe_compact(store, batch_id, compact_every)

    return start_batches(writes, handle, checkpoint, trigger, name)


def start_dashboard_refresh(
    writes: DataFrame,
    store_path: str,
    figures_path: str,
    checkpoint: str,
    every: str = "3 seconds",
    name: str | None = None,
    compact_every: int | None = 50,
) -> StreamingQuery:
    """Keep the dashboard figures current while alert writes stream in.

    A processing-time trigger runs at most one micro-batch per ``every``,
    and only when new writes arrived.  Each batch is upserted into the
    store, then the five figures are recomputed from the whole resolved
    store (never updated incrementally: an overwrite can lower a count or
    a maximum) and written with the refresh time under ``batch_id=N``.
    """
    spark = writes.sparkSession
    store = AlertStore(spark, store_path, order=WRITE_ORDER)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, batch_id)
        _maybe_compact(store, batch_id, compact_every)
        figures = dashboard_summary(predicted_feed(store.read())).withColumn("refreshed_at", F.current_timestamp())
        figures.write.mode("overwrite").parquet(f"{figures_path}/batch_id={int(batch_id)}")

    return start_batches(writes, handle, checkpoint, {"processingTime": every}, name)


def latest_figures(spark: SparkSession, figures_path: str) -> DataFrame:
    """The figures of the latest refresh; the empty-feed figures if no write has arrived yet."""
    figs = read_if_written(spark, figures_path)
    if figs is None:
        empty = spark.createDataFrame([], ", ".join(f"{c} double" for c in ALERT_FIELDS))
        return dashboard_summary(empty).withColumn("refreshed_at", F.current_timestamp())
    return figs.orderBy(F.col("batch_id").desc()).limit(1).drop("batch_id")


def start_decode_to_table(
    records: DataFrame, table_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Parse topic records into a typed table; tombstones and non-objects go to quarantine.

    Each record is stored once, whether delivered twice or replayed after
    a restart.
    """
    spark = records.sparkSession
    table = RecordLog(spark, table_path)
    quarantine = RecordLog(spark, quarantine_path)
    def handle(raw: DataFrame, batch_id: int) -> None:
        batch = decode_transactions(raw, keep=[*RECORD_ID, "value"]).persist()
        try:
            table.write_new(batch.where("is_object").select(*RECORD_ID, *TRANSACTION_FIELDS), batch_id)
            quarantine.write_new(
                batch.where(~F.col("is_object")).select(
                    *RECORD_ID,
                    F.when(F.col("value_is_null"), "tombstone").otherwise("not_object").alias("reason"),
                    F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
                ),
                batch_id,
            )
        finally:
            batch.unpersist()

    return start_batches(records.select(*RECORD_ID, "value"), handle, checkpoint, trigger, name)


def start_quality_counts(records: DataFrame, seen_path: str, counts_path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Running counts of distinct records per outcome.

    Each batch stores its new record keys (with their outcome) once and
    writes that batch's counts per outcome; the running totals are the sum
    of the per-batch counts, so a restart resumes them.
    """
    spark = records.sparkSession
    seen = RecordLog(spark, seen_path)
    def handle(raw: DataFrame, batch_id: int) -> None:
        decoded = decode_transactions(raw, keep=list(RECORD_ID)).withColumn("outcome", record_outcome())
        new = seen.write_new(decoded.select(*RECORD_ID, "outcome"), batch_id)
        counts = new.groupBy("outcome").agg(F.count(F.lit(1)).alias("records")).withColumn("batch_id", F.lit(int(batch_id)))
        counts.write.mode("overwrite").parquet(f"{counts_path}/batch_id={int(batch_id)}")

    return start_batches(records.select(*RECORD_ID, "value"), handle, checkpoint, trigger, name)


def running_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Totals per outcome over all batches so far, all five outcomes listed."""
    outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    counts = read_if_written(spark, counts_path)
    if counts is None:
        counts = spark.createDataFrame([], "outcome string, records bigint")
    totals = counts.groupBy("outcome").agg(F.sum("records").alias("records"))
    return outcomes.join(totals, "outcome", "left").select("outcome", F.coalesce("records", F.lit(0)).cast("long").alias("records"))


def start_record_scoring(
    records: DataFrame, model: PipelineModel, table_path: str, checkpoint: str, alerts_only: bool = False, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Score every scorable record into a table that stores each record once.

    With ``alerts_only`` only alert candidates (predicted or labelled
    fraud) are kept, projected to the alert fields, null keys included.
    """
    spark = records.sparkSession
    table = RecordLog(spark, table_path)

    def handle(raw: DataFrame, batch_id: int) -> None:
        batch = raw
        if alerts_only:
            decoded = decode_transactions(batch, keep=[*RECORD_ID, "timestamp"])
            scored = alert_candidates(decoded, model).drop("timestamp")
        else:
            decoded = decode_transactions(batch, keep=list(RECORD_ID))
            scored = Mo.score(model, decoded, keep=[*RECORD_ID, "Time", "Amount", "Class"])
        table.write_new(scored, batch_id)

    return start_batches(records.select(*RECORD_ID, "timestamp", "value"), handle, checkpoint, trigger, name)
