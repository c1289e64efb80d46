"""Jobs over the alert write log: the resolved store, the feed and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import reports
from cardwatch.operators.store import null_key_writes as _null_key_writes
from cardwatch.operators.store import predicted_feed, resolve_store, store_versions
from cardwatch.session import run_dir
from cardwatch.sources.external_store import read_alerts, send_alerts
from cardwatch.sources.tables import read_table

# Reference SQL shared by the store-based queries: the store a write log leaves.
STORE_CTE = """
store AS (
  SELECT time, amount, fraud_probability, prediction, clazz, write_id, write_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY time, amount ORDER BY write_ts DESC, write_id DESC) AS rn
    FROM alert_writes WHERE time IS NOT NULL AND amount IS NOT NULL) WHERE rn = 1),
feed AS (SELECT * FROM store WHERE prediction = 1)
"""


def _writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_writes")


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_store(_writes(spark, data_dir))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return predicted_feed(_store(spark, data_dir))


RESOLVED_STORE_SQL = "WITH " + STORE_CTE + "SELECT time, amount, fraud_probability, prediction, clazz, write_id, write_ts FROM store"


def resolve_alert_store(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Resolve the alert write log into the keyed store and write it as a snapshot.

    Null-key writes are ignored; per (time, amount) the write with the
    greatest ``write_ts`` (then ``write_id``) holds.  The snapshot goes to
    ``out`` (a fresh run folder by default) and is read back, so callers
    start from the written table rather than the log.
    """
    store = resolve_store(
        _writes(spark, data_dir),
        keep=["fraud_probability", "prediction", "clazz", "write_id", "write_ts"],
    )
    out = out or run_dir(spark, "resolve_alert_store") + "/store"
    store.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


NULL_KEY_WRITES_SQL = "SELECT * FROM alert_writes WHERE time IS NULL OR amount IS NULL"


def null_key_writes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Quarantine writes whose key is incomplete into a table of their own."""
    bad = _null_key_writes(_writes(spark, data_dir))
    out = out or run_dir(spark, "null_key_writes") + "/quarantine"
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


FRAUD_DASHBOARD_SUMMARY_SQL = "WITH " + STORE_CTE + """
SELECT count(*)::BIGINT AS total, avg(fraud_probability) AS avg_probability, avg(amount) AS avg_amount,
       greatest(coalesce(max(amount), 0), 0)::DOUBLE AS max_amount, greatest(coalesce(max(time), 0), 0)::DOUBLE AS last_time
FROM feed"""


def fraud_dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's five figures over the predicted-fraud feed."""
    return reports.dashboard_summary(_feed(spark, data_dir))


EXPORT_FRAUD_FEED_SQL = "WITH " + STORE_CTE + """
SELECT row_number() OVER (ORDER BY time, amount)::BIGINT AS pos, time, amount, fraud_probability, prediction, clazz FROM feed"""


def export_fraud_feed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the feed oldest first as JSON lines, one object per alert with the five store fields.

    Null fields are written as JSON null.  Returns the exported rows with
    their 1-based ``pos``.
    """
    listed = reports.chronological(_feed(spark, data_dir))
    out = out or run_dir(spark, "export_fraud_feed") + "/feed_json"
    # The listed rows are in order already, and part files are numbered in that order.
    listed.drop("pos").write.mode("overwrite").option("ignoreNullFields", "false").json(out)
    return listed


RECENT_ALERTS_TABLE_SQL = "WITH " + STORE_CTE + """
SELECT row_number() OVER (ORDER BY time DESC, amount DESC)::BIGINT AS pos, time, amount,
       CASE WHEN fraud_probability IS NULL THEN NULL ELSE printf('%.3f', round(fraud_probability::DECIMAL(38,18), 3)) END AS probability_text,
       coalesce(fraud_probability > 0.8, false) AS high_risk
FROM feed"""


def recent_alerts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard table: feed newest first, display probability and high-risk flag."""
    return reports.recent_alerts(_feed(spark, data_dir))


PROBABILITY_SERIES_SQL = "WITH " + STORE_CTE + """
SELECT row_number() OVER (ORDER BY time, amount)::BIGINT AS pos, time, fraud_probability FROM feed"""


def probability_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability chart series: one point per feed row, in time order."""
    return reports.probability_series(_feed(spark, data_dir))


HIGH_RISK_ALERTS_SQL = "WITH " + STORE_CTE + """
SELECT time, amount, fraud_probability, clazz FROM feed WHERE fraud_probability > 0.8"""


def high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed alerts with probability strictly above 0.8."""
    return reports.high_risk_alerts(_feed(spark, data_dir))


MISSED_FRAUD_ALERTS_SQL = "WITH " + STORE_CTE + """
SELECT row_number() OVER (ORDER BY time, amount)::BIGINT AS pos, time, amount, fraud_probability
FROM store WHERE prediction = 0 AND clazz = 1"""


def missed_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts labelled fraud that the model did not predict, oldest first."""
    missed = _store(spark, data_dir).where((F.col("prediction") == 0.0) & (F.col("clazz") == 1.0))
    return reports.chronological(missed, ["time", "amount", "fraud_probability"])


LABELLED_FRAUD_FEED_SQL = "WITH " + STORE_CTE + """
SELECT row_number() OVER (ORDER BY time, amount)::BIGINT AS pos, time, amount, fraud_probability, prediction, clazz
FROM store WHERE clazz = 1"""


def labelled_fraud_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts labelled fraud, whatever the prediction, oldest first."""
    return reports.chronological(_store(spark, data_dir).where(F.col("clazz") == 1.0))


ALERT_OUTCOME_COUNTS_SQL = "WITH " + STORE_CTE + """,
o AS (SELECT CASE WHEN prediction = 1 AND clazz = 1 THEN 'true_positive'
                  WHEN prediction = 1 AND clazz = 0 THEN 'false_positive'
                  WHEN prediction = 0 AND clazz = 1 THEN 'missed_fraud'
                  WHEN prediction = 1 AND clazz IS NULL THEN 'unlabelled_positive'
                  ELSE 'other' END AS outcome FROM store),
names AS (SELECT * FROM (VALUES ('true_positive'), ('false_positive'), ('missed_fraud'), ('unlabelled_positive'), ('other')) t(outcome))
SELECT names.outcome, (SELECT count(*) FROM o WHERE o.outcome = names.outcome)::BIGINT AS rows FROM names"""


def alert_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts by prediction against label, all five outcomes present."""
    return reports.outcome_counts(_store(spark, data_dir))


ALERT_PROBABILITY_BANDS_SQL = "WITH " + STORE_CTE + """,
b AS (SELECT CASE WHEN fraud_probability >= 0.9 THEN 0.9 WHEN fraud_probability >= 0.8 THEN 0.8
                  WHEN fraud_probability >= 0.7 THEN 0.7 WHEN fraud_probability >= 0.6 THEN 0.6
                  WHEN fraud_probability >= 0.5 THEN 0.5 WHEN fraud_probability >= 0.4 THEN 0.4
                  WHEN fraud_probability >= 0.3 THEN 0.3 WHEN fraud_probability >= 0.2 THEN 0.2
                  WHEN fraud_probability >= 0.1 THEN 0.1 WHEN fraud_probability >= 0.0 THEN 0.0 END::DOUBLE AS band, *
      FROM feed)
SELECT band, count(*)::BIGINT AS rows, count(*) FILTER (WHERE clazz = 1)::BIGINT AS labelled_fraud, avg(amount) AS avg_amount
FROM b GROUP BY band"""


def alert_probability_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of feed alerts by probability band of 0.1."""
    return reports.probability_bands(_feed(spark, data_dir))


ALERT_THRESHOLD_SWEEP_SQL = "WITH " + STORE_CTE + """,
t AS (SELECT unnest([0.50, 0.55, 0.60, 0.65, 0.70, 0.75, 0.80, 0.85, 0.90, 0.95])::DOUBLE AS threshold),
s AS (SELECT * FROM store WHERE fraud_probability IS NOT NULL)
SELECT threshold,
  (SELECT count(*) FROM s WHERE fraud_probability > threshold)::BIGINT AS flagged,
  (SELECT count(*) FROM s WHERE fraud_probability > threshold AND clazz = 1)::BIGINT AS flagged_fraud,
  (SELECT count(*) FROM s WHERE fraud_probability > threshold AND clazz = 0)::BIGINT AS flagged_genuine,
  (SELECT count(*) FROM s WHERE fraud_probability <= threshold AND clazz = 1)::BIGINT AS missed_fraud
FROM t"""


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert volume and labelled outcomes as the threshold rises from 0.50 to 0.95."""
    return reports.threshold_sweep(_store(spark, data_dir))


HOURLY_FEED_SUMMARY_SQL = "WITH " + STORE_CTE + """
SELECT floor(time / 3600)::BIGINT AS hour, count(*)::BIGINT AS rows, avg(fraud_probability) AS avg_probability,
       max(amount) AS max_amount, count(*) FILTER (WHERE fraud_probability > 0.8)::BIGINT AS high_risk
FROM feed GROUP BY 1"""


def hourly_feed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted-fraud feed summarised per hour of the capture window."""
    return reports.hourly_summary(_feed(spark, data_dir))


FEED_DROPPED_BY_OVERWRITE_SQL = "WITH " + STORE_CTE + """,
lp AS (SELECT time, amount, fraud_probability AS last_positive_probability FROM (
   SELECT *, row_number() OVER (PARTITION BY time, amount ORDER BY write_ts DESC, write_id DESC) AS rn
   FROM alert_writes WHERE time IS NOT NULL AND amount IS NOT NULL AND prediction = 1) WHERE rn = 1)
SELECT s.time, s.amount, lp.last_positive_probability, s.fraud_probability AS stored_probability, s.clazz AS stored_clazz
FROM store s JOIN lp ON s.time = lp.time AND s.amount = lp.amount WHERE s.prediction = 0"""


def feed_dropped_by_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys once in the feed that a later write with prediction 0 removed."""
    return reports.dropped_by_overwrite(_writes(spark, data_dir))


KEY_COLLISION_REPORT_SQL = "WITH " + STORE_CTE + """,
k AS (SELECT time, amount, count(*)::BIGINT AS writes, count(DISTINCT batch_id)::BIGINT AS batches,
             min(write_ts) AS first_write_ts, max(write_ts) AS last_write_ts
      FROM alert_writes WHERE time IS NOT NULL AND amount IS NOT NULL GROUP BY time, amount HAVING count(*) >= 2)
SELECT k.*, s.prediction AS stored_prediction FROM k JOIN store s ON k.time = s.time AND k.amount = s.amount"""


def key_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert keys written more than once, where different transactions collapse onto one key."""
    return reports.key_collisions(_writes(spark, data_dir))


ALERT_BATCH_STATS_SQL = """
WITH w AS (SELECT * FROM alert_writes WHERE time IS NOT NULL AND amount IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY time, amount ORDER BY write_ts, write_id) AS rn FROM w)
SELECT batch_id, count(*)::BIGINT AS writes, count(*) FILTER (WHERE rn = 1)::BIGINT AS new_keys,
       count(*) FILTER (WHERE rn > 1)::BIGINT AS overwrites, count(*) FILTER (WHERE prediction = 1)::BIGINT AS predicted
FROM r GROUP BY batch_id"""


def alert_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: writes, keys seen for the first time, overwrites and predicted fraud."""
    return reports.batch_stats(_writes(spark, data_dir))


REWRITTEN_BATCHES_SQL = """
WITH t AS (SELECT batch_id, count(*) AS c, min(write_ts) AS f, max(write_ts) AS l FROM alert_writes
           GROUP BY batch_id, time, amount, fraud_probability, prediction, clazz)
SELECT batch_id, sum(c)::BIGINT AS writes, count(*)::BIGINT AS distinct_rows, min(f) AS first_write_ts, max(l) AS last_write_ts
FROM t GROUP BY batch_id HAVING sum(c) > count(*)"""


def rewritten_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches written to the store more than once, as after a restart."""
    return reports.rewritten_batches(_writes(spark, data_dir))


EXTERNAL_ALERTS_SQL = "WITH " + STORE_CTE + "SELECT time, amount, fraud_probability, prediction, clazz FROM store"


def sync_external_alert_store(
    spark: SparkSession,
    data_dir: str,
    format: str = "parquet",
    write_options: dict[str, str] | None = None,
    read_options: dict[str, str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write the resolved alerts to an external store by format name and options, and read its table back."""
    if write_options is None:
        write_options = {"path": run_dir(spark, "sync_external_alert_store") + "/alerts"}
    skipped = send_alerts(read_table(spark, data_dir, "alert_writes"), format, write_options, mode)
    print(f"external store: {skipped} null-key writes left out")
    return read_alerts(spark, format, write_options if read_options is None else read_options)


ALERT_STORE_HISTORY_SQL = """
WITH w AS (SELECT *, {'p': fraud_probability, 'd': prediction, 'c': clazz} AS state FROM alert_writes
           WHERE time IS NOT NULL AND amount IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY time, amount, write_ts ORDER BY write_id DESC) = 1),
s AS (SELECT * FROM w WINDOW k AS (PARTITION BY time, amount ORDER BY write_ts)
      QUALIFY row_number() OVER k = 1 OR state IS DISTINCT FROM lag(state) OVER k)
SELECT time, amount, row_number() OVER k AS version, write_ts AS valid_from, lead(write_ts) OVER k AS valid_to,
       fraud_probability, prediction, clazz
FROM s WINDOW k AS (PARTITION BY time, amount ORDER BY write_ts)"""


def alert_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version each alert has had and when it held, so that the store can be read as of any moment."""
    return store_versions(read_table(spark, data_dir, "alert_writes"))
