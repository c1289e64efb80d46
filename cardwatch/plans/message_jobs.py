"""Jobs over the transaction topic: reading, decoding and input-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import messages as M
from cardwatch.schema import FEATURES, TRANSACTION_FIELDS
from cardwatch.session import run_dir
from cardwatch.sources.tables import read_table
from cardwatch.sources.topic import distinct_records


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_messages")


def _field_sql(name: str) -> str:
    j = f"json_extract(otxt, '$.\"{name}\"')"
    return (
        f"CASE WHEN NOT is_obj THEN NULL "
        f"WHEN json_type({j}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(otxt, '$.\"{name}\"')::DOUBLE "
        f"WHEN json_type({j}) = 'VARCHAR' AND json_extract_string(otxt, '$.\"{name}\"') = 'NaN' THEN 'NaN'::DOUBLE "
        f"END AS \"{name}\""
    )


# Reference SQL: the distinct records of the topic decoded by the scorer's rules,
# with the outcome of each record.
DECODED_CTE = (
    """
recs AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM txn_messages),
txt AS (SELECT partition, "offset", timestamp, value, value IS NULL AS is_null,
               CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS txt FROM recs),
valid AS (SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN txt ELSE 'null' END AS vtxt FROM txt),
obj AS (SELECT *, json_type(vtxt) = 'OBJECT' AS is_obj,
               CASE WHEN json_type(vtxt) = 'OBJECT' THEN vtxt ELSE '{}' END AS otxt FROM valid),
dec AS (SELECT partition, "offset", timestamp, value, is_null, is_obj, """
    + ", ".join(_field_sql(n) for n in TRANSACTION_FIELDS)
    + """ FROM obj),
out AS (SELECT *, CASE WHEN is_null THEN 'tombstone' WHEN NOT is_obj THEN 'not_object'
        WHEN """
    + " OR ".join(f'"{f}" IS NULL OR "{f}"::VARCHAR IN (\'nan\', \'-nan\')' for f in FEATURES)
    + """ THEN 'invalid_features'
        WHEN "Time" IS NULL OR "Amount" IS NULL THEN 'null_key' ELSE 'scorable' END AS outcome FROM dec)
"""
)

READ_MESSAGE_TOPIC_SQL = """
SELECT DISTINCT ON (partition, "offset") partition, "offset", timestamp, value FROM txn_messages"""


def read_message_topic(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """The topic's records once each, as the scorer's source delivers them.

    ``topic`` keeps one topic (all topics when None); a record delivered
    twice is one record; tombstones are kept.
    """
    records = _records(spark, data_dir)
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    return distinct_records(records.select("topic", "partition", "offset", "timestamp", "value")).select(
        "partition", "offset", "timestamp", "value"
    )


DECODE_TRANSACTION_MESSAGES_SQL = "WITH " + DECODED_CTE + "SELECT partition, \"offset\", " + ", ".join(
    f'"{n}"' for n in TRANSACTION_FIELDS
) + " FROM out"


def decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct record parsed into the 31 transaction fields (junk gives all nulls)."""
    return M.decoded_records(_records(spark, data_dir)).select("partition", "offset", *TRANSACTION_FIELDS)


MESSAGE_PARSE_OUTCOMES_SQL = "WITH " + DECODED_CTE + """,
names AS (SELECT * FROM (VALUES ('tombstone'), ('not_object'), ('invalid_features'), ('null_key'), ('scorable')) t(outcome))
SELECT names.outcome, (SELECT count(*) FROM out WHERE out.outcome = names.outcome)::BIGINT AS records FROM names"""


def message_parse_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records per parse and validation outcome."""
    return M.outcome_counts(M.decoded_records(_records(spark, data_dir)))


QUARANTINE_BAD_MESSAGES_SQL = "WITH " + DECODED_CTE + """
SELECT partition, "offset", outcome AS reason, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value_text
FROM out WHERE outcome <> 'scorable'"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Set aside every record that cannot be scored or stored, with the reason, as a table."""
    bad = M.quarantine(M.rejected_records(_records(spark, data_dir)))
    out = out or run_dir(spark, "quarantine_bad_messages") + "/quarantine"
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


COLLAPSE_PRODUCER_RETRIES_SQL = """
WITH recs AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM txn_messages WHERE value IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn,
             count(*) OVER (PARTITION BY value) AS copies FROM recs)
SELECT partition AS first_partition, "offset" AS first_offset, copies::BIGINT AS copies, value FROM r WHERE rn = 1"""


def collapse_producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent more than once collapse to their first delivery, with the number of copies."""
    return M.producer_retries(_records(spark, data_dir))


TOP_TRANSACTION_KEYS_SQL = "WITH " + DECODED_CTE + """,
k AS (SELECT "Time", "Amount", count(*) AS records, count(*) FILTER (WHERE "Class" = 1) AS labelled_fraud
      FROM out WHERE outcome = 'scorable' GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY records DESC, "Time", "Amount")::BIGINT AS rank, "Time", "Amount",
       records::BIGINT AS records, labelled_fraud::BIGINT AS labelled_fraud
FROM k ORDER BY records DESC, "Time", "Amount" LIMIT 20"""


def top_transaction_keys(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The hottest transaction keys among scorable records, to expose skew before keyed writes."""
    return M.top_keys(M.decoded_records(_records(spark, data_dir)), k)


def approx_distinct_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct (Time, Amount) keys on the topic (HyperLogLog++)."""
    return M.approx_distinct_keys(_records(spark, data_dir))


EXACT_DISTINCT_MESSAGE_KEYS_SQL = "WITH " + DECODED_CTE + """
SELECT count(*)::BIGINT AS distinct_keys FROM (SELECT DISTINCT "Time", "Amount" FROM out
WHERE "Time" IS NOT NULL AND "Amount" IS NOT NULL)"""

LABELLED_MESSAGE_BALANCE_SQL = "WITH " + DECODED_CTE + """
SELECT "Class", count(*)::BIGINT AS records FROM out WHERE outcome IN ('null_key', 'scorable') GROUP BY 1"""


def labelled_message_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorable records per label, to judge how much of the stream can evaluate the model."""
    return M.label_balance(M.decoded_records(_records(spark, data_dir)))


UNALERTED_LABELLED_FRAUD_SQL = "WITH " + DECODED_CTE + """
SELECT partition, "offset", "Time", "Amount" FROM out o
WHERE outcome = 'scorable' AND "Class" = 1 AND NOT EXISTS (
  SELECT 1 FROM alert_writes w WHERE w.time = o."Time" AND w.amount = o."Amount")"""


def unalerted_labelled_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled fraud on the topic whose key has no row in the alert store."""
    return M.unalerted_fraud(M.decoded_records(_records(spark, data_dir), where=F.col("Class") == 1.0), read_table(spark, data_dir, "alert_writes"))
