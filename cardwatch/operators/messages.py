"""Operators over topic records: decoding, quality outcomes, retries and hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.messages import decode_transactions, record_outcome
from cardwatch.schema import OUTCOMES
from cardwatch.sources.topic import RECORD_ID, distinct_records


def has_usable_features() -> Column:
    """Records that the model can score, told by their outcome."""
    return F.col("outcome").isin("null_key", "scorable")


def decoded_records(
    records: DataFrame, keep: list[str] | tuple = ("partition", "offset"), where: Column | None = None
) -> DataFrame:
    """Distinct records decoded into the 31 fields, with their outcome.

    Each delivered row is decoded where it is read and copies are removed
    afterwards by record id: the shuffle then carries fixed-width decoded
    values instead of the raw payloads, stays a hash aggregate, and drops
    the columns a query does not use.  Copies are identical, so the outcome is
    part of the grouping: later filters on it, like ``where``, apply below the shuffle.
    """
    keep = list(keep)
    cols = list(dict.fromkeys(keep + ["timestamp"])) if "timestamp" in records.columns else keep
    ids = list(dict.fromkeys([*RECORD_ID, *cols]))
    decoded = decode_transactions(records.select(*ids, "value"), keep=ids).withColumn("outcome", record_outcome())
    if where is not None:
        decoded = decoded.where(where)
    return decoded.dropDuplicates([*RECORD_ID, "outcome"])


def outcome_counts(decoded: DataFrame) -> DataFrame:
    """Records per outcome, all five outcomes listed (zeros included)."""
    counts = decoded.agg(*[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in OUTCOMES])
    return counts.unpivot([], OUTCOMES, "outcome", "records").select("outcome", F.col("records").cast("long"))


def rejected_records(records: DataFrame, keep: list[str] | tuple = ()) -> DataFrame:
    """Every distinct record that cannot be scored or stored: its id, ``keep``, the reason and the raw value.

    Outcomes are decided where the rows are read; only the rejected rows
    (a small share) are de-duplicated, so the raw payloads of good records
    never cross a shuffle.
    """
    columns = [*RECORD_ID, *keep, "value"]
    decoded = decode_transactions(records.select(*columns), keep=columns)
    bad = decoded.withColumn("reason", record_outcome()).where(F.col("reason") != F.lit("scorable"))
    return distinct_records(bad.select(*RECORD_ID, *keep, "reason", "value"))


def quarantine(rejected: DataFrame) -> DataFrame:
    """Rejected records as they are set aside: where they are, the reason and the text.

    The text is the value decoded as UTF-8 with invalid bytes replaced by
    U+FFFD (``make_valid_utf8``); a byte-order mark is kept.
    """
    return rejected.select(
        "partition",
        "offset",
        "reason",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"),
    )


def producer_retries(records: DataFrame) -> DataFrame:
    """One row per distinct payload: its first delivery and how many records carry it.

    Grouping by the payload bytes is a hash aggregate combined map-side, so
    a payload re-sent many times shrinks to one row per task before the
    shuffle.
    """
    recs = distinct_records(records.select(*RECORD_ID, "timestamp", "value")).where(F.col("value").isNotNull())
    first = F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset"))
    return recs.groupBy("value").agg(first.alias("_f"), F.count(F.lit(1)).alias("copies")).select(
        F.col("_f.partition").alias("first_partition"),
        F.col("_f.offset").alias("first_offset"),
        "copies",
        "value",
    )


def top_keys(decoded: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` transaction keys carried by the most scorable records.

    The per-key counts are a map-side combined aggregate (a hot key costs
    one row per task); ``orderBy().limit()`` plans as a distributed
    top-k, and the rank is numbered over those ``k`` rows only.
    """
    keyed = decoded.where(F.col("outcome") == F.lit("scorable"))
    counts = keyed.groupBy("Time", "Amount").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("Class") == 1.0).alias("labelled_fraud")
    )
    top = counts.orderBy(F.col("records").desc(), F.col("Time").asc(), F.col("Amount").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col("Time").asc(), F.col("Amount").asc())
    return top.select(F.row_number().over(w).cast("long").alias("rank"), "Time", "Amount", "records", "labelled_fraud")


def approx_distinct_keys(records: DataFrame, rsd: float = 0.007) -> DataFrame:
    """HyperLogLog++ estimate of distinct (Time, Amount) keys with both parts non-null.

    ``rsd`` 0.007 gives a standard error near 0.6%, so a 2% error bound holds
    with a wide margin; each task keeps one fixed-size sketch.

    A repeated record carries the same key, so no de-duplication pass is
    needed before the sketch.
    """
    decoded = decode_transactions(records.select("value"), keep=[], fields=["Time", "Amount"])
    keyed = decoded.where(F.col("Time").isNotNull() & F.col("Amount").isNotNull())
    return keyed.agg(F.approx_count_distinct(F.struct("Time", "Amount"), rsd).cast("long").alias("distinct_keys"))


def label_balance(decoded: DataFrame) -> DataFrame:
    """Records with usable features per Class value (0.0, 1.0 or null)."""
    return decoded.where(has_usable_features()).groupBy("Class").agg(F.count(F.lit(1)).alias("records"))


def unalerted_fraud(decoded: DataFrame, writes: DataFrame) -> DataFrame:
    """Labelled fraud on the topic whose key has no row in the alert store.

    A left anti join on the key against the store's distinct keys; the
    store side is reduced to one row per key first, and adaptive execution
    splits a skewed key on the topic side.
    """
    fraud = decoded.where((F.col("Class") == 1.0) & (F.col("outcome") == "scorable")).select("partition", "offset", "Time", "Amount")
    keys = writes.where(F.col("time").isNotNull() & F.col("amount").isNotNull()).select(
        F.col("time").alias("Time"), F.col("amount").alias("Amount")
    ).distinct()
    return fraud.join(keys, ["Time", "Amount"], "left_anti").select("partition", "offset", "Time", "Amount")


__all__ = [
    "RECORD_ID",
    "decoded_records",
    "outcome_counts",
    "rejected_records",
    "quarantine",
    "producer_retries",
    "top_keys",
    "approx_distinct_keys",
    "label_balance",
    "unalerted_fraud",
]
