"""The keyed alert store and its write log.

The store holds one row per ``(time, amount)``; a later write to a key
replaces the earlier row.  Writes are kept as an append-only log (one
folder per micro-batch, rewritten whole on retry) and the store is the
log resolved by key: for each key, the write that is last in the write
order holds.  Resolution is one hash aggregate with ``max_by``, which is
combined map-side, so a hot key costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.schema import ALERT_FIELDS, ALERT_KEY


def has_key(key: list[str] = ALERT_KEY) -> Column:
    """Both key columns are non-null; the keyed store rejects anything else."""
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def null_key_writes(writes: DataFrame, key: list[str] = ALERT_KEY) -> DataFrame:
    """Writes the store would reject because a key column is null."""
    return writes.where(~has_key(key))


def latest_per_key(df: DataFrame, key: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (compared left to right).

    ``max_by`` over a struct keeps all of ``keep`` from the same row; rows
    equal in ``order`` must be copies of each other for the result to be
    deterministic.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in keep])
    return df.groupBy(*key).agg(F.max_by(payload, ordering).alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in keep])


def resolve_store(
    writes: DataFrame,
    order: list[str] = ("write_ts", "write_id"),
    keep: list[str] | None = None,
    key: list[str] = ALERT_KEY,
) -> DataFrame:
    """The store a write log leaves: null-key writes dropped, last write per key."""
    order = list(order)
    if keep is None:
        keep = [c for c in ALERT_FIELDS if c not in key]
    return latest_per_key(writes.where(has_key(key)), list(key), order, list(keep))


def predicted_feed(store: DataFrame, column: str = "prediction") -> DataFrame:
    """Stored alerts the model predicted as fraud (``prediction = 1``)."""
    return store.where(F.col(column) == F.lit(1.0))


def store_versions(writes: DataFrame) -> DataFrame:
    """Dated versions of each alert: ``version`` (from 1), ``valid_from`` and ``valid_to`` (null for the last), and its values.

    The versions that hold at a moment are the store as it stood then.  A write that
    changes no value continues the current version, and of writes at the same time
    only the last counts.  Each key's history is cut into hours, so that a key with very many
    writes is no single task; only one row per hour is looked at in one go.
    """
    values = [c for c in ALERT_FIELDS if c not in ALERT_KEY]
    part = [*ALERT_KEY, "hour"]
    rows = (
        writes.where(has_key())
        .groupBy(*ALERT_KEY, "write_ts")
        .agg(F.max_by(F.struct(*values), "write_id").alias("state"))
        .withColumn("hour", F.date_trunc("hour", "write_ts"))
    )
    hours = Window.partitionBy(*ALERT_KEY).orderBy("hour")
    inside = Window.partitionBy(*part).orderBy("write_ts")

    ends = rows.groupBy(*part).agg(F.max_by("state", "write_ts").alias("end"))
    before = ends.select(*part, F.lag("end").over(hours).alias("before"))
    starts = (
        rows.join(before, part)
        .withColumn("before", F.coalesce(F.lag("state").over(inside), "before"))
        .where("before is null or not (before <=> state)")
    )
    counts = starts.groupBy(*part).agg(F.count("*").alias("n"), F.min("write_ts").alias("first"))
    earlier = F.coalesce(F.sum("n").over(hours.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select(*part, earlier.alias("earlier"), F.lead("first").over(hours).alias("next"))
    return starts.join(counts, part).select(
        *ALERT_KEY,
        (F.col("earlier") + F.row_number().over(inside)).alias("version"),
        F.col("write_ts").alias("valid_from"),
        F.coalesce(F.lead("write_ts").over(inside), "next").alias("valid_to"),
        "state.*",
    )
