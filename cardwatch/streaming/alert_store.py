"""The keyed alert store as an append-only write log with batch folders.

Plain Parquet has no MERGE, so an upsert is recorded, not applied: each
micro-batch writes its rows, with the columns that order writes, to its
own ``batch_id=N`` folder in overwrite mode.  A retried batch rewrites the
same folder, so it is harmless; a batch replayed after a restart carries
the same rows and ordering values, so it resolves the same.  Reading
resolves the log by key (last write per key wins, see
``operators.store.latest_per_key``).

The log grows with every batch; ``compact`` folds all batches up to one
id into a resolved snapshot so later reads scan the snapshot plus newer
batches only.  A reader that overlaps a batch rewrite can see that batch
missing or partial; callers that need isolation read after the stream's
batch completes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.store import has_key, latest_per_key
from cardwatch.schema import ALERT_FIELDS, ALERT_KEY
from cardwatch.sources.tables import read_if_written

# Order of alerts from the topic: the record's create time, then its position.
RECORD_ORDER = ["timestamp", "partition", "offset"]


class AlertStore:
    """A keyed store at ``path``; ``order`` names the columns that decide the last write."""

    def __init__(self, spark: SparkSession, path: str, order: list[str], key: list[str] = ALERT_KEY, fields: list[str] = ALERT_FIELDS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.order = list(order)
        self.key = list(key)
        self.fields = list(fields)

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def snapshot_path(self) -> str:
        return f"{self.path}/snapshot"

    def write_batch(self, rows: DataFrame, batch_id: int) -> int:
        """Record one batch of writes; returns how many were skipped for a null key.

        The batch is persisted for the two passes (the null-key count and
        the write) and released afterwards.
        """
        cols = list(dict.fromkeys(self.fields + self.order))
        batch = rows.select(*cols).persist()
        try:
            skipped = batch.agg(F.count_if(~has_key(self.key)).alias("n")).first()["n"]
            batch.where(has_key(self.key)).write.mode("overwrite").parquet(f"{self.log_path}/batch_id={int(batch_id)}")
        finally:
            batch.unpersist()
        return int(skipped or 0)

    def log(self) -> DataFrame | None:
        """Every recorded write with its ``batch_id``; None before the first batch."""
        return read_if_written(self.spark, self.log_path)

    def _latest_snapshot(self) -> tuple[DataFrame | None, int | None]:
        finished = read_if_written(self.spark, f"{self.snapshot_path}_finished")
        upto = finished.agg(F.max("upto")).first()[0] if finished is not None else None
        if upto is None:
            return None, None
        return self.spark.read.parquet(f"{self.snapshot_path}/upto={upto}"), int(upto)

    def read(self) -> DataFrame:
        """The resolved store: one row per key, the last write by ``order`` holding.

        Reads the newest snapshot plus the batches after it.  Empty (with
        the store's columns) before anything was written.
        """
        payload = [c for c in dict.fromkeys(self.fields + self.order) if c not in self.key]
        parts = []
        snap, upto = self._latest_snapshot()
        log = self.log()
        if snap is not None:
            parts.append(snap)
            if log is not None:
                log = log.where(F.col("batch_id") > F.lit(upto))
        if log is not None:
            parts.append(log.drop("batch_id"))
        if not parts:
            schema = ", ".join(f"{c} double" for c in self.fields)
            return self.spark.createDataFrame([], schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p, allowMissingColumns=True)
        return latest_per_key(rows, self.key, self.order, payload).select(*self.fields, *[c for c in self.order if c not in self.fields])

    def compact(self, upto_batch: int) -> None:
        """Fold all batches up to ``upto_batch`` into a new snapshot version.

        Each version has its own ``upto=N`` folder, which counts only once it
        is marked as finished, so a failed compaction leaves the previous
        version and the log intact and a retry replaces what it left; readers take the newest version and the batches
        after it.  Log batches are kept (a replayed batch at or below the
        snapshot is already folded in and is skipped by readers).
        """
        log = self.log()
        if log is None:
            return
        snap, upto = self._latest_snapshot()
        rows = log.where(F.col("batch_id") <= F.lit(int(upto_batch)))
        if upto is not None:
            if upto >= upto_batch:
                return
            rows = snap.unionByName(rows.where(F.col("batch_id") > F.lit(upto)).drop("batch_id"), allowMissingColumns=True)
        else:
            rows = rows.drop("batch_id")
        payload = [c for c in dict.fromkeys(self.fields + self.order) if c not in self.key]
        resolved = latest_per_key(rows, self.key, self.order, payload)
        resolved.write.mode("overwrite").parquet(f"{self.snapshot_path}/upto={int(upto_batch)}")
        # Readers go by this mark, so what an interrupted run left behind is never read.
        mark = self.spark.range(1).select(F.lit(int(upto_batch)).alias("upto"))
        mark.write.mode("append").parquet(f"{self.snapshot_path}_finished")
