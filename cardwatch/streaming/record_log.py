"""A table of topic records that stores each record once, fed batch by batch.

Each micro-batch removes copies inside itself, then drops records already
stored by an earlier batch, and writes the rest to its own ``batch_id=N``
folder in overwrite mode (a retried batch rewrites its folder).  The
earlier-batch check reads only stored keys whose offsets fall inside the
batch's offset range for the same topic partition, so its cost follows
the batch, not the table: offsets rise within a partition, and files are
written sorted by partition and offset so Parquet statistics skip the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import read_if_written
from cardwatch.sources.topic import RECORD_ID


class RecordLog:
    """Records keyed by ``key`` (topic, partition, offset by default) under ``path``."""

    def __init__(self, spark: SparkSession, path: str, key: list[str] = RECORD_ID):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)

    def read(self) -> DataFrame | None:
        """All stored records with their ``batch_id``; None before the first batch."""
        return read_if_written(self.spark, self.path)

    def write_new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's records not stored before; returns them as written."""
        topic, part, offset = self.key
        fresh = batch.dropDuplicates(self.key)
        stored = self.read()
        if stored is not None:
            stored = stored.where(F.col("batch_id") < F.lit(int(batch_id)))
            # One row per topic partition in the batch: a table bounded by
            # the topic's partition count, safe to broadcast.
            ranges = fresh.groupBy(topic, part).agg(F.min(offset).alias("_lo"), F.max(offset).alias("_hi"))
            bounds = fresh.agg(F.min(offset).alias("lo"), F.max(offset).alias("hi")).first()
            if bounds["lo"] is not None:
                prior = (
                    stored.where(F.col(offset).between(bounds["lo"], bounds["hi"]))
                    .select(*self.key)
                    .join(F.broadcast(ranges), [topic, part])
                    .where(F.col(offset).between(F.col("_lo"), F.col("_hi")))
                    .select(*self.key)
                )
                fresh = fresh.join(prior, self.key, "left_anti")
        out = f"{self.path}/batch_id={int(batch_id)}"
        fresh.sortWithinPartitions(part, offset).write.mode("overwrite").parquet(out)
        return self.spark.read.parquet(out)
