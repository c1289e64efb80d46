"""Follow each labelled fraud on the topic to its alert in the store, while both stream in.

A fraud is answered by the first write to its key within some hours.  One key may
hold a large share of all rows, so frauds and writes aren't paired up: a fraud
looks for the next write in its own hour, and then at the first write of each later hour.

One stream carries both sides.  Each micro-batch starts from the rows that the one
before it left open, settles the frauds whose time is over, and leaves the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.messages import scorable
from cardwatch.operators.store import has_key
from cardwatch.sources.tables import read_if_written
from cardwatch.sources.topic import RECORD_ID
from cardwatch.streaming.queries import append_metrics, distinct_decoded, start_batches

HOUR = 3600
KEY = ["time", "amount"]
EVENT = "topic string, partition int, offset bigint, time double, amount double, at timestamp, is_write boolean"
ANSWERED = "topic string, partition int, offset bigint, time double, amount double, sent_at timestamp, alerted_at timestamp"


def _later(at: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(at) + seconds * 1_000_000)


def first_answers(events: DataFrame, hours: int = 6) -> DataFrame:
    """For every fraud in ``events``, the first write to its key from its own time to ``hours`` later, or null."""
    events = events.withColumn("hour", F.floor(F.unix_micros("at") / (HOUR * 1_000_000)))
    written = F.when(F.col("is_write"), F.col("at"))
    # At equal times the fraud comes first, so that the write still counts.
    onward = Window.partitionBy(*KEY, "hour").orderBy("at", "is_write").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    frauds = events.withColumn("same_hour", F.first(written, ignorenulls=True).over(onward)).where("not is_write")
    firsts = events.where("is_write").groupBy(*KEY, "hour").agg(F.min("at").alias("first"))

    waiting = frauds.where("same_hour is null").withColumn("hour", F.explode(F.expr(f"sequence(hour + 1, hour + {hours})")))
    in_time = F.when(F.col("first") <= _later(F.col("at"), hours * HOUR), F.col("first"))
    columns = [*RECORD_ID, *KEY, F.col("at").alias("sent_at")]
    later = waiting.join(firsts, [*KEY, "hour"], "left").groupBy(*RECORD_ID, *KEY, "at").agg(F.min(in_time).alias("alerted_at"))
    answered = frauds.where("same_hour is not null").select(*columns, F.col("same_hour").alias("alerted_at"))
    return answered.union(later.select(*columns, "alerted_at"))


def start_follow_up(
    records: DataFrame, writes: DataFrame, path: str, checkpoint: str, hours: int = 6, late_hours: int = 24 * 366,
    trigger: dict | None = None, name: str | None = None,
) -> StreamingQuery:
    """Follow labelled, scorable fraud among topic ``records`` to the store's ``writes``.

    A fraud is settled once ``hours`` and ``late_hours`` have passed since it was sent,
    by the newest time on either stream; rows may come that late without
    changing the result.  A shorter ``late_hours`` leaves less to carry along.
    """
    spark = records.sparkSession
    fraud = distinct_decoded(records.select(*RECORD_ID, "timestamp", "value"), where=(F.col("Class") == 1) & scorable() & has_key(["Time", "Amount"]))
    sent = fraud.select(*RECORD_ID, F.col("Time").alias("time"), F.col("Amount").alias("amount"), F.col("timestamp").alias("at"), F.lit(False).alias("is_write"))
    nowhere = [F.lit(None).cast(kind).alias(c) for c, kind in zip(RECORD_ID, ("string", "int", "bigint"))]
    stored = writes.where(has_key()).select(*nowhere, *KEY, F.col("write_ts").alias("at"), F.lit(True).alias("is_write"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.union(_left_open(spark, path, batch_id - 1)).distinct().persist()
        try:
            now = F.lit(events.agg(F.max("at")).first()[0]).cast("timestamp")
            settled = _later(F.col("at"), (hours + late_hours) * HOUR) < now
            answers = first_answers(events, hours).withColumn("at", F.col("sent_at")).where(settled).drop("at")
            answers.write.mode("overwrite").parquet(f"{path}/settled/batch_id={int(batch_id)}")
            # A batch that is run again finds what the one before it left.
            events.where(F.coalesce(~settled, F.lit(True))).write.mode("overwrite").parquet(f"{path}/open_{batch_id % 2}")
            append_metrics(spark, f"{path}/batches", batch_id, {"events": events.count()})
        finally:
            events.unpersist()

    return start_batches(sent.union(stored), handle, checkpoint, trigger, name)


def _left_open(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    events = read_if_written(spark, f"{path}/open_{batch_id % 2}") if batch_id >= 0 else None
    return events if events is not None else spark.createDataFrame([], EVENT)


def followed_frauds(spark: SparkSession, path: str, hours: int = 6) -> DataFrame:
    """Every fraud so far with its first answer: settled ones, and those still waiting as they stand."""
    batches = read_if_written(spark, f"{path}/batches")
    if batches is None:
        return spark.createDataFrame([], ANSWERED)
    waiting = first_answers(_left_open(spark, path, batches.agg(F.max("batch_id")).first()[0]), hours)
    settled = read_if_written(spark, f"{path}/settled")
    return waiting if settled is None else waiting.union(settled.select(*waiting.columns))
