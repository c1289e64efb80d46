"""The transaction topic: batch and streaming readers, and a file transport.

A topic record has the columns a Kafka source gives (key, value, topic,
partition, offset, timestamp, timestampType).  Without a broker the same
records live as Parquet files (the "file transport"); both forms give the
same DataFrame, so every downstream job serves either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.schema import TOPIC_RECORD_SCHEMA

RECORD_ID = ["topic", "partition", "offset"]

ANY_AGE = "36500d"
"""``maxFileAge`` of the file streams.  By default they skip files a week older than the newest one, such as late copies."""


def distinct_records(records: DataFrame, identical_copies: bool = True) -> DataFrame:
    """One row per record: a row delivered twice has the same (topic, partition, offset).

    A redelivered record is an identical row, so ``distinct`` over the
    columns in use removes copies with a hash aggregate combined map-side
    (the payload is a grouping key, not an aggregate buffer, so no sort is
    needed).  With ``identical_copies=False`` copies may differ outside the
    id and ``dropDuplicates`` keeps one of them.
    """
    if identical_copies:
        return records.distinct()
    return records.dropDuplicates(RECORD_ID)


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    topic: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a topic once, in batch, from the file transport or from Kafka.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and so on) the Kafka
    source reads from the earliest to the latest offset; otherwise ``path``
    holds the records as Parquet.  ``topic`` keeps one topic's records.
    """
    if kafka_options is not None:
        reader = spark.read.format("kafka").option("startingOffsets", "earliest")
        if topic and "subscribe" not in kafka_options and "subscribePattern" not in kafka_options:
            reader = reader.option("subscribe", topic)
        df = reader.options(**kafka_options).load()
    else:
        df = spark.read.parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def stream_topic(
    spark: SparkSession,
    path: str | None = None,
    topic: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Read a topic as a stream, from the earliest record.

    Kafka when ``kafka_options`` is given (``startingOffsets=earliest``),
    otherwise a Parquet file stream over the folder ``path`` (``file_glob``
    keeps matching file names only).  The trigger limits bound each
    micro-batch (back-pressure).
    """
    if kafka_options is not None:
        reader = spark.readStream.format("kafka").option("startingOffsets", "earliest")
        if topic and "subscribe" not in kafka_options and "subscribePattern" not in kafka_options:
            reader = reader.option("subscribe", topic)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        df = reader.options(**kafka_options).load()
    else:
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA).format("parquet").option("maxFileAge", ANY_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        df = reader.load(path)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def record_position(partition_col: str = "_part", index_col: str = "_index") -> list[Column]:
    """Spark partition id and the row's index inside that partition.

    ``monotonically_increasing_id`` puts the partition id in the upper bits
    and counts rows in the lower 33 bits, so the index needs no shuffle.
    """
    pid = F.spark_partition_id()
    return [
        pid.alias(partition_col),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias(index_col),
    ]


def write_topic_files(messages: DataFrame, path: str, topic: str, partitions: int | None = None) -> None:
    """Publish ``(key, value)`` messages to the file transport under ``path``.

    Each Spark partition becomes one topic partition and rows get
    consecutive offsets inside it, so no shuffle is needed beyond the
    optional ``partitions`` rebalance.  Records are stamped with the
    write time, as a broker stamps create time.
    """
    df = messages.repartition(partitions) if partitions else messages
    df = df.select("key", "value", *record_position("partition", "offset"))
    out = df.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    out.write.mode("errorifexists").parquet(path)


def write_topic_kafka(messages: DataFrame, topic: str, kafka_options: dict[str, str]) -> None:
    """Publish ``(key, value)`` messages with the Kafka sink."""
    messages.select("key", "value").write.format("kafka").option("topic", topic).options(**kafka_options).save()
