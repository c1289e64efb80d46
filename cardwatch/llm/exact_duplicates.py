"""Exact de-duplication of a growing text table through keyed streaming state.

Files of the table arrive as a stream.  RocksDB state, kept on disk under the
checkpoint folder and never expired, holds one entry per distinct text: its
digest, the document that stays, the place of that document's content (file and
row) and the number of copies.  Texts whose digests meet are then compared byte
by byte.  A later run on the same state folder reads only new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.tables import written
from cardwatch.session import run_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Else every partition's store reserves some MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

MEETINGS = 64

NO_FILE_TOO_OLD = "36500d"
"""By default a stream skips new files whose modification time is a week behind the newest file's."""


def without_space(text: Column) -> Column:
    """The text without spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _preference() -> Column:
    # The largest is kept: most characters, then smallest doc_id, then first in file order.
    return F.struct(
        F.char_length(F.coalesce("text", F.lit(""))).alias("length"),
        F.col("doc_id").isNotNull().alias("named"),
        F.bitwise_not(F.col("doc_id").cast("long")).alias("id"),
        F.col("file_path"),
        F.bitwise_not("row_index").alias("row"),
    )


def _rows(source: DataFrame, digest) -> DataFrame:
    return source.select(
        "doc_id", "text", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index")
    ).withColumn("digest", digest(without_space(F.col("text"))))


def distinct_texts(spark: SparkSession, path: str, state_dir: str, digest=sha256, bytes_per_batch: int = 1 << 40) -> DataFrame:
    """Bring the state in ``state_dir`` up to date with the table at ``path`` and return it.

    Columns: digest, best (length, id and place of the document that stays) and copies.
    """
    schema = spark.read.parquet(path).schema
    source = spark.readStream.schema(schema).options(maxBytesPerTrigger=bytes_per_batch, maxFileAge=NO_FILE_TOO_OLD).parquet(f"{path}*")
    counts = _rows(source, digest).groupBy("digest").agg(F.max(_preference()).alias("best"), F.count("*").alias("copies"))
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        query = (
            counts.writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", state_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    if query.lastProgress is None:  # no file, so no state either
        return spark.createDataFrame([], counts.schema)
    state = spark.read.format("statestore").load(state_dir)
    return state.select(
        F.col("key._groupingexpression" if "_groupingexpression" in state.schema["key"].dataType.names else "key.digest").alias("digest"),
        F.col("value.max").alias("best"),
        F.col("value.count").alias("copies"),
    )


def exact_duplicates(spark: SparkSession, path: str, state_dir: str | None = None, digest=sha256) -> DataFrame:
    """Find documents whose texts are equal once ASCII white space is removed.

    ``path`` is a Parquet table with doc_id and text.  Returns one row per
    document: doc_id, keep_id, group_size, kept and digest.  Of equal texts the
    one with most characters stays, then the smallest doc_id (null last), then
    the first row, so exactly one row of a group is kept even if rows repeat.
    Null counts as an empty text.

    Texts that share a digest are checked on their full content.  Should two
    different texts share one, they are told apart by the content itself.
    """
    texts = written(distinct_texts(spark, path, state_dir or run_dir(spark, "exact_duplicates/state"), digest), "exact_duplicates")
    rows = _rows(spark.read.parquet(path), digest)
    content = without_space(F.col("text"))
    hits = texts.where("copies > 1").select("digest")
    # A digest may have very many texts: each task keeps two of them, and these meet in groups first.
    clashes = written(
        rows.join(hits, "digest", "left_semi")
        .groupBy("digest", (F.spark_partition_id() % MEETINGS).alias("meeting"))
        .agg(F.min(content).alias("first"), F.max(content).alias("last"))
        .groupBy("digest")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .where("first <> last")
        .select("digest"),
        "exact_duplicates",
    )
    place = ["doc_id", "digest", "file_path", "row_index"]
    if clashes.isEmpty():
        return _decide(rows.select(*place).join(texts, "digest"))
    apart = rows.join(clashes, "digest", "left_semi").withColumn("content", content)
    groups = apart.groupBy("digest", "content").agg(F.max(_preference()).alias("best"), F.count("*").alias("copies"))
    return _decide(rows.select(*place).join(texts.join(clashes, "digest", "left_anti"), "digest")).union(
        _decide(apart.select(*place, "content").join(groups, ["digest", "content"]))
    )


def _decide(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc_id",
        F.when(F.col("best.named"), F.bitwise_not("best.id")).alias("keep_id"),
        F.col("copies").alias("group_size"),
        ((F.col("file_path") == F.col("best.file_path")) & (F.col("row_index") == F.bitwise_not("best.row"))).alias("kept"),
        "digest",
    )
