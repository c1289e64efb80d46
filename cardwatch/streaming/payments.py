"""Amounts and transaction keys per hour, kept current by small summaries of each micro-batch.

A summary has a fixed size however many payments it stands for: their number, a
sketch of the distinct keys and one of the amounts.  Summaries can be merged, so
any span of hours is answered from them without reading old records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.messages import decode_transactions
from cardwatch.sources.tables import read_if_written
from cardwatch.sources.topic import RECORD_ID
from cardwatch.streaming.queries import start_batches

KEY_SKETCH = 14
"""Logarithm of the key sketch's size; its standard error is about 0.8 %."""
AMOUNT_SKETCH = 2000
"""Size of the amount sketch; a percentile is off by about 0.15 % of the payments."""
PERCENTILES = {"median_amount": 0.5, "p95_amount": 0.95, "p99_amount": 0.99}
SUMMARY = "hour bigint, payments bigint, keys binary, amounts binary"


def start_payment_summaries(
    records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Summarise each micro-batch per hour into its own folder under ``path``.

    Payments have a finite Time and Amount.  The stream's state leaves out records
    that are delivered again, and a batch that is run again replaces its folder.
    """
    finite = lambda c: F.abs(F.col(c)) < float("inf")
    decoded = decode_transactions(records, keep=RECORD_ID, fields=["Time", "Amount"])
    payments = decoded.where(finite("Time") & finite("Amount")).select(*RECORD_ID, "Time", "Amount").dropDuplicates(RECORD_ID)

    def handle(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy(F.floor(F.col("Time") / 3600).alias("hour")).agg(
            F.count("*").alias("payments"),
            F.hll_sketch_agg(F.xxhash64("Time", "Amount"), KEY_SKETCH).alias("keys"),
            F.kll_sketch_agg_double("Amount", AMOUNT_SKETCH).alias("amounts"),
        )
        hours.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")

    return start_batches(payments, handle, checkpoint, trigger, name)


def payment_profile(spark: SparkSession, path: str, first_hour: int | None = None, last_hour: int | None = None) -> DataFrame:
    """Merge the summaries of some hours, by default all: one row per hour, and one with a null hour for all of them."""
    summaries = read_if_written(spark, path)
    if summaries is None:
        summaries = spark.createDataFrame([], SUMMARY)
    for limit, within in ((first_hour, F.col("hour") >= first_hour), (last_hour, F.col("hour") <= last_hour)):
        summaries = summaries if limit is None else summaries.where(within)
    merged = [
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        F.hll_union_agg("keys").alias("keys"),
        F.kll_merge_agg_double("amounts").alias("amounts"),
    ]
    hours = summaries.groupBy("hour").agg(*merged)
    whole = summaries.agg(*merged).select(F.lit(None).cast("bigint").alias("hour"), "*")
    some = F.col("payments") > 0
    return hours.union(whole).select(
        "hour",
        "payments",
        F.when(some, F.hll_sketch_estimate("keys")).otherwise(0).alias("distinct_keys"),
        *(F.when(some, F.kll_sketch_get_quantile_double("amounts", F.lit(p))).alias(name) for name, p in PERCENTILES.items()),
    )
