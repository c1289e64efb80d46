"""Stable 1-based positions over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are range-partitioned and sorted (a normal global
sort), each row's index inside its partition is read off
``monotonically_increasing_id``, and a table with one count per partition
gives each partition's starting offset.  The sorted rows are checkpointed
to the shared folder first, so a recomputed task cannot change which
partition a row landed in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import shared_dir
from cardwatch.sources.topic import record_position


def with_position(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Add ``pos`` (1-based place in ``order``); the keys of ``order`` should be unique."""
    shared_dir(df.sparkSession)  # checkpoints go to the shared folder
    tagged = df.orderBy(*order).select("*", *record_position("_part", "_index")).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the ordered window and the
    # broadcast below stay small whatever the data size.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    out = tagged.join(F.broadcast(starts), "_part").withColumn(
        pos_col, (F.col("_start") + F.col("_index") + F.lit(1)).cast("long")
    )
    return out.drop("_part", "_index", "_start")
