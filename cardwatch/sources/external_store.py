"""Alerts in an external store, reached through Spark's writer and reader by format name and options.

A keyed database that replaces rows by key takes ``mode="append"``; a file
format takes ``mode="overwrite"``.  Tested with file formats only.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.store import has_key, resolve_store
from cardwatch.schema import ALERT_FIELDS
from cardwatch.sources.tables import NOT_WRITTEN


def send_alerts(writes: DataFrame, format: str, options: dict[str, str], mode: str) -> int:
    """Send the last write of every key; returns how many writes were left out for a null key."""
    resolve_store(writes).select(*ALERT_FIELDS).write.format(format).options(**options).mode(mode).save()
    return writes.where(~has_key()).count()


def read_alerts(spark: SparkSession, format: str, options: dict[str, str]) -> DataFrame:
    """The alert table as the store holds it; empty if nothing was written yet.  Any other failure is raised."""
    try:
        return spark.read.format(format).options(**options).load().select(*ALERT_FIELDS)
    except AnalysisException as error:
        if error.getCondition() not in NOT_WRITTEN:
            raise
        return spark.createDataFrame([], ", ".join(f"{c} double" for c in ALERT_FIELDS))
