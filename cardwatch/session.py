"""Session helpers and the shared working folder.

Jobs that must cut lineage, save a model or keep a streaming checkpoint
write under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a real cluster).  The setting is read from the
session; it is never replaced here.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cardwatch", shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings these jobs rely on.

    UTC session time zone (alert timestamps are UTC), adaptive query
    execution with skew-join handling, and the UI off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Hold some session settings for a while, then put back what was there before."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cardwatch/runs/{job}/{uuid.uuid4().hex}"


def default_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the fraud model trained from ``data_dir`` is kept.

    The folder is keyed by the data folder and the library version, so a
    model saved by an older version is never picked up by a newer one.
    """
    from cardwatch import __version__

    tag = hashlib.sha1(f"{data_dir.rstrip('/')}|{__version__}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/cardwatch/models/{tag}/fraud_model"

