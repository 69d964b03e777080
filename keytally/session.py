"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "keytally",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Times are read and written in UTC, adaptive execution is on so shuffle
    partitions coalesce and skewed partitions split at run time, and the web
    UI is off.  ``master`` is left to ``spark-submit`` when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every time in this library is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession, name: str | None = None) -> str:
    """Return a fresh folder under the cluster's shared checkpoint folder.

    Job outputs, staging tables and streaming checkpoints live under
    ``spark.checkpoint.dir``, the folder every executor can reach.  When the
    setting is missing on a local master (tests, a laptop) a private folder is
    created and registered; on a cluster a missing setting is an error, since
    a machine-local folder would not survive the loss of that machine.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not base:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="keytally-")
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/{name or 'run'}-{uuid.uuid4().hex[:12]}"
