"""Writing keyed messages.

A message row is ``key BINARY, value BINARY`` plus optional ``topic`` and
``partition``.  Folders receive Parquet; topics go through Spark's Kafka sink,
which sends from every task and fails the task (and so retries it) when a send
is not acknowledged.  Kafka needs the ``spark-sql-kafka-0-10`` package.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytally.sources.kafka import TOKEN_HEADER, normalise_brokers


def as_messages(df: DataFrame, key: str = "key", value: str = "value",
                topic: str | None = None, token: Column | None = None) -> DataFrame:
    """Key and value as UTF-8 bytes (a null key stays null), plus the topic.

    ``token`` (see ``send_token``) travels in a header, by which readers know a repeated send.
    """
    cols = [F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value")]
    if topic is not None:
        cols = [F.lit(topic).alias("topic")] + cols
    elif "topic" in df.columns:
        cols = [F.col("topic")] + cols
    if token is not None:
        cols.append(F.array(F.struct(F.lit(TOKEN_HEADER).alias("key"), token.cast("binary").alias("value")))
                    .alias("headers"))
    return df.select(*cols)


def send_token(job: str, batch_id: int, *identity: str) -> Column:
    """A text that a message keeps when its batch is sent again, and shares with no other message.

    ``job`` names the sending job for good, as its checkpoint's path does; the ``identity``
    columns tell the messages of a batch apart.
    """
    named = F.struct(F.lit(job).alias("job"), F.lit(int(batch_id)).alias("batch"), *identity)
    return F.sha2(F.to_json(named, {"ignoreNullFields": "false"}), 256)


def kafka_sink_options(brokers: str | list[str], topic: str | None = None,
                       extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``format("kafka")`` writes: every replica acknowledges,
    retries are bounded, and a failed send fails the task."""
    options = {
        "kafka.bootstrap.servers": normalise_brokers(brokers),
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.delivery.timeout.ms": "120000",
        "kafka.enable.idempotence": "true",
    }
    if topic:
        options["topic"] = topic
    options.update(extra or {})
    return options


def require_topic(kafka_options: dict[str, str] | None) -> None:
    """Refuse options that name no topic: summaries carry the topic they were made from, and
    would be sent back to it."""
    if kafka_options is not None and not kafka_options.get("topic"):
        raise ValueError("the Kafka options must name the output topic")


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_committed(spark, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, hpath = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(hpath))


def write_messages(messages: DataFrame, path: str | None = None,
                   kafka_options: dict[str, str] | None = None) -> None:
    """Write messages once, to a Parquet folder or to a topic.

    A folder that already holds a finished write is left as it is, so a
    rerun neither duplicates nor replaces what was delivered; a folder with
    anything else in it is an error.  Nothing is ever deleted.
    """
    if kafka_options is not None:
        messages.write.format("kafka").options(**kafka_options).save()
    elif path is not None:
        if not is_committed(messages.sparkSession, path):
            messages.write.mode("errorifexists").parquet(path)
    else:
        raise ValueError("give a path or Kafka options")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=None) -> str:
    """Write one micro-batch to a new ``batch_id=<n>/attempt=<id>`` folder.

    A batch replayed after a failure writes another attempt; readers
    (``read_batches``) take one finished attempt per batch, so outputs written
    from ``foreachBatch`` stay exactly once without deleting anything.
    """
    target = f"{path.rstrip('/')}/batch_id={int(batch_id)}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def committed_batches(spark, path: str, before: int | None = None, after: int | None = None,
                      only: Iterable[int] | None = None) -> dict[int, str]:
    """The folder of one finished attempt per batch id under ``path``.

    ``only`` looks up those batches alone, without listing the others.
    """
    chosen: dict[int, str] = {}
    for name in ["*"] if only is None else [str(int(b)) for b in only]:
        fs, hpath = _fs(spark, f"{path.rstrip('/')}/batch_id={name}/attempt=*/_SUCCESS")
        for status in fs.globStatus(hpath) or []:
            folder = status.getPath().getParent()
            batch = int(folder.getParent().getName().split("=", 1)[1])
            if (before is not None and batch >= before) or (after is not None and batch <= after):
                continue
            chosen[batch] = min(folder.toString(), chosen.get(batch, folder.toString()))
    return chosen


def read_batches(spark, path: str, before: int | None = None, after: int | None = None,
                 only: Iterable[int] | None = None) -> DataFrame | None:
    """Everything written by ``write_batch`` under ``path``, one attempt per
    batch, with a ``batch_id`` column; None when nothing is there yet."""
    chosen = committed_batches(spark, path, before, after, only)
    if not chosen:
        return None
    return (spark.read.option("basePath", path.rstrip("/")).parquet(*chosen.values())
            .drop("attempt"))
