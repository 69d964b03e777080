"""Watches a send log and its topic side by side for records that do not arrive in time.

Each micro-batch brings sends and messages together by content and looks for the first message
at or after each send.  A send is reported as soon as a message has answered it, or once the
topic's time has passed its limit.  Sends that are still open, and messages that can still
answer one, are handed on to the next batch; all others are forgotten.  Rows read out of order
are not lost: a message that turns up later, but was in time, adds a row that corrects the
first, for up to ``disorder_seconds`` after the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally.functions.payload import content_digest
from keytally.operators.common import bounded_broadcast
from keytally.operators.delivery import RECORD
from keytally.sinks.messages import read_batches, write_batch
from keytally.streaming.jobs import start_foreach_batch

# ``nth`` is the attempt: folders of batches have a column of that name.
FIELDS = ["producer_id", "record_seq", "key", "nth", "send_id", "at"]


def with_arrival(rows: DataFrame, limit: int) -> DataFrame:
    """Add ``arrived``: whether a message of the same topic and content came within ``limit``
    microseconds.  Rows without a producer are messages; ``at`` is in microseconds."""
    later = (Window.partitionBy("topic", "digest").orderBy(F.desc("at"))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    answer = F.min(F.when(F.col("producer_id").isNull(), F.col("at"))).over(later)
    return rows.withColumn("arrived", F.coalesce(answer <= F.col("at") + limit, F.lit(False)))


def start_send_watch(attempts: DataFrame, messages: DataFrame, output: str, checkpoint: str, limit_seconds: int = 600,
                     disorder_seconds: int = 0, interval_seconds: int | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Write to ``output`` whether each send of the stream ``attempts`` arrived in time (read it
    with ``keytally.sinks.messages.read_batches``).  What a batch hands on lies in ``<output>_open``.
    """
    limit, disorder = limit_seconds * 1_000_000, disorder_seconds * 1_000_000
    sent = attempts.select("topic", content_digest(F.col("key").cast("binary"), F.col("value")).alias("digest"),
                           *RECORD, "key", F.col("attempt").alias("nth"), "send_id", F.unix_micros("sent_at").alias("at"))
    seen = messages.select("topic", content_digest(F.col("key"), F.col("value")).alias("digest"),
                           F.unix_micros("timestamp").alias("at"))

    def watch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("reported", F.lit(False))
        if batch_id:
            held = read_batches(batch.sparkSession, f"{output}_open", only=[batch_id - 1])
            rows = rows.unionByName(held.select(*rows.columns))
        rows = with_arrival(rows, limit).persist()
        try:
            is_send = F.col("producer_id").isNotNull()
            # Only messages move the time on.  The last one is always handed on, and so is the time.
            now = F.lit(rows.filter(~is_send).agg(F.max("at")).first()[0]).cast("bigint")
            passed = F.coalesce(F.col("at") + limit < now, F.lit(False))
            write_batch(rows.filter(is_send & (F.col("arrived") | (passed & ~F.col("reported"))))
                        .select("topic", *FIELDS, "arrived"), output, batch_id)
            forgotten = F.coalesce(F.col("at") + limit + disorder < now, F.lit(False)) | (is_send & F.col("arrived"))
            write_batch(rows.filter(~forgotten).withColumn("reported", passed).drop("arrived"), f"{output}_open", batch_id)
        finally:
            rows.unpersist()

    return start_foreach_batch(sent.unionByName(seen, allowMissingColumns=True), watch, checkpoint, interval_seconds,
                               available_now)


def overdue_records(outcomes: DataFrame, messages: DataFrame, limit_seconds: int = 600) -> DataFrame:
    """The records whose first send did not arrive in time, once each, from what the watch
    wrote.  Those whose limit lies past their topic's last message are still open."""
    sends = outcomes.groupBy("topic", *FIELDS).agg(F.max("arrived").alias("arrived"))
    first = sends.groupBy(*RECORD).agg(F.min_by(F.struct("topic", "key", "at", "arrived"),
                                                F.struct("nth", "send_id")).alias("s")).select(*RECORD, "s.*")
    ends = bounded_broadcast(messages.groupBy("topic").agg(F.max("timestamp").alias("last")))
    due = F.timestamp_micros(F.col("at") + limit_seconds * 1_000_000)
    return first.filter(~F.col("arrived")).join(ends, "topic").filter(due < F.col("last")).select(
        *RECORD, "topic", "key", F.timestamp_micros("at").alias("sent_at"), due.alias("due_at"))
