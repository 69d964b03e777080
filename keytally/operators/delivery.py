"""Producer delivery: the send log on its own and reconciled with the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.payload import content_digest
from keytally.functions.windows import hour_start
from keytally.operators.common import bounded_broadcast

RECORD = ["producer_id", "record_seq"]
ACKED = "acked"


def per_record(attempts: DataFrame) -> DataFrame:
    """One row per record (producer and sequence number): first send time,
    attempts, whether any was acknowledged, and timeouts.

    A retry resends the record to the same topic, so the topic is a grouping
    key here and the aggregation stays hash-based.
    """
    return attempts.groupBy(*RECORD, "topic").agg(
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("outcome") == ACKED).cast("int")).alias("_acked"),
        F.count(F.when(F.col("outcome") == "timeout", 1)).alias("timeouts"))


def delivery_by_hour(attempts: DataFrame) -> DataFrame:
    """Per topic and hour of each record's first send: records, attempts,
    retried, acknowledged and failed records, and timed-out attempts."""
    return (per_record(attempts)
            .groupBy("topic", hour_start("first_sent_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum("attempts").alias("attempts"),
                 F.count(F.when(F.col("attempts") > 1, 1)).alias("retried"),
                 F.count(F.when(F.col("_acked") == 1, 1)).alias("acked"),
                 F.count(F.when(F.col("_acked") == 0, 1)).alias("failed"),
                 F.sum("timeouts").alias("timeouts")))


def lost_records(attempts: DataFrame) -> DataFrame:
    """Records with no acknowledged attempt, with their first payload and last error.

    The unacknowledged records are found with a hash aggregate first; only
    their attempts are then gathered to pick payload and error.
    """
    acked = F.max((F.col("outcome") == ACKED).cast("int"))
    lost = attempts.groupBy(*RECORD).agg(acked.alias("_acked")).filter(F.col("_acked") == 0).select(*RECORD)
    theirs = attempts.join(lost, on=RECORD, how="left_semi")
    first = F.min_by(F.struct("topic", "key", "value"), F.col("attempt"))
    return theirs.groupBy(*RECORD).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("attempts"),
        F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at"),
        F.max_by("error", F.col("attempt")).alias("last_error")).select(
        *RECORD, "_first.topic", "_first.key", "_first.value", "attempts",
        "first_sent_at", "last_sent_at", "last_error")


def reconcile_sends(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """For each acknowledged record: is its message at the acknowledged
    position, with the logged bytes, and how many other positions of that
    partition hold the same key and value.  Bytes are compared by digest."""
    acked = (attempts.filter(F.col("outcome") == ACKED)
             .groupBy(*RECORD).agg(F.max_by(
                 F.struct("topic", "partition", "offset", _sent_digest().alias("_digest")),
                 F.col("attempt")).alias("_a"))
             .select(*RECORD, "_a.*"))
    held = messages.select("topic", "partition", "offset",
                           content_digest(F.col("key"), F.col("value")).alias("_digest")).distinct()
    holders = held.groupBy("topic", "partition", "_digest").agg(F.count(F.lit(1)).alias("_holders"))
    found = acked.join(held.withColumnRenamed("_digest", "_held"), on=["topic", "partition", "offset"], how="left")
    same = F.coalesce(F.col("_held") == F.col("_digest"), F.lit(False))
    return (found.join(holders, on=["topic", "partition", "_digest"], how="left")
            .select(*RECORD, "topic", "partition", "offset", F.col("_held").isNotNull().alias("found"),
                    same.alias("same"),
                    (F.coalesce(F.col("_holders"), F.lit(0)) - same.cast("int")).cast("bigint").alias("extra_copies")))


def _sent_digest():
    return content_digest(F.col("key").cast("binary"), F.col("value"))


def missing_records(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """Logged records whose key and value bytes no message of their topic holds, as first
    sent, with ``acked`` when any attempt was acknowledged.

    Digests find them; the payloads are read for the missing ones alone, by the id of the
    first attempt.
    """
    first = F.min(F.struct("attempt", "send_id", "topic", _sent_digest().alias("_digest")))
    records = attempts.groupBy(*RECORD).agg(
        first.alias("_f"), F.max(F.col("outcome") == ACKED).alias("acked")).select("_f.*", "acked")
    held = messages.select("topic", content_digest(F.col("key"), F.col("value")).alias("_digest")).distinct()
    missing = records.join(held, on=["topic", "_digest"], how="left_anti").select("send_id", "acked")
    return attempts.join(bounded_broadcast(missing), on="send_id").select(
        *RECORD, "topic", F.col("key").cast("binary").alias("key"), "value", "acked")
