"""Key activity: which keys went quiet, and how full key windows get."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.functions.payload import seconds_between
from keytally.functions.windows import hour_start, utc_date, window_end
from keytally.operators.common import bounded_broadcast
from keytally.operators.summaries import exact_sum


def silent_keys(records: DataFrame, silence_seconds: int = 3600) -> DataFrame:
    """Keys whose last record arrived more than ``silence_seconds`` before
    their topic's last record: per topic and key, records, first and last
    arrival, and the silence in seconds."""
    per_key = records.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"), F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"))
    topic_end = bounded_broadcast(per_key.groupBy("topic").agg(F.max("last_arrival").alias("_topic_last")))
    silence = seconds_between(F.col("_topic_last"), F.col("last_arrival"))
    return (per_key.join(topic_end, on="topic", how="inner")
            .withColumn("silence_seconds", silence)
            .filter(F.col("silence_seconds") > silence_seconds)
            .select("topic", "key", "records", "first_arrival", "last_arrival", "silence_seconds"))


def window_fill(records: DataFrame, window_seconds: int = 120) -> DataFrame:
    """Per topic and UTC day of the window end: key windows, records, the
    mean and largest records per key window, and the busiest key window."""
    groups = (records.withColumn("window_end", window_end("arrival_ts", window_seconds))
              .groupBy("topic", "window_end", "key").agg(F.count(F.lit(1)).alias("n")))
    busiest = F.max(F.struct(F.col("n"), F.col("window_end"), F.col("key")))
    return (groups.groupBy("topic", utc_date("window_end").alias("day")).agg(
        F.count(F.lit(1)).alias("key_windows"), F.sum("n").alias("records"),
        F.avg("n").alias("mean_records"), busiest.alias("_b"))
        .select("topic", "day", "key_windows", "records", "mean_records",
                F.col("_b.n").alias("max_records"), F.col("_b.window_end").alias("max_window_end"),
                F.col("_b.key").alias("max_key")))


def partition_throughput(messages: DataFrame) -> DataFrame:
    """Per topic partition and UTC hour of broker time: messages, payload
    bytes, and the busiest minute (earliest on ties) with its messages.

    Copies of a position count once; only sizes cross the shuffle, never
    payload bytes.
    """
    distinct = messages.select(
        "topic", "partition", "offset", "timestamp",
        F.coalesce(F.octet_length("value"), F.lit(0)).alias("_bytes")).distinct()
    per_minute = distinct.groupBy(
        "topic", "partition", F.date_trunc("minute", "timestamp").alias("_minute")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_bytes").alias("_bytes"))
    busiest = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_minute")))
    return (per_minute.groupBy("topic", "partition",
                               F.date_trunc("hour", "_minute").alias("hour_start"))
            .agg(F.sum("_n").alias("messages"), F.sum("_bytes").alias("payload_bytes"),
                 busiest.alias("_b"))
            .select("topic", "partition", "hour_start", "messages",
                    F.col("payload_bytes").cast("bigint").alias("payload_bytes"),
                    F.col("_b._minute").alias("busiest_minute"),
                    (-F.col("_b.neg")).alias("busiest_minute_messages")))


def key_first_seen(messages: DataFrame) -> DataFrame:
    """Per topic and UTC day of broker time: keys active that day and keys
    whose first message ever arrived that day (non-null keys, compared as
    bytes; copies and invalid payloads count like any message)."""
    keyed = messages.filter(F.col("key").isNotNull()).select("topic", "key", "timestamp")
    active = (keyed.select("topic", F.to_date("timestamp").alias("day"), "key").distinct()
              .groupBy("topic", "day").agg(F.count(F.lit(1)).alias("active_keys")))
    first = (keyed.groupBy("topic", "key").agg(F.min("timestamp").alias("_first"))
             .groupBy("topic", F.to_date("_first").alias("day"))
             .agg(F.count(F.lit(1)).alias("new_keys")))
    return (active.join(first, on=["topic", "day"], how="left")
            .select("topic", "day", "active_keys",
                    F.coalesce(F.col("new_keys"), F.lit(0)).cast("bigint").alias("new_keys")))


def hourly_series(records: DataFrame) -> DataFrame:
    """Per topic and key, every hour from its first record to its last: ``count``, the hour's
    ``mean`` or that of the latest hour before it with records, and that hour's ``age_hours``.

    Gaps are filled from hourly totals, so what is sorted for a key is one row per hour.
    """
    hours = (records.filter(F.col("key").isNotNull()).groupBy("topic", "key", hour_start("arrival_ts").alias("hour"))
             .agg(F.count("*").alias("n"), exact_sum(F.col("val")).alias("total")))
    following = F.lead("hour").over(Window.partitionBy("topic", "key").orderBy("hour"))
    gap = F.coalesce((F.unix_seconds(following) - F.unix_seconds("hour")) / 3600, F.lit(1)).cast("bigint")
    return (hours.withColumn("gap", gap).withColumn("age_hours", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
            .select("topic", "key", F.timestamp_seconds(F.unix_seconds("hour") + F.col("age_hours") * 3600).alias("hour_start"),
                    F.when(F.col("age_hours") == 0, F.col("n")).otherwise(0).alias("count"),
                    (F.col("total").cast("double") / F.col("n")).alias("mean"), "age_hours"))
