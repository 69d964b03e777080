"""Reports on the archived input messages: completeness, order, delays, keys."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.windows import hour_start, utc_date
from keytally.operators import archive as arc
from keytally.operators import records as rec
from keytally.operators import sketches as sk
from keytally.operators.activity import hourly_series
from keytally.operators.profiles import hourly_profiles, rolling_answers
from keytally.session import use_utc, work_dir
from keytally.sources.archive import read_messages
from keytally.sources.keyed_archive import read_key, write_by_key


def _messages(spark, base_dir, topics=None):
    use_utc(spark)
    return read_messages(spark, base_dir, topics=topics)


def producer_retry_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records a producer delivered more than once: equal key and value bytes
    at different offsets of one partition."""
    return arc.retry_duplicates(_messages(spark, base_dir))


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: offset range, messages held, missing offsets and gaps."""
    return arc.offset_gaps(_messages(spark, base_dir))


def timestamp_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: messages whose broker time goes backwards along offsets."""
    return arc.timestamp_regressions(_messages(spark, base_dir))


def arrival_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: how far payload times trail arrival."""
    return arc.arrival_delay_stats(rec.valid_records(_messages(spark, base_dir)))


def late_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that arrived more than 600 seconds after their payload time."""
    return arc.late_records(rec.valid_records(_messages(spark, base_dir)), 600)


def key_variants_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys that are probably one key written differently."""
    return arc.key_variants(_messages(spark, base_dir))


def key_skew_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and day: distinct keys and the busiest key's share."""
    return arc.key_skew(_messages(spark, base_dir))


def invalid_rate_by_topic_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and hour of arrival: messages per contract label."""
    decoded = rec.decode_records(_messages(spark, base_dir))
    return arc.invalid_rate_by_hour(decoded)


# Time lookups of the slice read by ``read_by_timestamp_range``.
SLICE_TOPIC = "plant.sensors"
SLICE_START = datetime(2026, 2, 5, tzinfo=timezone.utc)
SLICE_END = datetime(2026, 2, 6, tzinfo=timezone.utc)


def read_by_timestamp_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """One day of ``plant.sensors`` read the way a topic source reads by time."""
    msgs = _messages(spark, base_dir, topics=[SLICE_TOPIC])
    return arc.slice_by_time(msgs, SLICE_START, SLICE_END).select(
        "partition", "offset", "timestamp", "key", "value")


def approx_distinct_keys_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and hour: exact messages and an estimate of distinct keys."""
    distinct = _messages(spark, base_dir).select("topic", "partition", "offset", "timestamp", "key").distinct()
    return distinct.groupBy("topic", hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        sk.approx_distinct(F.col("key")).alias("distinct_keys"))


def approx_val_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and day of arrival: estimated median, p95 and p99 of val."""
    records = rec.valid_records(_messages(spark, base_dir))
    q = sk.approx_quantiles(F.col("val"), [0.5, 0.95, 0.99])
    return (records.groupBy("topic", utc_date("arrival_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("topic", "day", "records", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99")))


def heavy_hitter_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and day: keys carrying more than 1 % of the valid records."""
    records = rec.valid_records(_messages(spark, base_dir)).withColumn(
        "day", utc_date("arrival_ts"))
    return sk.heavy_hitters(records, ["topic", "day"], 0.01).select(
        "topic", "day", "key", "est_count")


def silent_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys whose last valid record came over an hour before their topic's last."""
    from keytally.operators.activity import silent_keys as silent
    return silent(rec.valid_records(_messages(spark, base_dir)), 3600)


def window_fill_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and day: how many records a key's 120-second window holds."""
    from keytally.operators.activity import window_fill
    return window_fill(rec.valid_records(_messages(spark, base_dir)), 120)


def partition_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition and hour: messages, payload bytes and the busiest minute."""
    from keytally.operators.activity import partition_throughput as throughput
    return throughput(_messages(spark, base_dir))


def key_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and day: active keys and keys seen for the first time."""
    from keytally.operators.activity import key_first_seen as first_seen
    return first_seen(_messages(spark, base_dir))


def payload_fields_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and day: the fields that payloads carry and their JSON types."""
    return arc.payload_fields(_messages(spark, base_dir))


# The key whose history ``archive_key_lookup`` fetches.
LOOKUP_TOPIC, LOOKUP_KEY = "plant.sensors", "snr-1000000050"


def archive_key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One key's whole history, from a copy of the archive that is laid out by key."""
    path = work_dir(spark, "by-key")
    write_by_key(_messages(spark, base_dir), path)
    return read_key(spark, path, LOOKUP_TOPIC, LOOKUP_KEY).select("partition", "offset", "timestamp", "value")


def hourly_series_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key's readings as an hourly series without gaps, written as a table."""
    path = work_dir(spark, "hourly-series")
    hourly_series(rec.valid_records(_messages(spark, base_dir))).write.partitionBy("topic").parquet(path)
    return spark.read.parquet(path).select("topic", "key", "hour_start", "count", "mean", "age_hours")


def rolling_day_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and hour: records, distinct keys, quantiles and busiest key of the 24 hours
    that end with it, from stored hourly profiles."""
    path = work_dir(spark, "profiles")
    hourly_profiles(rec.valid_records(_messages(spark, base_dir))).write.partitionBy("topic").parquet(path)
    return rolling_answers(spark.read.parquet(path))
