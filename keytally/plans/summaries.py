"""Keyed window summaries of the archived input messages and of the events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.payload import payload_time
from keytally.functions.windows import window_end_by
from keytally.operators import records as rec
from keytally.operators.common import bounded_broadcast
from keytally.operators import summaries as summ
from keytally.operators.parts import daily_parts, decode_parts, encode_parts
from keytally.session import use_utc, work_dir
from keytally.sinks.messages import write_messages
from keytally.sources.archive import read_messages, read_table

SUMMARY_COLUMNS = ["topic", "window_end", "key", "count", "sum", "mean", "ts", "vals"]

# Longest message the output topic accepts; bigger summaries are diverted.
MAX_MESSAGE_BYTES = 1_000_000


def _records(spark, base_dir, topics=None, dedupe=True):
    use_utc(spark)
    return rec.valid_records(read_messages(spark, base_dir, topics=topics), dedupe=dedupe)


def window_summary_of(spark: SparkSession, base_dir: str, window_seconds: int = 120,
                      topics=None) -> DataFrame:
    """Per topic, key and arrival window: count, sum, mean and ordered lists.

    Archive copies are dropped inside the grouping, so the records cross the
    network once, already narrowed to typed columns.
    """
    records = _records(spark, base_dir, topics, dedupe=False)
    return summ.summarize(records, window_seconds).select(*SUMMARY_COLUMNS)


def window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic, key and 120-second arrival window: the full summary."""
    return window_summary_of(spark, base_dir, 120)


def window_summary_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same summary over one-hour windows; lists are never cut short."""
    return window_summary_of(spark, base_dir, 3600)


def summary_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key over the whole input, without windows."""
    records = _records(spark, base_dir, dedupe=False)
    return summ.summarize(records, None).select(
        "topic", "key", "count", "sum", "mean", "ts", "vals")


def window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum and mean per topic, key and 120-second window; no lists."""
    return summ.count_summary(_records(spark, base_dir), 120).select(
        "topic", "window_end", "key", "count", "sum", "mean")


def window_summary_by_payload_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summaries by the time the producer wrote in the payload.

    Records whose payload time is not an exact ``yyyy-MM-ddTHH:mm:ss`` calendar
    time are left out; delayed records land in the window they describe.
    """
    records = _records(spark, base_dir, dedupe=False).withColumn(
        "payload_ts", payload_time(F.col("ts"))).filter(F.col("payload_ts").isNotNull())
    return summ.summarize(records, 120, time_col="payload_ts").select(*SUMMARY_COLUMNS)


def encode_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 120-second summaries as six-field JSON summary messages."""
    return summ.encode_summaries(window_summary(spark, base_dir))


def preview_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 summaries by window end, topic and key, ranked 1 to 20."""
    records = _records(spark, base_dir, dedupe=False)
    first = summ.first_summaries(records, 20, 120)
    return first.select("rank", *SUMMARY_COLUMNS)


def top_keys_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three busiest keys of each topic and 120-second window."""
    counts = summ.count_summary(_records(spark, base_dir), 120)
    return summ.top_keys(counts, 3).select("topic", "window_end", "rank", "key", "count")


def oversized_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly summaries whose compact JSON message exceeds 1,000,000 bytes.

    Sizes come from per-record byte counts summed in partial aggregates, so no
    list is built to measure it, and nothing is shortened.
    """
    sized = summ.sized_summaries(_records(spark, base_dir), 3600)
    return (sized.filter(F.col("size_bytes") > MAX_MESSAGE_BYTES)
            .select("topic", "window_end", "key", "count", "size_bytes"))


def per_job_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each enabled job's summaries: its input topic at its own window length.

    One scan serves every job: records meet the job table on their topic (a
    topic read by two jobs yields two rows per record), the window end is
    computed from each job's own length, and a single aggregation groups by
    job, window and key.
    """
    use_utc(spark)
    jobs = (read_table(spark, base_dir, "stream_jobs").filter(F.col("enabled"))
            .select("job_id", "output_topic", F.col("input_topic").alias("topic"),
                    "window_seconds"))
    records = _records(spark, base_dir, dedupe=False)
    per_job = (records.join(bounded_broadcast(jobs), on="topic", how="inner")
               .withColumn("window_end", window_end_by("arrival_ts", F.col("window_seconds"))))
    return summ.summarize(per_job, None, by=("job_id", "output_topic", "window_end", "key")).select(
        "job_id", "output_topic", "window_end", "key", "count", "sum", "mean", "ts", "vals")


# --- the shared events table -------------------------------------------------------

def events_records(events: DataFrame, key_col: str) -> DataFrame:
    """Records from the events table: key from ``key_col``, val = integer field
    ``k`` of ``props``, ts and arrival from ``ts`` (read as UTC), offset = event_id.

    Rows without a time, or whose props hold no integer ``k``, are left out;
    repeated rows are kept and all count.
    """
    k = F.from_json(F.col("props"), "k BIGINT, _corrupt STRING",
                    {"columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"})
    arrival = F.col("ts").cast("timestamp")
    # The parse sits in a one-element explode so the filter below cannot copy it.
    return (events.select(F.col(key_col).cast("string").alias("key"),
                          F.col("event_id").alias("offset"), arrival.alias("arrival_ts"),
                          F.explode(F.array(k)).alias("_k"))
            .filter(F.col("arrival_ts").isNotNull() & F.col("_k.k").isNotNull()
                    & F.col("_k._corrupt").isNull())
            .select("key", F.lit(0).alias("partition"), "offset", "arrival_ts",
                    F.date_format("arrival_ts", "yyyy-MM-dd'T'HH:mm:ss").alias("ts"),
                    F.col("_k.k").alias("val")))


def events_summary_of(spark: SparkSession, base_dir: str, key_col: str,
                      window_seconds: int) -> DataFrame:
    use_utc(spark)
    records = events_records(read_table(spark, base_dir, "events"), key_col)
    return summ.summarize(records, window_seconds, by=("key",), distinct_positions=False).select(
        "window_end", "key", "count", "sum", "mean", "ts", "vals")


def events_window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event type and 120-second window of the events table."""
    return events_summary_of(spark, base_dir, "event_type", 120)


def events_user_hourly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and one-hour window of the events table."""
    return events_summary_of(spark, base_dir, "user_id", 3600)


def split_summaries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily summaries published as keyed messages in parts of at most 4,096 bytes; returns
    the parts as read back."""
    path = f"{work_dir(spark, 'summary-parts')}/messages"
    write_messages(encode_parts(daily_parts(_records(spark, base_dir, dedupe=True))), path)
    return decode_parts(spark.read.parquet(path))
