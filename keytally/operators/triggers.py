"""What each micro-batch of a job read, taken from the offsets that the job committed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.windows import floor_time, utc_date, window_end_by
from keytally.operators import summaries as summ
from keytally.operators.commits import with_first_commit
from keytally.operators.common import bounded_broadcast, with_running_best
from keytally.session import work_dir


def committed_records(records: DataFrame, messages: DataFrame, commits: DataFrame,
                      jobs: DataFrame) -> DataFrame:
    """The records that each job has read, with the job's columns and ``batch_id``.

    ``jobs`` has job_id, group_id, topic and any other settings.  A record belongs to
    the group's first batch that committed past it, so a rewind repeats nothing; records
    past every commit are left out.  ``messages`` are those that the records came from.
    """
    settings = bounded_broadcast(jobs)
    positions = messages.select("topic", "partition", "offset").join(
        settings.select("group_id", "topic"), on="topic")
    read = with_first_commit(records.join(settings, on="topic"), commits, "batch_id", positions)
    return read.filter(F.col("batch_id").isNotNull())


def batch_summaries(read: DataFrame, commits: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job, batch and key: the summary of the records read, labelled with the batch's
    first commit time, rounded down to the job's trigger interval."""
    batches = (commits.groupBy("group_id", "topic", "batch_id").agg(F.min("commit_ts").alias("_first"))
               .join(bounded_broadcast(jobs), on=["group_id", "topic"])
               .select("job_id", "output_topic", "batch_id",
                       floor_time("_first", F.col("interval_seconds")).alias("window_end")))
    per_key = summ.summarize(read, None, by=("job_id", "batch_id", "key"))
    return per_key.join(batches, on=["job_id", "batch_id"])


def watermark_losses(read: DataFrame) -> DataFrame:
    """Per job and UTC day of arrival: records, those that window mode drops, the windows
    of a key they fall in, and the windows whose records of that day were all dropped.

    A batch's watermark is the latest arrival in the job's earlier batches less its
    allowance; a record is dropped when its window ends at or before it.  All records of
    a batch and window share that fate, so they are counted before anything else.
    """
    pair = ["job_id", utc_date("arrival_ts").alias("day"), "key",
            window_end_by("arrival_ts", F.col("window_seconds")).alias("window_end")]
    counted = read.groupBy("batch_id", "watermark_seconds", *pair).agg(
        F.count(F.lit(1)).alias("n"), F.max("arrival_ts").alias("latest"))
    work_dir(read.sparkSession)  # sets the checkpoint folder where there is none
    counted = counted.checkpoint()
    batches = counted.groupBy("job_id", "batch_id").agg(F.max("latest").alias("latest"))
    marks = with_running_best(batches, ["job_id"], "batch_id", "latest", "seen", largest=True,
                              before_only=True, block_size=100_000).drop("latest")
    behind = F.unix_micros("window_end") <= (
        F.unix_micros("seen") - F.col("watermark_seconds").cast("bigint") * F.lit(1_000_000))
    per_window = (counted.join(marks, on=["job_id", "batch_id"])
                  .groupBy("job_id", "day", "key", "window_end")
                  .agg(F.sum("n").alias("n"), F.sum(F.when(behind, F.col("n")).otherwise(0)).alias("dropped")))
    return per_window.groupBy("job_id", "day").agg(
        F.sum("n").alias("records"), F.sum("dropped").alias("dropped"), F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("dropped") == F.col("n"), 1)).alias("lost_windows"))


def batch_metrics(read: DataFrame, commits: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job and batch that its group committed: commit time, messages read, invalid ones,
    records that the watermark drops, and the watermark.

    ``read`` is what ``committed_records`` gives for decoded messages, invalid ones included.
    Messages are counted by batch and window first, as those share their fate.
    """
    valid = F.col("error").isNull()
    counted = read.groupBy("job_id", "batch_id", "watermark_seconds",
                           window_end_by("arrival_ts", F.col("window_seconds")).alias("window_end")).agg(
        F.count("*").alias("messages"), F.count(F.when(valid, 1)).alias("valid"),
        F.max(F.when(valid, F.col("arrival_ts"))).alias("latest"))
    work_dir(read.sparkSession)  # sets the checkpoint folder where there is none
    counted = counted.checkpoint()
    committed = (commits.join(bounded_broadcast(jobs), on=["group_id", "topic"])
                 .groupBy("job_id", "batch_id", "watermark_seconds").agg(F.min("commit_ts").alias("committed_at")))
    batches = committed.join(counted.groupBy("job_id", "batch_id").agg(F.max("latest").alias("latest")),
                             on=["job_id", "batch_id"], how="left")
    marks = with_running_best(batches, ["job_id"], "batch_id", "latest", "seen", largest=True, before_only=True,
                              block_size=100_000)
    watermark = F.timestamp_micros(F.unix_micros("seen") - F.col("watermark_seconds").cast("bigint") * 1_000_000)
    marks = marks.select("job_id", "batch_id", "committed_at", watermark.alias("watermark"))
    late = F.col("window_end") <= F.col("watermark")
    return marks.join(counted, on=["job_id", "batch_id"], how="left").groupBy(
        "job_id", "batch_id", "committed_at", "watermark").agg(
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.sum(F.col("messages") - F.col("valid")), F.lit(0)).alias("invalid"),
        F.coalesce(F.sum(F.when(late, F.col("valid"))), F.lit(0)).alias("dropped"))
