"""Consumer offsets: current positions, lag, rewinds and trigger cadence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.payload import seconds_between
from keytally.functions.windows import utc_date
from keytally.operators.common import bounded_broadcast, with_previous, with_running_best

PARTITION = ["group_id", "topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per group, topic and partition: the commit with the largest batch_id
    (ties: latest commit_ts, then largest end_offset) and the number of
    distinct commits."""
    distinct = commits.distinct()
    latest = F.max(F.struct("batch_id", "commit_ts", "end_offset"))
    return (distinct.groupBy(*PARTITION)
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("commits"))
            .select(*PARTITION, "_l.batch_id", "_l.end_offset", "_l.commit_ts", "commits"))


def rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose end offset is below the previous commit's, per partition
    in (batch_id, commit_ts, end_offset) order."""
    stepped = with_previous(commits.distinct(), PARTITION,
                            ["batch_id", "commit_ts", "end_offset"], ["end_offset"],
                            block_size=100_000)
    return (stepped.filter(F.col("end_offset") < F.col("prev_end_offset"))
            .select(*PARTITION, "batch_id", "commit_ts",
                    F.col("prev_end_offset").alias("previous_end_offset"), "end_offset",
                    (F.col("prev_end_offset") - F.col("end_offset")).alias("rewound_by")))


def lag(jobs: DataFrame, commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per enabled job and partition of its input topic: committed offset,
    log end, lag and the messages at or past the committed offset.

    ``jobs`` has job_id, group_id and topic.  The job table and the latest
    commits are lookups of configuration size (jobs times partitions), so
    they are broadcast to the scan of positions after a size check; the
    counts are then partial aggregates, however hot one partition is.
    """
    positions = messages.select("topic", "partition", "offset").distinct()
    latest = bounded_broadcast(latest_commits(commits).select(
        *PARTITION, F.col("end_offset").alias("committed")))
    per_job = (positions.join(bounded_broadcast(jobs), on="topic", how="inner")
               .join(latest, on=PARTITION, how="left"))
    past = F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))
    out = per_job.groupBy("job_id", "group_id", "topic", "partition").agg(
        F.max("committed").alias("committed"), F.min("offset").alias("_first"),
        (F.max("offset") + 1).alias("log_end"), F.count(F.when(past, 1)).alias("behind"))
    return out.select("job_id", "group_id", "topic", "partition", "committed", "log_end",
                      (F.col("log_end") - F.coalesce(F.col("committed"), F.col("_first"))).alias("lag"),
                      F.col("behind").cast("bigint").alias("behind"))


def commit_intervals(commits: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per group: batches, first and last batch time, mean and largest gap
    between consecutive batches, and gaps over twice the trigger interval.

    A batch's time is the earliest commit among its partitions' rows.
    """
    batches = (commits.groupBy("group_id", "batch_id")
               .agg(F.min("commit_ts").alias("batch_ts")))
    stepped = with_previous(batches, ["group_id"], ["batch_id"], ["batch_ts"], block_size=100_000)
    gap = seconds_between(F.col("batch_ts"), F.col("prev_batch_ts"))
    settings = bounded_broadcast(jobs.select(F.col("app_name").alias("group_id"), "job_id",
                                             "interval_seconds"))
    return (stepped.withColumn("gap", gap)
            .join(settings, on="group_id", how="inner")
            .groupBy("group_id", "job_id", "interval_seconds").agg(
                F.count(F.lit(1)).alias("batches"),
                F.min("batch_ts").alias("first_commit"), F.max("batch_ts").alias("last_commit"),
                F.avg("gap").alias("mean_gap"), F.max("gap").alias("max_gap"),
                F.count(F.when(F.col("gap") > 2 * F.col("interval_seconds"), 1)).alias("overruns")))


def backlog(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Messages a consumer group has not committed yet: per partition, those
    at or past the end offset of the group's latest commit (all of a
    partition without a commit)."""
    resume = (latest_commits(commits.filter(F.col("group_id") == group_id))
              .select("topic", "partition", F.col("end_offset").alias("_resume")))
    joined = messages.join(bounded_broadcast(resume), on=["topic", "partition"], how="left")
    return (joined.filter(F.col("_resume").isNull() | (F.col("offset") >= F.col("_resume")))
            .drop("_resume"))


def with_first_commit(rows: DataFrame, commits: DataFrame, value: str,
                      positions: DataFrame | None = None) -> DataFrame:
    """Add ``value``, the smallest among the group's commits that cover each row: those on
    its topic and partition with an end offset above its offset; null when none does.

    ``rows`` has group_id, topic, partition and offset.  ``positions`` may give the same
    four columns (or more rows of them) where that is cheaper to read twice than ``rows``.
    Going down the offsets, the covering commits only grow in number, so this is a running
    minimum; rewinds and repeated commits change nothing.
    """
    at = (-F.col("offset")).alias("_at")
    marks = commits.select(*PARTITION, (1 - F.col("end_offset")).alias("_at"), value)
    blank = F.lit(None).cast(commits.schema[value].dataType).alias(value)
    outline = (rows if positions is None else positions).select(*PARTITION, at, blank).unionByName(marks)
    both = rows.select("*", at, blank).unionByName(marks, allowMissingColumns=True)
    found = with_running_best(both.withColumnRenamed(value, "_mark"), PARTITION, "_at", "_mark", value,
                              outline=outline.withColumnRenamed(value, "_mark"))
    return found.filter(F.col("offset").isNotNull()).drop("_at", "_mark")


def processing_delay(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per consumer group, topic and UTC day of the message: messages, those that a commit
    covers, and the mean and largest time from a message to the first such commit."""
    groups = bounded_broadcast(commits.select("group_id", "topic").distinct())
    distinct = messages.select("topic", "partition", "offset", "timestamp").distinct()
    timed = with_first_commit(distinct.join(groups, on="topic"), commits, "commit_ts",
                              positions=messages.select("topic", "partition", "offset").join(groups, on="topic"))
    delay = seconds_between(F.col("commit_ts"), F.col("timestamp"))
    return timed.groupBy("group_id", "topic", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("commit_ts").alias("processed"),
        F.avg(delay).alias("mean_delay"), F.max(delay).alias("max_delay"))


def next_commits(read: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """What a group commits after reading ``read``: per partition, one past the last offset,
    under the batch number after the group's last."""
    last = (commits.filter(F.col("group_id") == group_id).groupBy("group_id")
            .agg((F.max("batch_id") + 1).alias("_next")))
    ends = read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return (ends.withColumn("group_id", F.lit(group_id)).join(last, on="group_id", how="left")
            .select(F.coalesce("_next", F.lit(0)).cast("bigint").alias("batch_id"), *PARTITION, "end_offset",
                    F.current_timestamp().alias("commit_ts")))
