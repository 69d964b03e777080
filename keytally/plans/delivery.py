"""Reports on producer delivery and consumer progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.functions.windows import hour_start
from keytally.operators import commits as com
from keytally.operators import delivery as dlv
from keytally.operators import records as rec
from keytally.operators import sketches as sk
from keytally.operators import summaries as summ
from keytally.operators import triggers as trig
from keytally.operators.common import bounded_broadcast
from keytally.plans.feed import publish_summaries
from keytally.session import use_utc, work_dir
from keytally.sources.archive import read_messages, read_table


def _table(spark, base_dir, name):
    use_utc(spark)
    return read_table(spark, base_dir, name)


def send_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and hour: records sent, acknowledged, retried and failed."""
    return dlv.delivery_by_hour(_table(spark, base_dir, "send_attempts"))


def lost_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records the producer never got acknowledged."""
    return dlv.lost_records(_table(spark, base_dir, "send_attempts"))


def send_outcomes_reconciled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acknowledged records checked against the topic archive."""
    attempts = _table(spark, base_dir, "send_attempts")
    sent_topics = bounded_broadcast(attempts.select("topic").distinct())
    messages = read_messages(spark, base_dir).join(sent_topics, on="topic", how="left_semi")
    return dlv.reconcile_sends(attempts, messages)


def send_latency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic and hour: acknowledgement latency p50, p99 and maximum."""
    acked = _table(spark, base_dir, "send_attempts").filter(F.col("outcome") == dlv.ACKED)
    q = sk.approx_quantiles(F.col("latency_ms"), [0.5, 0.99])
    return (acked.groupBy("topic", hour_start("sent_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("acked"), q.alias("_q"),
                 F.max("latency_ms").alias("max_latency"))
            .select("topic", "hour_start", "acked", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p99"), "max_latency"))


def latest_commit_per_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each consumer group's latest committed offset per topic partition."""
    return com.latest_commits(_table(spark, base_dir, "consumer_commits"))


def commit_rewinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits that move a group's position backwards."""
    return com.rewinds(_table(spark, base_dir, "consumer_commits"))


def _enabled_jobs(spark, base_dir):
    return (_table(spark, base_dir, "stream_jobs").filter(F.col("enabled"))
            .select("job_id", F.col("app_name").alias("group_id"),
                    F.col("input_topic").alias("topic")))


def consumer_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each running job's lag per partition of its input topic."""
    return com.lag(_enabled_jobs(spark, base_dir), _table(spark, base_dir, "consumer_commits"),
                   read_messages(spark, base_dir))


def commit_interval_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each job's micro-batches keep to its trigger interval."""
    return com.commit_intervals(_table(spark, base_dir, "consumer_commits"),
                                _table(spark, base_dir, "stream_jobs"))


# The consumer group and topic whose backlog ``resume_backlog_summary`` summarises.
RESUME_GROUP = "agg-meter-2m"
RESUME_TOPIC = "meter.readings"


def resume_backlog_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 120-second summary of what a stopped group has not yet committed.  Once it is
    written, the group's new end offsets are committed beside it."""
    return resume(read_messages(spark, base_dir, topics=[RESUME_TOPIC]), _table(spark, base_dir, "consumer_commits"),
                  work_dir(spark, "resume"))


def resume(messages: DataFrame, commits: DataFrame, folder: str) -> DataFrame:
    """Summarise the group's backlog into ``folder/summaries``, then commit to ``folder/commits``."""
    spark = messages.sparkSession
    commits = commits.filter(F.col("topic") == RESUME_TOPIC)
    pending = com.backlog(messages, commits, RESUME_GROUP)
    summ.summarize(rec.valid_records(pending, dedupe=False), 120).select(
        "window_end", "key", "count", "sum", "mean", "ts", "vals").write.parquet(f"{folder}/summaries")
    com.next_commits(pending, commits, RESUME_GROUP).write.parquet(f"{folder}/commits")
    return spark.read.parquet(f"{folder}/summaries")


def processing_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per consumer group and day: time from a message's arrival to its first commit."""
    return com.processing_delay(read_messages(spark, base_dir), _table(spark, base_dir, "consumer_commits"))


def _jobs_in_mode(spark, base_dir, mode):
    return (_table(spark, base_dir, "stream_jobs").filter(F.col("enabled") & (F.col("mode") == mode))
            .select("job_id", F.col("app_name").alias("group_id"), F.col("input_topic").alias("topic"),
                    "output_topic", "interval_seconds", "window_seconds", "watermark_seconds"))


def watermark_drop_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window-mode job and day: the records and whole windows its watermark drops."""
    jobs = _jobs_in_mode(spark, base_dir, "window").filter(F.col("watermark_seconds").isNotNull())
    messages = read_messages(spark, base_dir)
    read = trig.committed_records(rec.valid_records(messages), messages,
                                  _table(spark, base_dir, "consumer_commits"), jobs)
    return trig.watermark_losses(read)


def trigger_messages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trigger mode with its triggers taken from the commit log: per batch and key, one
    keyed summary message.  Invalid messages of the jobs' topics go to a quarantine beside
    them.  Returns the published messages as read back."""
    out = work_dir(spark, "trigger-messages")
    jobs = _jobs_in_mode(spark, base_dir, "trigger")
    commits = _table(spark, base_dir, "consumer_commits")
    messages = read_messages(spark, base_dir).join(
        bounded_broadcast(jobs.select("topic").distinct()), on="topic", how="left_semi")
    rec.invalid_messages(messages).write.parquet(f"{out}/quarantine")
    read = trig.committed_records(rec.valid_records(messages, dedupe=False), messages, commits, jobs)
    return publish_summaries(trig.batch_summaries(read, commits, jobs), f"{out}/messages", ["job_id", "batch_id"]).select(
        "job_id", "output_topic", "batch_id", "window_end", "key", "count", "mean", "ts", "vals")


def batch_metrics_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of metrics per window-mode job and committed batch, from a stored ledger."""
    jobs = _jobs_in_mode(spark, base_dir, "window").filter(F.col("watermark_seconds").isNotNull())
    commits, messages = _table(spark, base_dir, "consumer_commits"), read_messages(spark, base_dir)
    read = trig.committed_records(rec.decode_records(messages), messages, commits, jobs)
    return extend_ledger(trig.batch_metrics(read, commits, jobs), f"{work_dir(spark, 'ledger')}/batches")


def extend_ledger(metrics: DataFrame, path: str) -> DataFrame:
    """Append to the ledger the batches that it lacks, and return it whole.  A run that was
    repeated, or goes on after a restart, adds no batch twice."""
    spark = metrics.sparkSession
    columns = ["job_id", "batch_id", "committed_at", "messages", "invalid", "dropped", "watermark"]
    metrics.select(*columns).limit(0).write.mode("append").parquet(path)
    known = spark.read.parquet(path).select("job_id", "batch_id")
    metrics.select(*columns).join(known, on=["job_id", "batch_id"], how="left_anti").write.mode("append").parquet(path)
    return spark.read.parquet(path)
