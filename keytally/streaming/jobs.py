"""Streaming jobs over message streams (a topic or a folder of archive files).

Every job checkpoints, so a restart on the same checkpoint resumes where the
last committed micro-batch ended.  File sinks are exactly once by themselves;
outputs written from ``foreachBatch`` go to a new attempt folder per batch and
are read back one finished attempt per batch (``read_batches``), which keeps
them exactly once too without deleting anything.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime, timezone
from threading import Event

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from keytally.functions.windows import floor_time
from keytally.operators import records as rec
from keytally.operators import summaries as summ
from keytally.schemas import POSITION
from keytally.sinks.messages import (as_messages, committed_batches, read_batches, require_topic, send_token,
                                     write_batch, write_messages)
from keytally.streaming.store import SummaryStore

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, checkpoint: str, interval_seconds: int | None, available_now: bool,
           name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval_seconds:
        writer = writer.trigger(processingTime=f"{int(interval_seconds)} seconds")
    return writer.start()


def keep_file_logs_short(spark: SparkSession) -> None:
    """Drop entries of file source and file sink logs as soon as they are compacted, unless the
    session says otherwise.

    Every trigger lists these logs.  By default their files stay for ten minutes, so triggers
    that follow one another quickly get slower and slower.  Files of the last 100 batches stay
    in any case (``spark.sql.streaming.minBatchesToRetain``).
    """
    for log in ("fileSource", "fileSink"):
        delay = f"spark.sql.streaming.{log}.log.cleanupDelay"
        if spark.conf.get(delay, None) is None:
            spark.conf.set(delay, "0s")


def start_file_sink(stream: DataFrame, output: str, checkpoint: str,
                    interval_seconds: int | None = None, available_now: bool = False,
                    partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder; the sink's log keeps it exactly once."""
    keep_file_logs_short(stream.sparkSession)
    writer = stream.writeStream.format("parquet").option("path", output).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, interval_seconds, available_now)


def start_foreach_batch(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                        interval_seconds: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Hand each micro-batch and its number to ``process``."""
    return _start(stream.writeStream.foreachBatch(process), checkpoint, interval_seconds, available_now)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def run_with_retries(start: Callable[[], StreamingQuery], retries: int = 5) -> StreamingQuery:
    """Run an ``availableNow`` job to its end; after a failure start it again from its
    checkpoint, at most ``retries`` times, then raise the failure."""
    for left in range(retries, -1, -1):
        try:
            return run_to_end(start())
        except (StreamingQueryException, RuntimeError):
            if left == 0:
                raise
    raise ValueError("retries must not be negative")


def run_batches(query: StreamingQuery, batches: int, poll_seconds: float = 0.2) -> StreamingQuery:
    """Wait until an endless query has committed ``batches`` micro-batches since its
    checkpoint was new, then stop it."""
    while batches > 0:
        # A progress report is made after its batch has committed.
        progress = query.lastProgress
        if progress and progress["batchId"] >= batches - 1:
            break
        query.awaitTermination(poll_seconds)
        if not query.isActive:
            raise RuntimeError(f"the query ended early: {query.exception()}")
    query.stop()
    return query


class DroppedRows(StreamingQueryListener):
    """Counts the rows that stateful operators drop as too late, over a query's whole life.

    A query itself keeps only its last progress reports.  Add this to ``spark.streams`` before
    the query starts, and remove it in the end.
    """

    def __init__(self) -> None:
        self._rows: Counter[str] = Counter()
        self._ended: dict[str, Event] = defaultdict(Event)

    def total(self, query: StreamingQuery, wait_seconds: float = 60) -> int:
        """The rows dropped so far; of a query that has ended, all of them."""
        if not query.isActive:
            self._ended[str(query.runId)].wait(wait_seconds)  # reports arrive a little later
        return self._rows[str(query.runId)]

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._rows[str(event.progress.runId)] += sum(
            operator.numRowsDroppedByWatermark for operator in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()


def dedupe_stream(messages: DataFrame) -> DataFrame:
    """Emit each message position once, the first time it is seen.

    Positions seen are kept in the state store for the life of the query, so a
    copy is dropped however late it comes.
    """
    return messages.dropDuplicates(POSITION)


# --- window mode -------------------------------------------------------------------

def window_summary_stream(records: DataFrame, window_seconds: int = 120,
                          watermark_seconds: int = 600) -> DataFrame:
    """Append-mode window summaries: a window is emitted once, after the
    watermark (largest arrival seen minus the delay) passes its end; records
    of windows already behind the watermark are dropped and counted.

    Copies of a position inside one window collapse in the item list, so no
    separate de-duplication state is needed.
    """
    agg = (records.withWatermark("arrival_ts", f"{int(watermark_seconds)} seconds")
           .groupBy(F.window("arrival_ts", f"{int(window_seconds)} seconds"), "topic", "key")
           .agg(summ.sorted_items().alias("_sorted")))
    agg = agg.withColumn("items", summ.distinct_sorted(F.col("_sorted"))).drop("_sorted")
    return summ.finish_items(agg.withColumn("window_end", F.col("window.end")).drop("window"),
                             ["topic", "window_end", "key"])


def start_window_summary(records: DataFrame, output: str, checkpoint: str,
                         window_seconds: int = 120, watermark_seconds: int = 600,
                         interval_seconds: int | None = None,
                         available_now: bool = False) -> StreamingQuery:
    """Write closed windows to a Parquet folder (an exactly-once file sink)."""
    stream = window_summary_stream(records, window_seconds, watermark_seconds)
    writer = stream.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, interval_seconds, available_now)


# --- de-duplication, running totals ---------------------------------------------------

def start_dedupe(messages: DataFrame, output: str, checkpoint: str,
                 available_now: bool = False, interval_seconds: int | None = None) -> StreamingQuery:
    writer = dedupe_stream(messages).writeStream.format("parquet").option("path", output) \
        .outputMode("append")
    return _start(writer, checkpoint, interval_seconds, available_now)


def start_running_totals(records: DataFrame, output: str, checkpoint: str,
                         available_now: bool = False,
                         interval_seconds: int | None = None) -> StreamingQuery:
    """Per topic and key: running count, sum and mean, updated every trigger.

    Update mode emits only keys that changed; each batch's rows go to their
    own folder, and the current totals are the newest row per key
    (``current_totals``).
    """
    totals = (dedupe_stream(records).groupBy("topic", "key")
              .agg(F.count(F.lit(1)).alias("count"), summ.exact_sum(F.col("val")).alias("_exact")))

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select("topic", "key", "count", *summ.sum_and_mean("_exact", "count"))
        write_batch(out, output, batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, interval_seconds, available_now)


def current_totals(spark, output: str) -> DataFrame:
    """The newest totals per topic and key."""
    rows = read_batches(spark, output)
    if rows is None:
        return spark.createDataFrame([], "topic string, key string, count bigint, sum bigint, mean double")
    newest = F.max_by(F.struct("count", "sum", "mean"), F.col("batch_id"))
    return (rows.groupBy("topic", "key").agg(newest.alias("_n"))
            .select("topic", "key", "_n.count", "_n.sum", "_n.mean"))


# --- latest record per key ------------------------------------------------------------

def newest_records(records: DataFrame) -> DataFrame:
    """Per topic and key, the record that arrived last (ties: largest partition, then
    offset).  Partial maxima keep a hot key down to one row per task."""
    newest = F.max(F.struct("arrival_ts", "partition", "offset", "ts", "val"))
    return records.groupBy("topic", "key").agg(newest.alias("_n")).select(
        "topic", "key", "_n.partition", "_n.offset", "_n.arrival_ts", "_n.ts", "_n.val")


def start_latest_records(records: DataFrame, output: str, checkpoint: str, available_now: bool = False,
                         interval_seconds: int | None = None, fold_every: int = 20) -> StreamingQuery:
    """Keep a table of every key's latest record (read it with ``latest_records``).

    A batch writes its own newest record per key; every ``fold_every``-th batch writes
    the whole table merged so far, so that lookups read few batches.  A maximum does not
    depend on batch sizes, order or repeats.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = newest_records(batch)
        if (batch_id + 1) % fold_every == 0:
            before = latest_records(batch.sparkSession, output, fold_every, before=batch_id)
            newest = newest_records(newest.unionByName(before))
        write_batch(newest, output, batch_id)

    return _start(records.writeStream.foreachBatch(merge), checkpoint, interval_seconds, available_now)


def latest_records(spark, output: str, fold_every: int = 20, before: int | None = None) -> DataFrame:
    """The table kept by ``start_latest_records`` with the same ``fold_every``."""
    whole = [b for b in committed_batches(spark, output, before) if (b + 1) % fold_every == 0]
    rows = read_batches(spark, output, before=before, after=max(whole) - 1 if whole else None)
    if rows is None:
        rows = spark.createDataFrame([], "topic string, key string, partition int, offset bigint, "
                                         "arrival_ts timestamp, ts string, val bigint")
    return newest_records(rows)


# --- upserted summary table and the whole summary job ------------------------------

def start_upsert_summaries(records: DataFrame, store: SummaryStore, checkpoint: str,
                           window_seconds: int = 120, available_now: bool = False,
                           interval_seconds: int | None = None) -> StreamingQuery:
    """Merge each micro-batch's records into the summary table, so late
    records update the windows they belong to."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        store.add(summ.item_lists(batch, window_seconds), batch_id)

    writer = records.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint, interval_seconds, available_now)


def start_summary_job(messages: DataFrame, output: str, quarantine: str, store: SummaryStore,
                      checkpoint: str, window_seconds: int = 120,
                      available_now: bool = False, interval_seconds: int | None = None,
                      max_message_bytes: int | None = None,
                      kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """The topic-to-topic summary job.

    Per micro-batch: invalid messages go to the quarantine with their label;
    valid records merge into the summary store; every window the batch
    touched is re-read in full from the store, encoded as a keyed JSON summary
    and written, so the last message per window is its complete summary
    however late its records came.  ``output`` holds every window.  With
    ``kafka_options`` (see ``keytally.sinks.messages.kafka_sink_options``) the
    messages also go to the output topic; a send that is not acknowledged fails
    the batch, which is then retried (at least once; ``drop_repeated_sends`` in
    ``keytally.sources.kafka`` spares readers the repeats).  ``max_message_bytes`` is
    the topic's limit: larger summaries are not sent, and are listed in
    ``<output>_oversized``.  The quarantine keeps the messages' own bytes.

    No state is kept for de-duplication: copies of a message collapse by
    position when window items merge, and the quarantine drops copies within
    a batch and again when read (``read_quarantine``).
    """
    require_topic(kafka_options)

    def process(messages_batch: DataFrame, batch_id: int) -> None:
        batch = rec.decode_records(messages_batch, dedupe=False, keep_invalid=True).persist()
        try:
            bad = batch.filter(F.col("error").isNotNull()).distinct()
            write_batch(bad, quarantine, batch_id)
            valid = batch.filter(F.col("error").isNull()).select(*rec.RECORD_COLUMNS)
            items = summ.item_lists(valid, window_seconds).persist()
            store.add(items, batch_id)
            touched = store.items(only=items.select(*store.group), before_batch=batch_id,
                                  extra=items)
            full = summ.finish_items(touched, store.group)
            encoded = full.select(F.col("topic").alias("source_topic"), "window_end", "key",
                                  summ.summary_payload(full).alias("value")).persist()
            write_batch(encoded, output, batch_id)
            if max_message_bytes:
                size = summ.message_bytes(F.col("value"))
                write_batch(encoded.filter(size > max_message_bytes), output + "_oversized", batch_id)
            if kafka_options is not None:
                sent = encoded.filter(size <= max_message_bytes) if max_message_bytes else encoded
                token = send_token(checkpoint, batch_id, "source_topic", "window_end", "key")
                write_messages(as_messages(sent, token=token), kafka_options=kafka_options)
            encoded.unpersist()
            items.unpersist()
        finally:
            batch.unpersist()

    writer = messages.writeStream.foreachBatch(process)
    return _start(writer, checkpoint, interval_seconds, available_now)


def read_quarantine(spark, quarantine: str) -> DataFrame | None:
    """The quarantine of the summary job, one row per message."""
    rows = read_batches(spark, quarantine)
    return None if rows is None else rows.drop("batch_id").distinct()


def last_written(spark, output: str) -> DataFrame:
    """The last message written per source topic, window and key."""
    rows = read_batches(spark, output)
    if rows is None:
        return spark.createDataFrame(
            [], "source_topic string, window_end timestamp, key string, value string")
    newest = F.max_by(F.col("value"), F.col("batch_id"))
    return rows.groupBy("source_topic", "window_end", "key").agg(newest.alias("value"))


# --- trigger mode ------------------------------------------------------------------

def trigger_summaries(records: DataFrame, batch_id: int, interval_seconds: int) -> DataFrame:
    """One trigger's summaries: per topic and key, whatever arrived in the
    batch, labelled with the trigger time floored to the interval, and the
    keyed JSON message (``value``) that says the same."""
    label = floor_time(F.lit(datetime.now(timezone.utc)), F.lit(interval_seconds))
    out = summ.summarize(records, None).withColumn("window_end", label)
    return out.select(F.lit(batch_id).cast("bigint").alias("trigger_id"), "window_end", "topic", "key",
                      "count", "sum", "mean", "ts", "vals", summ.summary_payload(out).alias("value"))


def start_trigger_mode(messages: DataFrame, output: str | None, checkpoint: str,
                       interval_seconds: int = 30, available_now: bool = False,
                       handler: Callable[[DataFrame, int], None] | None = None,
                       quarantine: str | None = None,
                       kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Every trigger, summarise per topic and key whatever arrived since the
    last trigger, labelled with the trigger time floored to the interval.

    Nothing is kept between triggers and nothing is dropped for lateness:
    arrival picks the batch.  Copies of a message within one trigger count
    once; no state is kept across triggers.  The summaries go to ``output``
    (one folder per trigger), to the output topic that ``kafka_options`` name,
    as keyed JSON messages, and to ``handler(summaries, batch_id)``: each
    where given.  Invalid messages go to the ``quarantine`` with their own
    bytes and label; without one, the first of them fails the job.
    """
    require_topic(kafka_options)

    def process(messages_batch: DataFrame, batch_id: int) -> None:
        if quarantine is None:
            decoded = rec.decode_records(messages_batch, on_invalid="fail", dedupe=False)
        else:
            decoded = rec.decode_records(messages_batch, dedupe=False, keep_invalid=True).persist()
            write_batch(decoded.filter(F.col("error").isNotNull()).distinct(), quarantine, batch_id)
            decoded = decoded.filter(F.col("error").isNull())
        out = trigger_summaries(decoded.select(*rec.RECORD_COLUMNS), batch_id, interval_seconds)
        if output is not None:
            write_batch(out, output, batch_id)
        if kafka_options is not None:
            token = send_token(checkpoint, batch_id, "topic", "key")
            write_messages(as_messages(out, token=token), kafka_options=kafka_options)
        if handler is not None:
            handler(out, batch_id)
        if quarantine is not None:
            decoded.unpersist()

    writer = messages.writeStream.foreachBatch(process)
    return _start(writer, checkpoint, interval_seconds, available_now)


def start_console_preview(summaries: DataFrame, checkpoint: str, n: int = 20,
                          interval_seconds: int | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Print the first ``n`` rows of every micro-batch of a summary stream."""
    writer = summaries.writeStream.format("console").option("numRows", n) \
        .option("truncate", "false").outputMode("append")
    return _start(writer, checkpoint, interval_seconds, available_now)


def run_pipeline(messages: DataFrame, output: str, checkpoint: str, mode: str = "trigger",
                 window_seconds: int = 120, interval_seconds: int = 30,
                 watermark_seconds: int = 600, store: SummaryStore | None = None,
                 quarantine: str | None = None, available_now: bool = False,
                 kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Topic to summaries in one call.

    ``mode="trigger"`` summarises each trigger's arrivals (the window is
    the trigger interval); ``"window"`` emits each closed
    arrival window once under a watermark; ``"upsert"`` runs the full summary
    job that rewrites a window whenever late records change it.

    With ``kafka_options`` the summaries also go to a topic as keyed JSON
    messages; window mode then sends them there instead of to ``output``.

    Invalid messages go to the ``quarantine``; without one, the first of them fails
    the job.  In window mode a query of its own writes them.
    """
    require_topic(kafka_options)
    if mode == "trigger":
        return start_trigger_mode(messages, output, checkpoint, interval_seconds, available_now,
                                  quarantine=quarantine, kafka_options=kafka_options)
    if mode == "window":
        if quarantine is None:
            records = rec.decode_records(messages, on_invalid="fail", dedupe=False)
        else:
            records = rec.valid_records(messages, dedupe=False)
            start_file_sink(rec.invalid_messages(messages, dedupe=False), quarantine, f"{checkpoint}-quarantine",
                            interval_seconds, available_now)
        if kafka_options is not None:
            closed = summ.encode_summaries(window_summary_stream(records, window_seconds, watermark_seconds))
            return start_message_sink(closed, None, checkpoint, interval_seconds, available_now, kafka_options)
        return start_window_summary(records, output, checkpoint, window_seconds, watermark_seconds,
                                    interval_seconds, available_now)
    if mode == "upsert":
        if store is None or quarantine is None:
            raise ValueError("upsert mode needs a summary store and a quarantine folder")
        return start_summary_job(messages, output, quarantine, store, checkpoint, window_seconds,
                                 available_now, interval_seconds, kafka_options=kafka_options)
    raise ValueError("mode must be 'trigger', 'window' or 'upsert'")


# --- publishing ----------------------------------------------------------------------

def start_message_sink(messages: DataFrame, output: str | None, checkpoint: str,
                       interval_seconds: int | None = None, available_now: bool = False,
                       kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Send a stream of keyed messages to a topic or, without ``kafka_options``, to the
    Parquet folder ``output``.

    The folder's log keeps it exactly once across restarts.  A topic receives every
    message at least once: a batch that failed half-way is sent again.
    """
    if kafka_options is None:
        return start_file_sink(messages, output, checkpoint, interval_seconds, available_now)
    writer = as_messages(messages).writeStream.format("kafka").options(**kafka_options)
    return _start(writer, checkpoint, interval_seconds, available_now)


def start_publish(records: DataFrame, output: str | None, checkpoint: str, interval_seconds: int = 30,
                  available_now: bool = False, kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish records as keyed JSON messages, one micro-batch per interval.

    The source bounds the records per trigger (``maxFilesPerTrigger`` over
    files of bounded size, or ``maxOffsetsPerTrigger`` on a topic).
    """
    return start_message_sink(rec.encode_records(records), output, checkpoint, interval_seconds, available_now,
                              kafka_options)


def start_replay(messages: DataFrame, output: str, checkpoint: str, interval_seconds: int | None = None,
                 available_now: bool = False) -> StreamingQuery:
    """Replay archived messages to a folder, each once and with its bytes unchanged.

    The pace is what the source gives per trigger and the interval.  Each batch is cut into
    ranges of partition and offset and sorted within them, so its files follow the order
    of the topic while no task holds a whole partition.

    A batch is kept while it is written: finding the ranges reads it once more, and would
    otherwise look up every position in the state again.  State is kept in RocksDB, as it
    grows with the archive; the session is set to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        order = ["topic", "partition", "offset"]
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                write_batch(batch.repartitionByRange(*order).sortWithinPartitions(*order), output, batch_id)
        finally:
            batch.unpersist()

    messages.sparkSession.conf.set(PROVIDER, ROCKSDB)
    return _start(dedupe_stream(messages).writeStream.foreachBatch(write), checkpoint, interval_seconds, available_now)


def start_ingest(messages: DataFrame, records_out: str, quarantine_out: str, checkpoint: str,
                 available_now: bool = False, interval_seconds: int | None = None) -> StreamingQuery:
    """Ingest messages into a record table partitioned by topic and arrival
    date, and a quarantine of invalid messages with their own bytes and label.

    One query reads, de-duplicates and parses every message once and writes
    both; read them with ``keytally.sinks.messages.read_batches``.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = rec.decode_records(batch, dedupe=False, keep_invalid=True).persist()
        good = decoded.filter(F.col("error").isNull()).select(*rec.RECORD_COLUMNS)
        write_batch(good.withColumn("arrival_date", F.to_date("arrival_ts")), records_out, batch_id,
                    partition_by=["topic", "arrival_date"])
        write_batch(decoded.filter(F.col("error").isNotNull()).select(
            "topic", "partition", "offset", F.col("arrival_ts").alias("timestamp"), F.col("raw_key").alias("key"),
            F.col("raw_value").alias("value"), "error"), quarantine_out, batch_id)
        decoded.unpersist()

    return _start(dedupe_stream(messages).writeStream.foreachBatch(write), checkpoint, interval_seconds, available_now)
