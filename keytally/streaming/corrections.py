"""Windows that are published when they close and again whenever late records change them.

A record is published at the end of the short arrival interval it came in, or when its window
closes if that is later.  Each micro-batch adds its records to a store of window items, moves
the time on to its last arrival, and publishes the windows whose time has come: those it
changed, and those that earlier batches left waiting.  All other windows are left alone.  A day
after its end a window expires: the store no longer takes it over, and records that come later
are set aside.

Records that are read behind others correct what was published without them.  Such a
publication then stands in the output twice, and ``current_publications`` takes the fuller one,
so the result does not depend on how the records were cut into batches, as long as none is read
over ``disorder_seconds`` behind the others once its window has expired.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytally.functions.payload import payload_time
from keytally.operators import summaries as summ
from keytally.schemas import RECORD_COLUMNS
from keytally.sinks.messages import read_batches, write_batch
from keytally.streaming.jobs import start_file_sink, start_foreach_batch
from keytally.streaming.store import GROUP, SummaryStore

#: What a window keeps of a record; ``due`` is when to publish it, in seconds.
ITEM = ["partition", "offset", "ts", "val", "due"]

#: A clock record of this time tells a job that its topic has ended.
END_OF_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)


def timed_records(records: DataFrame, window_seconds: int, interval_seconds: int) -> DataFrame:
    """Records with a payload time, with their ``window_end`` and when they are ``due``.

    The payload time sits in a one-element ``explode``, as filters would otherwise copy the
    reading of it into each place that uses it.
    """
    def end(seconds: Column, length: int) -> Column:
        return seconds - F.pmod(seconds, F.lit(length)) + length

    written = F.unix_seconds(payload_time(F.col("ts")))
    closes = end(F.col("written"), window_seconds)
    return records.withColumn("written", F.explode(F.array(written))).filter("written is not null").select(
        *RECORD_COLUMNS, F.timestamp_seconds(closes).alias("window_end"),
        F.greatest(end(F.unix_seconds("arrival_ts"), interval_seconds), closes).alias("due"))


def publications(windows: DataFrame, now: int) -> DataFrame:
    """What windows (``items``) publish from their time ``since`` up to ``now``: per time at which
    new records are due, all records due by then."""
    times = F.array_distinct(F.filter("items.due", lambda due: (due >= F.col("since")) & (due <= now)))
    shown = windows.select(*GROUP, "items", F.explode(times).alias("due")).withColumn(
        "items", F.filter("items", lambda item: item["due"] <= F.col("due")))
    return summ.finish_items(shown.withColumn("published_at", F.timestamp_seconds("due")),
                             [*GROUP, "published_at"]).drop("sum")


def start_corrected_windows(records: DataFrame, clock: DataFrame, output: str, expired: str, checkpoint: str,
                            window_seconds: int = 120, interval_seconds: int = 30, keep_seconds: int = 86_400,
                            disorder_seconds: int = 0, available_now: bool = False) -> list[StreamingQuery]:
    """Publish corrected windows to ``output`` (read it with ``current_publications``) and write
    expired records to ``expired``; returns both queries.  ``clock`` is a stream of times
    (``arrival_ts``) that moves a quiet topic's time on, so that its last windows are published too.

    The store of window items lies in ``<output>_items``, the windows that wait for their time in
    ``<output>_waiting``.
    """
    timed = timed_records(records, window_seconds, interval_seconds)
    in_time = F.unix_millis("arrival_ts") < F.unix_millis("window_end") + keep_seconds * 1000
    merged = timed.filter(in_time).unionByName(clock.select("arrival_ts"), allowMissingColumns=True)
    store = SummaryStore(records.sparkSession, f"{output}_items")

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        found = batch.groupBy(*GROUP).agg(
            F.array_sort(F.collect_list(F.when(F.col("val").isNotNull(), F.struct(*ITEM)))).alias("items"),
            F.min("due").alias("since"), F.max(F.unix_seconds("arrival_ts")).alias("now")).persist()
        try:
            # A clock record belongs to no window; its group has no items.
            new = found.filter(F.size("items") > 0).withColumn("items", summ.distinct_sorted(F.col("items")))
            waiting = read_batches(spark, f"{output}_waiting", only=[batch_id - 1]) if batch_id else None
            times = found.select("now") if waiting is None else found.select("now").union(waiting.select("now"))
            now = times.agg(F.max("now")).first()[0]
            now = -2 ** 62 if now is None else now  # nothing has come yet
            windows = new
            if waiting is not None:
                changed = new.select(*GROUP, "since").unionByName(
                    waiting.filter("since is not null").select(*GROUP, "since"))
                since = changed.groupBy(*GROUP).agg(F.min("since").alias("since")).persist()
                items = store.items(only=since, before_batch=batch_id, extra=new).alias("i")
                same = [F.col(f"i.{c}").eqNullSafe(F.col(f"s.{c}")) for c in GROUP]
                windows = items.join(since.alias("s"), on=same).select("i.*", "s.since")
            store.add(new.select(*GROUP, "items"), batch_id,
                      F.unix_seconds("window_end") + keep_seconds + disorder_seconds <= now)
            write_batch(publications(windows, now), output, batch_id)
            open_windows = windows.select(*GROUP, F.array_min(F.filter("items.due", lambda due: due > now)).alias("since"))
            mark = spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in open_windows.dtypes])
            write_batch(open_windows.filter("since is not null").unionByName(mark).withColumn("now", F.lit(now)),
                        f"{output}_waiting", batch_id)
            if waiting is not None:
                since.unpersist()
        finally:
            found.unpersist()

    return [start_foreach_batch(merged, publish, f"{checkpoint}/windows", interval_seconds, available_now),
            start_file_sink(timed.filter(~in_time).select(*RECORD_COLUMNS), expired, f"{checkpoint}/expired",
                            interval_seconds, available_now)]


def current_publications(spark: SparkSession, output: str) -> DataFrame:
    """Every publication once, as last corrected."""
    return (read_batches(spark, output).groupBy("topic", "window_end", "key", "published_at")
            .agg(F.max_by(F.struct("count", "mean", "ts", "vals"), "count").alias("last"))
            .select("topic", "window_end", "key", "published_at", "last.*"))
