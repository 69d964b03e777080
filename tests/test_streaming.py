import json
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from keytally.operators import records as rec
from keytally.plans import generate, summaries
from keytally.schemas import MESSAGE_SCHEMA
from keytally.sinks.messages import read_batches
from keytally.streaming import jobs
from keytally.streaming.store import SummaryStore, batches_held, folders_of


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_many_triggers_leave_short_logs(spark):
    """Every trigger lists the logs of source and sink, so they must not grow with the triggers."""
    work = tempfile.mkdtemp(prefix="short-logs-")
    os.mkdir(f"{work}/in")
    stream = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
    spark.conf.set("spark.sql.streaming.minBatchesToRetain", "2")
    try:
        for first in (0, 16):  # the second run goes on from the checkpoint
            spark.range(first, first + 16, 1, 16).write.mode("append").parquet(f"{work}/in")
            jobs.run_to_end(jobs.start_file_sink(stream, f"{work}/out", f"{work}/cp", available_now=True))
    finally:
        spark.conf.unset("spark.sql.streaming.minBatchesToRetain")
    for log in (f"{work}/cp/sources/0", f"{work}/out/_spark_metadata"):
        assert len([name for name in os.listdir(log) if not name.startswith(".")]) <= 22
    assert sorted(r.id for r in spark.read.parquet(f"{work}/out").collect()) == list(range(32))


def test_generated_values_do_not_depend_on_partitioning(spark, odd_dir):
    base = generate.generate_records(spark, odd_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = generate.generate_records(spark, odd_dir)
        _same(base, other)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    counts = [r["count"] for r in base.groupBy("val").count().collect()]
    total = sum(counts)
    assert len(counts) == 10 and all(0.08 * total <= c <= 0.12 * total for c in counts)


# --- micro-batch sequences -------------------------------------------------------

def _t(hms):
    return datetime.fromisoformat(f"2024-03-04 {hms}").replace(tzinfo=timezone.utc)


def _message(offset, hms, val):
    payload = json.dumps({"TIMESTAMP": f"2024-03-04T{hms}", "val": val, "key": "key1"}).encode()
    return (b"key1", payload, "t", 0, offset, _t(hms), 1)


# Made-up messages, one file per micro-batch: two windows close, one stays open,
# and a late row falls behind the watermark.
SEQUENCE = [[_message(0, "09:42:21", 7), _message(1, "09:43:00", 3)],
            [_message(2, "09:46:10", 5)],
            [_message(3, "09:48:10", 1)],
            [_message(4, "09:42:30", 9)]]


def _write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"part{i}"))
        for name in os.listdir(os.path.join(folder, f"part{i}")):
            os.utime(os.path.join(folder, f"part{i}", name), (1_000_000 + i, 1_000_000 + i))


def test_window_mode_sequence(spark):
    work = tempfile.mkdtemp(prefix="seq-")
    src = os.path.join(work, "in")
    _write_files(spark, src, SEQUENCE)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    dropped, kept = jobs.DroppedRows(), "spark.sql.streaming.numRecentProgressUpdates"
    spark.conf.set(kept, 1)  # the count must not depend on the reports that a query keeps
    spark.streams.addListener(dropped)
    q = jobs.start_window_summary(rec.valid_records(stream, dedupe=False), f"{work}/out",
                                  f"{work}/cp", 120, 0, available_now=True)
    jobs.run_to_end(q)
    spark.conf.unset(kept)
    rows = spark.read.parquet(f"{work}/out").orderBy("window_end").collect()
    assert [(r.window_end.strftime("%H:%M"), r.vals) for r in rows] == [("09:44", [7, 3]), ("09:48", [5])]
    assert dropped.total(q) == 1
    spark.streams.removeListener(dropped)


def test_trigger_mode_handler_and_pipeline_modes(spark):
    work = tempfile.mkdtemp(prefix="trigger-")
    src = os.path.join(work, "in")
    _write_files(spark, src, SEQUENCE)
    seen = []

    def handler(df, batch_id):
        seen.append((batch_id, sorted((r.key, r.vals) for r in df.collect())))

    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    jobs.run_to_end(jobs.start_trigger_mode(stream, None, f"{work}/cp", 30, True, handler=handler))
    # Each trigger summarises only its own arrivals; the late row is not dropped.
    assert [v for _, v in seen] == [[("key1", [7, 3])], [("key1", [5])], [("key1", [1])], [("key1", [9])]]
    with pytest.raises(ValueError):
        jobs.run_pipeline(stream, f"{work}/o", f"{work}/cp2", mode="nope")
    q = jobs.run_pipeline(stream, f"{work}/w", f"{work}/cp3", mode="window", watermark_seconds=0,
                          available_now=True)
    jobs.run_to_end(q)
    assert spark.read.parquet(f"{work}/w").count() == 2


def test_invalid_messages_fail_window_mode_or_are_set_aside(spark):
    work = tempfile.mkdtemp(prefix="window-")
    bad = (b"key1", b"no record", "t", 0, 99, _t("00:00:01"), 0)
    _write_files(spark, f"{work}/in", [[_message(1, "00:00:02", 3), bad]])
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{work}/in")
    with pytest.raises(Exception, match="breaks the record contract"):
        jobs.run_to_end(jobs.run_pipeline(stream, f"{work}/a", f"{work}/cp1", mode="window", available_now=True))
    jobs.run_to_end(jobs.run_pipeline(stream, f"{work}/b", f"{work}/cp2", mode="window", quarantine=f"{work}/q",
                                      available_now=True))
    for query in spark.streams.active:
        query.awaitTermination()
    assert [bytes(r.value) for r in spark.read.parquet(f"{work}/q").collect()] == [b"no record"]


@pytest.mark.parametrize("mode", ["trigger", "window", "upsert"])
def test_output_topic_must_be_named(spark, mode):
    options = {"kafka.bootstrap.servers": "broker:9092"}
    with pytest.raises(ValueError, match="output topic"):
        jobs.run_pipeline(spark.readStream.format("rate").load(), "unused", "unused", mode=mode, kafka_options=options)


def test_few_folders_hold_all_batches():
    for end in [*range(1, 1200), 99_999, 100_000, 1_234_567]:
        found = folders_of(0, end)
        assert sum(map(batches_held, found)) == end and len(found) <= 9 * len(str(end))
        assert all(later - batches_held(later) == earlier for later, earlier in zip(found, found[1:]))


def test_long_job_reads_few_batches_and_loses_none(spark, monkeypatch):
    """Batches of one record each, all of one window, with a copy of the record before."""
    from keytally.operators import summaries as summ
    from keytally.streaming import store as module
    store = SummaryStore(spark, tempfile.mkdtemp(prefix="store-"))
    looked_up = []
    listing = module.committed_batches
    monkeypatch.setattr(module, "committed_batches",
                        lambda s, path, only=None: looked_up.append(only) or listing(s, path, only=only))
    for batch in range(23):
        rows = [("t", 0, o, datetime(2024, 1, 1, 0, 0, o, tzinfo=timezone.utc), "k", "x", o)
                for o in (batch, max(batch - 1, 0))]
        items = summ.item_lists(spark.createDataFrame(rows, "topic string, partition int, offset bigint, "
                                "arrival_ts timestamp, key string, ts string, val bigint").coalesce(1), 120)
        store.add(items, batch)
        touched = store.items(only=items.select(*store.group), before_batch=batch, extra=items).collect()
        assert [[i.val for i in r["items"]] for r in touched] == [list(range(batch + 1))]
    assert all(only is not None and len(only) <= 11 for only in looked_up)
    assert store.table().first().vals == list(range(23))
    with pytest.raises(ValueError, match="lacks batches"):
        store.items(before_batch=30)


def test_generated_stream_equals_table_rounds(spark, odd_dir):
    from keytally.operators.generate import generate_record_stream, generate_records
    from keytally.plans.generate import START, archive_keys
    keys = archive_keys(spark, odd_dir, ["lab.test"])
    work = tempfile.mkdtemp(prefix="genstream-")
    stream = generate_record_stream(keys, START, 30, 1, 10, seed=7)
    q = stream.writeStream.format("parquet").option("path", f"{work}/out") \
        .option("checkpointLocation", f"{work}/cp").trigger(processingTime="0 seconds").start()
    try:
        while (q.lastProgress or {}).get("batchId", -1) < 2:
            q.awaitTermination(0.5)
    finally:
        q.stop()
    got = spark.read.parquet(f"{work}/out")
    rounds = sorted(r.offset for r in got.select("offset").distinct().collect())
    assert rounds == list(range(len(rounds))) and len(rounds) >= 3
    want = generate_records(keys, len(rounds), START, 30, 1, 10, seed=7)
    _same(got, want)


def test_replayed_batches_change_nothing(spark):
    from keytally.operators import summaries as summ
    work = tempfile.mkdtemp(prefix="replay-")
    store = SummaryStore(spark, f"{work}/table")
    rows = [("t", 0, o, datetime(2024, 1, 1, 0, 0, o, tzinfo=timezone.utc), "k", f"x{o}", o) for o in range(4)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, arrival_ts timestamp, "
                                     "key string, ts string, val bigint")
    store.add(summ.item_lists(df, 120), 0)
    once = store.table().collect()
    store.add(summ.item_lists(df, 120), 0)
    store.add(summ.item_lists(df.filter("offset < 2"), 120), 1)
    assert store.table().collect() == once and once[0]["count"] == 4


def test_oversized_summaries_are_listed_and_kept(spark):
    work = tempfile.mkdtemp(prefix="divert-")
    src = os.path.join(work, "in")
    _write_files(spark, src, SEQUENCE[:2])
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    store = SummaryStore(spark, f"{work}/store")
    # A limit between the one-record and the two-record summary of this sequence.
    jobs.run_to_end(jobs.start_summary_job(stream, f"{work}/out", f"{work}/q", store, f"{work}/cp",
                                           120, available_now=True, max_message_bytes=120))
    kept = [json.loads(r.value) for r in read_batches(spark, f"{work}/out").collect()]
    diverted = [json.loads(r.value) for r in read_batches(spark, f"{work}/out_oversized").collect()]
    assert sorted(k["vals"] for k in kept) == [[5], [7, 3]] and [d["vals"] for d in diverted] == [[7, 3]]


def test_trigger_mode_restart_emits_nothing_more(spark):
    work = tempfile.mkdtemp(prefix="trigger-restart-")
    src = os.path.join(work, "in")
    _write_files(spark, src, SEQUENCE)
    seen = []

    def run():
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(src)
        jobs.run_to_end(jobs.start_trigger_mode(stream, None, f"{work}/cp", 30, True,
                                                handler=lambda df, b: seen.append(b)))

    run()
    first = list(seen)
    run()
    assert first == [0, 1, 2, 3] and seen == first


def test_console_preview_runs(spark):
    work = tempfile.mkdtemp(prefix="console-")
    src = os.path.join(work, "in")
    _write_files(spark, src, SEQUENCE[:1])
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    summaries_stream = jobs.window_summary_stream(rec.valid_records(stream, dedupe=False), 120, 0)
    q = jobs.run_to_end(jobs.start_console_preview(summaries_stream, f"{work}/cp", 20,
                                                   available_now=True))
    assert sum(p["numInputRows"] for p in q.recentProgress) == 2


def test_replay_restart_writes_each_message_once_in_order(spark):
    work = tempfile.mkdtemp(prefix="replay-")
    # Made-up messages in five files, each file with a copy of the first message.
    rows = [(b"k", f"v{i}".encode(), "t", i % 2, i, datetime(2024, 1, 1, i // 4, tzinfo=timezone.utc), 1)
            for i in range(20)]

    def run(files):
        for f in files:
            spark.createDataFrame(rows[4 * f:4 * f + 4][::-1] + rows[:1], MESSAGE_SCHEMA).coalesce(1) \
                .write.mode("append").parquet(f"{work}/in")
        stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{work}/in")
        jobs.run_to_end(jobs.start_replay(stream, f"{work}/out", f"{work}/cp", available_now=True))

    run([0, 1])
    run([2, 3, 4])
    out = read_batches(spark, f"{work}/out").withColumn("file", F.input_file_name()).collect()
    assert sorted(r.offset for r in out) == list(range(20))
    assert {r.offset: bytes(r.value) for r in out} == {i: f"v{i}".encode() for i in range(20)}
    for partition in (0, 1):
        written = sorted((r.batch_id, os.path.basename(r.file), r.offset) for r in out if r.partition == partition)
        assert [o for _, _, o in written] == list(range(partition, 20, 2))


def test_invalid_messages_fail_trigger_mode_or_are_set_aside(spark):
    work = tempfile.mkdtemp(prefix="trigger-invalid-")
    # Made-up messages, one of them cut short.
    rows = [(b"k", v, "t", 0, i, datetime(2024, 1, 1, tzinfo=timezone.utc), 1)
            for i, v in enumerate([b'{"TIMESTAMP": "a,b", "val": 4}', b'{"TIMESTAMP": "x", "va'])]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{work}/in")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(f"{work}/in")
    with pytest.raises(Exception, match="breaks the record contract"):
        jobs.run_to_end(jobs.run_pipeline(stream, f"{work}/strict", f"{work}/cp1", available_now=True))
    jobs.run_to_end(jobs.run_pipeline(stream, f"{work}/out", f"{work}/cp2", quarantine=f"{work}/bad",
                                      available_now=True))
    message = json.loads(read_batches(spark, f"{work}/out").collect()[0].value)
    assert (message["key"], message["count"], message["ts"], message["vals"]) == ("k", 1, ["a,b"], [4])
    assert [(bytes(r.raw_value), r.error) for r in read_batches(spark, f"{work}/bad").collect()] == [
        (rows[1][1], "malformed")]


def test_latest_records_do_not_depend_on_batches(spark):
    work = tempfile.mkdtemp(prefix="latest-")
    _write_files(spark, f"{work}/in", SEQUENCE)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
    want = None
    for n, (files, fold) in enumerate([(1, 2), (1, 3), (100, 20)]):
        records = rec.valid_records(stream.option("maxFilesPerTrigger", files).parquet(f"{work}/in"), dedupe=False)
        for _ in range(2):
            jobs.run_to_end(jobs.start_latest_records(records, f"{work}/t{n}", f"{work}/cp{n}", True, fold_every=fold))
        got = jobs.latest_records(spark, f"{work}/t{n}", fold).collect()
        assert len(got) == 1 and (want is None or got == want)
        want = got


def test_retries_start_the_job_again(spark):
    work = tempfile.mkdtemp(prefix="retries-")
    _write_files(spark, f"{work}/in", SEQUENCE[:1])
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{work}/in")
    calls = []

    def start(failures):
        def write(batch, batch_id):
            calls.append(batch_id)
            if len(calls) <= failures:
                raise OSError("made-up failure")
        return lambda: stream.writeStream.foreachBatch(write).option(
            "checkpointLocation", f"{work}/cp{failures}").trigger(availableNow=True).start()

    jobs.run_with_retries(start(2), retries=5)
    assert calls == [0, 0, 0]
    calls.clear()
    with pytest.raises(Exception, match="made-up failure"):
        jobs.run_with_retries(start(9), retries=1)
    assert calls == [0, 0]


def test_running_totals_add_up_across_batches(spark):
    work = tempfile.mkdtemp(prefix="totals-")
    _write_files(spark, f"{work}/in", SEQUENCE)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(f"{work}/in")
    jobs.run_to_end(jobs.start_running_totals(rec.valid_records(stream, dedupe=False), f"{work}/out", f"{work}/cp", True))
    assert read_batches(spark, f"{work}/out").count() == 4
    assert [tuple(r) for r in jobs.current_totals(spark, f"{work}/out").collect()] == [
        ("t", "key1", 5, 25, 5.0)]
