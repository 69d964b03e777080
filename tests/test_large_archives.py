"""Archives in many part files, windows that outgrow a message, and many keys."""

import json

from pyspark.sql import functions as F

from keytally.operators.generate import with_sorted_position
from keytally.operators.records import decode_records
from keytally.plans import archive, summaries
from keytally.schemas import MESSAGE_SCHEMA
from keytally.session import work_dir
from keytally.sinks.messages import read_batches
from keytally.sources.archive import read_messages
from keytally.streaming import jobs
from keytally.streaming.store import SummaryStore


def message(offset, value, second=0):
    """A made-up message; times lie in one window."""
    return (b"k", value.encode(), "t", 0, offset, f"2026-02-02 00:00:{second:02d}", 1)


def messages(spark, rows):
    names = [f.name for f in MESSAGE_SCHEMA.fields]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp string, timestamp_type int")
    return df.select(*[F.col(c).cast(MESSAGE_SCHEMA[c].dataType) for c in names])


def test_window_that_outgrows_the_limit_keeps_all_values(spark):
    folder = work_dir(spark, "grows")
    for i in range(3):
        value = json.dumps({"TIMESTAMP": "2026-02-02T00:00:00", "val": 5 + i, "key": "k"})
        rows = [message(i, value, i)] + ([message(9, "{broken", 9)] if i == 1 else [])
        messages(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    store = SummaryStore(spark, f"{folder}/store")
    jobs.run_to_end(jobs.start_summary_job(stream, f"{folder}/out", f"{folder}/bad", store, f"{folder}/cp", 120,
                                           available_now=True, max_message_bytes=120))
    last = jobs.last_written(spark, f"{folder}/out").collect()
    assert [json.loads(r.value)["vals"] for r in last] == [[5, 6, 7]]
    assert read_batches(spark, f"{folder}/out_oversized").count() > 0
    assert [(bytes(r.raw_key), bytes(r.raw_value), r.error) for r in jobs.read_quarantine(spark, f"{folder}/bad").collect()
            ] == [(b"k", b"{broken", "malformed")]


def test_many_keys_are_numbered_once_each(spark):
    keys = spark.range(50_000).select(F.concat(F.lit("key"), F.xxhash64("id").cast("string")).alias("key"))
    found = [r.position for r in with_sorted_position(keys, "key", partitions=16).orderBy("key").collect()]
    assert found == list(range(50_000))


def test_numbers_in_payloads(spark):
    values = ['{"TIMESTAMP": 1.50, "val": 1}', '{"TIMESTAMP": 1e3, "val": 1}', '{"TIMESTAMP": "1.50", "val": 1}',
              '{"TIMESTAMP": "x", "val": 1, "other": NaN}']
    found = decode_records(messages(spark, [message(i, v) for i, v in enumerate(values)])).orderBy("offset").collect()
    assert [(r.ts, r.error) for r in found] == [("1.50", None), ("1e3", None), ("1.50", None), (None, "malformed")]


def test_throughput_and_first_days_of_keys(spark, odd_dir):
    rows = {(r.topic, r.partition, r.offset): r for r in read_messages(spark, odd_dir).collect()}.values()
    hours, first, active = {}, {}, {}
    for r in rows:
        hour = (r.topic, r.partition, r.timestamp.replace(minute=0, second=0, microsecond=0))
        n, size = hours.get(hour, (0, 0))
        hours[hour] = (n + 1, size + len(r.value or b""))
        if r.key is not None:
            key, day = (r.topic, bytes(r.key)), r.timestamp.date()
            first[key] = min(first.get(key, day), day)
            active.setdefault((r.topic, day), set()).add(key)
    got = archive.partition_throughput(spark, odd_dir).collect()
    assert {(r.topic, r.partition, r.hour_start): (r.messages, r.payload_bytes) for r in got} == hours
    got = archive.key_first_seen(spark, odd_dir).collect()
    assert {(r.topic, r.day): (r.active_keys, r.new_keys) for r in got} == {
        (topic, day): (len(keys), sum(first[k] == day for k in keys)) for (topic, day), keys in active.items()}


def test_only_outermost_payload_fields_count(spark):
    # Made-up payloads in which an inner field has the name of an outer one.
    payloads = {b'{"meta":{"TIMESTAMP":5.0},"TIMESTAMP":"5","val":1}': "5",
                b'{"a":[{"b":{"TIMESTAMP":5.0}}],"TIMESTAMP":5,"val":1}': "5",
                b'{"TIMESTAMP":1.50,"val":1} tail': "1.50", b'{"note":"{\\"x\\":","TIMESTAMP":2e3,"val":1}': "2e3"}
    rows = messages(spark, [(b"k", value, "t", 0, i, "2026-02-02 00:00:00", 0) for i, value in enumerate(payloads)])
    assert [r.ts for r in decode_records(rows).orderBy("offset").collect()] == list(payloads.values())
