from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from keytally.operators import records as rec
from tests import brute

# Payloads covering every branch of the contract, with the label each must get.
# All of them are made up for this test, the broken ones on purpose.
CASES = [
    (b'{"TIMESTAMP":"t","val":8}', None),
    (b'{"TIMESTAMP":"t","val":-3,"extra":1}', None),
    (b'{"TIMESTAMP":"t,u","val":1}', None),
    (b'{"TIMESTAMP":5,"val":1}', None),
    (b'{"TIMESTAMP":"t","val":1} x', None),
    (b'  {"TIMESTAMP":"t","val":1}  ', None),
    (b'{"TIMESTAMP":"t","val":-9223372036854775808}', None),
    (b'{"TIMESTAMP":"t","val":"8"}', "malformed"),
    (b'{"TIMESTAMP":"t","val":9223372036854775808}', "malformed"),
    (b'{"TIMESTAMP":"t","val":8.5}', "malformed"),
    (b'{"TIMESTAMP":"t","val":8.0}', "malformed"),
    (b'{"TIMESTAMP":"t","val":1e3}', "malformed"),
    (b'{"TIMESTAMP":"t","val":true}', "malformed"),
    (b"{'TIMESTAMP':'t','val':1}", "malformed"),
    (b'{oops', "malformed"),
    (b'[1]', "malformed"),
    (b'null', "malformed"),
    (b'   ', "malformed"),
    (b'{"TIMESTAMP": "2026-02-03T17:20:40", "val": 1, "k": "\xc3("}', "malformed"),
    (b'{"TIMESTAMP":"t","val":null}', "missing_val"),
    (b'{"TIMESTAMP":"t"}', "missing_val"),
    (b'{"timestamp":"t","val":1}', "missing_ts"),
    (b'{"TIMESTAMP":null,"val":1}', "missing_ts"),
    (None, "empty"),
    (b'', "empty"),
]


def _messages(spark, values, key=b"k"):
    rows = [(key, v, "t", 0, i, datetime(2024, 1, 1, tzinfo=timezone.utc), 1)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, timestamp timestamp, timestamp_type int")


def test_labels_match_contract(spark):
    out = rec.decode_records(_messages(spark, [v for v, _ in CASES])).orderBy("offset").collect()
    assert [r.error for r in out] == [label for _, label in CASES]
    assert [brute.decode_payload(v)[2] for v, _ in CASES] == [label for _, label in CASES]
    ok = [r for r in out if r.error is None]
    assert all(r.ts is not None and r.val is not None for r in ok)
    assert all(r.ts is None and r.val is None for r in out if r.error is not None)
    assert out[3].ts == "5"


def test_strict_mode_fails_even_for_count(spark):
    strict = rec.decode_records(_messages(spark, [v for v, _ in CASES]), on_invalid="fail")
    with pytest.raises(Exception, match="record contract"):
        strict.count()
    with pytest.raises(Exception, match="record contract"):
        strict.select("offset").collect()
    clean = rec.decode_records(_messages(spark, [CASES[0][0], CASES[1][0]]), on_invalid="fail")
    assert clean.count() == 2 and "error" not in clean.columns


def test_encode_records_payload_fields(spark):
    records = spark.createDataFrame(
        [("t", 0, 1, datetime(2024, 1, 1, tzinfo=timezone.utc), None, "2024-01-01T00:00:00", 3),
         ("t", 0, 2, datetime(2024, 1, 1, tzinfo=timezone.utc), " Ké ", "1,2", -4)],
        "topic string, partition int, offset bigint, arrival_ts timestamp, key string, ts string, val bigint")
    import json
    rows = rec.encode_records(records).orderBy("offset").collect()
    assert rows[0].key is None and json.loads(bytes(rows[0].value)) == {
        "TIMESTAMP": "2024-01-01T00:00:00", "val": 3, "key": None}
    assert bytes(rows[1].key).decode() == " Ké " and json.loads(bytes(rows[1].value))["key"] == " Ké "


def test_records_from_any_table_round_trip(spark):
    import json
    rows = spark.createDataFrame(
        [("view", datetime(2024, 1, 1, 0, 0, 7, 179575), 69, 0),
         (None, datetime(2024, 1, 1, 0, 3, 52), -1, 1)],
        "event_type string, ts timestamp, k bigint, event_id bigint")
    records = rec.records_from_times(rows, F.col("event_type"), F.col("ts"), F.col("k"),
                                     offset=F.col("event_id")).withColumn("topic", F.lit("events"))
    got = records.orderBy("offset").collect()
    assert [(r.key, r.ts, r.val, r.partition, r.offset) for r in got] == [
        ("view", "2024-01-01T00:00:07", 69, 0, 0), (None, "2024-01-01T00:03:52", -1, 0, 1)]
    encoded = rec.encode_records(records).orderBy("offset").collect()
    assert json.loads(bytes(encoded[1].value)) == {"TIMESTAMP": "2024-01-01T00:03:52", "val": -1, "key": None}
    back = rec.decode_records(rec.encode_records(records), dedupe=False).drop("error")
    assert back.exceptAll(records.select(*back.columns)).count() == 0
