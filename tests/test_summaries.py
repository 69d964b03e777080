import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from keytally.operators import summaries as summ
from keytally.plans import summaries as plans
from tests import brute

RECORD_DDL = ("key string, partition int, offset bigint, arrival_ts timestamp, "
              "payload_key string, ts string, val bigint")


def _t(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


# Made-up records for grouping, ordering and boundary cases: offset order, a boundary arrival,
# message key over payload key, a key split over partitions and a null key.
F2 = [
    ("a", 0, 1, "2024-01-01 00:00:30", "a", "2024-01-01T00:00:30", 3),
    ("a", 0, 0, "2024-01-01 00:00:00", "a", "2024-01-01T00:00:00", 8),
    ("a", 0, 2, "2024-01-01 00:00:31", "a", "2024-01-01T00:00:30", 3),
    ("a", 0, 3, "2024-01-01 00:02:00", "a", "2024-01-01T00:01:59", 10),
    ("b", 1, 0, "2024-01-01 00:01:00", "a", "2024-01-01T00:01:00", 1),
    ("b", 1, 1, "2024-01-01 00:01:59.999", "b", "2023-06-01T12:00:00", 2),
    ("c", 2, 0, "2024-01-01 00:06:10", "c", "2024-01-01T00:06:10", -4),
    ("c", 1, 2, "2024-01-01 00:06:20", "c", "2024-01-01T00:06:20", 4),
    (None, 2, 1, "2024-01-01 00:06:30", "x", "2024-01-01T00:06:30", 7),
]


def _records(spark, rows, copies=()):
    data = [(k, p, o, _t(a), pk, ts, v) for k, p, o, a, pk, ts, v in rows]
    data += [data[i] for i in copies]
    return spark.createDataFrame(data, RECORD_DDL).withColumn("topic", F.lit("t"))


def test_window_summary_grouping_and_order(spark):
    out = summ.summarize(_records(spark, F2, copies=(0, 0, 6)), 120).orderBy(
        "window_end", F.col("key").asc_nulls_last()).collect()
    got = [(r.window_end.strftime("%H:%M:%S"), r.key, r["count"], r["sum"], r.mean, r.ts, r.vals)
           for r in out]
    assert got == [
        ("00:02:00", "a", 3, 14, 14 / 3,
         ["2024-01-01T00:00:00", "2024-01-01T00:00:30", "2024-01-01T00:00:30"], [8, 3, 3]),
        ("00:02:00", "b", 2, 3, 1.5, ["2024-01-01T00:01:00", "2023-06-01T12:00:00"], [1, 2]),
        ("00:04:00", "a", 1, 10, 10.0, ["2024-01-01T00:01:59"], [10]),
        ("00:08:00", "c", 2, 0, 0.0, ["2024-01-01T00:06:20", "2024-01-01T00:06:10"], [4, -4]),
        ("00:08:00", None, 1, 7, 7.0, ["2024-01-01T00:06:30"], [7]),
    ]


def test_repeated_rows_count_when_asked(spark):
    out = summ.summarize(_records(spark, F2[:1], copies=(0,)), 120,
                         distinct_positions=False).collect()
    assert out[0]["count"] == 2 and out[0].vals == [3, 3]


def test_encode_summaries_of_single_records(spark):
    rows = [("key1", 0, 0, "2024-03-04 09:42:21", "key1", "2024-03-04T09:42:21", 7),
            ("key2", 0, 1, "2024-03-04 09:42:22", "key2", "2024-03-04T09:42:22", 2),
            ("key3", 0, 2, "2024-03-04 09:42:24", "key3", "2024-03-04T09:42:24", 5)]
    encoded = summ.encode_summaries(summ.summarize(_records(spark, rows), 120)).orderBy("key").collect()
    assert [json.loads(r.value) for r in encoded] == [
        {"count": 1, "TIMESTAMP": "2024-03-04 09:44:00", "key": k, "ts": [t], "vals": [v], "mean": float(v)}
        for k, _, _, _, _, t, v in rows]
    null_key = summ.encode_summaries(summ.summarize(_records(spark, F2[-1:]), 120)).collect()
    assert json.loads(null_key[0].value)["key"] is None


@pytest.mark.parametrize("seconds", [120, 3600, None])
def test_window_summaries_match_brute_force(spark, odd_dir, seconds):
    records = [r for r in brute.decoded(odd_dir) if r["error"] is None]
    expected = brute.summaries(records, seconds)
    if seconds == 120:
        got = plans.window_summary(spark, odd_dir)
    elif seconds == 3600:
        got = plans.window_summary_hourly(spark, odd_dir)
    else:
        got = plans.summary_by_key(spark, odd_dir).withColumn("window_end", F.lit(None))
    rows = got.collect()
    assert len(rows) == len(expected)
    for r in rows:
        e = expected[(r.topic, r.window_end, r.key)]
        assert (r["count"], r["sum"], r.ts, r.vals) == (e["count"], e["sum"], e["ts"], e["vals"])
        assert r.mean == pytest.approx(e["mean"], rel=1e-12)


def test_counts_equal_summaries_without_lists(spark, odd_dir):
    full = plans.window_summary(spark, odd_dir).drop("ts", "vals")
    counts = plans.window_counts(spark, odd_dir)
    assert full.exceptAll(counts).count() == 0 and counts.exceptAll(full).count() == 0


def test_message_size_arithmetic_equals_encoded_bytes(spark, odd_dir):
    # Made-up rows: odd keys, commas, non-ASCII and control characters make the escapes count.
    extra = [("ké\"\\\n", 0, 10, "2024-01-01 00:00:01", "k", "tü\t,1", 9_223_372_036_854_775_807),
             ("ké\"\\\n", 0, 11, "2024-01-01 00:00:02", "k", "2024", -5),
             ("z", 0, 12, "2024-01-01 00:00:03", "z", "x", 1)]
    records = _records(spark, F2 + extra).drop("payload_key").unionByName(plans._records(spark, odd_dir))
    sized = summ.sized_summaries(records, 3600)
    full = summ.encode_summaries(summ.summarize(records, 3600)).withColumn(
        "real", F.octet_length("value"))
    def compact(v):
        return len(json.dumps(json.loads(v), ensure_ascii=False, separators=(",", ":")).encode())
    on = [sized[c].eqNullSafe(full[c]) for c in ("topic", "window_end", "key")]
    joined = sized.join(full, on, "full_outer").select(sized.size_bytes, full.value).collect()
    assert joined and all(r.size_bytes is not None and r.value is not None for r in joined)
    for r in joined:
        if "E" not in json.dumps(json.loads(r.value)["mean"]):
            assert r.size_bytes == compact(r.value)


@pytest.mark.parametrize("x,text", [(12345678.0, "12345678.0"), (1.5e-4, "0.00015"),
                                    (-2.5e10, "-25000000000.0"), (4.666666666666667, "4.666666666666667"),
                                    (1e7, "10000000.0"), (1.2345e-7, "0.00000012345")])
def test_plain_number_text(spark, x, text):
    got = spark.range(1).select(summ.plain_number_text(F.lit(x)).alias("s")).first().s
    assert got == text


def test_preview_is_the_first_twenty(spark, odd_dir):
    preview = plans.preview_summaries(spark, odd_dir).orderBy("rank").collect()
    full = plans.window_summary(spark, odd_dir).orderBy(
        "window_end", "topic", F.col("key").asc_nulls_first()).limit(20).collect()
    assert [r.rank for r in preview] == list(range(1, len(full) + 1))
    assert [tuple(r)[1:] for r in preview] == [tuple(r) for r in full]
