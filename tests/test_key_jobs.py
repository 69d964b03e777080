"""Jobs on single keys: corrected windows, summaries in parts, lookups, series and payload fields."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keytally.operators.parts import cut_points
from keytally.plans import archive, summaries
from keytally.sources.archive import read_messages
from keytally.sources.keyed_archive import read_key, write_by_key
from tests import brute
from tests.test_large_archives import messages

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def valid(odd_dir):
    return [r | {"arrival_ts": brute.naive(r["arrival_ts"])} for r in brute.decoded(odd_dir) if r["error"] is None]


def payload_seconds(ts):
    try:
        return (datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S") - datetime(1970, 1, 1)).total_seconds() if len(ts) == 19 else None
    except ValueError:
        return None


def publications(records):
    """Per window, each time at which new records of it are published, with all values up to then."""
    windows, out = defaultdict(list), {}
    for r in records:
        written, arrived = payload_seconds(r["ts"]), (r["arrival_ts"] - datetime(1970, 1, 1)).total_seconds()
        if written is not None:
            end = written // 120 * 120 + 120
            if arrived < end + 86_400:
                windows[(r["topic"], end, r["key"])].append(
                    (max(end, arrived // 30 * 30 + 30), r["partition"], r["offset"], r["ts"], r["val"]))
    for (topic, end, key), rows in windows.items():
        for due in {row[0] for row in rows}:
            shown = sorted(row[1:] for row in rows if row[0] <= due)
            out[(topic, end, key, due)] = [row[2:] for row in shown]
    return out


def published(df):
    seconds = {c: f"unix_seconds({c})" for c in ("window_end", "published_at")}
    rows = df.selectExpr("topic", f"{seconds['window_end']} end", "key", f"{seconds['published_at']} due", "count", "mean",
                         "ts", "vals").collect()
    assert all(r["count"] == len(r.vals) and r.mean == pytest.approx(sum(r.vals) / len(r.vals)) for r in rows)
    found = {(r.topic, r.end, r.key, r.due): list(zip(r.ts, r.vals)) for r in rows}
    assert len(found) == len(rows)
    return found


# Made-up messages: one window's records come in time, late, later still, and after a day.
LATE = [("10:00:05", "10:00:05", 1), ("10:00:50", "10:00:50", 2), ("10:00:10", "10:02:10", 3), ("10:00:20", "10:07:31", 4),
        ("10:04:00", "10:04:01", 5), ("10:00:30", "+10:05:00", 6)]


@given(st.lists(st.integers(1, 12), max_size=30), st.integers(0, 30))
def test_parts_are_cut_as_records_come(sizes, split):
    parts, used = [], 0
    for i, size in enumerate(sizes):
        if used and used + size > 10:
            parts.append(i)
            used = 0
        used += size
    first, rest = np.array(sizes[:split], int), np.array(sizes[split:], int)
    starts, left = cut_points(first, 10)
    more, end = cut_points(rest, 10, left)
    assert [*starts, *(more + len(first))] == parts and end == used


def test_split_summaries_join_to_the_whole(spark, odd_dir, valid):
    days = defaultdict(list)
    for r in valid:
        days[(r["topic"], r["arrival_ts"].date(), r["key"])].append((r["partition"], r["offset"], r["ts"], r["val"]))
    found = defaultdict(dict)
    for r in summaries.split_summaries_job(spark, odd_dir).collect():
        assert r.part not in found[(r.topic, r.day, r.key)]
        found[(r.topic, r.day, r.key)][r.part] = r
    assert found.keys() == days.keys() and max(map(len, found.values())) > 1
    for group, parts in found.items():
        rows, joined = sorted(days[group]), [parts[i] for i in range(len(parts))]
        assert [pair for p in joined for pair in zip(p.ts, p.vals)] == [row[2:] for row in rows]
        sizes = [[len(json.dumps(t, ensure_ascii=False).encode()) + len(str(v)) + 2 for t, v in zip(p.ts, p.vals)] for p in joined]
        assert all(sum(s) <= 4096 or len(s) == 1 for s in sizes)
        assert all(sum(s) + after[0] > 4096 for s, after in zip(sizes, sizes[1:]))
        assert {(p.parts, p["count"]) for p in joined} == {(len(joined), len(rows))}
        assert joined[0].mean == pytest.approx(sum(row[3] for row in rows) / len(rows))


def test_lookup_finds_a_keys_history(spark, odd_dir, tmp_path):
    write_by_key(read_messages(spark, odd_dir), f"{tmp_path}/by-key")
    rows = brute.distinct_messages(odd_dir)
    assert spark.read.parquet(f"{tmp_path}/by-key").count() == len(rows)
    counts = Counter((r["topic"], r["key"]) for r in rows if r["key"])
    for topic, key in [counts.most_common(1)[0][0], min(counts), ("plant.sensors", b"no such key")]:
        got = read_key(spark, f"{tmp_path}/by-key", topic, key.decode())
        assert sorted((r.partition, r.offset) for r in got.collect()) == sorted(
            (r["partition"], r["offset"]) for r in rows if (r["topic"], r["key"]) == (topic, key))
    assert "EqualTo(key" in got._jdf.queryExecution().executedPlan().toString()
    assert {(r.partition, r.offset) for r in archive.archive_key_lookup(spark, odd_dir).collect()} == {
        (r["partition"], r["offset"]) for r in rows if (r["topic"], r["key"]) == ("plant.sensors", b"snr-1000000050")}


def test_hourly_series_has_no_gaps(spark, odd_dir, valid):
    hours = defaultdict(lambda: defaultdict(list))
    for r in valid:
        if r["key"] is not None:
            hours[(r["topic"], r["key"])][r["arrival_ts"].replace(minute=0, second=0, microsecond=0)].append(r["val"])
    want = {}
    for group, by_hour in hours.items():
        at = min(by_hour)
        while at <= max(by_hour):
            last = at if at in by_hour else last
            want[(*group, at)] = (len(by_hour.get(at, [])), sum(by_hour[last]) / len(by_hour[last]), (at - last) / HOUR)
            at += HOUR
    found = {(r.topic, r.key, r.hour_start): (r["count"], r.mean, r.age_hours)
             for r in archive.hourly_series_job(spark, odd_dir).collect()}
    assert found.keys() == want.keys()
    assert all(found[k] == (want[k][0], pytest.approx(want[k][1]), want[k][2]) for k in want)


def test_payload_fields(spark, odd_dir):
    def kind(value):
        return {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array", int: "integer"}.get(
            type(value), "fraction")

    want = Counter()
    for r in brute.distinct_messages(odd_dir):
        try:
            payload, _ = json.JSONDecoder(parse_constant=brute._reject_constant).raw_decode(
                (r["value"] or b"").decode().lstrip(" \t\r\n"))
        except ValueError:
            continue
        if isinstance(payload, dict):
            want.update((r["topic"], brute.naive(r["timestamp"]).date(), name, kind(v)) for name, v in payload.items())
    found = {(r.topic, r.day, r.field, r.type): r.messages for r in archive.payload_fields_by_day(spark, odd_dir).collect()}
    assert found == want


def test_payload_field_types(spark, tmp_path):
    # A made-up payload with a repeated name and numbers of every form.
    value = b' {"a":1,"a":"x","b":123456789012345678901234567890123456789012,"c":8.0,"d":1e2,"E":{"a":1},"e":[],"f":null} tail'
    messages(spark, [(b"k", value, "t", 0, 1, "2026-02-02 00:00:00", 0)]).write.parquet(f"{tmp_path}/topic_messages.parquet")
    assert {r.field: r.type for r in archive.payload_fields_by_day(spark, str(tmp_path)).collect()} == {
        "a": "string", "b": "integer", "c": "fraction", "d": "fraction", "E": "object", "e": "array", "f": "null"}


def test_rolling_profiles(spark, odd_dir, valid):
    rows = archive.rolling_day_profile_job(spark, odd_dir).collect()
    hours = {(r["topic"], r["arrival_ts"].replace(minute=0, second=0, microsecond=0) + HOUR) for r in valid}
    assert {(r.topic, r.hour_end) for r in rows} == hours and len(rows) == len(hours)
    for r in rows[::25]:
        day = [v for v in valid if v["topic"] == r.topic and r.hour_end - 24 * HOUR <= v["arrival_ts"] < r.hour_end]
        keys, vals, n = Counter(v["key"] for v in day if v["key"] is not None), np.array([v["val"] for v in day]), len(day)
        assert r.records == n and abs(r.distinct_keys - len(keys)) <= max(2, 0.05 * len(keys))
        assert (keys[r.top_key] >= max(keys.values()) - 0.01 * n) if keys else r.top_key is None
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            rank = np.ceil(q * n)
            assert v in vals and (vals < v).sum() <= rank + 0.01 * n and (vals <= v).sum() >= rank - 0.01 * n
