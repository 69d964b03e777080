import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from keytally.operators.common import with_previous
from keytally.plans import archive as plans
from tests import brute


def _by(rows, *cols):
    return {tuple(getattr(r, c) for c in cols): r for r in rows}


def test_offset_gaps_match_brute_force(spark, odd_dir):
    rows = brute.load_rows(odd_dir, "topic_messages", ["topic", "partition", "offset"])
    per = defaultdict(list)
    for r in rows:
        per[(r["topic"], r["partition"])].append(r["offset"])
    got = _by(plans.offset_gap_report(spark, odd_dir).collect(), "topic", "partition")
    assert set(got) == set(per)
    for k, offs in per.items():
        held = sorted(set(offs))
        gaps = sum(1 for a, b in zip(held, held[1:]) if b - a > 1)
        g = got[k]
        assert (g.first_offset, g.last_offset, g.messages, g.gaps, g.replayed_rows) == (
            held[0], held[-1], len(held), gaps, len(offs) - len(held))
        assert g.missing == held[-1] - held[0] + 1 - len(held)


def test_timestamp_regressions_match_brute_force(spark, odd_dir):
    per = defaultdict(dict)
    for m in brute.distinct_messages(odd_dir):
        per[(m["topic"], m["partition"])][m["offset"]] = m
    got = _by(plans.timestamp_regressions(spark, odd_dir).collect(), "topic", "partition")
    for k, msgs in per.items():
        ordered = [msgs[o] for o in sorted(msgs)]
        drops = [(a["timestamp"] - b["timestamp"]).total_seconds()
                 for a, b in zip(ordered, ordered[1:]) if b["timestamp"] < a["timestamp"]]
        g = got[k]
        assert (g.messages, g.regressions) == (len(ordered), len(drops))
        assert g.max_drop_seconds == pytest.approx(max(drops, default=0.0))


@pytest.mark.parametrize("block", [1, 3, 7, 1_000_000])
def test_block_lag_equals_plain_lag(spark, block):
    # Partitions with gaps, a partition with one row and repeated block edges.
    rows = [("a", o, o * 10 % 7) for o in (1, 2, 3, 5, 8, 9, 10, 20, 21, 40)] + \
           [("b", 100, 1)] + [("c", o, -o) for o in range(0, 30, 4)]
    df = spark.createDataFrame(rows, "p string, o bigint, v int")
    got = {(r.p, r.o): r.prev_v for r in with_previous(df, ["p"], ["o"], ["v"], block).collect()}
    expected = {}
    for p in {r[0] for r in rows}:
        seq = sorted((o, v) for q, o, v in rows if q == p)
        for i, (o, _) in enumerate(seq):
            expected[(p, o)] = seq[i - 1][1] if i else None
    assert got == expected


def test_retry_duplicates_match_brute_force(spark, odd_dir):
    groups = defaultdict(set)
    for m in brute.distinct_messages(odd_dir):
        if m["value"]:
            groups[(m["topic"], m["partition"], m["key"], m["value"])].add(m["offset"])
    expected = {(t, p, min(o)): len(o) for (t, p, k, v), o in groups.items() if len(o) > 1}
    got = {(r.topic, r.partition, r.first_offset): r.copies
           for r in plans.producer_retry_duplicates(spark, odd_dir).collect()}
    assert got == expected


def test_key_skew_matches_brute_force(spark, odd_dir):
    per = defaultdict(Counter)
    for m in brute.distinct_messages(odd_dir):
        per[(m["topic"], m["timestamp"].date())][m["key"]] += 1
    got = _by(plans.key_skew_profile(spark, odd_dir).collect(), "topic", "day")
    assert set(got) == set(per)
    for k, counts in per.items():
        keyed = [(-n, key) for key, n in counts.items() if key is not None]
        top = min(keyed) if keyed else None
        g = got[k]
        assert g.messages == sum(counts.values()) and g.keys == len(keyed)
        assert g.null_keys == counts.get(None, 0)
        assert (g.top_count, g.top_key) == ((-top[0], top[1].decode()) if top else (None, None))


def _valid(odd_dir):
    return [r for r in brute.decoded(odd_dir) if r["error"] is None]


def _payload_time(ts):
    try:
        if len(ts) == 19 and ts[10] == "T" and ts[:4].isdigit():
            return datetime.strptime(ts, "%Y-%m-%dT%H:%M:%S").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    return None


def test_delay_stats_and_late_records(spark, odd_dir):
    per = defaultdict(list)
    late = {}
    for r in _valid(odd_dir):
        pt = _payload_time(r["ts"])
        d = (r["arrival_ts"] - pt).total_seconds() if pt else None
        per[r["topic"]].append(d)
        if d is not None and d > 600:
            late[(r["topic"], r["partition"], r["offset"])] = math.floor(
                (r["arrival_ts"] - pt) / timedelta(seconds=1))
    got = _by(plans.arrival_delay_stats(spark, odd_dir).collect(), "topic")
    for t, ds in per.items():
        p = [d for d in ds if d is not None]
        g = got[(t,)]
        assert (g.records, g.parsed, g.over_120s, g.over_600s, g.over_1day, g.negative) == (
            len(ds), len(p), sum(d > 120 for d in p), sum(d > 600 for d in p),
            sum(d > 86400 for d in p), sum(d < 0 for d in p))
        assert g.mean_delay == pytest.approx(sum(p) / len(p)) and g.max_delay == pytest.approx(max(p))
    assert {(r.topic, r.partition, r.offset): r.delay_seconds
            for r in plans.late_records(spark, odd_dir).collect()} == late


def test_invalid_rate_by_hour(spark, odd_dir):
    per = defaultdict(Counter)
    for r in brute.decoded(odd_dir):
        hour = r["arrival_ts"].replace(minute=0, second=0, microsecond=0)
        per[(r["topic"], brute.naive(hour))][r["error"]] += 1
    got = _by(plans.invalid_rate_by_topic_hour(spark, odd_dir).collect(), "topic", "hour_start")
    assert set(got) == set(per)
    for k, c in per.items():
        g = got[k]
        assert (g.messages, g.empty, g.malformed, g.missing_val, g.missing_ts) == (
            sum(c.values()), c["empty"], c["malformed"], c["missing_val"], c["missing_ts"])


def test_read_by_timestamp_range(spark, odd_dir):
    per = defaultdict(dict)
    for m in brute.distinct_messages(odd_dir):
        if m["topic"] == plans.SLICE_TOPIC:
            per[m["partition"]][m["offset"]] = m
    expected = set()
    for p, msgs in per.items():
        offs = sorted(msgs)
        starts = [o for o in offs if msgs[o]["timestamp"] >= plans.SLICE_START]
        if not starts:
            continue
        ends = [o for o in offs if msgs[o]["timestamp"] >= plans.SLICE_END]
        end = ends[0] if ends else offs[-1] + 1
        expected |= {(p, o) for o in offs if starts[0] <= o < end}
    got = [(r.partition, r.offset) for r in plans.read_by_timestamp_range(spark, odd_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_sketches_within_stated_error(spark, odd_dir):
    per = defaultdict(set)
    msgs = defaultdict(int)
    for m in brute.distinct_messages(odd_dir):
        hour = brute.naive(m["timestamp"].replace(minute=0, second=0, microsecond=0))
        msgs[(m["topic"], hour)] += 1
        if m["key"] is not None:
            per[(m["topic"], hour)].add(m["key"])
    for r in plans.approx_distinct_keys_hourly(spark, odd_dir).collect():
        exact = len(per[(r.topic, r.hour_start)])
        assert r.messages == msgs[(r.topic, r.hour_start)]
        assert abs(r.distinct_keys - exact) <= max(2, 0.05 * exact)
    vals = defaultdict(list)
    for r in _valid(odd_dir):
        vals[(r["topic"], r["arrival_ts"].date())].append(r["val"])
    for r in plans.approx_val_quantiles(spark, odd_dir).collect():
        v = vals[(r.topic, r.day)]
        n = len(v)
        assert r.records == n
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert est in v
            assert sum(x < est for x in v) <= math.ceil(q * n) + 0.01 * n
            assert sum(x <= est for x in v) >= math.ceil(q * n) - 0.01 * n
    counts = defaultdict(Counter)
    for r in _valid(odd_dir):
        if r["key"] is not None:
            counts[(r["topic"], r["arrival_ts"].date())][r["key"]] += 1
    totals = Counter()
    for r in _valid(odd_dir):
        totals[(r["topic"], r["arrival_ts"].date())] += 1
    got = {(r.topic, r.day, r.key): r.est_count for r in plans.heavy_hitter_keys(spark, odd_dir).collect()}
    for (t, d), c in counts.items():
        n = totals[(t, d)]
        for key, k in c.items():
            if k > 0.01 * n:
                assert abs(got[(t, d, key)] - k) <= 0.005 * n
            if k < 0.005 * n:
                assert (t, d, key) not in got


def test_key_variants(spark, odd_dir):
    from keytally.functions.keys import canonical_key_text
    per = defaultdict(Counter)
    for m in brute.distinct_messages(odd_dir):
        if m["key"] is not None:
            text = m["key"].decode("utf-8", "replace")
            per[canonical_key_text(text)][text] += 1
    expected = {c: (len(v), sum(v.values()), sorted(v, key=lambda s: s.encode()))
                for c, v in per.items() if len(v) > 1}
    got = {r.canonical: (r.variants, r.messages, r.spellings)
           for r in plans.key_variants_report(spark, odd_dir).collect()}
    assert got == expected


def test_ascii_canonical_form_matches_python(spark):
    from keytally.functions.keys import canonical_ascii_key, canonical_key_text
    # Made-up keys with every kind of ASCII white space and case.
    keys = [" Key-1 ", "\tKEY\n", "\x1ckey\x1f", "a b", "", "  ", "\x0bX\x0c", "MiXeD\r"]
    got = [r.c for r in spark.createDataFrame([(k,) for k in keys], "k string")
           .select(canonical_ascii_key(F.col("k")).alias("c")).collect()]
    assert got == [canonical_key_text(k) for k in keys]
