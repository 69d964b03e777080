"""Reports on what the jobs read, wrote and missed, against plain Python."""

import json
from collections import defaultdict
from datetime import timedelta

import pytest
from keytally.plans import delivery
from keytally.plans.summaries import per_job_window_summary
from keytally.sources.archive import read_messages, read_table
from tests import brute


def test_processing_delay(spark, odd_dir):
    commits, groups = defaultdict(list), set()
    for c in brute.load_rows(odd_dir, "consumer_commits"):
        commits[(c["group_id"], c["topic"], c["partition"])].append(c)
        groups.add((c["group_id"], c["topic"]))
    want = defaultdict(lambda: [0, []])
    for m in brute.distinct_messages(odd_dir):
        for g, t in groups:
            if t == m["topic"]:
                e = want[(g, t, m["timestamp"].date())]
                e[0] += 1
                times = [c["commit_ts"] for c in commits[(g, t, m["partition"])] if c["end_offset"] > m["offset"]]
                if times:
                    e[1].append((min(times) - m["timestamp"]).total_seconds())
    rows = delivery.processing_delay_report(spark, odd_dir).collect()
    assert {(r.group_id, r.topic, r.day) for r in rows} == set(want)
    for r in rows:
        n, delays = want[(r.group_id, r.topic, r.day)]
        assert (r.messages, r.processed, r.max_delay) == (n, len(delays), max(delays, default=None))
        assert r.mean_delay == (pytest.approx(sum(delays) / len(delays)) if delays else None)


def _read_by_jobs(odd_dir, mode):
    """(job, batch_id, record) for every valid record that a job committed past."""
    commits = defaultdict(list)
    for c in brute.load_rows(odd_dir, "consumer_commits"):
        commits[(c["group_id"], c["topic"], c["partition"])].append(c)
    records = [r for r in brute.decoded(odd_dir) if r["error"] is None]
    for job in brute.load_rows(odd_dir, "stream_jobs"):
        if job["enabled"] and job["mode"] == mode:
            for r in records:
                batches = [c["batch_id"] for c in commits[(job["app_name"], r["topic"], r["partition"])]
                           if c["end_offset"] > r["offset"]]
                if r["topic"] == job["input_topic"] and batches:
                    yield job, min(batches), r


def test_trigger_messages(spark, odd_dir):
    first = {}
    for c in brute.load_rows(odd_dir, "consumer_commits"):
        k = (c["group_id"], c["topic"], c["batch_id"])
        first[k] = min(first.get(k, c["commit_ts"]), c["commit_ts"])
    groups, labels = defaultdict(list), {}
    for job, batch, r in _read_by_jobs(odd_dir, "trigger"):
        groups[(job["job_id"], job["output_topic"], batch, r["key"])].append(r)
        step = timedelta(seconds=job["interval_seconds"])
        at = first[(job["app_name"], job["input_topic"], batch)]
        labels[(job["job_id"], batch)] = brute.naive(at - (at - brute.EPOCH) % step)
    want = {}
    for (job, topic, batch, key), rows in groups.items():
        rows.sort(key=lambda r: (r["partition"], r["offset"]))
        vals = [r["val"] for r in rows]
        want[(job, topic, batch, key)] = (labels[(job, batch)], len(vals), pytest.approx(sum(vals) / len(vals)),
                                          [r["ts"] for r in rows], vals)
    rows = delivery.trigger_messages_job(spark, odd_dir).collect()
    assert want and len(rows) == len(want)
    assert {(r.job_id, r.output_topic, r.batch_id, r.key): (r.window_end, r["count"], r.mean, r.ts, r.vals)
            for r in rows} == want


def test_watermark_drops(spark, odd_dir):
    latest, read = defaultdict(dict), []
    for job, batch, r in _read_by_jobs(odd_dir, "window"):
        if job["watermark_seconds"] is not None:
            seen = latest[job["job_id"]]
            seen[batch] = max(seen.get(batch, r["arrival_ts"]), r["arrival_ts"])
            read.append((job, batch, r))
    marks = {}
    for job_id, seen in latest.items():
        top = None
        for batch in sorted(seen):
            marks[(job_id, batch)] = top
            top = seen[batch] if top is None else max(top, seen[batch])
    want = defaultdict(lambda: defaultdict(list))
    for job, batch, r in read:
        end, mark = brute.window_end_of(r["arrival_ts"], job["window_seconds"]), marks[(job["job_id"], batch)]
        dropped = mark is not None and end <= brute.naive(mark) - timedelta(seconds=job["watermark_seconds"])
        want[(job["job_id"], r["arrival_ts"].date())][(r["key"], end)].append(dropped)
    got = {(r.job_id, r.day): (r.records, r.dropped, r.windows, r.lost_windows)
           for r in delivery.watermark_drop_report(spark, odd_dir).collect()}
    assert want and got == {k: (sum(map(len, w.values())), sum(map(sum, w.values())), len(w), sum(map(all, w.values())))
                            for k, w in want.items()}


def test_batch_ledger(spark, odd_dir, tmp_path):
    rows = delivery.batch_metrics_ledger(spark, odd_dir).collect()
    found = {(r.job_id, r.batch_id): r for r in rows}
    committed, dropped = {}, defaultdict(int)
    jobs = [j for j in brute.load_rows(odd_dir, "stream_jobs")
            if j["enabled"] and j["mode"] == "window" and j["watermark_seconds"] is not None]
    for job in jobs:
        for c in brute.load_rows(odd_dir, "consumer_commits"):
            if (c["group_id"], c["topic"]) == (job["app_name"], job["input_topic"]):
                at = committed.setdefault((job["job_id"], c["batch_id"]), c["commit_ts"])
                committed[(job["job_id"], c["batch_id"])] = min(at, c["commit_ts"])
    assert {k: r.committed_at for k, r in found.items()} == {k: brute.naive(v) for k, v in committed.items()}
    valid = defaultdict(list)
    for job, batch, r in _read_by_jobs(odd_dir, "window"):
        valid[(job["job_id"], batch)].append(brute.naive(r["arrival_ts"]))
    seen = {}
    for job in jobs:
        for key in sorted(k for k in found if k[0] == job["job_id"]):
            top = seen.get(job["job_id"])
            mark = top and top - timedelta(seconds=job["watermark_seconds"])
            assert found[key].watermark == mark and found[key].messages - found[key].invalid == len(valid[key])
            seen[job["job_id"]] = max([*valid[key], *([top] if top else [])], default=None)
    for r in delivery.watermark_drop_report(spark, odd_dir).collect():
        dropped[r.job_id] += r.dropped
    assert dropped == {job: sum(r.dropped for r in rows if r.job_id == job) for job in dropped}
    # A ledger that holds some batches gets the others alone.
    ledger = spark.createDataFrame(rows)
    delivery.extend_ledger(ledger.filter("batch_id % 2 = 0"), f"{tmp_path}/ledger")
    assert delivery.extend_ledger(ledger, f"{tmp_path}/ledger").exceptAll(ledger).count() == 0
    assert spark.read.parquet(f"{tmp_path}/ledger").count() == len(rows) == len(found)


def test_resuming_commits_what_it_read(spark, odd_dir, tmp_path):
    messages = read_messages(spark, odd_dir, topics=[delivery.RESUME_TOPIC])
    commits = read_table(spark, odd_dir, "consumer_commits")
    delivery.resume(messages, commits, str(tmp_path / "first"))
    new = spark.read.parquet(str(tmp_path / "first" / "commits")).select(*commits.columns)
    assert new.count() > 0
    again = delivery.resume(messages, commits.unionByName(new), str(tmp_path / "second"))
    assert again.count() == 0
