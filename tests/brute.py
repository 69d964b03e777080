"""Plain-Python versions of the record contract, used as the yardstick in tests.

They read Parquet with pyarrow and compute row by row, with no Spark at all.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

INT64_MIN, INT64_MAX = -(2 ** 63), 2 ** 63 - 1
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _reject_constant(name):
    raise ValueError(name)


def decode_payload(value: bytes | None):
    """(ts, val, error) for one message value, by the payload contract."""
    if value is None or len(value) == 0:
        return None, None, "empty"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None, None, "malformed"
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(
            text.lstrip(" \t\r\n"))
    except (ValueError, RecursionError):
        return None, None, "malformed"
    if not isinstance(obj, dict):
        return None, None, "malformed"
    val = obj.get("val")
    if val is not None and (type(val) is not int or not INT64_MIN <= val <= INT64_MAX):
        return None, None, "malformed"
    if val is None:
        return None, None, "missing_val"
    ts = obj.get("TIMESTAMP")
    if ts is None:
        return None, None, "missing_ts"
    return (ts if isinstance(ts, str) else json.dumps(ts)), val, None


def load_rows(base_dir: str, name: str, columns=None):
    return pq.read_table(f"{base_dir}/{name}.parquet", columns=columns).to_pylist()


def distinct_messages(base_dir: str, name: str = "topic_messages"):
    seen = {}
    for row in load_rows(base_dir, name):
        seen.setdefault((row["topic"], row["partition"], row["offset"]), row)
    return list(seen.values())


def decoded(base_dir: str):
    out = []
    for m in distinct_messages(base_dir):
        ts, val, error = decode_payload(m["value"])
        out.append({"topic": m["topic"], "partition": m["partition"], "offset": m["offset"],
                    "arrival_ts": m["timestamp"],
                    "key": m["key"].decode("utf-8", "replace") if m["key"] is not None else None,
                    "ts": ts, "val": val, "error": error})
    return out


def window_end_of(t: datetime, seconds: int) -> datetime:
    micros = (t - EPOCH) // timedelta(microseconds=1)
    step = seconds * 1_000_000
    return naive(EPOCH + timedelta(microseconds=micros - micros % step + step))


def naive(t: datetime | None) -> datetime | None:
    """A UTC time without its zone, as Spark returns it to a UTC process."""
    return t.astimezone(timezone.utc).replace(tzinfo=None) if t is not None and t.tzinfo else t


def summaries(records, seconds: int | None):
    groups = defaultdict(list)
    for r in records:
        we = window_end_of(r["arrival_ts"], seconds) if seconds else None
        groups[(r["topic"], we, r["key"])].append(r)
    out = {}
    for (topic, we, key), rows in groups.items():
        rows.sort(key=lambda r: (r["partition"], r["offset"], r["ts"], r["val"]))
        total = sum(r["val"] for r in rows)
        out[(topic, we, key)] = {"count": len(rows),
                                 "sum": total if INT64_MIN <= total <= INT64_MAX else None, "mean": total / len(rows),
                                 "ts": [r["ts"] for r in rows], "vals": [r["val"] for r in rows]}
    return out
