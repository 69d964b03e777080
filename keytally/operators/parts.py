"""Summaries cut into parts that fit a message.

A key's day can hold more than one message takes.  Its records are cut, in message order, into
numbered parts by their size in JSON; every part carries the whole summary's count and mean, so
that a reader can use one part alone or join them all again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.functions.windows import utc_date
from keytally.operators.summaries import exact_sum, record_size_parts, sorted_items

GROUP = ["topic", "day", "key"]
SIZED = "topic string, day date, key string, partition int, offset bigint, ts string, val bigint"

#: Bytes that a record takes in its part beside its time and value: a comma after each.
COMMAS = 2


def cut_points(sizes: np.ndarray, max_bytes: int, used: int = 0) -> tuple[np.ndarray, int]:
    """Where new parts start among records of the given sizes, when ``used`` bytes of a part
    stand before them, and the bytes used of the last part."""
    ends, starts, at = np.cumsum(sizes), [], 0
    while len(sizes):
        before = ends[at - 1] if at else 0
        fits = int(np.searchsorted(ends, before + max_bytes - used, side="right"))
        if used == 0:
            fits = max(fits, at + 1)  # one record at least, however long
        if fits >= len(sizes):
            return np.array(starts, int), used + int(ends[-1] - before)
        starts.append(fits)
        at, used = fits, 0
    return np.array(starts, int), used


def number_parts(records: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``part`` to records of SIZED.

    A key's day passes through one task in message order, but as a stream of batches: only the
    size of the part that is being filled is remembered.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part, used = None, 0, 0
        for batch in batches:
            groups = list(zip(*(batch[c].to_pylist() for c in GROUP)))
            bounds = [0, *(i for i in range(1, len(groups)) if groups[i] != groups[i - 1]), len(groups)]
            sizes, parts = batch["size"].to_numpy(), np.zeros(len(groups), np.int32)
            for start, end in zip(bounds, bounds[1:]):
                if start < end:
                    if groups[start] != last:
                        last, part, used = groups[start], 0, 0
                    starts, used = cut_points(sizes[start:end], max_bytes, used)
                    parts[start:end] = part + np.searchsorted(starts, np.arange(end - start), side="right")
                    part += len(starts)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(parts)], [*batch.schema.names[:-1], "part"])

    sized = record_size_parts(records).select(
        *records.columns, (F.col("_ts_bytes") + F.col("_val_bytes") + COMMAS).cast("bigint").alias("size"))
    return (sized.repartition(*GROUP).sortWithinPartitions(*GROUP, "partition", "offset")
            .mapInArrow(number, f"{SIZED}, part int"))


def daily_parts(records: DataFrame, max_bytes: int = 4096) -> DataFrame:
    """Per topic, UTC day of arrival and key: the summary's parts of at most ``max_bytes`` each,
    but one record at least.  Expects one row per record."""
    numbered = number_parts(records.select("topic", utc_date("arrival_ts").alias("day"), "key", "partition", "offset",
                                           "ts", "val"), max_bytes)
    parts = numbered.groupBy(*GROUP, "part").agg(sorted_items().alias("items"))
    whole = numbered.groupBy(*GROUP).agg((F.max("part") + 1).alias("parts"), F.count("*").alias("count"),
                                         exact_sum(F.col("val")).alias("total"))
    same = [parts[c].eqNullSafe(whole[c]) for c in GROUP]
    return parts.join(whole, same).select(
        *[parts[c] for c in GROUP], "part", "parts", "count", (F.col("total").cast("double") / F.col("count")).alias("mean"),
        F.col("items.ts").alias("ts"), F.col("items.val").alias("vals"))


def encode_parts(parts: DataFrame) -> DataFrame:
    """One keyed JSON message per part."""
    value = F.to_json(F.struct("count", F.col("day").cast("string").alias("TIMESTAMP"), "key", "part", "parts", "ts",
                               "vals", "mean"), {"ignoreNullFields": "false"})
    return parts.select("topic", F.col("key").cast("binary").alias("key"), value.cast("binary").alias("value"))


def decode_parts(messages: DataFrame) -> DataFrame:
    """The parts that messages of ``encode_parts`` hold."""
    found = F.from_json(F.col("value").cast("string"), "count bigint, TIMESTAMP date, part int, parts int, ts array<string>, "
                                                       "vals array<bigint>, mean double")
    return messages.select("topic", F.col("key").cast("string").alias("key"), F.explode(F.array(found)).alias("p")).select(
        "topic", F.col("p.TIMESTAMP").alias("day"), "key", "p.part", "p.parts", "p.count", "p.mean", "p.ts", "p.vals")
