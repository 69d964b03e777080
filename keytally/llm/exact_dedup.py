"""Exact de-duplication against a minimal perfect hash of known digests.

A text is known by the SHA-256 digest of its characters without white space.  The
distinct digests seen so far form the *history*: a table of shards, each holding a
minimal perfect hash of its digests and, in the slots that the hash assigns, the full
digest, the document that stays for it and the number of its copies.  Looking up a row
costs one slot read and one comparison of digest bytes, and a shard holds about
``SHARD_DIGESTS`` digests however many copies there are.

Rows that the history does not know are grouped by digest among themselves.

Defined results for odd input: a null text counts as empty; a null doc_id loses every
tie; rows that repeat both doc_id and text are one document and share its verdict; an
empty table gives an empty result; columns other than doc_id and text are not read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import checkpointed, documents, keep_rows, text_or_empty, without_spaces

SHARD_DIGESTS = 20_000
#: A shard whose rows exceed this many is looked up in several tasks.
LOOKUP_ROWS = 200_000
#: Bits per digest in each level of the hash.
LOAD = 2
HISTORY = ("shard int, n_rows long, level_sizes array<int>, level_bits binary, digests binary, "
           "keep_ids array<long>, group_sizes array<long>")
FOUND = "doc_id long, digest binary, n_chars int, text_hash long, keep_id long, group_size long, known boolean"


def text_digests(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the digest of the text without white space, and its code points."""
    text = text_or_empty()
    return docs.select("doc_id", F.unhex(F.sha2(without_spaces(text), 256)).alias("digest"),
                       F.length(text).alias("n_chars"), F.xxhash64(text).alias("text_hash"))


def _winners(digests: DataFrame) -> DataFrame:
    """Per digest: the longest original text, then the smallest doc_id, and the copies."""
    order = F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    return (digests.groupBy("digest").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
            .select("digest", F.col("best.doc_id").alias("keep_id"), "group_size"))


def _level_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of the hash puts digests; ``keys`` holds their first 16 bytes."""
    x = keys[:, 0] + np.uint64(level) * (keys[:, 1] | np.uint64(1))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) % np.uint64(size)).astype(np.int64)


def _keys(digests: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)
    return np.ascontiguousarray(raw[:, :16]).view("<u8")


def build_perfect_hash(digests: list[bytes]) -> tuple[list[int], np.ndarray]:
    """Level sizes and bits of a minimal perfect hash of distinct digests.

    Each level takes the digests that are alone at their position; the others go on to
    the next.  A digest's slot is the number of set bits before its own.
    """
    keys, sizes, levels = _keys(digests), [], []
    while len(keys):
        size = max(8, LOAD * len(keys))
        at = _level_positions(keys, len(sizes), size)
        bits = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(bits)
        keys = keys[~bits[at]]
        if len(sizes) > 200:
            raise ValueError("the digests are not distinct")
    return sizes, np.concatenate(levels) if levels else np.zeros(0, bool)


def find_slots(digests: list[bytes], sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest, or -1; an unknown digest may get any slot."""
    keys, slots = _keys(digests), np.full(len(digests), -1)
    ranks = np.cumsum(bits) - 1
    left, start = np.arange(len(digests)), 0
    for level, size in enumerate(sizes):
        at = start + _level_positions(keys[left], level, size)
        hit = bits[at]
        slots[left[hit]] = ranks[at[hit]]
        left, start = left[~hit], start + size
    return slots


def _build_shard(table: pa.Table) -> pa.Table:
    digests = table["digest"].to_pylist()
    sizes, bits = build_perfect_hash(digests)
    order = np.argsort(find_slots(digests, sizes, bits))
    copies = table["group_size"].to_numpy()
    keep = table["keep_id"].to_pylist()
    return pa.table({
        "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
        "n_rows": pa.array([int(copies.sum())], pa.int64()),
        "level_sizes": pa.array([sizes], pa.list_(pa.int32())),
        "level_bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
        "digests": pa.array([b"".join(digests[i] for i in order)], pa.binary()),
        "keep_ids": pa.array([[keep[i] for i in order]], pa.list_(pa.int64())),
        "group_sizes": pa.array([copies[order].tolist()], pa.list_(pa.int64())),
    })


def _with_shard(df: DataFrame, shards: int) -> DataFrame:
    return df.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def build_history(digests: DataFrame, shards: int) -> DataFrame:
    """The history table of ``digests`` (see ``text_digests``) in ``shards`` shards."""
    return _with_shard(_winners(digests), shards).groupBy("shard").applyInArrow(_build_shard, HISTORY)


def _look_up(rows: pa.Table, history: pa.Table) -> pa.Table:
    digests = rows["digest"].to_pylist()
    keep, copies = [None] * len(digests), [None] * len(digests)
    known = np.zeros(len(digests), bool)
    if digests and history.num_rows:
        shard = history.to_pylist()[0]
        bits = np.unpackbits(np.frombuffer(shard["level_bits"], np.uint8))[:sum(shard["level_sizes"])]
        stored = shard["digests"]
        for i, slot in enumerate(find_slots(digests, shard["level_sizes"], bits.astype(bool)).tolist()):
            if slot >= 0 and stored[32 * slot:32 * slot + 32] == digests[i]:
                known[i], keep[i], copies[i] = True, shard["keep_ids"][slot], shard["group_sizes"][slot]
    return pa.table({"doc_id": rows["doc_id"], "digest": rows["digest"], "n_chars": rows["n_chars"],
                     "text_hash": rows["text_hash"],
                     "keep_id": pa.array(keep, pa.int64()), "group_size": pa.array(copies, pa.int64()),
                     "known": pa.array(known)})


def look_up(digests: DataFrame, history: DataFrame, shards: int, n_rows: int) -> DataFrame:
    """Each row of ``digests`` with what the history's slot for it says, if it is known.

    A shard with many rows, as one very common text makes it, is dealt out to several
    tasks, each with its own copy of the shard.  At most a thousand shards can have more
    than a thousandth of the rows, which bounds the list of such shards.
    """
    spark = digests.sparkSession
    limit = max(LOOKUP_ROWS, n_rows // 1000)
    sizes = (_with_shard(digests, shards).groupBy("shard").count().filter(F.col("count") > limit)
             .collect() if n_rows > limit else [])
    crowded = [(r["shard"], math.ceil(r["count"] / limit)) for r in sizes]

    def parts() -> DataFrame:
        return F.broadcast(spark.createDataFrame(crowded, "shard int, parts int"))

    rows = (_with_shard(digests, shards).join(parts(), "shard", "left")
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1))).cast("int")))
    copies = (history.join(parts(), "shard", "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))))
    return (rows.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part"))
            .applyInArrow(_look_up, FOUND))


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None,
                     history_shards: int | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, and the
    length and hash of the original text.

    Without a ``history`` the table's own distinct digests are the history, so each row
    finds the document that stays for its text: the one with the most code points, then
    the smallest doc_id.  With a stored history of earlier documents (and its number of
    shards), rows it knows are repeats of an earlier document, and the others are
    grouped among themselves.
    """
    digests = checkpointed(text_digests(docs))
    n_rows = digests.count()
    if history is None:
        history_shards = max(1, math.ceil(n_rows / SHARD_DIGESTS))
        history = build_history(digests, history_shards)
        found = look_up(digests, history, history_shards, n_rows)
    else:
        found = checkpointed(look_up(digests, history, history_shards, n_rows))
        new = found.filter(~F.col("known")).select(*digests.columns)
        found = found.filter("known").unionByName(
            new.join(_winners(new), "digest").withColumn("known", F.lit(False)))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"), "n_chars", "text_hash")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without repeats of a text: all its columns, one row per distinct text."""
    staying = (exact_duplicates(docs).filter("kept").groupBy("text_sha256")
               .agg(F.max(F.struct("n_chars", "doc_id", "text_hash")).alias("best")).select("best.*"))
    return keep_rows(docs, staying)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for each text of the documents table."""
    return exact_duplicates(documents(spark, base_dir))
