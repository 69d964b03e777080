"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the hashes of the text's shingles have
it set.  Documents are linked when their fingerprints differ in at most ``max_bits``
bits, and a group of documents is a connected component of these links.

Candidates: the 64 bits are cut into ``max_bits + 2`` blocks.  Fingerprints within the
distance agree on at least two whole blocks, so those that share some pair of blocks
are compared, and no others.  A bucket of more than ``BUCKET`` distinct fingerprints is
dealt out again by finer blocks that leave at most 12 bits free, so that no bucket
holds more than 4,096 and no pair is lost.

Comparison is bit-sliced: a batch of buckets is stored as 64 planes, one per bit, the
differing bits of many pairs are added up plane by plane in carry-save counters, one
machine word for 64 pairs, and a batch is abandoned once every pair in it exceeds the
distance.

Defined results for odd input: a null or blank text has fingerprint zero, linked like
any other; copies share a fingerprint and are compared once; a null doc_id takes part
but never names a component; an empty table gives an empty result; columns other than
doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import checkpointed, documents, in_slices, keep_rows, text_or_empty
from keytally.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BUCKET = 4096
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes | None, length: int) -> np.ndarray:
    """XXH64 of each run of ``length`` words, or of all words if there are fewer."""
    words = (text or b"").translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= length:
        return np.array([digest(joined, SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-length]]).tolist()
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, (ends[length - 1:] - 1).tolist())),
                       np.uint64, len(starts))


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes."""
    counts = np.zeros((8, 8), np.int64)
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & _LANES
        for i in range(0, len(lanes), 255):  # a byte lane counts to 255
            counts[:, shift] += np.frombuffer(lanes[i:i + 255].sum(dtype=np.uint64).tobytes(), np.uint8)
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row: doc_id, a hash of the text, and its fingerprint as a signed long."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(shingle_hashes(text, shingle_words))
                     for _, part in in_slices(x.as_py() for x in batch["text"]) for text in part]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                                   "fp": np.array(found, np.uint64).view(np.int64)})

    text = text_or_empty()
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       text.cast("binary").alias("text")).mapInArrow(scan, "doc_id long, text_hash long, fp long")


def block_masks(blocks: int, same: int) -> list[int]:
    """Masks of every choice of ``same`` of the ``blocks`` parts of 64 bits."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, same)]


def _keyed(fps: DataFrame, masks: list[int]) -> DataFrame:
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    choices = F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("choice", "mask")
    return fps.select("fp", choices).select("fp", "choice", F.col("fp").bitwiseAND(F.col("mask")).alias("shared"))


def far_apart(planes: np.ndarray, left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether the fingerprints at ``left`` and ``right`` differ in over ``max_bits`` bits.

    ``planes`` has a row of 0/1 bytes per bit.  Counters are kept in binary, one word
    per digit for 64 pairs, starting so that the last carry marks a pair as too far.
    """
    n = len(left)
    digits = max(1, max_bits.bit_length())
    words = (n + 63) // 64
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    start = (1 << digits) - 1 - max_bits
    counters = [np.full(words, full if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    far = np.zeros(words, np.uint64)
    padded = np.zeros(words * 8, np.uint8)
    for bit, plane in enumerate(planes):
        packed = np.packbits(plane[left] ^ plane[right])
        padded[:len(packed)] = packed
        carry = padded.view(np.uint64)
        for d in range(digits):
            carry, counters[d] = counters[d] & carry, counters[d] ^ carry
        far |= carry
        if bit % 8 == 7 and np.unpackbits(far.view(np.uint8))[:n].all():
            break
    return np.unpackbits(far.view(np.uint8))[:n].astype(bool)


def _join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked rows, and all rows labelled like them, the smaller label."""
    while True:
        a, b = labels[left], labels[right]
        if (a == b).all():
            return labels
        least = np.minimum(a, b)
        roots = np.arange(len(labels))
        np.minimum.at(roots, a, least)
        np.minimum.at(roots, b, least)
        labels = roots[labels]


def bucket_links(buckets: list[np.ndarray], max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints of each bucket: a forest, not all pairs."""
    fps = np.concatenate(buckets).view(np.uint64)
    sizes = np.array([len(b) for b in buckets])
    room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(fps))  # rows from here to the bucket's end
    planes = np.ascontiguousarray(np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1).T)
    labels = np.arange(len(fps))
    for step in range(1, sizes.max()):
        left = np.flatnonzero(room > step)
        left = left[labels[left] != labels[left + step]]
        if len(left):
            near = left[~far_apart(planes, left, left + step, max_bits)]
            labels = _join_labels(labels, near, near + step)
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return fps[linked].view(np.int64), fps[labels[linked]].view(np.int64)


def _links_of(buckets: DataFrame, max_bits: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, size = [], 0
            for i, fps in enumerate(batch["fps"]):
                part.append(fps.values.to_numpy())
                size += len(part[-1])
                if size >= 100_000 or i + 1 == batch.num_rows:
                    a, b = bucket_links(part, max_bits)
                    yield pa.record_batch({"a": a, "b": b})
                    part, size = [], 0

    return (buckets.groupBy("choice", "shared").agg(F.collect_list("fp").alias("fps")).select("fps")
            .mapInArrow(compare, "a long, b long"))


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct fingerprints ``fp`` within ``max_bits``."""
    keyed = _keyed(fps, block_masks(max_bits + 2, 2))
    sizes = keyed.groupBy("choice", "shared").count().filter("count > 1")
    shared = checkpointed(keyed.join(sizes, ["choice", "shared"]))
    links = _links_of(shared.filter(F.col("count") <= BUCKET), max_bits)
    crowded = shared.filter(F.col("count") > BUCKET).select("fp").distinct()
    if crowded.isEmpty():
        return links
    # Blocks of 4 bits: within the distance all but max_bits of the 16 agree.
    return links.union(_links_of(_keyed(crowded, block_masks(16, 16 - max_bits)), max_bits))


def _labelled(rows: DataFrame, max_bits: int) -> DataFrame:
    """Per distinct fingerprint of ``rows``: the label of its component and its first row.

    The label is a fingerprint, so components stay apart whatever their rows' doc_ids
    are.  The first row is the one with the smallest doc_id, then text_hash; a null
    doc_id comes last.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    firsts = rows.groupBy("fp").agg(F.min(order).alias("first"))
    groups = connected_components(near_links(firsts.select("fp"), max_bits))
    return (firsts.join(groups, firsts["fp"] == groups["node"], "left")
            .select("fp", "first", F.coalesce("component", "fp").alias("component")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id and text_hash.

    component_id is the smallest doc_id that links lead to, the document's own included.
    """
    rows = checkpointed(fingerprints(docs, shingle_words))
    labelled = _labelled(rows, max_bits)
    least = labelled.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    named = labelled.join(least, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: its smallest doc_id."""
    staying = (_labelled(checkpointed(fingerprints(docs, shingle_words)), max_bits)
               .groupBy("component").agg(F.min("first").alias("first")).select("first.doc_id", "first.text_hash"))
    return keep_rows(docs, staying)


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates of each row of the documents table."""
    return near_duplicates(documents(spark, base_dir))
