"""Removal of long passages that occur more than once in a corpus.

A window is ``WINDOW_WORDS`` consecutive words of one text.  Every word is removed that
lies in a window whose words also stand anywhere else, in the same text or another.

Comparing every window of a corpus would shuffle each word many times.  Recompression
(see ``recompression``) gives every window a passage inside it, a symbol with the words
that settle it, such that equal windows have equal passages; about one passage is left
for ten words.  Then

1. passages are counted by name, and only those that occur twice or more go on;
2. the windows around them are named by all their words (96 bits) and counted in turn;
3. each text gets back the windows that repeat, and drops the words they cover.

Equal texts are folded into one with a count before the first step.  All counts are
partly summed before they are shuffled, and no step gathers the places of one passage,
so a passage that a third of all texts share costs no task more than others.

Defined results for odd input: a null text has no words; texts under a window's length
stay whole; rows that repeat a text, also with the same doc_id, count as different
places, so all of them lose it; an empty table gives an empty result; columns other than
doc_id and text are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import documents, in_slices, text_or_empty
from keytally.llm.recompression import Spans, window_anchors, word_names

WINDOW_WORDS = 35
#: A longer text is read in pieces of this many words that overlap by a window.
PIECE_WORDS = 1 << 18
#: Columns of the distinct texts.  Each step reads all, so that Spark shuffles texts once.
TEXT = ("text_key", "text", "copies")


def _pieces(texts: list[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Word names, piece numbers, and per piece its text and first word."""
    names, counts = word_names(texts)
    if (counts <= PIECE_WORDS).all():
        yield names, np.repeat(np.arange(len(counts)), counts), np.arange(len(counts)), np.zeros(len(counts), int)
        return
    begins = np.cumsum(counts) - counts
    for i, (begin, count) in enumerate(zip(begins.tolist(), counts.tolist())):
        for first in range(0, max(1, count - window + 1), PIECE_WORDS):
            part = names[begin + first:begin + min(count, first + PIECE_WORDS + window - 1)]
            yield part, np.zeros(len(part), int), np.array([i]), np.array([first])


def _fold_runs(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows to keep of windows in order, and the last start that each stands for.

    Where one word or phrase runs on, neighbouring windows are equal.  The first keeps
    its row and the others share one, so two rows still show that the window repeats.
    """
    same = np.zeros(len(names), bool)
    same[1:] = (names[1:] == names[:-1]) & (starts[1:] == starts[:-1] + 1)
    rows = np.flatnonzero(~same | ~np.append(False, same[:-1]))
    return rows, starts[np.append(rows[1:], len(names))[:len(rows)] - 1]


def _packed(start: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Window starts from ``start`` to ``last`` as one number; both are below 2^31, as texts are
    shorter than that."""
    return start << 32 | (last - start)


def _unpacked(places: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    values = places.values.to_numpy()
    return values >> 32, (values >> 32) + (values & 0xFFFFFFFF)


def _passages(texts: DataFrame, window: int) -> DataFrame:
    """The passages that stand for the windows of each text: name, text_key, and the
    starts of the windows around it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in in_slices(x.as_py() for x in batch["text"]):
                for names, pieces, text, offset in _pieces(part, window):
                    a, b = window_anchors(names, pieces, window)
                    found = Spans(names).names(a, b)
                    rows, last = _fold_runs(found, np.where(b - a == window, a, -2 * np.arange(len(a)) - 2))
                    a, b = a[rows], b[rows]
                    piece = pieces[a]
                    begins = np.searchsorted(pieces, piece)
                    start = np.maximum(b - window, begins)
                    yield pa.record_batch({
                        "name": found[rows].view(np.int64),
                        "text_key": batch["text_key"].take(pa.array(first + text[piece])),
                        "place": _packed(start - begins + offset[piece], np.maximum(a, last) - begins + offset[piece])})

    return texts.select(*TEXT).mapInArrow(scan, "name long, text_key binary, place long")


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """Names of the windows around each text's shared passages (``places``)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch["text_key"], batch["places"]
            for first, part in in_slices(x.as_py() for x in batch["text"]):
                names, counts = word_names(part)
                begins = np.cumsum(counts) - counts
                starts, owners = [], []
                for i, (begin, count) in enumerate(zip(begins.tolist(), counts.tolist())):
                    start, last = _unpacked(places[first + i])
                    change = np.zeros(count + 1, np.int32)
                    np.add.at(change, start, 1)
                    np.add.at(change, np.minimum(last, count - window) + 1, -1)
                    starts.append(begin + np.flatnonzero(np.cumsum(change) > 0))
                    owners.append(np.full(len(starts[-1]), i))
                at, owner = np.concatenate(starts), np.concatenate(owners)
                found = Spans(names).names(at, at + window)
                rows, last = _fold_runs(found, at)
                at, owner = at[rows], owner[rows]
                yield pa.record_batch({
                    "name": found[rows].view(np.int64),
                    "check": (Spans(names, salt=1).names(at, at + window) >> np.uint64(33)).astype(np.int32),
                    "text_key": keys.take(pa.array(first + owner)),
                    "place": _packed(at - begins[owner], last - begins[owner])})

    return texts.select(*TEXT, "places").mapInArrow(scan, "name long, check int, text_key binary, place long")


def _occurring_again(rows: DataFrame, *names: str) -> DataFrame:
    """The rows whose ``names`` other rows have too."""
    again = rows.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*names)
    return rows.join(again, list(names), "left_semi")


def _cut(texts: DataFrame, window: int) -> DataFrame:
    """What is left of each text without the windows at ``starts`` (all, if it has copies)."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept, digests = [], [], [], []
            for text, copies, starts in zip(batch["text"], batch["copies"], batch["starts"]):
                words = text.as_py().split()
                removed = 0
                if copies.as_py() > 1 and len(words) >= window:
                    left, removed = [], len(words)
                elif starts.is_valid:
                    start, last = _unpacked(starts)
                    change = np.zeros(len(words) + 1, np.int32)
                    np.add.at(change, start, 1)
                    np.add.at(change, last + window, -1)
                    stays = np.cumsum(change[:-1]) == 0
                    left, removed = list(compress(words, stays.tolist())), len(words) - int(stays.sum())
                else:
                    left = words
                kept.append(b" ".join(left).decode("utf-8", "replace") if removed else None)
                digests.append(hashlib.sha256(b" ".join(left)).hexdigest())
                n_words.append(len(words))
                n_removed.append(removed)
            yield pa.record_batch({
                "text_key": batch["text_key"], "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()), "kept_sha256": pa.array(digests, pa.string()),
                "cut_text": pa.array(kept, pa.string())})

    return texts.mapInArrow(
        scan, "text_key binary, n_words long, n_removed long, kept_sha256 string, cut_text string")


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 and cut_text.

    cut_text holds the words that stay, joined by one space, where any were removed,
    and is null where the text stays as it is.  ``window`` may be 16 to 255 words.
    """
    text = text_or_empty()
    keyed = docs.select("doc_id", F.unhex(F.md5(text)).alias("text_key"), text.cast("binary").alias("text"))
    keyed = keyed.filter("text_key is not null")  # as joins would add it: all uses of the texts stay alike
    texts = keyed.groupBy("text_key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    shared = (_occurring_again(_passages(texts, window), "name")
              .groupBy("text_key").agg(F.collect_list("place").alias("places")))
    repeated = (_occurring_again(_windows(texts.join(shared, "text_key"), window), "name", "check")
                .groupBy("text_key").agg(F.collect_list("place").alias("starts")))
    cut = _cut(texts.join(repeated, "text_key", "left").select(*TEXT, "starts"), window)
    return keyed.select("doc_id", "text_key").join(cut, "text_key").drop("text_key")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table without passages that occur more than once."""
    return remove_repeated_passages(documents(spark, base_dir)).drop("cut_text")
