"""Packing of tokenised documents into training sequences with minimum bin slack.

Each document is its ids and an end id.  Whole sequences are cut off long documents, and
what remains of each is packed: the longest remaining piece opens a sequence, and of the
other remaining lengths the multiset is chosen whose sum comes closest to the room left.
A bitset holds the sums that can be reached, one bit each, and going back through its
steps gives the lengths.  The choice is used again while enough pieces of these lengths
are left.  A piece whose sequence can't be filled waits for more pieces; once half a pool
waits, and at the end of a task's documents, another piece is cut to fill its sequence.

Every task packs the documents it has read, so tokens are not shuffled, and at most one
sequence for each task stays short.

Defined results for odd input: a null text is empty, and its document is the end id
alone; rows that repeat a document are packed each for itself; an empty table gives no
pieces; columns other than doc_id and text are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import documents, in_slices, text_or_empty, tokenizer_path
from keytally.llm.encoder import load_encoder

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Tokens of a sequence that may stay empty while other pieces are left.
MAX_SLACK = 4
#: Remaining pieces that are packed together.
POOL_PIECES = 4096
PIECE = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
         "sequence_id long, offset long")


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * at]), self._replace(start=self.start + at, ids=self.ids[4 * at:]))


def closest_fill(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each at most as often as counted, whose sum is the largest within ``room``."""
    sums, mask, steps = 1, (2 << room) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            steps.append((length, sums))
            sums = more
        if sums >> room:
            break
    chosen, total = [], sums.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:  # this sum needs the length
            chosen.append(length)
            total -= length
    return chosen


class Pool:
    """Remaining pieces by length."""

    def __init__(self, capacity: int, max_slack: int) -> None:
        self.capacity, self.max_slack = capacity, max_slack
        self.pieces: defaultdict[int, list[Piece]] = defaultdict(list)
        self.size = 0

    def add(self, piece: Piece) -> None:
        self.pieces[piece.length].append(piece)
        self.size += 1

    def _take(self, length: int) -> Piece:
        self.size -= 1
        pieces = self.pieces[length]
        piece = pieces.pop()
        if not pieces:
            del self.pieces[length]
        return piece

    def sequences(self, last: bool) -> Iterator[list[Piece]]:
        """Filled sequences; if ``last``, until no piece is left, else until at most
        half a pool (and the pieces that can't fill a sequence together) waits."""
        waiting: list[Piece] = []
        while self.size:
            longest = max(self.pieces)
            counts = {n: len(p) - (n == longest) for n, p in self.pieces.items()}
            lengths = [longest, *closest_fill({n: c for n, c in counts.items() if c}, self.capacity - longest)]
            slack = self.capacity - sum(lengths)
            cut = last or len(waiting) >= POOL_PIECES // 2 and self.size > len(lengths)
            if slack > self.max_slack and not cut:
                waiting.append(self._take(longest))
                continue
            need = {n: lengths.count(n) for n in lengths}
            times = min(len(self.pieces[n]) // k for n, k in need.items()) if slack <= self.max_slack else 1
            for _ in range(times):
                filled = [self._take(n) for n in lengths]
                if slack > self.max_slack and self.size:
                    part, rest = self._take(max(self.pieces)).cut(slack)
                    filled.append(part)
                    self.add(rest)
                yield filled
        for piece in waiting:
            self.add(piece)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   max_slack: int = MAX_SLACK) -> DataFrame:
    """One row per piece of a document, those of a sequence in a row.

    Columns: doc_id, start (ids of the document before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens (with the end id), sequence_id, and
    offset in the sequence.  Sequence ids are unique, with gaps.
    """
    def rows(sequences: Iterator[list[Piece]], first_id: int) -> Iterator[tuple]:
        for i, pieces in enumerate(sequences):
            offset = 0
            for p in pieces:
                yield p.doc_id, p.start, p.length, p.ids, p.doc_tokens, first_id + i, offset
                offset += p.length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        pool, next_id = Pool(capacity, max_slack), TaskContext.get().partitionId() << 40
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def batch_of(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal next_id
            columns = zip(*rows(iter(sequences), next_id))
            next_id += len(sequences)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for first, texts in in_slices(x.as_py() for x in batch["text"]):
                full = []
                for doc_id, text in zip(batch["doc_id"].slice(first, len(texts)).to_pylist(), texts):
                    ids = encoder.encode(text) + end
                    rest = Piece(doc_id, 0, ids, len(ids) // 4)
                    while rest.length >= capacity:
                        piece, rest = rest.cut(capacity)
                        full.append([piece])
                    if rest.ids:
                        pool.add(rest)
                if pool.size >= POOL_PIECES:
                    full.extend(pool.sequences(last=False))
                if full:
                    yield batch_of(full)
        if left := list(pool.sequences(last=True)):
            yield batch_of(left)

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
            .mapInArrow(pack, PIECE))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the tokens of each row of the documents table stand in training sequences."""
    pieces = pack_documents(documents(spark, base_dir), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
