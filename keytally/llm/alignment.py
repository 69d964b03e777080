"""Aligns the tokens that two tokenizers make of the same text.

Both token lists spell the same bytes, so wherever a token of each ends at the same byte,
the text can be cut for both.  Between two such cuts lies a group: a few tokens of one
tokenizer that say the same as a few of the other, and each token is linked to all of the
other side's in its group.  Over a whole corpus, how many documents link two ids tells which
id of one vocabulary stands for an id of the other.

The link counts of a corpus have no useful size limit, so most are joined by a shuffle.  The
few that most links need (at most ``COMMON_PAIRS``) are sent to every task instead, which
leaves no frequent pair to gather in one task.

Defined results for odd input: null and empty texts, and those that a tokenizer does not
spell byte for byte, have no tokens, zero counts and an empty digest; rows that repeat a
document count as documents of their own; an empty table gives no rows; columns other than
doc_id and text are not read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keytally.llm.common import documents, in_slices, text_or_empty, tokenizer_path
from keytally.llm.encoder import SPACES, Encoder, Words
from keytally.session import work_dir

#: Most id pairs whose counts are sent to every task (16 bytes each).
COMMON_PAIRS = 500_000
#: A group with more links than this is counted by distinct ids, not link by link.
LONG_GROUP = 4096
#: A pair is one number: the first tokenizer's id above these bits, the second's below.
ID_BITS = 32
#: Characters of the texts that are aligned at a time.
SLICE = 250_000
#: Both tokenizers can cut a text before a space or line end that follows something other
#: than white space.  This finds the parts of a text that starts with a space.
_OTHER_SPACES = SPACES.replace("\t-\r ", "\t\x0b-\r")
UNITS = re.compile(f"[ \n][{SPACES}]*[^{SPACES}]*(?:[{_OTHER_SPACES}][{SPACES}]*[^{SPACES}]*)*")

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<long>")


class PieceEncoder:
    """Encodes texts as ``SentencePieceProcessor.encode`` does, remembering each unit's ids.

    No piece has a space after another character or holds a line end, so a text can be cut
    before both; ``_cuttable`` checks that of the vocabulary.
    """

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.token_bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
                            for i, piece in enumerate(pieces)]
        self._cuttable = not any("▁" in piece.lstrip("▁") or "\n" in piece for piece in pieces)
        self._space = [self._model.piece_to_id("▁")]
        self._units = Words(self._encode_unit, "", strict=False)

    def _encode_unit(self, unit: str) -> bytes:
        """The model puts a space before whatever it is given."""
        ids = self._model.encode(unit[1:], num_threads=1) if unit[0] == " " else self._model.encode(unit, num_threads=1)[1:]
        return np.array(ids or self._space, "<u4").tobytes()  # but not before an empty text

    def encode_units(self, text: str, units: list[str]) -> bytes:
        """The ids of ``text``, given the units of a space and the text."""
        if not self._cuttable or "▁" in text:  # the model takes that mark for a space
            return np.array(self._model.encode(text, num_threads=1), "<u4").tobytes()
        return b"".join(map(self._units.__getitem__, units))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.encode_units(text, UNITS.findall(" " + text)) if text else b"", "<u4")


class Aligner:
    """Aligns a byte-level tokenizer file with a piece model, many texts at a time.

    The tokens of the texts stand one after the other.  Where a text ends, a token of each
    side ends, so no group reaches from one text into the next.
    """

    def __init__(self, byte_level: str, pieces: str) -> None:
        self._a, self._b = Encoder(byte_level), PieceEncoder(pieces)
        self._a.tokenizer.encode_special_tokens = True  # in a text they are ordinary text
        self._bytes = [pa.array(table, pa.large_binary()) for table in (self._a.token_bytes(), self._b.token_bytes)]
        self._sizes = [np.diff(_offsets(table)) for table in self._bytes]
        # An id as the digest writes it: inside its side of a group, and at that side's end.
        names = [f"{i}{end}" for table, ends in zip(self._bytes, (",|", ",;")) for i in range(len(table)) for end in ends]
        self._names, self._first_b = pa.array(names, pa.large_binary()), 2 * len(self._bytes[0])

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of all texts on either side, and how many each text has.  A text that is
        empty or that either side does not spell out has none."""
        spelled = [(" " + text).encode() if text else b"" for text in texts]
        sides = [], []
        for text in texts:
            units = UNITS.findall(" " + text) if text else []
            sides[0].append(self._a.encode_units(units))
            sides[1].append(self._b.encode_units(text, units) if text else b"")
        wrong = {i for table, side in zip(self._bytes, sides) for i in _misspelled(table, side, spelled)}
        for i in wrong:
            sides[0][i] = sides[1][i] = b""
        return ([np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in sides],
                [np.array([*map(len, side)], np.int64) // 4 for side in sides])

    def cuts(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many tokens of either side lie before each common end."""
        ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(self._sizes, (a, b))]
        found = []
        for own, other in (ends, ends[::-1]):
            is_end = np.zeros(own[-1:].sum() + 1, bool)
            is_end[other] = True
            found.append(np.append(0, np.flatnonzero(is_end[own]) + 1))
        return tuple(found)

    def digests(self, a: np.ndarray, b: np.ndarray, cuts: tuple[np.ndarray, np.ndarray], counts: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2,b3``; ``counts`` holds the tokens
        of both sides for each text."""
        sizes, names = [np.diff(side) for side in cuts], np.empty(len(a) + len(b), np.int64)
        for ids, side, own, shift, first in ((a, cuts[0], sizes[0], cuts[1][:-1], 0),
                                             (b, cuts[1], sizes[1], cuts[0][1:], self._first_b)):
            codes = first + 2 * ids
            codes[side[1:] - 1] += 1
            names[np.arange(len(ids)) + np.repeat(shift, own)] = codes
        return [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in _joined(self._names, names, counts)]

    def links(self, a: np.ndarray, b: np.ndarray, cuts: tuple[np.ndarray, np.ndarray], n_a: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct linked id pairs, ascending, the links of each pair, and how many
        pairs each text has; ``n_a`` holds the first side's tokens for each text."""
        many_a, many_b = map(len, self._bytes)
        pairs, times = link_pairs(np.repeat(np.arange(len(n_a)) * many_a, n_a) + a, b, cuts, many_b)
        first, second = np.divmod(pairs, many_b)
        text, first = np.divmod(first, many_a)
        return first << ID_BITS | second, times, np.bincount(text, minlength=len(n_a))


def _offsets(strings: pa.Array) -> np.ndarray:
    return np.frombuffer(strings.buffers()[1], np.int64)[:len(strings) + 1]


def _joined(table: pa.Array, places: np.ndarray, counts: np.ndarray) -> Iterator[bytes]:
    """The strings of ``table`` at ``places``, joined for each text, which has ``counts`` of them."""
    if len(places) == 0:
        yield from [b""] * len(counts)
        return
    strings = table.take(pa.array(places))
    ends = _offsets(strings)[np.append(0, np.cumsum(counts))].tolist()
    data = memoryview(strings.buffers()[2])
    for start, end in zip(ends, ends[1:]):
        yield bytes(data[start:end])


def _misspelled(table: pa.Array, side: list[bytes], spelled: list[bytes]) -> list[int]:
    """The texts whose tokens do not spell them out."""
    ids, counts = np.frombuffer(b"".join(side), "<u4"), np.array([*map(len, side)], np.int64) // 4
    return [i for i, (found, text) in enumerate(zip(_joined(table, ids, counts), spelled)) if found != text]


def link_pairs(a: np.ndarray, b: np.ndarray, cuts: tuple[np.ndarray, np.ndarray], width: int = 1 << ID_BITS
               ) -> tuple[np.ndarray, np.ndarray]:
    """The distinct linked id pairs, ascending, as ``width`` times the first id plus the
    second, and the links of each."""
    (from_a, from_b), (n_a, n_b) = [side[:-1] for side in cuts], [np.diff(side) for side in cuts]
    long = n_a * n_b > LONG_GROUP
    partners = np.repeat(np.where(long, 0, n_b), n_a)  # per token of a
    before = np.cumsum(partners) - partners
    place = np.repeat(np.repeat(from_b, n_a) - before, partners) + np.arange(partners.sum())
    pairs, times = np.unique(np.repeat(a * width, partners) + b[place], return_counts=True)
    if not long.any():
        return pairs, times
    pairs, times = [pairs], [times]
    for g in np.flatnonzero(long):
        (ids_a, of_a), (ids_b, of_b) = [np.unique(ids[start:start + n], return_counts=True)
                                        for ids, start, n in ((a, from_a[g], n_a[g]), (b, from_b[g], n_b[g]))]
        pairs.append((ids_a[:, None] * width + ids_b).ravel())
        times.append((of_a[:, None] * of_b).ravel())
    pairs, where = np.unique(np.concatenate(pairs), return_inverse=True)
    sums = np.zeros(len(pairs), np.int64)
    np.add.at(sums, where, np.concatenate(times))
    return pairs, sums


@lru_cache(maxsize=1)
def load_aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of two tokenizer files; a Python worker loads it once."""
    return Aligner(byte_level, pieces)


def align_documents(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per document: tokens of both, groups, links, the digest of the groups, and the
    distinct linked pairs with how often each is linked."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_level, pieces)
        for batch in batches:
            for first, texts in in_slices((text.as_py() for text in batch["text"]), SLICE):
                sides, (n_a, n_b) = aligner.tokens(texts)
                cuts = aligner.cuts(*sides)
                pairs, times, n_pairs = aligner.links(*sides, cuts, n_a)
                groups = np.searchsorted(cuts[0], np.append(0, np.cumsum(n_a)))
                links, ends = np.append(0, np.cumsum(times)), np.append(0, np.cumsum(n_pairs))
                yield pa.record_batch({
                    "row": batch["row"].slice(first, len(texts)), "doc_id": batch["doc_id"].slice(first, len(texts)),
                    "n_a": n_a, "n_b": n_b, "n_groups": np.diff(groups), "n_links": np.diff(links[ends]),
                    "groups_sha256": pa.array(aligner.digests(*sides, cuts, n_a + n_b), pa.string()),
                    "pairs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),
                    "times": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), times)})

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       text_or_empty().alias("text")).mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per linked pair: the documents that link it, and whether no pair of the same first id
    is linked in more (``best``, 0 or 1)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    first = F.shiftright("pair", ID_BITS).alias("a")
    most = counts.groupBy(first).agg(F.max("docs").alias("most"))  # a row for each id of the vocabulary at most
    return counts.withColumn("a", first).join(F.broadcast(most), "a").select(
        "pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))


def common_pairs(counts: DataFrame, limit: int = COMMON_PAIRS) -> pa.Table:
    """The pairs of the most documents, ``limit`` at most, ascending by pair.

    Counts are binned by eighths of a power of two, and whole bins are taken.
    """
    step = F.floor(F.log2("docs") * 8).cast("int")
    bins = {r["step"]: r["n"] for r in counts.groupBy(step.alias("step")).agg(F.count("*").alias("n")).collect()}
    lowest, total = max(bins, default=0) + 1, 0
    for at in sorted(bins, reverse=True):
        total += bins[at]
        if total > limit:
            break
        lowest = at
    return counts.filter(step >= lowest).toArrow().sort_by("pair")


def document_sums(aligned: DataFrame, counts: DataFrame, limit: int = COMMON_PAIRS) -> DataFrame:
    """Per row of ``aligned``: its links that are the best of their first id, and the sum of
    the counts of all its links."""
    common = common_pairs(counts, limit)
    known = aligned.sparkSession.sparkContext.broadcast(
        tuple(common[name].to_numpy() for name in ("pair", "docs", "best")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with the sums over common pairs for each document, and one for each other
        pair.  The former carry a negative number in place of a pair, so the join spreads them."""
        keys, docs, best = known.value
        for batch in batches:
            rows, ends = batch["row"].to_numpy(), np.cumsum(batch["pairs"].value_lengths().to_numpy())
            pairs, times = batch["pairs"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            at = np.searchsorted(keys, pairs)
            found = at < len(keys)
            found[found] = keys[at[found]] == pairs[found]
            sums = []
            for column in (best, docs):
                values = np.zeros(len(pairs) + 1, np.int64)
                values[1:][found] = column[at[found]] * times[found]
                upto = np.cumsum(values)[np.append(0, ends)]
                sums.append(np.diff(upto))
            others, zeros = np.repeat(rows, np.diff(ends, prepend=0))[~found], np.zeros((~found).sum(), np.int64)
            yield pa.record_batch({
                "row": np.append(rows, others), "pair": np.append(-1 - rows, pairs[~found]),
                "times": np.append(np.zeros(len(rows), np.int64), times[~found]),
                "n_best": np.append(sums[0], zeros), "count_sum": np.append(sums[1], zeros)})

    parts = aligned.select("row", "pairs", "times").mapInArrow(
        add_up, "row long, pair long, times long, n_best long, count_sum long")
    total = {name: F.sum(F.col(name) + F.coalesce(F.col(of) * F.col("times"), F.lit(0))).alias(name)
             for name, of in (("n_best", "best"), ("count_sum", "docs"))}
    return parts.join(counts, "pair", "left").groupBy("row").agg(*total.values())


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the documents' tokens in a byte-level and a piece vocabulary correspond."""
    path = work_dir(spark, "alignment")
    align_documents(documents(spark, base_dir), tokenizer_path("byte_bpe_50k.json"),
                    tokenizer_path("piece_bpe_32k.model")).write.option("compression", "zstd").parquet(f"{path}/documents")
    aligned = spark.read.parquet(f"{path}/documents")
    pair_counts(aligned).write.parquet(f"{path}/pairs")
    sums = document_sums(aligned, spark.read.parquet(f"{path}/pairs"))
    return aligned.drop("pairs", "times").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
