"""Byte-pair encoding and decoding of documents of any length.

Most texts are encoded in one piece.  A text longer than ``piece_chars`` is cut into
pieces, which all tasks encode in parallel, and the pieces' ids are joined like a tree:
neighbours first, then their results.  A cut may split a token, so at each join the
text around it is encoded again, in a window that grows until its first and last tokens
are those that both sides already have.  From there on each side was right.

Defined results for odd input: a null text is empty and has no ids; rows that repeat a
doc_id are encoded each for itself; an empty table gives an empty result; columns other
than doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import documents, in_slices, text_or_empty, tokenizer_path
from keytally.llm.encoder import Encoder, load_encoder

PIECE_CHARS = 1 << 18
#: Tokens on each side of a join that are encoded again at first, and that must agree.
JOIN_TOKENS, AGREE = 32, 8


def _splits_letter(data: bytes) -> bool:
    """Whether bytes begin inside a character."""
    return bool(data) and 0x80 <= data[0] < 0xC0


def join_ids(left: np.ndarray, right: np.ndarray, encoder: Encoder) -> np.ndarray:
    """Ids of a text from those of its two halves."""
    if not len(left) or not len(right):
        return np.concatenate([left, right])
    table = encoder.token_bytes()
    a = b = JOIN_TOKENS
    while True:
        a, b = min(a, len(left)), min(b, len(right))
        before, after = left[len(left) - a:], right[:b]
        text = b"".join(table[i] for i in np.concatenate([before, after]).tolist())
        following = table[right[b]] if b < len(right) else b""
        if a < len(left) and _splits_letter(text):
            a += 1
            continue
        if _splits_letter(following):
            b += 1
            continue
        again = np.frombuffer(encoder.encode(text.decode("utf-8")), "<u4")
        left_agrees = a == len(left) or np.array_equal(again[:AGREE], before[:AGREE])
        right_agrees = b == len(right) or np.array_equal(again[-AGREE:], after[-AGREE:])
        if left_agrees and right_agrees:
            return np.concatenate([left[:len(left) - a], again, right[b:]])
        a, b = a if left_agrees else 2 * a, b if right_agrees else 2 * b


def join_tree(pieces: list[np.ndarray], encoder: Encoder) -> np.ndarray:
    """Ids of a text from those of its pieces in order."""
    while len(pieces) > 1:
        pairs = [join_ids(a, b, encoder) for a, b in zip(pieces[::2], pieces[1::2])]
        pieces = pairs + pieces[len(pieces) // 2 * 2:]
    return pieces[0]


def encode_documents(docs: DataFrame, tokenizer: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """One row per document: doc_id and ids, as little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path of a byte-level vocabulary, readable by every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            others = batch.drop_columns(["text"])
            for first, part in in_slices(x.as_py() for x in batch["text"]):
                rows = others.slice(first, len(part))
                yield pa.record_batch([*rows.columns, pa.array(map(encoder.encode, part), pa.binary())],
                                      [*rows.schema.names, "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"]
                for i in range(0, len(text), piece_chars):
                    yield pa.record_batch({"doc_id": pa.array([row["doc_id"]], pa.int64()), "text_key": [row["text_key"]],
                                           "piece": [i // piece_chars], "text": [text[i:i + piece_chars]]})

    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("piece")
        ids = join_tree([np.frombuffer(x.as_py(), "<u4") for x in rows["ids"]], load_encoder(tokenizer))
        return pa.table({"doc_id": rows["doc_id"].slice(0, 1), "ids": pa.array([ids.tobytes()], pa.binary())})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    is_long = F.length("text") > piece_chars
    whole = texts.filter(~is_long).mapInArrow(encode, "doc_id long, ids binary")
    # Rows that repeat a long text are told apart by their place in the table.
    keyed = texts.filter(is_long).withColumn("text_key", F.monotonically_increasing_id())
    pieces = (keyed.select("doc_id", "text_key", "text")
              .mapInArrow(cut, "doc_id long, text_key long, piece long, text string")
              .repartition("text_key", "piece")
              .mapInArrow(encode, "doc_id long, text_key long, piece long, ids binary"))
    return whole.union(pieces.groupBy("text_key").applyInArrow(join, "doc_id long, ids binary"))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text of each row's ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            for first, part in in_slices(x.as_py() for x in batch["ids"]):
                rows = batch.slice(first, len(part))
                yield pa.record_batch({"doc_id": rows["doc_id"], "ids": rows["ids"],
                                       "text": pa.array(map(encoder.decode, part), pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def round_trip_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's ids and of the text they decode to."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(documents(spark, base_dir), tokenizer), tokenizer)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
