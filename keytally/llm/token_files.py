"""Token ids in Parquet files that can be read in part.

Each row is a document: doc_id, the number of its tokens, its place among the tokens of
its file, and the ids as a list column.  Rows are in ascending doc_id order within and
across files, so the page indexes that Parquet keeps let a reader fetch some documents
without the rest, and reading only lengths never touches the ids.  Row groups and pages
are small enough for that.  Ids are dictionary-encoded while few are distinct, else
delta-encoded; both read back the same.

Defined results for odd input: a null text is empty and has the end id only; rows that
repeat a doc_id stand next to each other, ordered by text; rows without doc_id come
first; an empty table gives no rows; columns other than doc_id and text are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytally.llm.common import documents, in_slices, text_or_empty, tokenizer_path
from keytally.llm.encoder import load_encoder
from keytally.session import work_dir

END_ID = 1
ROW_GROUP_BYTES, PAGE_BYTES, PAGE_ROWS = 32 << 20, 256 << 10, 1000
FILE = "part int, doc_id long, part_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      encoding: str = "dictionary") -> None:
    """Encode every document, add ``end_id`` and write the ids below ``path``.

    ``encoding`` is "dictionary" (with delta encoding where the dictionary grows too
    large) or "delta".
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding: {encoding}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in in_slices(x.as_py() for x in batch["text"]):
                found = [encoder.encode(text) + end for text in texts]
                counts = np.array([len(ids) // 4 for ids in found])
                ends = np.cumsum(counts)
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                               np.frombuffer(b"".join(found), "<i4"))
                yield pa.record_batch({"part": pa.array(np.full(len(texts), part), pa.int32()),
                                       "doc_id": batch["doc_id"].slice(first, len(texts)),
                                       "part_start": start + ends - counts, "n_tokens": counts, "ids": ids})
                start += int(ends[-1])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(encode, FILE)
     .write.option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows below ``path``; filters on doc_id and chosen columns limit what is read."""
    return spark.read.schema(FILE).parquet(path)


def token_starts(files: DataFrame) -> DataFrame:
    """Per file part: the number of tokens in the parts before it."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
            .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("tokens_before")))


def token_checksums(files: DataFrame) -> DataFrame:
    """Per document: its first token's place among all, its tokens and their checksum."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.values.to_numpy()) for ids in batch["ids"]]
            counts = [len(ids.values) for ids in batch["ids"]]
            yield pa.record_batch({"part": batch["part"], "doc_id": batch["doc_id"], "part_start": batch["part_start"],
                                   "n_tokens": pa.array(counts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())})

    checked = files.select("part", "doc_id", "part_start", "ids").mapInArrow(
        check, "part int, doc_id long, part_start long, n_tokens long, ids_crc32 long")
    return checked.join(token_starts(files), "part").select(
        "doc_id", (F.col("tokens_before") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' token files and describe each document as read back from them."""
    path = work_dir(spark, "tokens")
    write_token_files(documents(spark, base_dir), path, tokenizer_path("word_bpe_49k.json"))
    return token_checksums(read_token_files(spark, path))
