"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.session import work_dir

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
WHITESPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents table of a folder of tables."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labels table of a folder of tables."""
    return spark.read.parquet(f"{base_dir}/labels.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def without_spaces(text: Column) -> Column:
    """``text`` without its white space."""
    for space in WHITESPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def keep_rows(docs: DataFrame, staying: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``staying`` names by doc_id and text_hash, once each.

    Texts are shuffled by doc_id, so a group of copies is spread over all tasks.
    """
    unused = "_" * max(map(len, docs.columns))  # longer with a name behind it than any column
    keys = [f"{unused}doc_id", f"{unused}text_hash"]
    named = F.coalesce("doc_id", F.lit(-1))
    rows = docs.withColumns({keys[0]: named, keys[1]: F.xxhash64(text_or_empty())})
    return (rows.join(staying.select(named.alias(keys[0]), F.col("text_hash").alias(keys[1])), keys, "left_semi")
            .dropDuplicates(keys).select(*[F.col(f"`{c}`") for c in docs.columns]))


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and read it from there."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(work_dir(df.sparkSession, "corpus"))
    return df.checkpoint()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_slices(texts: Iterable[bytes | str | None], limit: int = 2_000_000
              ) -> Iterator[tuple[int, list]]:
    """Yield ``(first index, texts)`` slices of about ``limit`` characters each, so
    that the memory a task needs does not depend on how many texts a batch holds."""
    first, part, size = 0, [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= limit:
            yield first, part
            first, part, size = first + len(part), [], 0
    if part:
        yield first, part
