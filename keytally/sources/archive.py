"""Parquet archives of topics and the job tables that sit beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.schemas import MESSAGE_SCHEMA, POSITION


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_messages(spark: SparkSession, base_dir: str, name: str = "topic_messages",
                  topics: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Read an archive of messages, optionally only some topics.

    The topic filter is a plain predicate, so it reaches the Parquet scan as a
    pushed filter and row groups of other topics are skipped.

    ``partitions`` deals the rows out to that many tasks, which helps where a few
    row groups hold a small archive; a large one is better read as it lies.
    """
    df = read_table(spark, base_dir, name)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df.repartition(partitions) if partitions else df


def read_message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None,
                        schema=MESSAGE_SCHEMA, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read archived message files in ``folder`` as a stream.

    ``file_glob`` picks files inside the folder (a file stream source needs a
    folder, not a file).  Each file is read once; ``max_files_per_trigger`` or
    ``max_bytes_per_trigger`` (whole files, at least one) bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(folder)


def dedupe_messages(messages: DataFrame, position=tuple(POSITION),
                    identical_copies: bool = True) -> DataFrame:
    """Keep one row per message position.

    An archive replay stores a message twice with identical columns, so any
    copy serves.  Producer retries repeat key and value at another offset and
    are different messages; they are kept.

    With ``identical_copies`` (the archive's promise) this is a plain
    ``distinct``: a hash aggregate on the row itself that drops local copies
    before the shuffle.  Otherwise the first row per position is kept, which
    needs a sort-based aggregate.
    """
    if identical_copies:
        return messages.distinct()
    return messages.dropDuplicates(list(position))
