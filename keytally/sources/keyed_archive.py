"""An archive laid out for lookups by key.

Messages are sorted by topic and key, so a key's history lies in few row groups; the groups'
key ranges and Bloom filters let a reader skip all others.  Row groups are small, as a lookup
reads whole ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.schemas import POSITION
from keytally.sources.archive import dedupe_messages

ROW_GROUP_BYTES = 8 << 20
ORDER = ["topic", "key", "partition", "offset"]


def write_by_key(messages: DataFrame, path: str) -> None:
    """Write every message once, sorted by topic and key.

    Files are cut by position too, so a key with many messages spreads over several.
    """
    (dedupe_messages(messages, POSITION).repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.bloom.filter.enabled#key", "true")
     .parquet(path))


def read_key(spark: SparkSession, path: str, topic: str, key: str) -> DataFrame:
    """The messages of one key, compared as UTF-8 bytes."""
    return spark.read.parquet(path).filter((F.col("topic") == topic) & (F.col("key") == F.lit(key.encode())))
