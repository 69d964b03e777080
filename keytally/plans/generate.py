"""Generating records from the keys seen in the archive."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.operators import generate as gen
from keytally.session import use_utc
from keytally.sources.archive import read_messages

START = datetime(2026, 2, 2, tzinfo=timezone.utc)


def archive_keys(spark: SparkSession, base_dir: str, topics=None) -> DataFrame:
    use_utc(spark)
    return read_messages(spark, base_dir, topics=topics).select(
        F.col("key").cast("string").alias("key"))


def generate_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """200 rounds of records, one per archive key, 30 seconds apart, values
    1 to 10 from seed 11."""
    return gen.generate_records(archive_keys(spark, base_dir), rounds=200, start=START,
                                interval_seconds=30, low=1, high=10, seed=11)
