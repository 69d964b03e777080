"""Generating keyed records at any size, on the executors."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keytally.operators.common import bounded_broadcast
from keytally.schemas import PAYLOAD_TIME_FORMAT
from keytally.session import work_dir


def with_sorted_position(values: DataFrame, col: str, out: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Number the distinct rows of ``values`` 0, 1, 2, ... in ``col`` order.

    A window ordered over the whole input would run in one task.  Instead
    the values are range-partitioned, numbered inside each partition, and
    shifted by the sizes of the partitions before them; those sizes are one
    row per partition.  The ranges come from a sample, so they are written to
    the checkpoint folder once and both steps read the same ones.
    """
    spark = values.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (values.repartitionByRange(n, F.col(col))
              .withColumn("_pid", F.spark_partition_id()))
    work_dir(spark)  # sets the checkpoint folder where there is none
    ranged = ranged.checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.withColumn(
        "_start", F.coalesce(F.sum("_size").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(bounded_broadcast(starts.select("_pid", "_start")), on="_pid")
            .withColumn(out, (F.col("_start") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_start"))


def uniform_int(seed: int, low: int, high: int, *cols) -> F.Column:
    """A seeded uniform integer in ``[low, high]`` from the row's identity.

    A hash of seed and row identity, not ``rand``, so the value is the same
    whatever the partitioning or the order rows are produced in.
    """
    span = high - low + 1
    return (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(span)) + F.lit(low)).cast("bigint")


def generate_records(keys: DataFrame, rounds: int, start: datetime, interval_seconds: int,
                     low: int = 1, high: int = 10, seed: int = 0,
                     first_round: int = 0) -> DataFrame:
    """One record per key and round: ``key``, ``partition`` (the key's
    position in UTF-8 byte order), ``offset`` (the round), ``arrival_ts``,
    ``ts`` and a seeded uniform ``val`` in ``[low, high]``.

    ``keys`` has a ``key`` column; nulls and repeats are dropped.  Rounds
    come from a generator on each key row, so the work spreads with the keys.
    """
    distinct = keys.select(F.col("key").cast("string")).filter(F.col("key").isNotNull()).distinct()
    positioned = with_sorted_position(distinct, "key", "partition")
    step = F.make_dt_interval(secs=F.lit(interval_seconds))
    rows = positioned.withColumn(
        "offset", F.explode(F.sequence(F.lit(first_round).cast("bigint"),
                                       F.lit(first_round + rounds - 1).cast("bigint"))))
    arrival = F.lit(start).cast("timestamp") + step * F.col("offset")
    return rows.select(
        "key", "partition", "offset", arrival.alias("arrival_ts"),
        F.date_format(arrival, PAYLOAD_TIME_FORMAT).alias("ts"),
        uniform_int(seed, low, high, F.col("partition"), F.col("offset")).alias("val"))


def generate_record_stream(keys: DataFrame, start: datetime, interval_seconds: int,
                           low: int = 1, high: int = 10, seed: int = 0,
                           num_partitions: int | None = None) -> DataFrame:
    """The records of ``generate_records`` as an endless stream, one round per
    micro-batch.

    A ``rate-micro-batch`` source emits exactly as many rows per batch as
    there are keys; row ``id`` is round ``id div n`` of the key at position
    ``id mod n``, matched to the numbered keys by an equi-join on position.
    The values equal those of the table form for the same seed.
    """
    spark = keys.sparkSession
    distinct = keys.select(F.col("key").cast("string")).filter(F.col("key").isNotNull()).distinct()
    positioned = with_sorted_position(distinct, "key", "partition").persist()
    n = positioned.count()
    if n == 0:
        raise ValueError("no keys to generate records for")
    reader = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", n)
              .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism))
    ticks = reader.load().select(
        (F.col("value") % F.lit(n)).cast("int").alias("partition"),
        (F.col("value") / F.lit(n)).cast("bigint").alias("offset"))
    step = F.make_dt_interval(secs=F.lit(interval_seconds))
    arrival = F.lit(start).cast("timestamp") + step * F.col("offset")
    return ticks.join(bounded_broadcast(positioned), on="partition", how="inner").select(
        "key", "partition", "offset", arrival.alias("arrival_ts"),
        F.date_format(arrival, PAYLOAD_TIME_FORMAT).alias("ts"),
        uniform_int(seed, low, high, F.col("partition"), F.col("offset")).alias("val"))
