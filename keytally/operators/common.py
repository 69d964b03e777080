"""Small plan helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup table that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count runs before the join is planned, so a lookup side that turns out
    larger than expected falls back to a shuffled join instead of flooding
    every executor.  The side is persisted first, so the count's work is not
    repeated by the join (a lost block is simply recomputed).
    """
    small = df.persist()
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small


def with_previous(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str],
                  value_cols: Sequence[str], block_size: int = 1_000_000) -> DataFrame:
    """Add ``prev_<c>`` for each value column: the value of the row before,
    within ``partition_cols`` ordered by ``order_cols``.

    A plain window over a whole topic partition would sort every message of
    that partition in one task.  Here rows are cut into blocks of
    ``block_size`` along the first (integral) order column, the lag runs
    inside each block, and the first row of a block takes the last row of the
    nearest non-empty block before it.  Block summaries are one row per block,
    so the second window is small whatever the data size.
    """
    lead_col = order_cols[0]
    block = F.floor(F.col(lead_col) / F.lit(block_size)).cast("bigint")
    blocked = df.withColumn("_block", block)
    part = list(partition_cols)
    order = [F.col(c) for c in order_cols]
    in_block = Window.partitionBy(*part, "_block").orderBy(*order)
    lagged = blocked
    for c in value_cols:
        lagged = lagged.withColumn(f"prev_{c}", F.lag(c).over(in_block))
    lagged = lagged.withColumn("_first", F.row_number().over(in_block) == 1)
    last = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*order))
    tails = blocked.groupBy(*part, "_block").agg(last.alias("_last"))
    prev_block = Window.partitionBy(*part).orderBy("_block")
    tails = tails.withColumn("_carry", F.lag("_last").over(prev_block)).drop("_last")
    joined = lagged.join(tails, on=part + ["_block"], how="left")
    for c in value_cols:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_first"), F.col("_carry")[c]).otherwise(F.col(f"prev_{c}")))
    return joined.drop("_block", "_first", "_carry")


def with_running_best(df: DataFrame, partition_cols: Sequence[str], at: str, value: str, out: str,
                      largest: bool = False, before_only: bool = False,
                      outline: DataFrame | None = None, block_size: int = 1_000_000) -> DataFrame:
    """Add ``out``: the smallest (or ``largest``) ``value`` among the rows of the
    same ``partition_cols`` up to this row's ``at``, or only before it with
    ``before_only``.  Null values are passed over.

    Rows are cut into blocks of ``block_size`` along ``at``, as in ``with_previous``, so
    no task sorts a whole partition.  ``outline`` may give the same blocks and values
    more cheaply than ``df`` does; it is what the results of earlier blocks come from.
    """
    best, pick = (F.max, F.greatest) if largest else (F.min, F.least)
    part = list(partition_cols)
    block = F.floor(F.col(at) / F.lit(block_size)).cast("bigint")
    upto = Window.partitionBy(*part, "_block").orderBy(at).rangeBetween(
        Window.unboundedPreceding, -1 if before_only else Window.currentRow)
    inside = df.withColumn("_block", block).withColumn("_inside", best(value).over(upto))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ((df if outline is None else outline).groupBy(*part, block.alias("_block"))
               .agg(best(value).alias("_best"))
               .select(*part, "_block", best("_best").over(earlier).alias("_carried")))
    return (inside.join(carried, on=part + ["_block"], how="left")
            .withColumn(out, pick("_inside", "_carried")).drop("_block", "_inside", "_carried"))
