"""Approximate answers with stated error: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# HyperLogLog++ relative standard deviation: 1 %, so a 5 % bound is five
# standard deviations away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: Column, rsd: float = DISTINCT_RSD) -> Column:
    """Estimated number of distinct non-null values, from a mergeable sketch."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: Column, quantiles: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of estimated quantiles, each a value present in the group."""
    return F.percentile_approx(col, list(quantiles), accuracy)


def heavy_hitters(records: DataFrame, group: Sequence[str], share: float = 0.01) -> DataFrame:
    """Keys carrying more than ``share`` of their group's records, with counts.

    Counts per key are partial aggregates (one row per key and task before
    the shuffle), so they are exact and skew-safe.  The group totals add up the
    same counts, whose shuffle Spark reuses, so the records are read once; being
    few, the totals are broadcast when their size is known at run time.

    Records without a key count in the totals but are no key: their count is kept
    negative, as a filter on the key would differ between the two uses of the counts.
    """
    counts = records.groupBy(*group, "key").agg(
        F.sum(F.when(F.col("key").isNull(), -1).otherwise(1)).alias("est_count"))
    totals = counts.groupBy(*group).agg(F.sum(F.abs("est_count")).alias("_n"))
    return (counts.join(totals, on=list(group), how="inner")
            .filter(F.col("est_count") > F.lit(share) * F.col("_n")).drop("_n"))
