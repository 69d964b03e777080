"""Connected components of a graph given as links, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytally.llm.common import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    joined = links.join(least, "high")
    return (joined.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(joined.select("high", "least")).filter("high > low").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the smallest node reachable) for every linked node.

    ``links`` has two columns of numbers, in either order; links of a node to itself
    are ignored.  Alternates two star operations until every node points at the
    smallest of its component: about the logarithm of the longest chain in rounds, each
    written to the checkpoint folder.  No round makes more links than there were.
    """
    a, b = links.columns
    links = checkpointed(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                         .filter("high > low").distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())

    before = state(links)
    while before[0]:
        links = checkpointed(_small_star(_large_star(links)))
        after = state(links)
        if after == before:
            break
        before = after
    least = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.toDF("node", "component").union(least)
