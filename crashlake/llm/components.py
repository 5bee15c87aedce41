"""Connected components of a graph given as pairs, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.steps import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, from pairs ``a``, ``b`` of longs.

    Returns ``node`` and ``component`` for every node that isn't the smallest
    of its component. Each round links neighbours of a node to its smallest
    neighbour; the number of rounds grows with the logarithm of the size. It
    ends when each node has either one neighbour, a smaller one, or only larger
    ones. Results used twice are stored in the shared folder, which also
    lets Spark split hot nodes in its joins.
    """
    links = stored(_ordered(links).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("uses")))
        if least.where("least < a AND uses > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        near = least.select("a", F.least("a", "least").alias("least"))
        links = stored(_ordered(both.where("a < b").join(near, "a").select("b", "least")))
        least = stored(links.groupBy("a").agg(F.min("b").alias("least")))
        links = stored(_ordered(links.join(least, "a").select("b", "least").union(least)).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Pairs of different nodes, the larger node first."""
    a, b = (F.col(f"`{c}`") for c in links.columns)
    return links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b")
