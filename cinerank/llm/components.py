"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.tables import written


def _lowest(links: DataFrame, node: str, other: str) -> DataFrame:
    return links.groupBy(F.col(node).alias("node")).agg(F.min(other).alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not its component's
    smallest node; ``component`` is that smallest node.

    Each round links every node's larger neighbours to its smallest neighbour, then its
    smaller neighbours too, until all links of a component meet in its smallest node. The
    links only ever shrink, and the rounds grow with the logarithm of the longest chain.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = written(links.where(F.col("a") != F.col("b")).select(high, low).distinct(), "links")
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = seen
        both = links.union(links.select("b", "a"))
        large = both.join(_lowest(both, "a", "b"), F.col("a") == F.col("node")).where(F.col("b") > F.col("a"))
        large = large.select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        small = large.join(_lowest(large, "a", "b"), F.col("a") == F.col("node"))
        ends = F.explode(F.array("a", "b")).alias("a")
        links = written(small.select(ends, F.col("low").alias("b")).where(F.col("a") != F.col("b")).distinct(), "links")
