"""Train, validation and test splits of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.split import BUCKETS, part_of, split_bucket

THREE_WAY = (("train", 0.6), ("validation", 0.2), ("test", 0.2))
HOLDOUT = (("train", 0.7), ("test", 0.3))


def _cuts(weights) -> tuple[list[tuple[str, int]], str]:
    total = sum(w for _, w in weights)
    cuts, acc = [], 0.0
    for name, w in weights[:-1]:
        acc += w
        cuts.append((name, int(round(acc / total * BUCKETS))))
    return cuts, weights[-1][0]


def split_by_hash(ratings: DataFrame, weights=THREE_WAY, seed: int = 0) -> DataFrame:
    """Add ``part`` from the MD5 bucket of (seed, user, movie): a narrow, shuffle-free split
    that does not depend on row order or partitioning."""
    cuts, last = _cuts(weights)
    bucket = split_bucket(F.col("user_id"), F.col("movie_id"), seed)
    return ratings.withColumn("part", part_of(bucket, cuts, last))


def split_random(ratings: DataFrame, weights=THREE_WAY, seed: int = 0) -> DataFrame:
    """Add ``part`` chosen independently per row with the weights' probabilities.

    Uses Spark's seeded ``rand``; membership may change with partitioning, but every
    row appears exactly once. The draw is made once per row, in its own column, and
    every branch compares that one value: a ``rand`` repeated inside a CASE would be
    evaluated only for the rows reaching its branch, shifting its random stream.
    """
    total = sum(w for _, w in weights)
    u = F.col("_draw")
    expr, acc = None, 0.0
    for name, w in weights[:-1]:
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    drawn = ratings.withColumn("_draw", F.rand(seed))
    return drawn.withColumn("part", expr.otherwise(F.lit(weights[-1][0]))).drop("_draw")
