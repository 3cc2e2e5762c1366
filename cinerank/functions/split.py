"""Deterministic split buckets.

A rating's bucket is the first 8 hex digits of the MD5 of ``seed:user_id:movie_id``
(decimal text joined by colons) read as an unsigned integer, modulo 10000. It
depends only on the user, the movie and the seed, so repeated rows and re-ratings
of one pair land in the same part, whatever the row order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def split_bucket(user_id: Column, movie_id: Column, seed: int = 0) -> Column:
    key = F.concat_ws(":", F.lit(str(seed)), user_id.cast("string"), movie_id.cast("string"))
    head = F.substring(F.md5(key), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(BUCKETS)).cast("int")


def part_of(bucket: Column, cuts: list[tuple[str, int]], last: str) -> Column:
    """Name the part of a bucket: the first ``(name, cut)`` with ``bucket < cut``, else ``last``."""
    expr = None
    for name, cut in cuts:
        expr = F.when(bucket < cut, F.lit(name)) if expr is None else expr.when(bucket < cut, F.lit(name))
    return expr.otherwise(F.lit(last))
