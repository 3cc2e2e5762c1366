"""Movies whose audiences overlap most.

A movie's audience is the set of users who rated it. The overlap of two movies is counted
from each user's set of movies, inside tasks: users with short sets through shifted
comparisons of one flat array, users with long ones (a shared account may have rated the
whole catalog) through a matrix product. Tasks hand on counts per pair of movies, never a
row per user and pair, and those add up to at most catalog times catalog rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.common import bounded_broadcast, ship_by_value
from cinerank.sources.tables import materialize

#: Users with more movies than this are counted by matrix products.
LONG_SET = 64
#: Movies of this many (user, movie) pairs are counted at a time; bounds a task's memory.
PAIRS_AT_ONCE = 250_000
#: Cells of one dense block.
CELLS = 4_000_000
MAX_BROADCAST_MOVIES = 1_000_000

OVERLAP_SCHEMA = "movie_id bigint, other_id bigint, n bigint"


def _frame(ids: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"movie_id": ids[a], "other_id": ids[b], "n": n.astype(np.int64)})


def _short_sets(sets: list[np.ndarray]) -> pd.DataFrame:
    """Overlaps from short sorted sets: entries ``shift`` apart belong together while their user is the same."""
    ids, movie = np.unique(np.concatenate(sets), return_inverse=True)
    user = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    codes = []
    for shift in range(max(len(s) for s in sets)):
        same = user[shift:] == user[: len(user) - shift]
        codes.append(movie[: len(user) - shift][same] * len(ids) + movie[shift:][same])
    pairs, n = np.unique(np.concatenate(codes), return_counts=True)
    return _frame(ids, pairs // len(ids), pairs % len(ids), n)


def _long_sets(sets: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """Overlaps from long sorted sets, a block of movies against all later ones at a time."""
    ids = np.unique(np.concatenate(sets))
    step = max(1, CELLS // len(ids))
    for low in range(0, len(ids), step):
        high = min(low + step, len(ids))
        common = np.zeros((high - low, len(ids) - low), dtype=np.float32)
        for first in range(0, len(sets), step):
            part = sets[first : first + step]
            seen = np.zeros((len(part), len(ids)), dtype=np.float32)
            for row, movies in zip(seen, part, strict=True):
                row[np.searchsorted(ids, movies)] = 1
            common += seen[:, low:high].T @ seen[:, low:]
        a, b = np.nonzero(np.triu(common))
        yield _frame(ids, a + low, b + low, common[a, b])


def _overlaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes = batch["movies"].map(len)
        for long, group in batch["movies"].groupby(sizes > LONG_SET):
            for _, part in group.groupby(sizes[group.index].cumsum() // PAIRS_AT_ONCE):
                if long:
                    yield from _long_sets(list(part))
                else:
                    yield _short_sets(list(part))


def audience_overlaps(ratings: DataFrame) -> DataFrame:
    """Number of users who rated both movies: ``movie_id, other_id, n`` with movie_id <= other_id.

    A movie paired with itself carries the size of its audience. Repeated ratings count once.
    """
    spark = ratings.sparkSession
    sets = ratings.groupBy("user_id").agg(F.sort_array(F.collect_set("movie_id")).alias("movies"))
    # An explicit count keeps adaptive execution from merging these small but busy partitions.
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counted = sets.repartition(tasks, "user_id").select("movies").mapInPandas(_overlaps, OVERLAP_SCHEMA)
    return counted.groupBy("movie_id", "other_id").agg(F.sum("n").alias("n"))


def similar_movies(clean: DataFrame, supported: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other supported movies with the greatest share of common raters, for each supported movie.

    ``similarity`` is the number of users who rated both over the number who rated either;
    ties go to the smaller id, and movies without a common rater are left out.
    """
    titles = materialize(supported.select("movie_id", "title"), "similar_titles")
    rated = clean.select("user_id", "movie_id").join(
        bounded_broadcast(titles.select("movie_id"), MAX_BROADCAST_MOVIES), "movie_id", "left_semi"
    )
    overlaps = materialize(audience_overlaps(rated), "overlaps")
    sizes = overlaps.where("movie_id = other_id")
    own = bounded_broadcast(sizes.select("movie_id", F.col("n").alias("own")), MAX_BROADCAST_MOVIES)
    others = bounded_broadcast(
        sizes.join(titles, "movie_id").select(F.col("movie_id").alias("similar_movie_id"), "title", F.col("n").alias("other")),
        MAX_BROADCAST_MOVIES,
    )
    pairs = overlaps.where("movie_id < other_id")
    both = pairs.toDF("movie_id", "similar_movie_id", "n_common").union(pairs.select("other_id", "movie_id", "n"))
    scored = both.join(own, "movie_id").join(others, "similar_movie_id").withColumn(
        "similarity", F.col("n_common") / (F.col("own") + F.col("other") - F.col("n_common"))
    )
    order = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), "similar_movie_id")
    return scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "movie_id", "position", "similar_movie_id", "title", "n_common", "similarity"
    )


ship_by_value(__name__)
