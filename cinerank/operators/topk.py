"""Top-k movies per user from factor tables, as a block-partitioned matrix product.

Scoring every user against every candidate movie is a dense product, so pairs are
never materialised as rows. A task holds the candidate movies' vectors, and its users
stream past them: it scores ``chunk`` users at a time, masks the movies each has rated and
keeps the k best. A user's rated set is reduced to distinct movies first, so it is bounded
by the catalog even for a user who holds a large share of all ratings.

When the candidate movies number at most ``max_broadcast_movies``, their vectors are
broadcast once to every executor. A larger catalog does not pass through the driver: users
are dealt into ranges of ids, and the movies are sent to each range, where they are sorted
before its users. There are few ranges, as their number of users takes no memory in the task.

A task holds at most about ``movies_per_block`` movies. Only a catalog beyond that is dealt
into several blocks; a user then meets each of them, and the k best of every block are merged
per user with a window limit.

Movies are scored in falling order of their vectors' length, and a user is done once no
later movie can enter the list. Ties are broken by the smaller movie id, so results are a
total order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators.common import fits_rows, ship_by_value

TOP_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("position", T.IntegerType()),
])

TOP_ARROW = pa.schema([("user_id", pa.int64()), ("movie_id", pa.int64()), ("prediction", pa.float64()), ("position", pa.int32())])

#: Steps of the quantiles from which ranges of users are made.
RANGE_STEPS = 1000

#: Movies scored at a time; with ``chunk`` users, that bounds the scores a task holds.
SLAB_MOVIES = 256


def _block(col: str, n: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n)).cast("int")


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of numbers, one row each."""
    flat = np.concatenate([np.zeros(0), *[c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]])
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _entries(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of lists, and the row of each; null lists are empty."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    values = np.concatenate([np.zeros(0, np.int64), *[c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]])
    return np.repeat(np.arange(len(lengths)), lengths), values


class RankedCatalog:
    """Movie vectors in slabs of falling length, so that few of them need be scored.

    A score is at most the product of both vectors' lengths. Once that bound for the next
    slab lies below a user's k-th best score, no later movie can enter the user's list. Of the
    movies scored, only those that reach the k-th best score so far are looked at one by one.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, slab: int = SLAB_MOVIES):
        lengths = np.linalg.norm(vectors, axis=1)
        # Equal vectors stand in the order of their ids, so later ones lose the tie at once.
        order = np.lexsort((ids, -lengths))
        self.size, self.slab = len(ids), slab
        self.ids, self.lengths = ids[order], lengths[order]
        self.slabs = [np.ascontiguousarray(vectors[order[i:i + slab]].T) for i in range(0, len(ids), slab)]
        self.by_id = np.argsort(self.ids)

    def _places(self, row: np.ndarray, movie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and places of those ``movie`` ids that the catalog holds, in the order of places."""
        if self.size == 0:
            return row[:0], row[:0]
        place = self.by_id[np.minimum(np.searchsorted(self.ids, movie, sorter=self.by_id), self.size - 1)]
        known = self.ids[place] == movie
        order = np.argsort(place[known], kind="stable")
        return row[known][order], place[known][order]

    def best(self, users: np.ndarray, rated, k: int, decimals: int | None = None) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids and scores of each user's ``k`` best unrated movies, and how many scores that took.

        ``rated`` holds each user's rated movies, or None. Places without a movie have the score -inf.
        """
        lists = [np.zeros(0, np.int64) if r is None else np.asarray(r, np.int64) for r in rated]
        row = np.repeat(np.arange(len(lists)), [len(r) for r in lists])
        return self.best_unrated(users, row, np.concatenate([np.zeros(0, np.int64), *lists]), k, decimals)

    def best_unrated(self, users: np.ndarray, rated_row: np.ndarray, rated_id: np.ndarray, k: int,
                     decimals: int | None = None) -> tuple[np.ndarray, np.ndarray, int]:
        """The same, where the user in row ``rated_row[i]`` has rated ``rated_id[i]``."""
        top_ids = np.full((len(users), k), np.iinfo(np.int64).max)
        top_scores = np.full((len(users), k), -np.inf)
        rated_row, rated_place = self._places(rated_row, rated_id)
        lengths, n_scored, found, n_found = np.linalg.norm(users, axis=1), 0, [], 0
        # Lengths and products are rounded, so the bound gets a little room.
        unit = 0.0 if decimals is None else 10.0 ** -decimals
        for start, vectors in zip(range(0, self.size, self.slab), self.slabs):
            bound = lengths * self.lengths[start] * (1 + 1e-9) + 1e-9 + unit
            open_ = np.flatnonzero(bound >= top_scores[:, -1])
            if len(open_) == 0:
                break
            scores = users[open_] @ vectors
            n_scored += scores.size
            a, b = np.searchsorted(rated_place, (start, start + self.slab))
            at = np.searchsorted(open_, rated_row[a:b])
            still = at < len(open_)
            still[still] = open_[at[still]] == rated_row[a:b][still]
            scores[at[still], rated_place[a:b][still] - start] = -np.inf
            least = top_scores[open_, -1]
            new = np.isneginf(least)
            if new.any() and scores.shape[1] > k:
                least[new] = np.partition(scores[new], -k, axis=1)[:, -k]
            row, column = np.divmod(np.flatnonzero(scores >= (least - unit)[:, None]), scores.shape[1])
            score = scores[row, column]
            if decimals is not None:
                score = np.round(score, decimals)
            row, movie = open_[row], self.ids[start + column]
            last = top_scores[row, -1]
            enters = (score > last) | ((score == last) & (movie < top_ids[row, -1]) & np.isfinite(score))
            found.append((row[enters], movie[enters], score[enters]))
            n_found += len(found[-1][0])
            if new.any() or n_found > 8 * len(open_):
                _enter(top_ids, top_scores, found)
                found, n_found = [], 0
        if n_found:
            _enter(top_ids, top_scores, found)
        return top_ids, top_scores, n_scored


def _enter(top_ids: np.ndarray, top_scores: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> None:
    """Put ``found`` movies (row, id, score) into the lists of their rows, which keep their lengths."""
    row, movie, score = (np.concatenate(c) for c in zip(*found, strict=True))
    k, changed = top_ids.shape[1], np.unique(row)
    row = np.concatenate([np.repeat(changed, k), row])
    movie = np.concatenate([top_ids[changed].ravel(), movie])
    score = np.concatenate([top_scores[changed].ravel(), score])
    order = np.lexsort((movie, -score, row))
    first = np.searchsorted(row[order], changed)
    kept = order[first[:, None] + np.arange(k)]
    top_ids[changed], top_scores[changed] = movie[kept], score[kept]


def _ranked_rows(users: pa.Table, catalog: RankedCatalog, k: int, chunk: int, decimals: int | None) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(users) if catalog.size else 0, chunk):
        part = users.slice(start, chunk)
        ids, scores, _ = catalog.best_unrated(_vectors(part["uf"]), *_entries(part["rated"]), k, decimals)
        row, place = np.nonzero(np.isfinite(scores))
        columns = (part["user_id"].to_numpy()[row], ids[row, place], scores[row, place], (place + 1).astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], TOP_SCHEMA.fieldNames())


def _rated_lists(rated: DataFrame, partitions: int) -> DataFrame:
    """Each user's rated movies, dealt by user; ratings move once."""
    dealt = rated.select("user_id", "movie_id").repartition(partitions, "user_id")
    return dealt.groupBy("user_id").agg(F.collect_set("movie_id").alias("rated"))


def _top_k_broadcast(users: DataFrame, movies: DataFrame, rated: DataFrame | None, k: int, chunk: int,
                     users_per_task: int, decimals: int | None, arranged: bool) -> DataFrame:
    spark = users.sparkSession
    catalog = movies.select("movie_id", "features").toArrow()
    # Plain arrays, as a broadcast object of this module's class could only be read where the package is installed.
    table = spark.sparkContext.broadcast((catalog["movie_id"].to_numpy(), _vectors(catalog["features"])))
    n_users = users.count()
    n_parts = max(1, min(n_users, max(4 * spark.sparkContext.defaultParallelism, math.ceil(n_users / users_per_task))))
    u = users.select("user_id", F.col("features").alias("uf")).repartition(n_parts, "user_id")
    if rated is not None:
        u = u.join(_rated_lists(rated, n_parts), "user_id", "left")
    else:
        u = u.withColumn("rated", F.lit(None).cast("array<bigint>"))
    if arranged:
        # One row a user moves here, where a finished list would take k.
        u = u.repartitionByRange(n_parts, "user_id").sortWithinPartitions("user_id")

    def run(batches):
        catalog = RankedCatalog(*table.value)
        for part in batches:
            yield from _ranked_rows(pa.Table.from_batches([part]), catalog, k, chunk, decimals)

    return u.select("user_id", "uf", "rated").mapInArrow(run, TOP_SCHEMA).select(
        "user_id", "position", "movie_id", "prediction"
    )


def _user_ranges(users: DataFrame, users_per_block: int) -> tuple[Column, int]:
    """The number of each user's range of ids, and how many ranges there are."""
    steps = [i / RANGE_STEPS for i in range(1, RANGE_STEPS)]
    n_users, cuts = users.agg(F.count(F.lit(1)), F.percentile_approx("user_id", steps)).first()
    wanted = max(4 * users.sparkSession.sparkContext.defaultParallelism, math.ceil(n_users / users_per_block))
    n = max(1, min(n_users, wanted, RANGE_STEPS))
    bounds = sorted({cuts[i * RANGE_STEPS // n - 1] for i in range(1, n)})
    passed = F.filter(F.array(*[F.lit(b).cast("bigint") for b in bounds]), lambda b: b < F.col("user_id"))
    return (F.size(passed) if bounds else F.lit(0)), len(bounds) + 1


def _ranked_after_movies(k: int, chunk: int, decimals: int | None):
    """Rank the users of a partition against the movies that come before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        movies, catalog = [], None
        for batch in batches:
            n_movies = batch.num_rows - (pc.sum(batch["is_user"]).as_py() or 0)
            if n_movies:
                movies.append(batch.slice(0, n_movies).select(["movie_id", "features"]))
            if n_movies == batch.num_rows or not movies and catalog is None:
                continue
            if catalog is None:
                table = pa.Table.from_batches(movies)
                catalog = RankedCatalog(table["movie_id"].to_numpy(), _vectors(table["features"]))
                movies, table = [], None
            users = pa.Table.from_batches([batch.slice(n_movies)]).rename_columns({"features": "uf"})
            yield from _ranked_rows(users, catalog, k, chunk, decimals)

    return run


def _top_k_ranges(users: DataFrame, movies: DataFrame, rated: DataFrame | None, k: int, chunk: int, users_per_block: int,
                  movies_per_block: int, decimals: int | None, arranged: bool) -> DataFrame:
    user_range, n_ranges = _user_ranges(users, users_per_block)
    n_blocks = max(1, math.ceil(movies.count() / movies_per_block))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    u = users.select("user_id", "features")
    if rated is not None:
        u = u.repartition(n_ranges, "user_id").join(_rated_lists(rated, n_ranges), "user_id", "left")
    else:
        u = u.withColumn("rated", F.lit(None).cast("array<bigint>"))
    u = u.select("*", user_range.alias("range"), every(n_blocks).alias("block"), F.lit(True).alias("is_user"))
    m = movies.select("movie_id", "features", every(n_ranges).alias("range"), F.lit(False).alias("is_user"))
    rows = u.unionByName(m.withColumn("block", _block("movie_id", n_blocks)), allowMissingColumns=True)
    dealt = rows.repartitionById(n_ranges * n_blocks, F.col("range") * n_blocks + F.col("block"))
    top = dealt.sortWithinPartitions("is_user", "user_id").mapInArrow(_ranked_after_movies(k, chunk, decimals), TOP_SCHEMA)
    if n_blocks > 1:
        w = Window.partitionBy("user_id").orderBy(F.desc("prediction"), F.asc("movie_id"))
        top = top.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k)
        if arranged:
            top = top.repartitionByRange(n_ranges, "user_id").sortWithinPartitions("user_id", "position")
    return top.select("user_id", "position", "movie_id", "prediction")


def top_k_per_user(
    users: DataFrame,
    movies: DataFrame,
    rated: DataFrame | None = None,
    k: int = 25,
    users_per_block: int = 1_000_000,
    movies_per_block: int = 1_500_000,
    chunk: int = 1024,
    max_broadcast_movies: int = 200_000,
    decimals: int | None = None,
    arranged: bool = False,
) -> DataFrame:
    """The ``k`` highest-scoring movies per user: ``user_id, position, movie_id, prediction``.

    ``users`` holds ``user_id, features`` and ``movies`` holds ``movie_id, features``
    for the candidate movies only. Movies in ``rated`` (``user_id, movie_id``) are
    excluded for their user; pass None to keep rated movies. A user with fewer than
    ``k`` candidates gets fewer rows. With ``decimals``, scores are rounded before they are ranked.
    With ``arranged``, every partition holds a range of users, ordered by user and position.
    """
    if max_broadcast_movies and fits_rows(movies, max_broadcast_movies):
        return _top_k_broadcast(users, movies, rated, k, chunk, users_per_block, decimals, arranged)
    return _top_k_ranges(users, movies, rated, k, chunk, users_per_block, movies_per_block, decimals, arranged)


def unrated_pairs(
    users: DataFrame, movies: DataFrame, rated: DataFrame,
    users_per_block: int = 20_000, movies_per_block: int = 512,
) -> DataFrame:
    """Every (user, movie) pair of ``users`` x ``movies`` that is not in ``rated``.

    The output itself grows as users times movies. Each user meets the movies in lists of
    about ``movies_per_block``, and the pairs leave a task one by one, so none are gathered.
    """
    # Copies of a repeated movie go to different lists, as a list keeps an id once.
    copies = movies.groupBy("movie_id").count().select("movie_id", F.explode(F.sequence(F.lit(1).cast("bigint"), "count")).alias("copy"))
    n_lists = max(1, math.ceil(movies.count() / movies_per_block))
    lists = copies.groupBy("copy", _block("movie_id", n_lists).alias("list")).agg(F.collect_list("movie_id").alias("movies"))
    # An explicit number of partitions, as few small rows of users make many pairs.
    cores = users.sparkSession.sparkContext.defaultParallelism
    n_parts = max(4 * cores, math.ceil(users.count() / users_per_block))
    by_list = rated.select("user_id", "movie_id").distinct().groupBy("user_id", _block("movie_id", n_lists).alias("list")).agg(F.collect_list("movie_id").alias("movies"))
    seen = by_list.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("list", "movies"))).alias("rated"))
    own = users.select("user_id").repartition(n_parts, "user_id").join(seen.repartition(n_parts, "user_id"), "user_id", "left")
    # Most lists hold no movie that the user has rated, and go out as they are.
    rated_here = F.col("rated")[F.col("list")]
    unrated = F.when(rated_here.isNull(), F.col("movies")).otherwise(F.array_except("movies", rated_here))
    return own.crossJoin(F.broadcast(lists)).select("user_id", F.explode(unrated).alias("movie_id"))


ship_by_value(__name__)
