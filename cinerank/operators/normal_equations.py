"""Alternating least squares on ratings that stay where they are.

A user's vector solves ``(sum f f^T + lambda * n * I) x = sum r * f`` over the movies they
rated, f being a movie's vector; a movie's vector solves the same over its raters.

Ratings are dealt into blocks of users once and kept there, packed. In each iteration a block

1. receives the vectors of the movies rated in it, and of no others,
2. solves its users, some ten thousand at a time,
3. adds up, for each of its movies, what its users contribute to the movie's equation.

These partial sums meet by movie. A movie that holds a tenth of all ratings therefore
arrives as one row per block, never as its ratings. The rows' block numbers are also the
routes on which its new vector goes back. There are about as many blocks as cores, so what
an iteration moves follows from the number of movies, not from that of ratings. Sums are
taken in a fixed order, so reruns agree, and the number of blocks changes results only in
their last bits.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.common import ship_by_value
from cinerank.sources.tables import materialize

#: Ratings a partition holds at most, on average. Packed, each takes about 16 bytes.
PAIRS_PER_PARTITION = 16_000_000
BLOCKS_PER_PARTITION = 1
#: Ratings in a packed row, which are worked on at a time.
PACKED_PAIRS = 400_000
#: Iterations between written states; a lost executor repeats at most so many.
WRITE_EVERY = 5

PACKED = "block int, users binary, counts binary, movies binary, which binary, n binary, total binary"
ROUTED = "block int, movie_id long, features array<double>, first boolean"


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy()


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks()
    flat = column.flatten() if isinstance(column, pa.ListArray) else pa.concat_arrays([c.flatten() for c in column.chunks])
    return flat.to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(values, np.float64).ravel())


def equation_sums(vectors: np.ndarray, n: np.ndarray, total: np.ndarray, key: np.ndarray, n_keys: int) -> np.ndarray:
    """Per key: the upper triangle of ``sum n f f^T``, then ``sum total * f``, then ``sum n``."""
    rank = vectors.shape[1]
    add = lambda weights: np.bincount(key, weights, n_keys)
    columns = np.ascontiguousarray(vectors.T)
    weighted = columns * n
    products = [add(weighted[i] * columns[j]) for i in range(rank) for j in range(i, rank)]
    return np.stack([*products, *[add(total * c) for c in columns], add(n)], axis=1)


def solved(sums: np.ndarray, rank: int, lam: float) -> np.ndarray:
    """The vector of each row of ``equation_sums``."""
    upper = np.triu_indices(rank)
    gram = np.zeros((len(sums), rank, rank))
    gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = sums[:, : len(upper[0])]
    gram += (lam * sums[:, -1])[:, None, None] * np.eye(rank)
    return np.linalg.solve(gram, sums[:, -rank - 1 : -1, None])[:, :, 0]


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted ``keys`` begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def _packed_rows(block: np.ndarray, user: np.ndarray, movie: np.ndarray, n: np.ndarray, total: np.ndarray) -> Iterator[pa.RecordBatch]:
    order = np.argsort(block, kind="stable")
    block, user, movie, n, total = (c[order] for c in (block, user, movie, n, total))
    edges = [*_starts(block), len(block)]
    for a, b in zip(edges[:-1], edges[1:]):
        first = _starts(user[a:b])
        movies, which = np.unique(movie[a:b], return_inverse=True)
        counts = np.diff([*first, b - a])
        values = (user[a:b][first], counts.astype(np.int32), movies, which.astype(np.int32), n[a:b].astype(np.int32), total[a:b])
        columns = [pa.array([block[a]], pa.int32()), *[pa.array([v.tobytes()], pa.binary()) for v in values]]
        yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PACKED.split(", ")])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ratings that are sorted by user and movie, all of a user's in one row.

    Rows of the same user and movie are combined, so no user has more than there are movies.
    """
    held, size, limit = [], 0, PACKED_PAIRS
    for batch in batches:
        if batch.num_rows == 0:
            continue
        block, user, movie, rating = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        held.append((block, user, movie, np.ones(len(user)), rating))
        size += len(user)
        if size >= limit:
            rows = _combined(held)
            last = _starts(rows[1])[-1]
            if last:
                yield from _packed_rows(*[c[:last] for c in rows])
            held = [tuple(c[last:] for c in rows)]
            size = len(held[0][0])
            limit = max(PACKED_PAIRS, 2 * size)
    if held:
        yield from _packed_rows(*_combined(held))


def _combined(held: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    rows = [np.concatenate(c) for c in zip(*held, strict=True)]
    first = _starts(*rows[1:3])
    return [*[c[first] for c in rows[:3]], *[np.add.reduceat(c, first) for c in rows[3:]]]


def unpacked(packed: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each packed row: its users, their number of movies, its movies, and for every rating
    the place of its movie, how often it was given, and the sum of its values."""
    kinds = {"users": np.int64, "counts": np.int32, "movies": np.int64, "which": np.int32, "n": np.int32, "total": np.float64}
    for i in range(len(packed)):
        yield tuple(np.frombuffer(packed[name][i].as_buffer(), kind) for name, kind in kinds.items())


def _rated_movies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids in zip(batch["block"].to_numpy(), batch["movies"]):
            movies = np.frombuffer(ids.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(movies), block), pa.int32()), pa.array(movies)], ["block", "movie_id"])


def _block_step(rank: int, lam: float, give_users: bool):
    """The work of one block: its users' vectors, or its movies' partial sums."""

    def run(ratings: pa.Table, movies: pa.Table) -> pa.Table:
        known = _numbers(movies["movie_id"])
        order = np.argsort(known)
        known, features = known[order], _matrix(movies["features"], rank)[order] if len(known) else np.zeros((0, rank))
        sums = np.zeros((len(known), rank * (rank + 1) // 2 + rank + 1))
        ids, solutions = [np.zeros(0, np.int64)], [np.zeros((0, rank))]
        for users, counts, rated, which, n, total in unpacked(ratings) if len(known) else ():
            place = np.minimum(np.searchsorted(known, rated), len(known) - 1)
            user, n = np.repeat(np.arange(len(users)), counts), n.astype(np.float64)
            has_vector = known[place] == rated
            if not has_vector.all():
                keep = has_vector[which]
                user, which, n, total = user[keep], which[keep], n[keep], total[keep]
                met = np.bincount(user, minlength=len(users)) > 0
                users, user = users[met], (np.cumsum(met) - 1)[user]
            if len(users) == 0:
                continue
            vectors = solved(equation_sums(features[place[which]], n, total, user, len(users)), rank, lam)
            if give_users:
                ids.append(users)
                solutions.append(vectors)
            else:
                part = equation_sums(vectors[user], n, total, which, len(rated))
                sums[place[has_vector]] += part[has_vector]
        if give_users:
            return pa.table({"user_id": pa.array(np.concatenate(ids), pa.int64()), "features": _lists(np.concatenate(solutions))})
        block = ratings["block"][0].as_py() if len(ratings) else -1
        met = sums[:, -1] > 0
        return pa.table({"block": pa.array(np.full(met.sum(), block), pa.int32()), "movie_id": pa.array(known[met], pa.int64()), "sums": _lists(sums[met])})

    return run


def _movie_step(rank: int, lam: float):
    """Solve the movies of a partition from their partial sums, and send each vector back to
    every block that gave one."""
    width = rank * (rank + 1) // 2 + rank + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        parts = pa.Table.from_batches(held)
        movie, block = _numbers(parts["movie_id"]), _numbers(parts["block"])
        order = np.lexsort((block, movie))
        movie, block = movie[order], block[order]
        first = np.concatenate([[True], movie[1:] != movie[:-1]])
        sums = np.add.reduceat(_matrix(parts["sums"], width)[order], np.flatnonzero(first), axis=0)
        vectors = solved(sums, rank, lam)[np.cumsum(first) - 1]
        yield from pa.table({"block": block, "movie_id": movie, "features": _lists(vectors), "first": first}).to_batches(10_000)

    return run


def _even_blocks(spark: SparkSession, partitions: int, each: int) -> list[int]:
    """Block numbers of which every partition gets ``each`` when rows are dealt by them."""
    numbers = spark.range(64 * partitions * each, numPartitions=1).select(F.col("id").cast("int").alias("block"))
    dealt = numbers.groupBy(F.pmod(F.hash("block"), F.lit(partitions)).alias("partition")).agg(F.sort_array(F.collect_list("block")).alias("blocks"))
    found = [b for r in dealt.select(F.slice("blocks", 1, each).alias("blocks")).collect() for b in r["blocks"]]
    return sorted(found)


class RatingBlocks:
    """Ratings dealt into blocks of users, packed, kept in memory or on the executors' disks.

    ``least_blocks`` asks for more blocks than the work on ratings needs, where other rows meet them.
    """

    def __init__(self, ratings: DataFrame, rank: int, lam: float, least_blocks: int = 0):
        self.rank, self.lam = rank, lam
        spark = ratings.sparkSession
        cores = spark.sparkContext.defaultParallelism
        # Whole rounds of tasks, so that no core waits for the last ones.
        self.partitions = cores * max(1, math.ceil(ratings.count() / PAIRS_PER_PARTITION / cores))
        self.blocks = _even_blocks(spark, self.partitions, max(BLOCKS_PER_PARTITION, math.ceil(least_blocks / self.partitions)))
        rows = ratings.select(self.block_of("user_id").alias("block"), "user_id", "movie_id", F.col("rating").cast("double").alias("rating"))
        dealt = rows.repartition(self.partitions, "block").sortWithinPartitions("user_id", "movie_id", "rating")
        self.table = dealt.mapInArrow(_pack, PACKED).repartition(self.partitions, "block").persist()
        # The planner knows how a kept table is dealt only once it exists.
        self.table.count()

    def block_of(self, user_id: str) -> Column:
        return F.get(F.array(*[F.lit(b) for b in self.blocks]), F.pmod(F.xxhash64(user_id), F.lit(len(self.blocks))).cast("int"))

    def of_rank(self, rank: int, lam: float) -> RatingBlocks:
        """The same kept ratings for vectors of another length."""
        other = copy.copy(self)
        other.rank, other.lam = rank, lam
        return other

    def routes(self) -> DataFrame:
        """Each movie (block, movie_id) with the blocks in which it is rated."""
        return self.table.select("block", "movies").mapInArrow(_rated_movies, "block int, movie_id long").distinct()

    def routed(self, movies: DataFrame) -> DataFrame:
        """``movies`` (movie_id, features), each sent to the blocks in which it is rated."""
        return self.routes().join(movies.select("movie_id", F.col("features").cast("array<double>").alias("features")), "movie_id")

    def _with(self, movies: DataFrame, give_users: bool, schema: str) -> DataFrame:
        vectors = movies.select("block", "movie_id", "features").repartition(self.partitions, "block")
        step = _block_step(self.rank, self.lam, give_users)
        return self.table.groupBy("block").cogroup(vectors.groupBy("block")).applyInArrow(step, schema)

    def users(self, movies: DataFrame) -> DataFrame:
        """The vectors of all users who rated one of the routed ``movies``."""
        return self._with(movies, True, "user_id long, features array<double>")

    def next_movies(self, movies: DataFrame) -> DataFrame:
        """Solve the users against ``movies``, then the movies against them; routed again."""
        sums = self._with(movies, False, "block int, movie_id long, sums array<double>")
        return sums.repartition(self.partitions, "movie_id").mapInArrow(_movie_step(self.rank, self.lam), ROUTED)

    def iterated(self, movies: DataFrame, iterations: int) -> DataFrame:
        """Routed movie vectors after ``iterations``, written."""
        for i in range(1, iterations + 1):
            movies = self.next_movies(movies)
            if i % WRITE_EVERY == 0 or i == iterations:
                movies = materialize(movies, "als-movies")
        return movies


def solve_users(ratings: DataFrame, movies: DataFrame, rank: int, lam: float) -> DataFrame:
    """The vector (user_id, features) of every user who rated one of ``movies`` (movie_id, features)."""
    blocks = RatingBlocks(ratings, rank, lam)
    users = materialize(blocks.users(blocks.routed(movies)), "als-users")
    blocks.table.unpersist()
    return users


def seeded_vectors(ids: DataFrame, key: str, rank: int, seed: int) -> DataFrame:
    """Start vectors of unit length that depend on the seed and the id alone."""
    raw = [
        (F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.lit(j)), F.lit(1 << 30)).cast("double") / float(1 << 30))
        for j in range(rank)
    ]
    vec = F.array(*raw)
    norm = F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, v: acc + v * v))
    return ids.select(key).distinct().select(key, F.transform(vec, lambda v: v / norm).alias("features"))


def train(ratings: DataFrame, rank: int = 4, lam: float = 0.1, iterations: int = 10, seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """Vectors of all users and movies of ``ratings`` (user_id, movie_id, rating; repeats count).

    The user vectors solve their equations against the returned movie vectors.
    """
    blocks = RatingBlocks(ratings, rank, lam)
    sides = train_on(blocks, iterations, seed)
    blocks.table.unpersist()
    return sides


def train_on(blocks: RatingBlocks, iterations: int = 10, seed: int = 5) -> tuple[DataFrame, DataFrame]:
    """The same from ratings that are dealt already, and stay kept."""
    movies = blocks.iterated(blocks.routed(seeded_vectors(blocks.routes(), "movie_id", blocks.rank, seed)), iterations)
    users = materialize(blocks.users(movies), "als-users")
    return users, movies.where("first").select("movie_id", "features")


def train_from(ratings: DataFrame, movies: DataFrame, rank: int, lam: float = 0.1, iterations: int = 10) -> tuple[DataFrame, DataFrame]:
    """The user and the movie vectors of the last of ``iterations`` that begin at ``movies``."""
    blocks = RatingBlocks(ratings, rank, lam)
    before = blocks.iterated(blocks.routed(movies), iterations - 1)
    users = materialize(blocks.users(before), "als-users")
    after = blocks.iterated(before, 1)
    blocks.table.unpersist()
    return users, after.where("first").select("movie_id", "features")


ship_by_value(__name__)
