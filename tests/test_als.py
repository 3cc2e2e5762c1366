"""Alternating least squares: exact half steps against numpy, and laws of real fits."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import als as A
from cinerank.operators import normal_equations as NE
from cinerank.operators import scoring as S
from cinerank.operators.splits import THREE_WAY, split_by_hash


def _solve_users(ratings, movie_vecs, lam):
    out = {}
    for u in sorted({r[0] for r in ratings}):
        rows = [(m, r) for uu, m, r in ratings if uu == u and m in movie_vecs]
        Y = np.array([movie_vecs[m] for m, _ in rows])
        b = sum(r * movie_vecs[m] for m, r in rows)
        out[u] = np.linalg.solve(Y.T @ Y + lam * len(rows) * np.eye(Y.shape[1]), b)
    return out


def _small(spark):
    rng = np.random.default_rng(7)
    ratings = [(int(u), int(m), float(rng.integers(1, 11)) / 2) for u in range(12) for m in range(9) if rng.random() < 0.6]
    ratings += ratings[:5]  # repeated rows count twice
    movie_vecs = {m: rng.normal(size=3) for m in range(9)}
    return ratings, movie_vecs


def _vectors(table, key):
    return {r[key]: np.array(r["features"], dtype=np.float64) for r in table.collect()}


def _tables(spark):
    ratings, movie_vecs = _small(spark)
    df = spark.createDataFrame(ratings, "user_id bigint, movie_id bigint, rating double")
    fixed = spark.createDataFrame([(m, [float(x) for x in v]) for m, v in movie_vecs.items()], "movie_id bigint, features array<double>")
    return ratings, movie_vecs, df, fixed


def test_half_step_equals_numpy(spark):
    ratings, movie_vecs, df, fixed = _tables(spark)
    for known in (movie_vecs, {m: v for m, v in movie_vecs.items() if m > 3}):
        got = _vectors(NE.solve_users(df, fixed.where(F.col("movie_id").isin(list(known))), 3, 0.1), "user_id")
        want = _solve_users([r for r in ratings if r[1] in known], known, 0.1)
        assert set(got) == set(want)
        assert all(np.allclose(got[u], want[u], rtol=1e-10, atol=1e-12) for u in want)


def test_iterations_from_start_equal_numpy(spark):
    ratings, m_vecs, df, fixed = _tables(spark)
    users, movies = NE.train_from(df, fixed, 3, 0.1, 3)
    for _ in range(3):
        u_vecs = _solve_users(ratings, m_vecs, 0.1)
        m_vecs = _solve_users([(m, u, r) for u, m, r in ratings], u_vecs, 0.1)
    for got, want in ((_vectors(movies, "movie_id"), m_vecs), (_vectors(users, "user_id"), u_vecs)):
        assert set(got) == set(want)
        assert all(np.allclose(got[i], want[i], rtol=1e-8, atol=1e-10) for i in want)


def _h(*parts):
    return int(hashlib.md5(":".join(str(p) for p in parts).encode()).hexdigest()[:8], 16)


def _planted(spark):
    # Low-rank ratings made up for the test: rating = 3 + sum_j g(u, j) * g(i, j) on a 40% sample.
    def g(side, i, j):
        return (_h(side, i, j) % 1000) / 500 - 1

    rows = [(u, i, 3 + sum(g("u", u, j) * g("i", i, j) for j in range(3)))
            for u in range(300) for i in range(200) if _h("obs", u, i) % 100 < 40]
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


@pytest.fixture(scope="module")
def planted_split(spark):
    parts = split_by_hash(_planted(spark), THREE_WAY, 0).persist()
    train = parts.where(F.col("part") == "train").select("user_id", "movie_id", "rating")
    validation = parts.where(F.col("part") == "validation").select("user_id", "movie_id", "rating")
    return train, validation


def test_planted_low_rank_is_learned(planted_split):
    train, validation = planted_split
    error = {}
    for rank in (1, 4):
        model = A.fit(train, A.AlsParams(rank=rank))
        error[rank] = S.evaluate(validation, model.users, model.movies).first()["rmse"]
    assert error[4] < 0.35 and error[4] < error[1]


def test_vectors_solve_their_equations_with_any_number_of_blocks(planted_split, monkeypatch):
    train, _ = planted_split
    rows = [tuple(r) for r in train.collect()]
    fits = []
    for pairs, blocks in ((NE.PAIRS_PER_PARTITION, 1), (1_500, 3)):
        monkeypatch.setattr(NE, "PAIRS_PER_PARTITION", pairs)
        monkeypatch.setattr(NE, "BLOCKS_PER_PARTITION", blocks)
        users, movies = NE.train(train, rank=4, iterations=6)
        fits.append((_vectors(users, "user_id"), _vectors(movies, "movie_id")))
    for (u_vecs, m_vecs), (u_other, m_other) in [fits]:
        want = _solve_users(rows, m_vecs, 0.1)
        assert all(np.allclose(u_vecs[u], want[u], rtol=1e-8, atol=1e-10) for u in want)
        assert all(np.allclose(u_vecs[u], u_other[u], rtol=1e-6, atol=1e-8) for u in u_vecs)
        assert all(np.allclose(m_vecs[m], m_other[m], rtol=1e-6, atol=1e-8) for m in m_vecs)


def test_no_ratings_give_no_vectors(spark):
    users, movies = NE.train(spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double"), iterations=2)
    assert users.count() == movies.count() == 0


def test_partial_sums_do_not_grow_with_the_number_of_ratings(spark):
    cores = spark.sparkContext.defaultParallelism
    # Every user rates the same five movies, so that each block holds all of them.
    rated = spark.range(60_000).selectExpr("id as user_id", "explode(sequence(1L, 5L)) as movie_id", "3.5D as rating")
    blocks = NE.RatingBlocks(rated, 2, 0.1)
    movies = blocks.routed(NE.seeded_vectors(blocks.routes(), "movie_id", 2, 5))
    assert movies.count() == blocks.next_movies(movies).count() == 5 * cores
    blocks.table.unpersist()


def test_a_user_with_many_rows_stays_whole(spark, monkeypatch):
    monkeypatch.setattr(NE, "PACKED_PAIRS", 3)
    rows = [(1, m, 4.0) for m in range(9)] * 2 + [(2, 1, 2.0), (3, 5, 1.0), (3, 6, 5.0)]
    vectors = {m: np.array([1.0, m / 5]) for m in range(9)}
    movies = spark.createDataFrame([(m, v.tolist()) for m, v in vectors.items()], "movie_id bigint, features array<double>")
    got = _vectors(NE.solve_users(spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double"), movies, 2, 0.1), "user_id")
    want = _solve_users(rows, vectors, 0.1)
    assert set(got) == set(want) and all(np.allclose(got[u], want[u], rtol=1e-10) for u in want)


def test_fits_of_several_ranks_share_the_dealt_ratings(spark):
    _, _, df, _ = _tables(spark)
    kept = A.RatingBlocks(df, 2, 0.1)
    for rank in (2, 3):
        shared, own = A.fit_kept(kept, A.AlsParams(rank=rank)), A.fit(df, A.AlsParams(rank=rank))
        assert sorted(map(tuple, shared.users.collect())) == sorted(map(tuple, own.users.collect()))
    kept.table.unpersist()
