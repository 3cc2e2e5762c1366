"""Factor scoring, error and top-k ranking against brute force and hand-checked cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import scoring as S
from cinerank.operators.topk import RankedCatalog, top_k_per_user, unrated_pairs
from cinerank.plans.recommend import popular_lists, ranked_lists
from cinerank.sources.publish import publish, read_published

RATINGS = [(1, 1, 4.0), (1, 2, 3.0), (2, 1, 5.0), (2, 3, 2.0), (3, 1, 3.0), (3, 2, 4.0), (3, 3, 1.0), (3, 4, 5.0)]
USERS = [(-1, [1.0, 2.0]), (1, [1.0, 1.0]), (2, [2.0, 1.0])]
MOVIES = [(1, [2.0, 1.0]), (2, [1.0, 1.0]), (3, [3.0, 0.0]), (4, [2.0, 2.0])]


def _frames(spark):
    ratings = spark.createDataFrame(RATINGS, "user_id bigint, movie_id bigint, rating double")
    users = spark.createDataFrame(USERS, "user_id bigint, features array<double>")
    movies = spark.createDataFrame(MOVIES, "movie_id bigint, features array<double>")
    return ratings, users, movies


def test_error_drops_unscored_rows(spark):
    ratings, users, movies = _frames(spark)
    m = S.evaluate(ratings, users, movies).first()
    assert (m["n_scored"], m["n_dropped"]) == (4, 4)
    assert m["rmse"] == pytest.approx(2.1213203435596424, abs=1e-15)


def test_demo_user_ranking_excludes_rated_and_unsupported(spark):
    ratings, users, movies = _frames(spark)
    stats = ratings.groupBy("movie_id").count().withColumnRenamed("count", "n_ratings")
    supported = stats.where("n_ratings >= 2").selectExpr("movie_id", "'t' as title", "n_ratings")
    profile = spark.createDataFrame([(-1, 1, 9.0)], "user_id bigint, movie_id bigint, rating double")
    demo = users.where("user_id = -1")
    got = [(r["movie_id"], r["prediction"]) for r in ranked_lists(demo, movies, supported, profile, 2).orderBy("position").collect()]
    assert got == [(2, 3.0), (3, 3.0)]
    kept = [(r["movie_id"], r["prediction"]) for r in ranked_lists(demo, movies, supported, None, 2).orderBy("position").collect()]
    assert kept == [(1, 4.0), (2, 3.0)]


def _brute_top_k(U, uids, M, mids, rated, k):
    out = {}
    for u, uid in zip(U, uids):
        scores = [(-(float(np.dot(u, m))), mid) for m, mid in zip(M, mids) if (uid, mid) not in rated]
        out[uid] = [(mid, -s) for s, mid in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("blocks", [(10_000, 10_000, 0), (7, 11, 0), (7, 11, 1000)])
def test_top_k_equals_brute_force_with_ties(spark, blocks):
    rng = np.random.default_rng(3)
    n_users, n_movies, rank, k = 60, 90, 3, 7
    # Small integer vectors give many tied scores, so the id tie-break matters.
    U = rng.integers(-2, 3, size=(n_users, rank)).astype(float)
    M = rng.integers(-2, 3, size=(n_movies, rank)).astype(float)
    uids = list(range(1000, 1000 + n_users))
    mids = list(rng.permutation(np.arange(5, 5 + 3 * n_movies, 3)))
    rated = {(int(uids[i]), int(mids[j])) for i in range(n_users) for j in range(n_movies) if rng.random() < 0.3}
    rated |= {(uids[0], int(m)) for m in mids[:-3]}  # a user with fewer than k candidates
    users = spark.createDataFrame([(int(u), [float(x) for x in v]) for u, v in zip(uids, U)], "user_id bigint, features array<double>")
    movies = spark.createDataFrame([(int(m), [float(x) for x in v]) for m, v in zip(mids, M)], "movie_id bigint, features array<double>")
    rated_df = spark.createDataFrame(sorted(rated) + sorted(rated)[:20], "user_id bigint, movie_id bigint")
    top = top_k_per_user(users, movies, rated_df, k, users_per_block=blocks[0], movies_per_block=blocks[1], chunk=16,
                         max_broadcast_movies=blocks[2])
    rows = top.collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["user_id"], r["position"])):
        got.setdefault(r["user_id"], []).append((r["movie_id"], r["prediction"]))
    want = _brute_top_k(U, uids, M, [int(m) for m in mids], rated, k)
    assert got == want
    positions = {}
    for r in rows:
        positions.setdefault(r["user_id"], []).append(r["position"])
    assert all(sorted(p) == list(range(1, len(p) + 1)) for p in positions.values())


@pytest.mark.parametrize("decimals", [None, 1])
def test_short_vectors_are_not_scored_and_lists_stay_exact(decimals):
    rng = np.random.default_rng(5)
    users, movies = rng.normal(size=(40, 4)), rng.normal(size=(3000, 4)) * rng.pareto(2, size=(3000, 1))
    ids = rng.permutation(3000).astype(np.int64)
    rated = [ids[rng.random(3000) < 0.2] if u % 2 else None for u in range(40)]
    top, scores, n_scored = RankedCatalog(ids, movies, slab=100).best(users, rated, 25, decimals)
    for u in range(40):
        own = users[u] @ movies.T if decimals is None else np.round(users[u] @ movies.T, decimals)
        own = np.where(np.isin(ids, [] if rated[u] is None else rated[u]), -np.inf, own)
        best = np.lexsort((ids, -own))[:25]
        assert np.array_equal(top[u], ids[best]) and np.allclose(scores[u], own[best])
    assert n_scored < 0.5 * 40 * 3000


def test_unrated_pairs_is_the_complement(spark):
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    movies = spark.createDataFrame([(10,), (20,), (30,)], "movie_id bigint")
    rated = spark.createDataFrame([(1, 10), (1, 10), (2, 30), (2, 20), (2, 10)], "user_id bigint, movie_id bigint")
    got = sorted(tuple(r) for r in unrated_pairs(users, movies, rated, users_per_block=2, movies_per_block=2).collect())
    assert got == [(1, 20), (1, 30), (3, 10), (3, 20), (3, 30)]


def test_unrated_pairs_are_not_gathered_in_a_worker(spark):
    users = spark.range(50).withColumnRenamed("id", "user_id")
    movies = spark.range(300).withColumnRenamed("id", "movie_id")
    rated = users.selectExpr("user_id", "user_id as movie_id")
    pairs = unrated_pairs(users, movies.unionByName(movies.where("movie_id = 7")), rated, movies_per_block=64)
    # A repeated movie gives a pair for each copy; only user 7 rated it.
    assert pairs.count() == 50 * 299 + 49
    assert "InPandas" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_popular_lists_score_the_most_rated_movie_highest(spark):
    # Ranking begins at the longest vectors and stops early, which needs the best movies there.
    train = spark.createDataFrame([(1, 3), (2, 3), (2, 4)], "user_id bigint, movie_id bigint")
    supported = spark.createDataFrame([(3, "a", 9), (4, "b", 9), (5, "c", 30), (6, "d", 2)], "movie_id bigint, title string, n_ratings bigint")
    got = [tuple(r) for r in popular_lists(train, supported).orderBy("user_id", "position").select("user_id", "movie_id", "prediction").collect()]
    assert got == [(1, 5, 4.0), (1, 4, 2.0), (1, 6, 1.0), (2, 5, 4.0), (2, 6, 1.0)]


@pytest.mark.parametrize("max_broadcast_movies", [0, 1000])
def test_arranged_lists_come_in_ranges_of_users(spark, max_broadcast_movies):
    rng = np.random.default_rng(2)
    frame = lambda ids, name: spark.createDataFrame([(int(i), [float(x) for x in rng.normal(size=3)]) for i in ids], f"{name} bigint, features array<double>")
    users, movies = frame(rng.permutation(200), "user_id"), frame(range(40), "movie_id")
    rated = users.selectExpr("user_id", "user_id % 40 as movie_id")
    find = lambda arranged: top_k_per_user(users, movies, rated, 5, users_per_block=20, max_broadcast_movies=max_broadcast_movies, arranged=arranged)
    parts = [p for p in find(True).rdd.glom().collect() if p]
    rows = [tuple(r) for p in sorted(parts, key=lambda p: p[0]["user_id"]) for r in p]
    assert len(parts) > 1 and rows == sorted(rows)
    assert rows == sorted(tuple(r) for r in find(False).collect())


def test_a_catalog_too_large_to_broadcast_is_ranked_in_one_pass(spark):
    values = lambda n: F.array(*[F.sin(F.col("id") * (n + j)) for j in range(3)])
    users = spark.range(50).select(F.col("id").alias("user_id"), values(3).alias("features"))
    movies = spark.range(30_000).select(F.col("id").alias("movie_id"), values(7).cast("array<float>").alias("features"))
    rated = users.selectExpr("user_id", "user_id * 7 as movie_id")
    lists = top_k_per_user(users, movies, rated, 5, max_broadcast_movies=0)
    # A window would merge several lists a user, one for each part of the catalog.
    assert "Window" not in lists._jdf.queryExecution().executedPlan().toString()
    found = lambda df: sorted(tuple(r) for r in df.select("user_id", "position", "movie_id").collect())
    assert found(lists) == found(top_k_per_user(users, movies, rated, 5))


def test_published_lists_move_once_per_user(spark, scratch):
    _, users, movies = _frames(spark)
    supported = movies.selectExpr("movie_id", "'t' as title", "30L as n_ratings")
    rated = spark.createDataFrame([(1, 4)], "user_id bigint, movie_id bigint")
    lists = ranked_lists(users, movies, supported, rated, 2, arranged=True)
    plan = lists._jdf.queryExecution().executedPlan().toString()
    # Nothing is dealt after the lists are made, which take many rows a user.
    assert "Exchange hashpartitioning" not in plan.split("MapInArrow")[0] and "Exchange rangepartitioning" not in plan.split("MapInArrow")[0]
    publish(lists, f"{scratch}/lists", arranged=True)
    got = sorted(tuple(r) for r in read_published(spark, f"{scratch}/lists").select("user_id", "position", "movie_id").collect())
    assert got == [(-1, 1, 4), (-1, 2, 1), (1, 1, 1), (1, 2, 3), (2, 1, 3), (2, 2, 4)]
