"""Stored lists, tables kept in buckets, the service's streams, and jobs on imported data."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sqlcheck import assert_matches_sql

from cinerank.plans import charts, recommend
from cinerank.sources.dataset import import_dataset
from cinerank.sources.tables import MOVIE_RATINGS

T0 = dt.datetime(2026, 3, 1, 10, 0)
EVENTS = "event_id bigint, ts timestamp, user_id bigint, movie_id string, rating string"


@pytest.fixture(scope="module")
def small():
    """Made-up ratings of 30 users; vectors with three entries."""
    rng = np.random.default_rng(2)
    ratings = [(u, m, float(rng.integers(1, 11)) / 2, T0) for u in range(30) for m in range(12) if rng.random() < 0.6]
    return ratings, {m: rng.normal(size=3) for m in range(12)}


def test_charts_and_merged_titles(spark, sf01, scratch):
    assert assert_matches_sql(charts.genre_charts(spark, sf01), sf01, charts.GENRE_CHARTS_SQL) > 0
    merged = charts.merge_duplicate_movies(spark, sf01, scratch)
    assert assert_matches_sql(merged, sf01, charts.MERGE_DUPLICATE_MOVIES_SQL) > 0
    assert spark.read.parquet(f"{scratch}/movies.parquet").count() == merged.count()
    gone = merged.select(F.explode("duplicate_ids").alias("movie_id"))
    assert spark.read.parquet(f"{scratch}/movie_ratings.parquet").join(gone, "movie_id").isEmpty()


def test_reasons_add_up(spark, small):
    ratings, vectors = small
    clean = spark.createDataFrame(ratings + ratings[:9], MOVIE_RATINGS)
    movies = spark.createDataFrame([(m, v.tolist()) for m, v in vectors.items()], "movie_id bigint, features array<double>")
    catalog = spark.createDataFrame([(m, f"m{m}") for m in range(12)], "movie_id bigint, title string")
    supported = catalog.withColumn("n_ratings", F.lit(30).cast("bigint"))
    rows = recommend.explain_lists(clean, movies, supported, catalog, 3).collect()
    assert len({r["user_id"] for r in rows}) == 30
    for r in rows:
        own = [(m, v) for u, m, v, _ in ratings + ratings[:9] if u == r["user_id"]]
        y = np.stack([vectors[m] for m, _ in own])
        pull = y @ np.linalg.solve(y.T @ y + 0.1 * len(own) * np.eye(3), vectors[r["movie_id"]])
        parts = {}
        for (m, v), p in zip(own, pull):
            parts[m] = parts.get(m, 0) + v * p
        assert sum(parts.values()) == pytest.approx(r["prediction"], abs=1e-6)
        assert parts[r["reason_id"]] == pytest.approx(max(parts.values()), abs=1e-6) and r["contribution"] == pytest.approx(max(parts.values()), abs=1e-6)
