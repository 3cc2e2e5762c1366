"""Scoring with factor tables, and the error of those scores.

Scores are computed from the factor tables with a JVM-side array expression, so any
factor source works the same: a fitted model, or vectors loaded from storage. The
label travels with each pair through scoring, so an evaluation never joins labels
back and counts every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.vectors import dot
from cinerank.operators.common import bounded_broadcast

#: Movie vectors up to this number are broadcast, so that no rating moves by movie.
MAX_BROADCAST_MOVIES = 1_000_000


def _movie_side(movies: DataFrame) -> DataFrame:
    return bounded_broadcast(movies.select("movie_id", F.col("features").alias("_m")), MAX_BROADCAST_MOVIES)


def score_pairs(pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``prediction`` to user and movie pairs; pairs with an unknown user or movie are dropped.

    ``users`` holds ``user_id, features`` and ``movies`` holds ``movie_id, features``.
    """
    u = users.select("user_id", F.col("features").alias("_u"))
    m = _movie_side(movies)
    scored = pairs.join(u, "user_id", "inner").join(m, "movie_id", "inner")
    return scored.withColumn("prediction", dot(F.col("_u"), F.col("_m"))).drop("_u", "_m")


def with_prediction(pairs: DataFrame, users: DataFrame, movies: DataFrame, name: str) -> DataFrame:
    """All ``pairs`` with a prediction called ``name``, null where the user or movie is unknown."""
    known = pairs.join(users.select("user_id", F.col("features").alias("_u")), "user_id", "left").join(_movie_side(movies), "movie_id", "left")
    score = F.when(F.col("_u").isNotNull() & F.col("_m").isNotNull(), dot(F.col("_u"), F.col("_m")))
    return known.withColumn(name, score).drop("_u", "_m")


def evaluate(pairs: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """One row: ``n_scored``, ``n_dropped`` and ``rmse`` over the scored rows (null if none).

    Every labelled row counts once; rows with a user or movie that has no vector are
    dropped from the error and counted in ``n_dropped``.
    """
    joined = with_prediction(pairs, users, movies, "_prediction")
    scored = F.col("_prediction").isNotNull()
    err2 = F.pow(F.col("rating") - F.col("_prediction"), 2)
    return joined.agg(
        F.count(F.when(scored, 1)).alias("n_scored"),
        F.count(F.when(~scored, 1)).alias("n_dropped"),
        F.sqrt(F.avg(err2)).alias("rmse"),
    )


def rmse(scored: DataFrame) -> DataFrame:
    """One row: ``n_scored`` and the root mean squared error of ``rating`` against ``prediction``."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
    )
