"""Explicit-feedback matrix factorisation: parameters, fitted models, and their storage.

A prediction is the dot product of a user vector and a movie vector. No bias terms,
non-negativity or clipping are used. ``cinerank.operators.normal_equations`` does the work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.normal_equations import RatingBlocks, train_on


@dataclass(frozen=True)
class AlsParams:
    rank: int = 4
    max_iter: int = 10
    reg: float = 0.1
    seed: int = 5


@dataclass(frozen=True)
class Factors:
    """A fitted model as two tables: ``users`` (user_id, features) and ``movies`` (movie_id, features)."""

    users: DataFrame
    movies: DataFrame


def fit(ratings: DataFrame, params: AlsParams = AlsParams()) -> Factors:
    """Fit a model on ``user_id, movie_id, rating`` rows; every row counts, repeats included."""
    blocks = RatingBlocks(ratings.select("user_id", "movie_id", "rating"), params.rank, params.reg)
    factors = fit_kept(blocks, params)
    blocks.table.unpersist()
    return factors


def fit_kept(blocks: RatingBlocks, params: AlsParams) -> Factors:
    """Fit on ratings that were dealt before, so that several fits share them."""
    sides = train_on(blocks.of_rank(params.rank, params.reg), params.max_iter, params.seed)
    return Factors(*[t.withColumn("features", F.col("features").cast("array<float>")) for t in sides])


def factors_table(factors: Factors) -> DataFrame:
    """Factor tables as one table of ``side`` ('user' or 'movie'), ``id`` and ``features``."""
    users = factors.users.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
    movies = factors.movies.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "features")
    return users.unionByName(movies)


def save_factors(factors: Factors, path: str) -> None:
    """Save a model as Parquet factor tables in a new folder ``path``."""
    factors.users.write.parquet(f"{path}/users")
    factors.movies.write.parquet(f"{path}/movies")


def load_factors(spark: SparkSession, path: str) -> Factors:
    return Factors(
        spark.read.schema("user_id bigint, features array<float>").parquet(f"{path}/users"),
        spark.read.schema("movie_id bigint, features array<float>").parquet(f"{path}/movies"),
    )
