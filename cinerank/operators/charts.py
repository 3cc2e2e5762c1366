"""Charts by genre, and catalog entries of the same movie brought under one id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.catalog import clean_titles
from cinerank.operators.common import bounded_broadcast

NO_GENRE = ("", "(no genres listed)")
MAX_BROADCAST_MOVIES = 1_000_000


def genre_charts(supported: DataFrame, movies: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` best-rated supported movies of every genre.

    A movie competes in each of its genres once. Means are compared after rounding to six
    decimals, then more ratings and the smaller id decide.
    """
    genres = movies.select("movie_id", F.explode(F.array_distinct(F.split("genres", r"\|"))).alias("genre"))
    entries = supported.join(genres.where(~F.col("genre").isin(*NO_GENRE)), "movie_id")
    best = Window.partitionBy("genre").orderBy(F.desc(F.round("avg_rating", 6)), F.desc("n_ratings"), "movie_id")
    ranked = entries.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("genre", "position", "movie_id", "title", "n_ratings", "avg_rating")


def _same_movie(title: Column) -> Column:
    """The text that entries of one movie share, or null for a title without a year."""
    trimmed = F.regexp_replace(title, r"\A +| +\z", "")
    named = F.regexp_replace(trimmed, r"(?s)\A(.*), The( \([0-9]{4}\))\z", "The $1$2")
    return F.when(named.rlike(r" \([0-9]{4}\)\z"), named)


def merged_movies(movies: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per movie under its smallest id, with its other ids and the ratings of all of them.

    Entries are the same movie if their titles agree as displayed, with a trailing ", The"
    in front, and name the same year.
    """
    keys = clean_titles(movies).select("movie_id", _same_movie(F.col("title")).alias("same"))
    alone = F.when(F.col("same").isNull(), F.col("movie_id"))
    entries = movies.select("movie_id", "title").join(keys, "movie_id").join(stats.select("movie_id", "n_ratings", "sum_rating"), "movie_id", "left")
    groups = entries.groupBy("same", alone.alias("alone")).agg(
        F.min("movie_id").alias("movie_id"), F.min_by("title", "movie_id").alias("title"), F.sort_array(F.collect_list("movie_id")).alias("ids"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"), F.sum("sum_rating").alias("sum_rating"),
    )
    return groups.select(
        "movie_id", "title", F.slice("ids", 2, F.size("ids")).alias("duplicate_ids"), "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating")
    )


def under_remaining_ids(ratings: DataFrame, merged: DataFrame) -> DataFrame:
    """``ratings`` with the ids of duplicate entries replaced; unknown ids stay as they are."""
    ids = merged.select(F.explode("duplicate_ids").alias("_duplicate"), F.col("movie_id").alias("_remaining"))
    found = ratings.join(bounded_broadcast(ids, MAX_BROADCAST_MOVIES), F.col("movie_id") == F.col("_duplicate"), "left")
    return found.withColumn("movie_id", F.coalesce("_remaining", "movie_id")).select(*ratings.columns)
