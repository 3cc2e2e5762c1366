"""Ratings operators: validation, per-movie statistics, questionnaires and upserts.

All aggregations here are declarative, so Spark combines partial results on the
map side before shuffling. That matters because one onboarding movie holds about a
tenth of all ratings: its rows are folded into one partial row per task before the
shuffle, and no task ever sees the whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.parse import id_from_text, stars_from_text

MIN_RATING = 0.5
MAX_RATING = 5.0


def _rating_ok(rating: Column) -> Column:
    return (~F.isnan(rating)) & (rating >= F.lit(MIN_RATING)) & (rating <= F.lit(MAX_RATING))


def rejection_reason(movie_id: Column, rating: Column) -> Column:
    """The first failed rule of a feed row, or null for a valid row."""
    return (
        F.when(movie_id.isNull(), F.lit("null_movie"))
        .when(rating.isNull(), F.lit("null_rating"))
        .when(F.isnan(rating), F.lit("nan_rating"))
        .when(~_rating_ok(rating), F.lit("out_of_range"))
    )


def clean_ratings(feed: DataFrame) -> DataFrame:
    """Valid feed rows: movie and rating present, rating a number from 0.5 to 5.

    Off-grid values, unknown movies, odd timestamps, repeats and re-ratings are kept.
    """
    return feed.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & _rating_ok(F.col("rating")))


def quarantine_ratings(feed: DataFrame) -> DataFrame:
    """Feed rows that fail validation, with the first failed rule as ``reason``."""
    reason = rejection_reason(F.col("movie_id"), F.col("rating"))
    return feed.withColumn("reason", reason).where(F.col("reason").isNotNull())


def movie_stats(clean: DataFrame) -> DataFrame:
    """Count, sum and mean rating per movie, every row counted."""
    return (
        clean.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))
        .withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings"))
    )


def movie_counts(clean: DataFrame) -> DataFrame:
    """Number of rating rows per movie."""
    return clean.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def movie_rating_runs(clean: DataFrame) -> DataFrame:
    """How often each movie got each rating: ``movie_id, runs``, runs of (rating, n) in ascending order.

    A row is as long as the number of different values, however many ratings a movie has.
    Values are first counted per movie with a map-side combine, so no task gathers the
    rows of a movie that holds a large share of the feed.
    """
    per_value = clean.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("rating", "n"))).alias("runs"))


def movie_rating_lists(clean: DataFrame) -> DataFrame:
    """Every rating of each movie in one ascending list, repeats included: the runs written out."""
    repeated = F.transform("runs", lambda x: F.array_repeat(x["rating"], x["n"].cast("int")))
    return movie_rating_runs(clean).select("movie_id", F.flatten(repeated).alias("ratings"))


def supported_movies(stats: DataFrame, movies: DataFrame, min_ratings: int = 25) -> DataFrame:
    """Catalog movies with at least ``min_ratings`` ratings, with title, count and mean."""
    return (
        stats.where(F.col("n_ratings") >= F.lit(min_ratings))
        .join(movies.select("movie_id", "title"), "movie_id", "inner")
        .select("movie_id", "title", "n_ratings", "avg_rating")
    )


def profile_ratings(profiles: DataFrame, scale: float = 0.5) -> DataFrame:
    """Questionnaire answers as ratings rows, one per user and movie.

    Only a user's latest submission counts (greatest ``submitted_at``, then greatest
    ``profile_id``). Answers need a movie id and 1 to 10 stars; when a movie repeats
    in the list, its last valid entry wins. Ratings are ``stars * scale``.
    """
    latest = profiles.groupBy("user_id").agg(
        F.max_by("answers", F.struct("submitted_at", "profile_id")).alias("answers")
    )
    answers = latest.select("user_id", F.posexplode("answers").alias("pos", "answer"))
    valid = answers.where(
        F.col("answer.movie_id").isNotNull() & F.col("answer.stars").between(1, 10)
    ).select("user_id", F.col("answer.movie_id").alias("movie_id"), "pos", F.col("answer.stars").alias("stars"))
    last = valid.groupBy("user_id", "movie_id").agg(F.max_by("stars", "pos").alias("stars"))
    return last.select("user_id", "movie_id", (F.col("stars") * F.lit(scale)).cast("double").alias("rating"))


def ratings_with_profiles(clean: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """Clean feed rows and questionnaire rows together, nothing deduplicated."""
    feed = clean.select("user_id", "movie_id", "rating", F.lit("feed").alias("source"))
    prof = profile_rows.select("user_id", "movie_id", "rating", F.lit("profile").alias("source"))
    return feed.unionByName(prof)


def parse_events(events: DataFrame) -> DataFrame:
    """Submitted events with typed ``movie_id_value`` and ``stars_value`` (null when invalid).

    Already parsed input is passed through, so callers can parse once and reuse.
    """
    if "movie_id_value" in events.columns:
        return events
    return events.withColumn("movie_id_value", id_from_text(F.col("movie_id"), " \t")).withColumn(
        "stars_value", stars_from_text(F.col("rating"))
    )


def valid_events(events: DataFrame, scale: float = 0.5) -> DataFrame:
    """Valid submitted events, one per event_id, on the feed's scale.

    Replays are identical copies, so they are removed after the per-row checks,
    with a map-side combine before the shuffle on event_id.
    """
    parsed = parse_events(events)
    ok = parsed.where(F.col("movie_id_value").isNotNull() & F.col("stars_value").isNotNull())
    return ok.select(
        "event_id", "ts", "user_id",
        F.col("movie_id_value").alias("movie_id"),
        (F.col("stars_value") * F.lit(scale)).alias("rating"),
    ).dropDuplicates(["event_id"])


def rejected_events(events: DataFrame) -> DataFrame:
    """Invalid submitted events, one per event_id, with ``bad_movie_id`` or ``bad_rating``."""
    parsed = parse_events(events)
    reason = F.when(F.col("movie_id_value").isNull(), F.lit("bad_movie_id")).when(
        F.col("stars_value").isNull(), F.lit("bad_rating")
    )
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("event_id", "ts", "user_id", "movie_id", "rating", "reason")
        .dropDuplicates(["event_id"])
    )


def upsert_candidates(clean: DataFrame, events: DataFrame) -> DataFrame:
    """Feed rows and valid events in one shape: user, movie, rating, time, event_id."""
    feed = clean.select(
        "user_id", "movie_id", "rating", F.col("rated_at").alias("updated_at"),
        F.lit(None).cast("bigint").alias("event_id"),
    )
    ev = events.select("user_id", "movie_id", "rating", F.col("ts").alias("updated_at"), "event_id")
    return feed.unionByName(ev)


def _write_order() -> Column:
    # Latest time wins (a null time is the earliest); at equal times an event beats a
    # feed row, a larger event_id beats a smaller one, and between feed rows the larger
    # rating wins.
    return F.struct(
        F.col("updated_at").isNotNull().alias("has_time"),
        F.coalesce(F.col("updated_at"), F.lit(0).cast("timestamp")).alias("time"),
        F.col("event_id").isNotNull().alias("is_event"),
        F.coalesce(F.col("event_id"), F.lit(-(2**63)).cast("bigint")).alias("event_id"),
        F.col("rating").alias("rating"),
    )


def latest_per_pair(candidates: DataFrame) -> DataFrame:
    """Reduce candidates to the current rating per user and movie, the last write winning.

    The winner is a maximum over a total order, so merging is associative,
    commutative and idempotent: replays and re-applied batches change nothing, and
    partial results can be combined in any order.
    """
    win = F.max_by(F.struct("rating", "updated_at", "event_id"), _write_order())
    return candidates.groupBy("user_id", "movie_id").agg(win.alias("w")).select(
        "user_id", "movie_id", "w.rating", "w.updated_at", "w.event_id"
    )


def upsert_ratings(clean: DataFrame, events: DataFrame) -> DataFrame:
    """Current rating of every user and movie from the feed and valid events."""
    return latest_per_pair(upsert_candidates(clean, events))
