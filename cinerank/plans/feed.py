"""Jobs over the ratings feed, the questionnaires and the submitted rating events.

Each job takes the SparkSession and the folder holding the recommender's Parquet
tables, and returns a DataFrame. Jobs that keep a table write it under a new run
folder in the session's checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import ratings as R
from cinerank.session import run_folder
from cinerank.sources.tables import read_table, write_table


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clean_ratings(read_table(spark, data_dir, "movie_ratings"))


def load_profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.profile_ratings(read_table(spark, data_dir, "profiles"))


def load_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.valid_events(read_table(spark, data_dir, "rating_events"))


def load_supported(spark: SparkSession, data_dir: str, min_ratings: int = 25) -> DataFrame:
    stats = R.movie_stats(load_clean(spark, data_dir))
    return R.supported_movies(stats, read_table(spark, data_dir, "movies"), min_ratings)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows of the ratings feed, written as the clean ratings table."""
    return write_table(load_clean(spark, data_dir), f"{run_folder(spark, 'clean_ratings')}/clean_ratings")


def quarantine_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid rows of the ratings feed with the first failed rule, written as the quarantine table."""
    bad = R.quarantine_ratings(read_table(spark, data_dir, "movie_ratings"))
    return write_table(bad, f"{run_folder(spark, 'quarantine_ratings')}/quarantine")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum and mean of clean ratings per movie."""
    return R.movie_stats(load_clean(spark, data_dir))


def movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of clean ratings per movie."""
    return R.movie_counts(load_clean(spark, data_dir))


def movie_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean ratings of each movie as one ascending list."""
    return R.movie_rating_lists(load_clean(spark, data_dir))


def movie_rating_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each movie got each clean rating, in one short row per movie."""
    return R.movie_rating_runs(load_clean(spark, data_dir))


def supported_movies(spark: SparkSession, data_dir: str, min_ratings: int = 25) -> DataFrame:
    """Catalog movies with at least ``min_ratings`` clean ratings, with title, count and mean."""
    return load_supported(spark, data_dir, min_ratings)


def parse_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid submitted rating events on the 0.5 to 5 scale, one per event; rejects are written aside."""
    events = R.parse_events(read_table(spark, data_dir, "rating_events")).persist()
    folder = run_folder(spark, "parse_rating_events")
    R.rejected_events(events).write.parquet(f"{folder}/rejects")
    out = write_table(R.valid_events(events), f"{folder}/events")
    events.unpersist()
    return out


def reject_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted rating events that fail validation, once per event, with the reason."""
    return R.rejected_events(read_table(spark, data_dir, "rating_events"))


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest questionnaire answers of every user as ratings rows."""
    return load_profile_ratings(spark, data_dir)


def ratings_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean feed rows plus questionnaire rows, with their source."""
    return R.ratings_with_profiles(load_clean(spark, data_dir), load_profile_ratings(spark, data_dir))


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating of every user and movie after merging submitted events, written as a table."""
    current = R.upsert_ratings(load_clean(spark, data_dir), load_valid_events(spark, data_dir))
    return write_table(current, f"{run_folder(spark, 'upsert_ratings')}/current_ratings")


# SQL statements of the results (DuckDB dialect), over the tables registered as views.
# Tests run it and compare with the jobs above.

CLEAN_FEED_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM movie_ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND rating >= 0.5 AND rating <= 5
"""

CLEAN_RATINGS_SQL = CLEAN_FEED_SQL

QUARANTINE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at,
  CASE WHEN movie_id IS NULL THEN 'null_movie'
       WHEN rating IS NULL THEN 'null_rating'
       WHEN isnan(rating) THEN 'nan_rating'
       ELSE 'out_of_range' END AS reason
FROM movie_ratings
WHERE movie_id IS NULL OR rating IS NULL OR isnan(rating) OR rating < 0.5 OR rating > 5
"""

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS n_ratings, sum(rating) AS sum_rating,
       sum(rating) / count(*) AS avg_rating
FROM ({CLEAN_FEED_SQL}) GROUP BY movie_id
"""

MOVIE_RATING_COUNTS_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS n_ratings FROM ({CLEAN_FEED_SQL}) GROUP BY movie_id
"""

MOVIE_RATING_LISTS_SQL = f"""
SELECT movie_id, list(rating ORDER BY rating) AS ratings FROM ({CLEAN_FEED_SQL}) GROUP BY movie_id
"""

MOVIE_RATING_RUNS_SQL = f"""
SELECT movie_id, list({{'rating': rating, 'n': n}} ORDER BY rating) AS runs
FROM (SELECT movie_id, rating, count(*) AS n FROM ({CLEAN_FEED_SQL}) GROUP BY ALL) GROUP BY movie_id
"""

SUPPORTED_MOVIES_SQL = f"""
SELECT s.movie_id, m.title, s.n_ratings, s.avg_rating
FROM ({MOVIE_RATING_STATS_SQL}) s JOIN movies m ON m.movie_id = s.movie_id
WHERE s.n_ratings >= 25
"""

EVENT_CHECKS_SQL = """
SELECT *,
  coalesce(regexp_full_match(m, '[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL, false) AS movie_ok,
  coalesce(regexp_full_match(r, '[0-9]+([.][0-9]+)?')
           AND TRY_CAST(r AS DOUBLE) >= 1 AND TRY_CAST(r AS DOUBLE) <= 10, false) AS rating_ok
FROM (
  SELECT DISTINCT event_id, ts, user_id, movie_id, rating,
    regexp_replace(movie_id, '^[ \t]+|[ \t]+$', '', 'g') AS m,
    regexp_replace(rating, '^[ \t]+|[ \t]+$', '', 'g') AS r
  FROM rating_events)
"""

PARSE_RATING_EVENTS_SQL = f"""
SELECT event_id, ts, user_id, TRY_CAST(m AS BIGINT) AS movie_id, TRY_CAST(r AS DOUBLE) / 2 AS rating
FROM ({EVENT_CHECKS_SQL}) WHERE movie_ok AND rating_ok
"""

REJECT_RATING_EVENTS_SQL = f"""
SELECT event_id, ts, user_id, movie_id, rating,
  CASE WHEN NOT movie_ok THEN 'bad_movie_id' ELSE 'bad_rating' END AS reason
FROM ({EVENT_CHECKS_SQL}) WHERE NOT (movie_ok AND rating_ok)
"""

PROFILE_RATINGS_SQL = """
WITH latest AS (
  SELECT user_id, answers,
         row_number() OVER (PARTITION BY user_id ORDER BY submitted_at DESC, profile_id DESC) AS rn
  FROM profiles),
answers AS (
  SELECT user_id, unnest(answers) AS a, generate_subscripts(answers, 1) AS pos
  FROM latest WHERE rn = 1)
SELECT user_id, a.movie_id AS movie_id, arg_max(a.stars, pos) * 0.5 AS rating
FROM answers
WHERE a.movie_id IS NOT NULL AND a.stars BETWEEN 1 AND 10
GROUP BY user_id, a.movie_id
"""

RATINGS_WITH_PROFILES_SQL = f"""
SELECT user_id, movie_id, rating, 'feed' AS source FROM ({CLEAN_FEED_SQL})
UNION ALL
SELECT user_id, movie_id, rating, 'profile' AS source FROM ({PROFILE_RATINGS_SQL})
"""

UPSERT_RATINGS_SQL = f"""
WITH cand AS (
  SELECT user_id, movie_id, rating, rated_at AS updated_at, NULL::BIGINT AS event_id FROM ({CLEAN_FEED_SQL})
  UNION ALL
  SELECT user_id, movie_id, rating, ts AS updated_at, event_id FROM ({PARSE_RATING_EVENTS_SQL})),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY updated_at DESC NULLS LAST, (event_id IS NOT NULL) DESC, event_id DESC NULLS LAST, rating DESC) AS rn
  FROM cand)
SELECT user_id, movie_id, rating, updated_at, event_id FROM ranked WHERE rn = 1
"""
