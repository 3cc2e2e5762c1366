"""Jobs on the catalog as visitors see it: charts by genre, and duplicate entries merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import charts as C
from cinerank.operators.ratings import movie_stats
from cinerank.plans.catalog import CLEAN_TITLES_SQL
from cinerank.plans.feed import CLEAN_FEED_SQL, SUPPORTED_MOVIES_SQL, load_clean, load_supported
from cinerank.session import run_folder
from cinerank.sources.tables import materialize, read_table, table_path, write_table


def genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 best-liked supported movies of every genre, for visitors without a list of their own."""
    return C.genre_charts(load_supported(spark, data_dir), read_table(spark, data_dir, "movies"))


def merge_duplicate_movies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring catalog entries of the same movie under one id, and account for every entry.

    Writes the catalog without duplicates and the clean ratings under the remaining ids to
    ``out_dir`` (or a new folder), which then serves as a data folder.
    """
    out_dir = out_dir or run_folder(spark, "merged-catalog")
    movies, clean = read_table(spark, data_dir, "movies"), load_clean(spark, data_dir)
    merged = materialize(C.merged_movies(movies, movie_stats(clean)), "merged-movies")
    write_table(movies.join(merged.select("movie_id"), "movie_id", "left_semi"), table_path(out_dir, "movies"))
    write_table(C.under_remaining_ids(clean, merged), table_path(out_dir, "movie_ratings"))
    return merged


# SQL statements of the results (DuckDB dialect), over the tables registered as views.

GENRE_CHARTS_SQL = f"""
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(avg_rating, 6) DESC, n_ratings DESC, movie_id)::INT AS position,
       movie_id, title, n_ratings, avg_rating
FROM ({SUPPORTED_MOVIES_SQL}) JOIN g USING (movie_id) WHERE genre NOT IN ('', '(no genres listed)') QUALIFY position <= 25
"""

MERGE_DUPLICATE_MOVIES_SQL = f"""
WITH t AS (SELECT movie_id, regexp_replace(trim(title, ' '), '^((?s:.*)), The( \\([0-9]{{4}}\\))$', 'The \\1\\2') AS t FROM ({CLEAN_TITLES_SQL})),
k AS (SELECT movie_id, CASE WHEN regexp_matches(t, ' \\([0-9]{{4}}\\)$') THEN t END AS same FROM t),
m AS (SELECT movie_id, min(movie_id) OVER (PARTITION BY same, CASE WHEN same IS NULL THEN movie_id END) AS remaining FROM k),
r AS (SELECT remaining, count(c.rating)::BIGINT AS n_ratings, avg(c.rating) AS avg_rating
      FROM m LEFT JOIN ({CLEAN_FEED_SQL}) c USING (movie_id) GROUP BY 1)
SELECT remaining AS movie_id, any_value(o.title) AS title,
       coalesce(list(m.movie_id ORDER BY m.movie_id) FILTER (WHERE m.movie_id <> remaining), []) AS duplicate_ids,
       any_value(n_ratings) AS n_ratings, any_value(avg_rating) AS avg_rating
FROM m JOIN r USING (remaining) JOIN movies o ON o.movie_id = remaining GROUP BY remaining
"""
