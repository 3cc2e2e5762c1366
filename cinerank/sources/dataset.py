"""Import of a dataset folder (``ratings.csv`` and ``movies.csv``) as tables that every job can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.sources.csv_files import filled_files, ingest_movies_csv, ingest_ratings_csv, read_ratings_rejects
from cinerank.sources.tables import table_path, write_table

ACCOUNT_SCHEMA = "folder string, file string, n_headers bigint, n_rows bigint, n_rejects bigint"


def count_headers(spark: SparkSession, path: str, header: bool, parts: bool = False) -> int:
    """Header lines under ``path``: one for each file that is not empty, if files have them."""
    n_files = len(filled_files(spark, path)) if header else 0
    return min(n_files, 1) if parts else n_files


def import_dataset(spark: SparkSession, folder: str, out_dir: str, header: bool = True, parts: bool = False) -> DataFrame:
    """Import ``folder`` into ``out_dir`` and account for every record of its files.

    Writes ``movie_ratings.parquet`` and ``movies.parquet``, so ``out_dir`` serves as a data
    folder, and ``ratings_rejects.parquet`` and ``movies_rejects.parquet`` with the raw
    records that are not valid. All four exist even when empty. ``header`` says whether each
    file starts with a header record; it is never guessed. With ``parts``, ``ratings.csv`` is a
    folder that holds one large file in parts, and only the first part has the header record.
    Returns one row per file.
    """
    ratings_csv, movies_csv = f"{folder}/ratings.csv", f"{folder}/movies.csv"
    ratings = ingest_ratings_csv(spark, ratings_csv, f"{out_dir}/staging/ratings", header, parts)
    movies = ingest_movies_csv(spark, movies_csv, f"{out_dir}/staging/movies", header, multi_line=True)
    bad_movies = spark.read.schema("line string").parquet(f"{out_dir}/staging/movies/rejects")
    tables = {
        "ratings": (ratings_csv, write_table(ratings, table_path(out_dir, "movie_ratings")),
                    write_table(read_ratings_rejects(spark, f"{out_dir}/staging/ratings"), table_path(out_dir, "ratings_rejects"))),
        "movies": (movies_csv, write_table(movies, table_path(out_dir, "movies")),
                   write_table(bad_movies, table_path(out_dir, "movies_rejects"))),
    }
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    rows = [(name, file, count_headers(spark, path, header, parts and file == "ratings"), good.count(), bad.count())
            for file, (path, good, bad) in tables.items()]
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)
