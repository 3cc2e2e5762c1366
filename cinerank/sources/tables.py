"""Parquet tables of the recommender, read with declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

MOVIE_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("profile_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("answers", T.ArrayType(T.StructType([
        T.StructField("movie_id", T.LongType()),
        T.StructField("stars", T.IntegerType()),
    ]))),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
    T.StructField("body", T.StringType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("arg", T.StringType()),
])

SCHEMAS = {
    "movies": MOVIES,
    "movie_ratings": MOVIE_RATINGS,
    "rating_events": RATING_EVENTS,
    "profiles": PROFILES,
    "reviews": REVIEWS,
    "api_requests": API_REQUESTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def files_of(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The files of a table (path, length, modificationTime), or None where there is no such table."""
    from pyspark.sql.utils import AnalysisException

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    try:
        return reader.load(table_path(data_dir, name)).select("path", "length", "modificationTime")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the recommender's tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage.

    Reading back cuts the lineage: later stages restart from the written files, not
    from a recomputation, which also survives lost executors.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the session's checkpoint folder and read it back.

    Unlike ``DataFrame.checkpoint`` on an uncached plan, which computes the plan once
    to count it and again to save it, this computes it once.
    """
    from cinerank.session import run_folder

    return write_table(df, f"{run_folder(df.sparkSession, name)}/data")


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register every table found in ``data_dir`` as a temporary view for SQL users."""
    from pyspark.sql.utils import AnalysisException

    names = []
    for name in SCHEMAS:
        try:
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
            names.append(name)
        except AnalysisException:
            continue
    return names
