"""CSV and plain-text sources for the ratings feed and the catalog.

Both readers declare their schemas (no inference), keep valid rows as a typed table
and send everything else to a rejects table together with the raw line, so no input
line is silently lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators.ratings import MAX_RATING, MIN_RATING
from cinerank.sources.tables import write_table

RATINGS_HEADER = "userId,movieId,rating,timestamp"
MOVIES_HEADER = "movieId,title,genres"

# Declared layout of a ratings file: epoch seconds in the fourth field; fields after
# the fourth are ignored.
RATINGS_CSV_DDL = "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT"

RATINGS_TABLE_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

MOVIES_CSV_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("_raw", T.StringType()),
])

INTEGER_TEXT = r"\A-?[0-9]+\z"
DECIMAL_TEXT = r"\A[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"

# Spark reads both an empty field and a quoted empty field ("") as null unless the
# quoted form is given its own value; this marker stands for it while parsing.
QUOTED_EMPTY = "\u0000"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``value`` row per line.

    A line ends at LF, CR LF or a lone CR; the terminator is removed and nothing
    else (U+2028, tabs and blanks stay). Empty lines give empty values.
    """
    return spark.read.text(path)


def filled_files(spark: SparkSession, path: str) -> list[str]:
    """The files under ``path`` that are not empty, in the order of their names."""
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    return sorted(r["path"] for r in files.where(F.col("length") > 0).select("path").collect())


def read_parts(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """The records of one file that is stored in parts, of which only the first can start with a header."""
    files = filled_files(spark, path) if header else []
    if not files:
        return read_records(spark, path, False)
    first = read_records(spark, files[0], True)
    return first.unionByName(read_records(spark, files[1:], False)) if files[1:] else first


def read_records(spark: SparkSession, path: str | list[str], header: bool) -> DataFrame:
    """Text files as one ``value`` row per line that is not blank, without each file's first one if ``header``.

    The CSV reader knows where a file starts, also when a large file is read in parts. A
    separator that text does not hold leaves each line in one piece.
    """
    rows = (
        spark.read.schema("value string, _raw string").option("header", header).option("enforceSchema", True)
        .option("sep", "\u0001").option("quote", "").option("columnNameOfCorruptRecord", "_raw").csv(path)
    )
    return rows.select(F.coalesce("_raw", "value").alias("value"))


def parse_ratings_lines(lines: DataFrame) -> DataFrame:
    """Type the lines of ratings CSV files whose header lines, wherever they occur, are neither rows nor rejects."""
    return type_ratings_lines(lines.where(F.col("value") != F.lit(RATINGS_HEADER)))


def type_ratings_lines(data: DataFrame) -> DataFrame:
    """The typed columns of ratings lines plus ``reason`` (null when valid).

    A line is valid when userId and movieId are integers, rating is a finite number
    from 0.5 to 5 and timestamp is empty or an integer (epoch seconds).
    """
    typed = F.from_csv(F.col("value"), RATINGS_CSV_DDL, {"mode": "PERMISSIVE", "nanValue": "NaN"})
    raw = F.split(F.col("value"), ",", -1)
    parsed = data.select("value", typed.alias("t"), raw.alias("f"))
    user_ok = F.get("f", 0).rlike(INTEGER_TEXT) & F.col("t.userId").isNotNull()
    movie_ok = F.get("f", 1).rlike(INTEGER_TEXT) & F.col("t.movieId").isNotNull()
    r = F.col("t.rating")
    rating_ok = F.get("f", 2).rlike(DECIMAL_TEXT) & r.isNotNull() & ~F.isnan(r) & (r >= F.lit(MIN_RATING)) & (r <= F.lit(MAX_RATING))
    ts_text = F.get("f", 3)
    ts_ok = ts_text.isNotNull() & ((ts_text == "") | (ts_text.rlike(INTEGER_TEXT) & F.col("t.timestamp").isNotNull()))
    reason = (
        F.when(~F.coalesce(user_ok, F.lit(False)), F.lit("bad_user_id"))
        .when(~F.coalesce(movie_ok, F.lit(False)), F.lit("bad_movie_id"))
        .when(~F.coalesce(rating_ok, F.lit(False)), F.lit("bad_rating"))
        .when(~F.coalesce(ts_ok, F.lit(False)), F.lit("bad_timestamp"))
    )
    return parsed.select(
        F.col("value").alias("line"),
        F.col("t.userId").alias("user_id"),
        F.col("t.movieId").alias("movie_id"),
        r.alias("rating"),
        F.timestamp_seconds(F.col("t.timestamp")).alias("rated_at"),
        reason.alias("reason"),
    )


def ingest_ratings_csv(spark: SparkSession, path: str, out_dir: str, header: bool | None = None, parts: bool = False) -> DataFrame:
    """Read ratings CSV files into the typed ratings table under ``out_dir``.

    ``header`` says whether each file starts with a header line; None drops header lines
    by their text, wherever they occur. With ``parts``, the files are parts of a single one.

    One pass over the files writes both outputs as partitions of ``out_dir/lines``:
    ``status=valid`` holds the typed rows (raw line dropped) and ``status=rejected``
    the raw line with its reason. The returned table is the valid partition read back.
    """
    if header is None:
        parsed = parse_ratings_lines(read_lines(spark, path))
    else:
        parsed = type_ratings_lines((read_parts if parts else read_records)(spark, path, header))
    rejected = F.col("reason").isNotNull()
    out = parsed.select(
        F.when(rejected, F.col("line")).alias("line"),
        *RATINGS_TABLE_SCHEMA.fieldNames(),
        "reason",
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("valid")).alias("status"),
    )
    out.write.partitionBy("status").parquet(f"{out_dir}/lines")
    return _read_lines_with(spark, out_dir, "valid").select(*RATINGS_TABLE_SCHEMA.fieldNames())


def read_ratings_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines of an ingest under ``out_dir``: raw ``line`` and ``reason``."""
    return _read_lines_with(spark, out_dir, "rejected").select("line", "reason")


def _read_lines_with(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    """Lines of one status; none when no line has it."""
    schema = T.StructType([T.StructField("line", T.StringType()), *RATINGS_TABLE_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("status", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/lines").where(F.col("status") == status)


def read_movies_csv(spark: SparkSession, path: str, header: bool = True, multi_line: bool = False) -> DataFrame:
    """Catalog CSV files (RFC 4180 quoting) with a ``_raw`` column for corrupt lines.

    ``header`` says whether each file starts with a header line. ``multi_line`` lets quoted
    fields hold line breaks; each file is then read by one task.
    """
    return (
        spark.read.schema(MOVIES_CSV_SCHEMA)
        .option("header", header)
        .option("multiLine", multi_line)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_raw")
        .option("emptyValue", QUOTED_EMPTY)
        .csv(path)
    )


def ingest_movies_csv(spark: SparkSession, path: str, out_dir: str, header: bool = True,
                      multi_line: bool = False) -> DataFrame:
    """Read catalog CSV files into the typed catalog table under ``out_dir``.

    Titles keep commas, quotes, blanks and Unicode. Lines that do not parse (such as
    a header repeated inside a file, or a non-integer id) or have no id go to ``out_dir/rejects``
    with the raw line.
    """
    rows = read_movies_csv(spark, path, header, multi_line).persist()
    unmark = [F.when(F.col(c) == QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) for c in ("title", "genres")]
    line = F.coalesce("_raw", F.to_csv(F.struct("movie_id", *unmark)))
    rows.where(F.col("_raw").isNotNull() | F.col("movie_id").isNull()).select(line.alias("line")).write.parquet(f"{out_dir}/rejects")
    valid = rows.where(F.col("_raw").isNull() & F.col("movie_id").isNotNull()).select("movie_id", *unmark)
    out = write_table(valid, f"{out_dir}/movies")
    rows.unpersist()
    return out
