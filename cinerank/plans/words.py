"""Word jobs over review texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import words as W
from cinerank.sources.csv_files import read_lines
from cinerank.sources.tables import read_table


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every review body."""
    return W.tokenize(read_table(spark, data_dir, "reviews"), "review_id", "body")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every lower-cased word over all review bodies."""
    return W.word_counts(tokenize_reviews(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased words of the reviews."""
    return W.top_words(word_counts(spark, data_dir), k)


def top_words_in_files(spark: SparkSession, path: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lower-cased words of a text file, or of all text files in a folder."""
    return W.top_words(W.word_counts(W.line_words(read_lines(spark, path))), k)


# SQL statements of the results (DuckDB dialect). DuckDB's lower() has no final-sigma rule and keeps
# dotted capital I as a plain i, so the SQL spells those two mappings out: a capital
# sigma after a letter and not before one becomes a final sigma, and U+0130 becomes
# i followed by U+0307.
_PIECES_SQL = """
SELECT review_id, unnest(regexp_split_to_array(body, '[ \\r\\n]')) AS token,
       generate_subscripts(regexp_split_to_array(body, '[ \\r\\n]'), 1) AS pos
FROM reviews WHERE body IS NOT NULL
"""

_WORD_SQL = (
    "lower(replace(regexp_replace(token, '(\\pL\\pM*)\\x{03A3}(\\pM*)(\\PL|$)', '\\1\u03c2\\2\\3', 'g'),"
    " '\u0130', 'i\u0307'))"
)

TOKENIZE_REVIEWS_SQL = f"""
SELECT review_id, row_number() OVER (PARTITION BY review_id ORDER BY pos)::INT AS token_no, token,
       {_WORD_SQL} AS word
FROM ({_PIECES_SQL})
WHERE regexp_matches(token, '[^\\t\\x0B\\f\\p{{Zs}}\\x{{2028}}\\x{{2029}}\\x{{FEFF}}]')
"""

WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS n FROM ({TOKENIZE_REVIEWS_SQL}) GROUP BY word"

TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS position, word, n
FROM ({WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 10
"""
