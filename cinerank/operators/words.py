"""Word operators over free text: tokens, word frequencies and the most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.text import token_array, word


def tokenize(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token: the id, ``token_no`` (1, 2, ... in text order), ``token`` and ``word``.

    Runs as one narrow stage (split, filter and explode), with no shuffle.
    """
    return texts.where(F.col(text_col).isNotNull()).select(
        F.col(id_col), F.posexplode(token_array(F.col(text_col))).alias("pos", "token")
    ).select(
        id_col,
        (F.col("pos") + 1).cast("int").alias("token_no"),
        "token",
        word(F.col("token")).alias("word"),
    )


def line_words(lines: DataFrame) -> DataFrame:
    """One ``word`` row per token of the lines in ``value``; words never join across lines."""
    return lines.select(F.explode(token_array(F.col("value"))).alias("token")).select(
        word(F.col("token")).alias("word")
    )


def word_counts(tokens: DataFrame) -> DataFrame:
    """Number of tokens per lower-cased word; frequent words are pre-counted map-side."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words with the greatest count, ties by word in code-point order."""
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    position = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("int")
    return top.select(position.alias("position"), "word", "n")
