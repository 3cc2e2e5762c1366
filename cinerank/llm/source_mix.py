"""Mix sources to target weights, by words, with distributed prefix sums.

Each source gets a share of all words by its weight, up to a limit of repeats; what a
small source cannot use goes to the others. Within a source, documents stand in the order
of a hash key, and the mix takes words from the start of that order until the source's
budget is used, going round again as often as needed. Everything runs as DataFrame
operations: the keys are cut into ranges, the ranges' sums give each range its start, and
one window per range does the rest, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinerank.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
MIX_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
RANGE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = MIX_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Word budgets from a table of (source, source_size), one row per source.

    Sources in code-point order, null last, take ``weights`` in turn. All budgets add up
    to the size of all sources; none exceeds ``max_epochs`` times its source's size, and
    the excess is shared again by weight. With w a weight and c its limit, that is
    min(c, level * w) for one common level: the first source by c / w that the level does
    not fill sets it.
    """
    by_name = W.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_epochs).alias("limit"),
    ).withColumn("fill", F.col("limit") / F.col("weight"))
    everyone = W.orderBy("fill", F.col("source").asc_nulls_last())
    earlier, all_rows = everyone.rowsBetween(W.unboundedPreceding, -1), everyone.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    level = (F.sum("source_size").over(all_rows) - before("limit")) / (F.sum("weight").over(all_rows) - before("weight"))
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.first(F.when(F.col("level") <= F.col("fill"), F.col("level")), ignorenulls=True).over(all_rows))
        .select("source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    order_by: Sequence[str],
    source_column: str = "source",
    weights: Sequence[float] = MIX_WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 17,
) -> DataFrame:
    """Each row of ``docs`` with a struct ``mix``: size, source_size, target, taken.

    ``taken`` counts the words the mix takes from the row, repeats included: whole passes
    over the source, then the part of the last pass that the budget still allows, so one
    document per source may be cut. ``order_by`` names the columns whose hash orders a
    source; rows equal in all of them are interchangeable, so reruns agree. Null sources
    form a source of their own, an empty source gets an empty budget, an empty table an
    empty mix. A column named ``mix`` in the input is replaced.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in order_by])
    keyed = docs.drop("mix").withColumn("mix", F.struct(size.alias("size"), key.alias("key"), F.shiftright(key, 64 - RANGE_BITS).alias("range")))
    ranges = keyed.groupBy(F.col(source_column).alias("source"), F.col("mix.range").alias("range")).agg(F.sum("mix.size").alias("words"))
    ranges = written(ranges, "source-ranges")
    budgets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    starts = ranges.withColumn("start", F.sum("words").over(W.partitionBy("source").orderBy("range")) - F.col("words"))
    plan = (
        starts.alias("r")
        .join(budgets.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source")))
        .select(F.struct("r.source", "r.range", "r.start", "b.source_size", "b.target").alias("plan"))
    )
    within = W.partitionBy(source_column, "mix.range").orderBy("mix.key", "mix.size").rowsBetween(W.unboundedPreceding, 0)
    words, total = F.col("mix.size"), F.col("plan.source_size")
    budget = F.round("plan.target").cast("long")
    passes = F.when(total > 0, F.floor(budget / total)).otherwise(0)
    left = budget - passes * total - F.col("plan.start") - (F.sum("mix.size").over(within) - words)
    taken = passes * words + F.greatest(F.lit(0), F.least(words, left))
    return (
        keyed.join(plan, F.col(source_column).eqNullSafe(F.col("plan.source")) & (F.col("mix.range") == F.col("plan.range")))
        .withColumn("taken", taken.cast("long"))
        .select(*[F.col(f"`{c}`") for c in keyed.columns if c != "mix"], F.struct(words.alias("size"), "plan.source_size", "plan.target", "taken").alias("mix"))
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time cut to the
    words left in the budget. Columns are those of ``docs``; ``n_chars``, where there is
    one, follows the text."""
    mixed = mix_sources(docs, word_count(F.col(text_column)), [id_column, text_column], **options)
    size, taken = F.col("mix.size"), F.col("mix.taken")
    copies = F.when(taken > 0, F.sequence(F.lit(1), F.ceil(taken / size).cast("int")))
    room = taken - (F.col("copy") - 1) * size
    start = F.array_join(F.slice(F.regexp_extract_all(F.col(text_column), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), 1, room.cast("int")), "")
    text = F.when(room >= size, F.col(text_column)).otherwise(start)
    out = mixed.withColumn("copy", F.explode(copies)).withColumn(text_column, text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text_column).cast(docs.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each, by source weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed = mix_sources(docs.select("doc_id", "source", "text"), word_count(F.col("text")), ["doc_id", "text"])
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")
