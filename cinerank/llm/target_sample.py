"""Draw documents that look like a target corpus, by importance resampling.

Texts are bags of hashed one- and two-word features. How much more often a feature's
bucket occurs in the target than in the documents is its gain; a document's weight is the
mean gain of its features. Gumbel noise from a hash of the id turns weights into scores
whose highest ones are a weighted draw without replacement, the same in every run.

The cutoff is found without sorting all scores: a quantile sketch brackets it, exact counts
outside the bracket confirm or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import arrow_text as at_
from cinerank.llm.ordering import placed
from cinerank.llm.tables import written

BLOCK_WORDS = 1 << 20
LONG_WORD = 48

_codes = np.arange(256)
_IN_WORD = (_codes >= 128) | np.isin(_codes, list(b"0123456789abcdefghijklmnopqrstuvwxyz"))


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


_CRC = _crc_table()


@dataclass(frozen=True)
class SampleRules:
    """``percent`` of the documents with at least ``min_words`` words are drawn."""

    buckets: int = 10_000
    percent: int = 25
    min_words: int = 20
    seed: int = 7


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
    """The CRC-32 of each span of bytes, or of the bytes behind ``before`` and the span.

    All spans advance together by one byte a step; what long ones have left is done singly.
    """
    order = np.argsort(starts - ends, kind="stable")
    at, sizes = starts[order], (ends - starts)[order]
    register = np.full(len(at), 0xFFFFFFFF, np.uint32) if before is None else ~before[order]
    longer = np.searchsorted(-sizes, -np.arange(LONG_WORD + 1), side="left")
    for k in range(LONG_WORD):
        n = longer[k]
        if n == 0:
            break
        part = register[:n]
        register[:n] = _CRC[(part ^ data[at[:n] + k]) & np.uint32(255)] ^ (part >> np.uint32(8))
    out = np.empty_like(register)
    out[order] = ~register
    for i in order[: longer[LONG_WORD]].tolist():
        out[i] = zlib.crc32(data[starts[i] + LONG_WORD : ends[i]], int(out[i]))
    return out


def features(data: np.ndarray, at: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The row and the bucket of every feature, a bounded number of words at a time."""
    data = at_._LOWER[data]
    starts, ends = at_.word_bounds(data, at, _IN_WORD[data])
    rows = np.searchsorted(at, starts, side="right") - 1
    for a in range(0, len(starts), BLOCK_WORDS):
        part = slice(max(a - 1, 0), a + BLOCK_WORDS)
        s, e, row = starts[part], ends[part], rows[part]
        single = span_crcs(data, s, e)
        same = row[1:] == row[:-1]
        first = ~single[:-1][same]
        spaced = ~(_CRC[(first ^ np.uint32(32)) & np.uint32(255)] ^ (first >> np.uint32(8)))
        double = span_crcs(data, s[1:][same], e[1:][same], spaced)
        new = slice(1 if a else 0, None)
        yield np.concatenate([row[new], row[1:][same]]), np.concatenate([single[new], double]) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, text_column: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task sends one count per
    bucket it met, so the result is bounded by the number of buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in at_.slices(batches, "text"):
            for _, found in features(*at_.text_view(part.column("text")), buckets):
                total += np.bincount(found, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met])], names=["bucket", "n"])

    counts = texts.select(texts[text_column].alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counts.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and documents."""
    all_documents, all_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    ratios = (target + 1.0) * all_documents / ((documents + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def scored_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: SampleRules = SampleRules()) -> DataFrame:
    """One row per row of ``docs``: its id, n_words, n_features, weight and score.

    A null text counts as empty: no words and weight 0. A null id hashes as empty text.
    """
    gains = bucket_gains(*[bucket_counts(table, text_column, rules.buckets) for table in (docs, target)])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in at_.slices(batches, "text"):
            n_rows = part.num_rows
            total, n = np.zeros(n_rows, np.int64), np.zeros(n_rows, np.int64)
            for row, found in features(*at_.text_view(part.column("text")), rules.buckets):
                total += np.bincount(row, gains[found], n_rows).astype(np.int64)
                n += np.bincount(row, minlength=n_rows)
            columns = [pa.array(c) for c in ((n + 1) // 2, n, total // np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=[id_column, "n_words", "n_features", "weight"])

    narrow = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    weighed = narrow.mapInArrow(weigh, f"`{id_column}` {kind}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{rules.seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))


def cutoff(scored: DataFrame, n_drawn: int, id_column: str = "doc_id", error: float = 0.001):
    """The row (score, id) that ``n_drawn`` rows reach or exceed, by score and then smaller id."""
    n = scored.count()
    place = 1 - n_drawn / n
    while True:
        low, high = scored.stat.approxQuantile("score", [max(0.0, place - 2 * error), min(1.0, place + 2 * error)], error)
        above, reached = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < n_drawn <= reached:
            break
        error *= 4
    bracket = scored.where(F.col("score").between(low, high)).select("score", id_column)
    return placed(bracket, [], [F.desc("score"), F.asc(id_column)]).where(F.col("place") == n_drawn - above).first()


def ranked(scored: DataFrame, id_column: str = "doc_id", rules: SampleRules = SampleRules()) -> DataFrame:
    """``scored`` with a ``rank`` from 1 for the drawn rows, null for all others.

    Equal scores go to the smaller id, a null id first. ``scored`` should be a written table.
    """
    fit = F.col("n_words") >= rules.min_words
    n_drawn = scored.where(fit).count() * rules.percent // 100
    if n_drawn == 0:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    last = cutoff(scored.where(fit), n_drawn, id_column)
    key = F.col(id_column)
    tied = key.isNull() if last[id_column] is None else key.isNull() | (key <= F.lit(last[id_column]))
    inside = fit & ((F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & tied))
    best_first = [F.desc("score"), F.asc(id_column), F.asc("n_features"), F.asc("weight")]
    places = placed(scored.where(inside), [], best_first, "rank")
    # Rows that repeat the last id may stand behind the cutoff.
    places = places.withColumn("rank", F.when(F.col("rank") <= n_drawn, F.col("rank")))
    return places.unionByName(scored.where(~inside).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: SampleRules = SampleRules()) -> DataFrame:
    """The drawn documents with all their columns. Rows that share an id are drawn together."""
    scored = written(scored_documents(docs, target, id_column, text_column, rules), "scored")
    chosen = ranked(scored, id_column, rules).where("rank is not null").select(F.col(id_column).alias("_id")).distinct()
    return docs.join(chosen, docs[id_column].eqNullSafe(chosen["_id"]), "left_semi")


def document_target_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the quarter of the documents that resembles the benchmark texts; others have no rank."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    scored = written(scored_documents(docs, target), "scored")
    return ranked(scored).select("doc_id", "n_features", "weight", "score", "rank")
