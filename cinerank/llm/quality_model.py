"""A quality score learned from preferences between documents.

Each labelled good document is preferred to labelled bad ones. A Bradley-Terry model
gives every document a strength, linear in features of its text, such that the logistic
of a difference in strength is the chance of being preferred. Documents below a quantile
of the strengths seen in training count as bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import arrow_text as at_
from cinerank.llm.quality_rules import SYMBOLS, repeated_window_words

THRESHOLD = 0.3
MAX_LABELLED = 20_000
OPPONENTS = 8

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_STOP = np.isin(_BYTES, list(b".,;:!?"))
_SHOUT = _BYTES == 33


def features(texts: pa.Array) -> np.ndarray:
    """One row of text measures per text, all from the whole text; zeros for an empty one."""
    data, at = at_.text_view(texts)
    words, first = at_.word_hashes(data, at)
    starts, ends = at_.word_bounds(data, at)
    lines, first_line = at_.line_hashes(data, at)
    size, n_words = np.maximum(1, np.diff(at)), np.maximum(1, np.diff(first))
    share = lambda table: at_.row_sums(table[data], at) / size
    _, again = at_.repeats(words, first)
    short = (ends - starts) == 1
    lengths = at_.row_sums(ends - starts, first)
    shouted = np.zeros(len(words), bool)
    if len(words):
        upper = np.add.reduceat(_UPPER[data], starts, dtype=np.int64)
        shouted = upper * 2 > (ends - starts)
    return np.column_stack(
        [
            np.log1p(np.diff(first)) / 10,
            lengths / n_words / 10,
            share(_UPPER),
            share(_DIGIT),
            share(_LETTER),
            share(_STOP),
            share(_SHOUT),
            share(SYMBOLS),
            at_.row_sums(again, first) / n_words,
            repeated_window_words(words, first) / n_words,
            at_.row_sums(at_.repeats(lines, first_line)[1], first_line) / np.maximum(1, np.diff(first_line)),
            at_.row_sums(short, first) / n_words,
            at_.row_sums(shouted, first) / n_words,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Weights of the standardised features, and the strength at which ``THRESHOLD`` lies."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; ``THRESHOLD`` at the cut."""
        strength = np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.cut + np.log(THRESHOLD / (1 - THRESHOLD)), -40, 40)))


def fit_preferences(x: np.ndarray, good: np.ndarray, opponents: int = OPPONENTS, penalty: float = 1e-3) -> QualityModel:
    """Fit strengths by Newton steps on the logistic loss of good-minus-bad differences.

    Every document of the rarer kind meets ``opponents`` of the other, drawn with a fixed
    seed. With labels of one kind only, every document scores above the threshold if they
    are good and below it otherwise.
    """
    mean, scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    z = np.clip((x - mean) / scale, -8, 8)
    a, b = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(x.shape[1])
    if not len(a) or not len(b):
        return QualityModel(mean, scale, weights, -1.0 if len(a) or not len(b) else 1.0)
    rng, n = np.random.default_rng(11), opponents * max(len(a), len(b))
    difference = z[a[rng.permutation(n) % len(a)]] - z[b[rng.permutation(n) % len(b)]]
    for _ in range(25):
        miss = 1 / (1 + np.exp(np.clip(difference @ weights, -40, 40)))
        slope = difference.T @ miss / n - penalty * weights
        curve = (difference * (miss * (1 - miss))[:, None]).T @ difference / n + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    strength = np.sort(z @ weights)
    low, high = strength[max(0, len(b) - 1)], strength[min(len(b), len(strength) - 1)]
    return QualityModel(mean, scale, weights, float((low + high) / 2))


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Fit on at most ``max_labelled`` labelled documents, taken in the order of a hash.

    ``labels`` holds doc_id and quality; rows without either are left out.
    """
    bounded = labels.select("doc_id", "quality").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    known = docs.select("doc_id", "text").join(F.broadcast(bounded), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in at_.slices(batches, "text"):
            x = features(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(list(x), pa.list_(pa.float64())), part.column("quality").cast(pa.int32())], names=["doc_id", "x", "quality"])

    rows = known.mapInArrow(run, "doc_id long, x array<double>, quality int").toPandas().sort_values("doc_id", kind="stable")
    x = np.stack(rows["x"].tolist()) if len(rows) else np.zeros((0, features(pa.array([""])).shape[1]))
    return fit_preferences(x, rows["quality"].to_numpy() == 1)


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id, score and predicted (1 at the threshold or above) of every row.

    The score follows from the text alone; a null text counts as empty. Repeated rows get
    a row each, and other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in at_.slices(batches, "text"):
            score = model.score(features(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model that never sees the labels of fold 0."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = train(docs, labels.where(fold(F.col("doc_id")) != 0))
    return score_documents(docs, model).select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", "predicted")
