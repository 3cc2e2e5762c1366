"""Document rules: word and repetition counts, and compression bands.

Repetitive text compresses far better than prose of its length, noise far worse. Each
document is compressed whole and in chunks of a fixed size with zstandard; a ratio
outside the band for its length rejects it. Longer prose compresses better, so the bands
rise with length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from cinerank.llm import arrow_text as at_

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


@dataclass(frozen=True)
class CompressionBands:
    """Limits for the ratio of bytes to compressed bytes.

    ``by_length`` lists (up to this many bytes, lowest ratio, highest ratio). A document
    of more than one chunk is also rejected when over ``chunk_share`` of its whole chunks
    lie outside ``chunk_band``.
    """

    by_length: tuple[tuple[float, float, float], ...] = (
        (512, 1.05, 2.0),
        (1024, 1.15, 2.1),
        (2048, 1.25, 2.2),
        (4096, 1.3, 2.3),
        (8192, 1.3, 2.4),
        (16384, 1.3, 2.5),
        (65536, 1.3, 2.7),
        (262144, 1.3, 2.8),
        (524288, 1.3, 2.95),
        (float("inf"), 1.3, 3.1),
    )
    chunk_bytes: int = 2048
    chunk_band: tuple[float, float] = (1.2, 2.3)
    chunk_share: float = 0.5
    level: int = 3


@dataclass(frozen=True)
class WordRules:
    """A document fails with fewer words than ``min_words``, or when more than
    ``max_repeat_percent`` of its words stand in repeated three-word windows."""

    min_words: int = 50
    max_repeat_percent: int = 50


REPORT = pa.schema(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("ratio", pa.float64()),
        ("odd_chunk_share", pa.float64()),
    ]
)


def repeated_window_words(words: np.ndarray, first: np.ndarray, width: int = 3) -> np.ndarray:
    """Per row, how many words stand in a window of ``width`` words found twice or more."""
    windows, starts = at_.shingle_hashes(words, first, width)
    twice, _ = at_.repeats(windows, starts)
    where = np.arange(len(windows)) + np.repeat(first[:-1] - starts[:-1], np.diff(starts))
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[where[twice] + k] = True
    return at_.row_sums(covered, first)


def compression(data: np.ndarray, at: np.ndarray, bands: CompressionBands) -> tuple[np.ndarray, np.ndarray]:
    """Per row: the whole text's ratio, and the share of its whole chunks outside the chunk band."""
    packer = zstandard.ZstdCompressor(level=bands.level, write_content_size=False)
    raw, size = memoryview(np.ascontiguousarray(data)), bands.chunk_bytes
    low, high = bands.chunk_band
    ratio, odd = np.zeros(len(at) - 1), np.zeros(len(at) - 1)
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
        if a == b:
            continue
        ratio[i] = (b - a) / len(packer.compress(raw[a:b]))
        if b - a >= 2 * size:
            chunks = [size / len(packer.compress(raw[k : k + size])) for k in range(a, b - size + 1, size)]
            odd[i] = sum(not low <= c <= high for c in chunks) / len(chunks)
    return ratio, odd


def judge(texts: pa.Array, rules: WordRules, bands: CompressionBands) -> pa.RecordBatch:
    """The report of each text, in order."""
    data, at = at_.text_view(texts)
    solid = ~at_._IS_SPACE[data]
    words, first = at_.word_hashes(data, at)
    lines, first_line = at_.line_hashes(data, at)
    n_words = np.diff(first)
    n_repeat = repeated_window_words(words, first)
    failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_percent * n_words)
    ratio, odd = compression(data, at, bands)
    limits = np.array(bands.by_length)
    band = np.minimum(np.searchsorted(limits[:, 0], np.diff(at)), len(limits) - 1)
    fits = (ratio >= limits[band, 1]) & (ratio <= limits[band, 2]) & (odd <= bands.chunk_share)
    columns = [
        n_words,
        at_.row_sums(solid & ((data & 0xC0) != 0x80), at),
        at_.row_sums(SYMBOLS[data], at),
        at_.row_sums(at_.repeats(lines, first_line)[1], first_line),
        n_repeat,
        failed,
        ~failed & fits,
        ratio,
        odd,
    ]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, REPORT, strict=True)], schema=REPORT)


def rule_report(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: WordRules = WordRules(),
    bands: CompressionBands = CompressionBands(),
) -> DataFrame:
    """One row per input row: its id, the counts, the ratios and the verdict ``kept``.

    A null text counts as empty and fails. Repeated rows are judged each on their own;
    other columns are not read, so their names do not matter. An empty table gives an
    empty report.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in at_.slices(batches, "text"):
            found = judge(part.column("text"), rules, bands)
            yield pa.RecordBatch.from_arrays([part.column("id"), *found.columns], names=[id_column, *REPORT.names])

    narrow = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, ratio double, odd_chunk_share double"
    return narrow.mapInArrow(run, f"`{id_column}` {kind}, {fields}")


def passing_documents(
    docs: DataFrame,
    text_column: str = "text",
    rules: WordRules = WordRules(),
    bands: CompressionBands = CompressionBands(),
) -> DataFrame:
    """The rows that pass every rule, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in at_.slices(batches, text_column):
            yield part.filter(judge(part.column(text_column), rules, bands).column("kept"))

    return docs.mapInArrow(run, docs.schema)


def document_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: which fail the word rules, and which their compression band."""
    return rule_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
