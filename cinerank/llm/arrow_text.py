"""Vectorised views of Arrow text columns: bounded slices, word hashes, byte-window hashes.

The functions run inside tasks on the batches that Spark hands to ``mapInArrow``. They
work on the column's own UTF-8 buffer, so no Python string is made per row or word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_rng = np.random.default_rng(20240607)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(1024)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row (one more than rows).

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps Python workers for later tasks,
    which would otherwise hold the most that any earlier task needed."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows of about ``limit`` text bytes, so that what a
    task holds does not follow the length of the texts. One longer text comes alone."""
    for batch in batches:
        _, at = text_view(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
            yield batch.slice(start, min(end, batch.num_rows) - start)
            start = end
        release_memory()


def word_bounds(data: np.ndarray, at: np.ndarray, solid: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word: a run of bytes other than space, tab, line feed,
    vertical tab, form feed and carriage return, or of those marked in ``solid``. Words end
    where their row ends."""
    if len(data) == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if solid is None:
        solid = ~_IS_SPACE[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    rows = at[:-1][at[:-1] < at[1:]]
    first[rows] = solid[rows]
    last = solid.copy()
    last[:-1] &= ~solid[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, skip: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next one, without those in ``skip``.

    Skipped bytes may only stand at the end of a span.
    """
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    sizes = np.diff(np.append(starts, len(data)))
    inside = np.zeros(len(data), np.int64)
    inside[starts[0] :] = np.arange(len(data) - starts[0]) - np.repeat(starts - starts[0], sizes)
    powers = _POWERS if sizes.max() <= len(_POWERS) else _powers(int(sizes.max()))
    terms = (_LOWER_CODES if lower else _BYTE_CODES)[data] * powers[np.minimum(inside, len(powers) - 1)]
    terms[skip] = 0
    return mix(np.add.reduceat(terms, starts))


def word_hashes(data: np.ndarray, at: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word and, per row, the index of its first word (one more
    than rows). ``lower`` folds A-Z to a-z first."""
    starts, _ = word_bounds(data, at)
    return span_hashes(data, starts, _IS_SPACE[data], lower), np.searchsorted(starts, at)


def line_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each line that holds a word, and per row the index of its first such line."""
    first = np.zeros(len(data) + 1, bool)
    first[at[:-1]] = True
    first[1:][data == 10] = True
    starts = np.flatnonzero(first[:-1])
    if len(starts) == 0:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    worded = np.add.reduceat(~_IS_SPACE[data], starts, dtype=np.int64) > 0
    return span_hashes(data, starts, data == 10)[worded], np.searchsorted(starts[worded], at)


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each item, from the index of each row's first item."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def row_sums(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each row."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def repeats(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per item: whether its hash stands twice or more in its row, and whether it stood
    there earlier."""
    keyed = hashes + mix(row_of(first).astype(np.uint64))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    again, twice = np.zeros(len(keyed), bool), np.zeros(len(keyed), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``width`` words within a row, and per row the first one's index."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out + words[k : k + n] + np.uint64(k + 1))
    counts = np.maximum(0, np.diff(first) - width + 1)
    starts = np.concatenate([[0], np.cumsum(counts)])
    where = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], counts)
    return out[where], starts


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A mixed 64-bit hash of the ``width`` bytes that start at each position.

    Built by doubling: the hash of 2k bytes follows from two hashes of k bytes.
    """
    n = len(data) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    base = lambda k: np.uint64(pow(_BASE, k, 1 << 64))
    power, size, out, done = _BYTE_CODES[data], 1, None, 0
    left = width
    while True:
        if left & 1:
            if out is None:
                out, done = power, size
            else:
                m = min(len(out) - size, len(power)) if size < len(out) else 0
                out = power[:m] * base(done) + out[size : size + m]
                done += size
        left >>= 1
        if not left:
            return mix(out[:n])
        power = power[:-size] * base(size) + power[size:]
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each window of ``width`` values, by doubling the window."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
