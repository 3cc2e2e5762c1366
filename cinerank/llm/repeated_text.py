"""Remove long strings that stand more than once in a corpus.

Every string of the wanted length belongs to the smallest hash among its short windows,
its anchor, so equal strings share an anchor wherever they stand. Positions in a row with
one anchor form a segment. Most anchors stand once and need no further look. Segments
with equal content are repeated as a whole; the different segments of one anchor are a
suffix bucket, and buckets are sorted a bounded block at a time (``suffix_sort``). A
common phrase can gather more segments than a block holds. Those are cut anew by anchors
of longer windows, which fewer of them share, until every bucket fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import arrow_text as at_
from cinerank.llm.suffix_sort import repeated_starts
from cinerank.llm.tables import written

LENGTH = 400
WINDOW = 32
BLOCK_BYTES = 1 << 18
LARGE_BUCKET = 1 << 18
SEGMENT = "id long, text_hash long, start int, size int, anchor long, content long, again boolean"


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """id, text_hash and text; the first two name a text also where ids are null or repeat."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63))).alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def longer_window(window: int, length: int) -> int:
    """The next window to cut an oversized bucket by. It leaves a quarter of the string
    starts around a shared phrase together, and ends at the whole string."""
    rest = (length - window) // 4
    return length - rest if rest > 2 else length


def segments(data: np.ndarray, at: np.ndarray, length: int, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Row, start in the buffer, number of string starts and anchor of each segment, and
    whether the anchor's window stands in it more than once."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none.astype(bool)
    windows = at_.window_hashes(data, window)
    anchor = at_.sliding_min(windows, length - window + 1)
    n = len(anchor)
    long_rows = np.flatnonzero(np.diff(at) >= length)
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at[long_rows], 1)
    np.add.at(change, at[long_rows + 1] - length + 1, -1)
    inside = np.cumsum(change[:n]) > 0
    new = np.ones(n, bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    new[at[long_rows]] = True
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, n))
    passed = (windows[:n] == anchor) & ~np.append(new[1:], True)
    again = np.add.reduceat(passed, starts, dtype=np.int64) > 0
    keep = inside[starts]
    starts = starts[keep]
    return np.searchsorted(at, starts, side="right") - 1, starts, sizes[keep], anchor[starts].view(np.int64), again[keep]


def _segment_table(docs: DataFrame, length: int, window: int) -> DataFrame:
    """The segments of each text. Where the window is the whole string, a segment is a run
    of one string, and its content is that string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in at_.slices(batches, "text", 1 << 19):
            data, at = at_.text_view(part.column("text"))
            row, start, size, anchor, again = segments(data, at, length, window)
            raw = memoryview(np.ascontiguousarray(data))
            end = start + length + (size - 1 if window < length else 0)
            content = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(start.tolist(), end.tolist(), strict=True)]
            keys = [part.column(c).take(pa.array(row)) for c in ("id", "text_hash")]
            numbers = [pa.array((start - at[row]).astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(anchor), pa.array(np.array(content, np.uint64).view(np.int64)), pa.array(again)]
            yield pa.RecordBatch.from_arrays([*keys, *numbers], names=[f.split()[0] for f in SEGMENT.split(", ")])

    return docs.mapInArrow(run, SEGMENT)


def _runs(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of set flags with one owner."""
    on = np.flatnonzero(flags)
    if not len(on):
        return on, on
    cut = (np.diff(on) > 1) | (np.diff(owner[on]) != 0)
    return on[np.concatenate([[True], cut])], on[np.concatenate([cut, [True]])]


def _sorted_buckets(texts: DataFrame, length: int) -> DataFrame:
    """Repeated string starts, as runs (first, last) within segments, of whole buckets.
    Rows with one anchor and content are one segment."""

    def solve(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        anchors, contents, parts = zip(*rows, strict=True)
        data = np.frombuffer(b"".join(parts), np.uint8)
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        begin, counts = np.cumsum(sizes) - sizes, sizes - length + 1
        owner = np.repeat(np.arange(len(parts)), counts)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        first, last = _runs(repeated_starts(data, begin[owner] + offset, length), owner)
        own = owner[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(anchors, np.int64)[own]), pa.array(np.array(contents, np.int64)[own]), pa.array(offset[first].astype(np.int32)), pa.array(offset[last].astype(np.int32))],
            names=["anchor", "content", "first", "last"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, bucket, begun = [], 0, None, 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "bytes")), strict=True):
                if block and row[:2] == block[-1][:2]:
                    continue
                if row[0] != bucket:
                    if held >= BLOCK_BYTES // 2:
                        yield solve(block)
                        block, held = [], 0
                    bucket = row[0]
                block.append(row)
                held += len(row[2])
        if block:
            yield solve(block)
        at_.release_memory()

    return texts.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(run, "anchor long, content long, first int, last int")


def _run_list(first: Column, last: Column) -> Column:
    return F.array(F.struct(first.alias("first"), last.alias("last"))).alias("runs")


def _repeated_runs(docs: DataFrame, length: int, window: int = WINDOW) -> DataFrame:
    """(id, text_hash, runs): the first and last of string starts in a row whose strings also
    start elsewhere, with one row per segment that has any. ``docs`` holds id, text_hash
    and text."""
    everything = written(_segment_table(docs, length, window), "segments")
    if window == length:
        counts = everything.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.max("again").alias("again"))
        found = everything.join(counts.where("n > 1 or again"), ["anchor", "content"], "left_semi")
        return found.select("id", "text_hash", _run_list(F.col("start"), F.col("start") + F.col("size") - 1))
    twice = everything.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("anchor")
    shared = written(everything.join(twice, "anchor", "left_semi"), "shared-segments")
    place = F.min(F.struct("id", "text_hash", "start", "size")).alias("place")
    contents = written(shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.max("again").alias("again"), place), "contents")
    buckets = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(F.col("place.size") + length - 1).alias("bucket_bytes"))
    whole = contents.where("copies > 1").select("anchor", "content", F.lit(0).alias("first"), (F.col("place.size") - 1).alias("last"))

    wanted = contents.join(buckets, "anchor").where("kinds > 1 or (again and copies = 1)")
    wanted = wanted.select("place.id", "place.text_hash", F.struct("anchor", "content", "place.start", "place.size", (F.col("bucket_bytes") > LARGE_BUCKET).alias("large")).alias("segment"))
    by_text = wanted.groupBy("id", "text_hash").agg(F.collect_list("segment").alias("segments"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Repeated rows name one text; each task cuts it once.
        done: set[tuple[int, int]] = set()
        for part in at_.slices(batches, "text"):
            names = list(zip(part.column("id").to_pylist(), part.column("text_hash").to_pylist(), strict=True))
            first = dict(zip(reversed(names), range(len(names) - 1, -1, -1), strict=True))
            part = part.take(pa.array([i for name, i in first.items() if name not in done], pa.int64()))
            done.update(first)
            data, at = at_.text_view(part.column("text"))
            lists = part.column("segments")
            inner = lists.flatten()
            own = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            start = at[own] + inner.field("start").to_numpy()
            end = start + inner.field("size").to_numpy() + length - 1
            raw = data.tobytes()
            texts = pa.array([raw[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(inner.field(c) for c in ("anchor", "content", "large")), texts], names=["anchor", "content", "large", "bytes"])

    texts = docs.join(by_text, ["id", "text_hash"]).select("id", "text_hash", "text", "segments").mapInArrow(cut, "anchor long, content long, large boolean, bytes binary")
    texts = written(texts, "bucket-texts")
    found = _sorted_buckets(texts.where("not large"), length).union(whole).select("anchor", "content", _run_list(F.col("first"), F.col("last")))
    large = texts.where("large").select(F.col("anchor").alias("id"), F.col("content").alias("text_hash"), F.col("bytes").alias("text"))
    if not large.isEmpty():
        if not large.groupBy("id", "text_hash").count().where("count > 1").isEmpty():
            large = written(large.dropDuplicates(["id", "text_hash"]), "large-texts")
        found = found.union(_repeated_runs(large, length, longer_window(window, length)))
    # One row per content, so that a text with many copies meets its runs once per copy.
    found = found.groupBy("anchor", "content").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    moved = F.transform("runs", lambda r: F.struct((F.col("start") + r["first"]).alias("first"), (F.col("start") + r["last"]).alias("last")))
    return shared.join(found, ["anchor", "content"]).select("id", "text_hash", moved.alias("runs"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, text_hash, spans): the byte ranges of each text that repeated strings cover,
    for texts that have any. ``docs`` holds id, text_hash and text."""
    # Repeated rows name one text and bring equal runs; a set keeps one of each.
    runs = _repeated_runs(docs, length).groupBy("id", "text_hash").agg(F.flatten(F.collect_set("runs")).alias("runs"))
    return runs.select("id", "text_hash", F.transform("runs", lambda r: F.struct(r["first"].alias("begin"), (r["last"] + length).alias("end"))).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Ascending maximal ranges of overlapping or touching spans."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans or []):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def kept_bytes(text: bytes, removed: list[tuple[int, int]]) -> bytes:
    """``text`` without the given ascending ranges."""
    edges = [0, *(x for r in removed for x in r), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _with_spans(docs: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    """``docs`` with a column ``spans``; the columns that name a text are dropped again."""
    spans = repeated_spans(_keyed(docs, id_column, text_column), length)
    same: Column = (F.coalesce(docs[id_column].cast("long"), F.lit(-(2**63))) == spans["id"]) & (F.xxhash64(F.coalesce(docs[text_column], F.lit(""))) == spans["text_hash"])
    return docs.join(spans, same, "left").select(*[docs[c] for c in docs.columns], spans["spans"].alias("repeated spans"))


def removal_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per input row: its id, n_bytes, n_removed, n_spans and kept_sha256.

    A byte is removed if a string of ``length`` bytes covers it that also starts elsewhere,
    in the same text or another; all copies go. Strings never cross texts. A null text
    counts as empty. Repeated rows are copies of each other. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in at_.slices(batches, "text", 1 << 20):
            rows = []
            for text, spans in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("spans").to_pylist(), strict=True):
                removed = merged(spans)
                kept = kept_bytes(text or b"", removed)
                rows.append((len(text or b""), len(text or b"") - len(kept), len(removed), hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(list(c)) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=[id_column, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = _with_spans(docs.select(id_column, text_column), id_column, text_column, length).toDF("id", "text", "spans")
    kind = found.schema["id"].dataType.simpleString()
    return found.mapInArrow(run, f"`{id_column}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut out of their texts; documents left without a word
    are dropped. A character cut in two goes as a whole. ``n_chars``, where there is one,
    follows the text."""

    @F.pandas_udf("string")
    def cut(texts, spans):
        keep = lambda t, s: kept_bytes(t.encode(), merged([x if isinstance(x, dict) else x.asDict() for x in s])).decode(errors="ignore")
        return texts.combine(spans, lambda t, s: t if s is None or t is None else keep(t, s))

    found = _with_spans(docs, id_column, text_column, length)
    text = F.when(F.col("repeated spans").isNull(), F.col(text_column)).otherwise(cut(F.col(text_column), F.col("repeated spans")))
    out = found.withColumn(text_column, text).where(F.col("repeated spans").isNull() | F.col(text_column).rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text_column).cast(docs.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])


def document_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated strings of 400 bytes take from every document."""
    return removal_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
