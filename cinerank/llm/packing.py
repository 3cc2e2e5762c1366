"""Pack token ids into training sequences of equal length with little padding.

Documents are cut into full windows; what remains of each is shared out by multiway
Karmarkar-Karp differencing: two partial partitions merge largest window against
smallest, always those whose windows differ most, until one partition with near-equal
windows is left. There are as many windows as the capacity asks for; what a window holds
above its capacity is cut off and laid where there is room.

Every task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import arrow_text as at_
from cinerank.llm.tokens import encode_column, tokenizer_path

CAPACITY = 1024
GROUP = 1024
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def even_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Share items out over ``windows`` groups with near-equal sums (indices per group)."""
    n = len(sizes)
    left, right = np.zeros(2 * n + 1, np.int64), np.zeros(2 * n + 1, np.int64)
    made = n + 1
    heap = []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[0], nodes[0] = size, i + 1
        heap.append((-size if windows > 1 else 0, i, sums, nodes))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a, x = heapq.heappop(heap)
        _, _, b, y = heapq.heappop(heap)
        b, y = b[::-1], y[::-1]
        sums, nodes = a + b, np.where(x > 0, x, y)
        both = np.flatnonzero((x > 0) & (y > 0))
        fresh = np.arange(made, made + len(both))
        left[fresh], right[fresh], nodes[both] = x[both], y[both], fresh
        made += len(both)
        order = np.argsort(-sums, kind="stable")
        sums, nodes = sums[order], nodes[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), i, sums, nodes))
    groups = []
    for node in heap[0][3].tolist() if heap else []:
        items, open_ = [], [node] if node else []
        while open_:
            k = open_.pop()
            if k <= n:
                items.append(k - 1)
            else:
                open_ += [int(left[k]), int(right[k])]
        groups.append(items)
    return groups


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) pieces that hold every item; all windows are full
    but the last, which is cut into powers of two if more than an eighth of it is empty.

    ``capacity`` is a power of two; sequences of such a length need no padding.
    """
    count = -(-sum(sizes) // capacity)
    windows, spare = [], []
    for items in even_windows(sizes, count):
        pieces, room = [], capacity
        for i in sorted(items):
            take = min(room, sizes[i])
            if take:
                pieces.append((i, 0, take))
            if take < sizes[i]:
                spare.append((i, take, sizes[i] - take))
            room -= take
        windows.append((room, pieces))
    windows.sort(key=lambda w: w[0])
    for k, (room, pieces) in enumerate(windows):
        while room and (spare or k < len(windows) - 1):
            if not spare:
                spare.append(windows[-1][1].pop())
                windows[-1] = (windows[-1][0] + spare[-1][2], windows[-1][1])
            i, start, length = spare.pop()
            take = min(room, length)
            pieces.append((i, start, take))
            if take < length:
                spare.append((i, start + take, length - take))
            room -= take
        windows[k] = (room, pieces)
        if spare and k == len(windows) - 2:
            windows[-1] = (windows[-1][0] - sum(s[2] for s in spare), windows[-1][1] + spare)
            spare = []
    out = [pieces for _, pieces in windows[:-1]]
    room, pieces = windows[-1]
    if room * 8 <= capacity:
        return [*out, pieces]
    loads = [1 << b for b in range(capacity.bit_length() - 1, -1, -1) if (capacity - room) >> b & 1]
    for load in loads:
        part = []
        while load:
            i, start, length = pieces.pop(0)
            take = min(load, length)
            part.append((i, start, take))
            if take < length:
                pieces.insert(0, (i, start + take, length - take))
            load -= take
        out.append(part)
    return out


class _Packer:
    """Gathers pieces until there are enough to share out, and numbers the sequences."""

    def __init__(self, capacity: int, group: int, first_id: int):
        self.capacity, self.group, self.next_id = capacity, group, first_id
        self.rest: list[tuple] = []

    def add(self, key, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield key, start, self.capacity, len(ids), self.next_id, 0, ids[start : start + self.capacity].tobytes()
            self.next_id += 1
        if whole < len(ids):
            self.rest.append((key, whole, len(ids), ids[whole:].copy()))
        if len(self.rest) >= self.group:
            yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        if not self.rest:
            return
        for pieces in fill_windows([len(r[3]) for r in self.rest], self.capacity):
            offset = 0
            for i, start, length in pieces:
                key, before, total, ids = self.rest[i]
                yield key, before + start, length, total, self.next_id, offset, ids[start : start + length].tobytes()
                offset += length
            self.next_id += 1
        self.rest = []


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 0,
    capacity: int = CAPACITY,
    group: int = GROUP,
) -> DataFrame:
    """The pieces of all documents: where each starts in its document, its length, and its
    place in a sequence, with its ids as little-endian unsigned 32-bit integers.

    Each text is encoded whole with the tokenizer file, then ``end_id`` is added; a null
    text counts as empty and still has its end id. Each row is its own document, also when
    ids repeat or are null; other columns are not read. ``group`` remainders are shared
    out at a time. An empty table gives no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, group, TaskContext.get().partitionId() << 40)
        kind = None

        def rows(found: list[tuple]) -> pa.RecordBatch:
            types = [kind, *[pa.int64()] * 5, pa.binary()]
            columns = zip(*found, strict=True) if found else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)

        for part in at_.slices(batches, "text", 2 << 20):
            kind = part.schema.field("id").type
            ids, at = encode_column(tokenizer, part.column("text"), end_id)
            found: list[tuple] = []
            for key, a, b in zip(part.column("id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                found += packer.add(key, ids[a:b])
            yield rows(found)
        if packer.rest:
            yield rows(list(packer.flush()))

    narrow = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    names = [id_column, *[f.split()[0] for f in PIECES.split(", ")]]
    return narrow.mapInArrow(run, f"`{id_column}` {narrow.schema['id'].dataType.simpleString()}, {PIECES}")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and describe every piece, its ids by their checksum."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
