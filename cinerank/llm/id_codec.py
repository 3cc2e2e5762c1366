"""A lossless codec for token ids: adaptive prediction and a range coder.

Ids are cut into blocks that are coded on their own, each from an empty model and with a
checksum, so any block can be read alone. In a block, the id that last followed the
previous two ids and the one that last followed the previous id are the order-2 and
order-1 predictions. How often either was right at its present confidence mixes them into
one distribution over "order 2 is right", "order 1 is right" and "neither"; in the last
case the id is coded whole by its order-0 frequency. A block is too short to learn how
often tens of thousands of ids occur, so a chunk states that once for all of its blocks.

All blocks of a chunk advance together, one id at a time, as numpy vectors. Nothing that
they learn is shared between them.

A chunk is: count of ids, ids per block, bytes of the frequencies (three uint32); then for
each block its length in bytes and the CRC-32 of its ids (two uint32); then the frequencies
and the blocks. Everything is little-endian; the last block is filled up with zeros.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
_SLOTS = 1024
_U8, _U64 = np.uint8, np.uint64
_ALL = slice(None)
_TOP, _LEAST, _BYTE = _U64(1 << 56), _U64(1 << 48), _U64(8)


class _Frequencies:
    """Order-0 shares of a chunk's ids: each id has ``size`` of ``1 << bits`` places from ``start`` on."""

    def __init__(self, present: np.ndarray, counts: np.ndarray):
        self.present, self.counts = present, counts
        bits = max(20, len(present).bit_length() + 2)
        self.bits, free = _U64(bits), (1 << bits) - len(present)
        self.places = np.maximum(1, counts * free // counts.sum())
        self.places[counts.argmax()] += (1 << bits) - self.places.sum()
        self.size = np.zeros(int(present[-1]) + 1, _U64)
        self.size[present] = self.places
        self.start = np.cumsum(self.size, dtype=_U64) - self.size

    @classmethod
    def of(cls, ids: np.ndarray) -> _Frequencies:
        counts = np.bincount(ids)
        present = np.flatnonzero(counts)
        return cls(present, counts[present])

    def to_bytes(self) -> bytes:
        """Gaps between ids, then counts, bytes of equal weight side by side."""
        numbers = np.concatenate([np.diff(self.present, prepend=0), self.counts]).astype("<u4")
        return zlib.compress(numbers.view(_U8).reshape(-1, 4).T.tobytes(), 9)

    @classmethod
    def from_bytes(cls, data: bytes) -> _Frequencies:
        numbers = np.ascontiguousarray(np.frombuffer(zlib.decompress(data), _U8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)
        gaps, counts = np.split(numbers, 2)
        return cls(np.cumsum(gaps), counts)

    def owners(self) -> np.ndarray:
        """The id of every place."""
        return np.repeat(self.present.astype(np.uint32), self.places)


class _Model:
    """The predictions of many blocks, and how they learn from each next id."""

    def __init__(self, blocks: int):
        self.rows = np.arange(blocks)
        self.slot = self.rows * _SLOTS
        self.guess = [np.zeros(blocks * _SLOTS, np.uint32) for _ in "12"]
        self.trust = [np.zeros(blocks * _SLOTS, _U8) for _ in "12"]
        start = [[8 * k1 + 8 * (k1 > 0), 8 * k2 + 8 * (k2 > 0), 24] for k2 in range(4) for k1 in range(4)]
        self.events = np.tile(np.array(start, np.int64)[:, [1, 0, 2]], (blocks, 1))
        self.last, self.before = np.zeros(blocks, np.uint32), np.zeros(blocks, np.uint32)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Guesses of order 1 and 2, and counts of (order 2 right, order 1 right, neither)."""
        mixed = self.last * np.uint32(0x9E3779B1)
        self.at = [self.slot + (mixed >> np.uint32(22)), self.slot + (((mixed ^ self.before) * np.uint32(0x85EBCA6B)) >> np.uint32(22))]
        self.now = [self.trust[k][self.at[k]] for k in (0, 1)]
        self.context = self.rows * 16 + self.now[1] * 4 + self.now[0]
        self.seen = [self.guess[k][self.at[k]] for k in (0, 1)]
        return self.seen[0], self.seen[1], self.events[self.context]

    def learn(self, ids: np.ndarray, event: np.ndarray) -> None:
        self.events[self.context, event] += 24
        for k in (0, 1):
            right = self.seen[k] == ids
            trust = self.now[k]
            replace = ~right & (trust < 2)
            self.guess[k][self.at[k]] = np.where(replace, ids, self.seen[k])
            self.trust[k][self.at[k]] = np.where(right, np.minimum(trust + _U8(1), _U8(3)), np.where(replace, _U8(1), trust - _U8(1)))
        self.before, self.last = self.last, ids


def _share(events: np.ndarray, event: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and size of each row's event among its counts, and their total."""
    a, b, c = events.T
    return np.where(event == 0, 0, np.where(event == 1, a, a + b)), np.where(event == 0, a, np.where(event == 1, b, c)), a + b + c


def _narrow(low: np.ndarray, width: np.ndarray, rows, start: np.ndarray, size: np.ndarray, total: np.ndarray) -> None:
    unit = width[rows] // total.astype(_U64)
    low[rows] += unit * start.astype(_U64)
    width[rows] = unit * size.astype(_U64)


def _narrow_to_ids(low: np.ndarray, width: np.ndarray, rows: np.ndarray, ids: np.ndarray, order0: _Frequencies) -> None:
    unit = width[rows] >> order0.bits
    low[rows] += unit * order0.start[ids]
    width[rows] = unit * order0.size[ids]


def _settled(low: np.ndarray, width: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """The rows whose top byte is final; where the interval has become too narrow around a
    change of that byte, it is cut to end there first."""
    bottom, size = (low, width) if rows is None else (low[rows], width[rows])
    same = (bottom ^ (bottom + size)) < _TOP
    thin = ~same & (size < _LEAST)
    out = np.flatnonzero(same | thin) if rows is None else rows[same | thin]
    if thin.any():
        cut = np.flatnonzero(thin) if rows is None else rows[thin]
        width[cut] = (~low[cut] + _U64(1)) & (_LEAST - _U64(1))
    return out


def _encode_blocks(ids: np.ndarray, order0: _Frequencies) -> list[bytes]:
    blocks, length = ids.shape
    model = _Model(blocks)
    low, width = np.zeros(blocks, _U64), np.full(blocks, 2**64 - 1, _U64)
    out, used = np.zeros((blocks, 6 * length + 16), _U8), np.zeros(blocks, np.int64)
    every = np.arange(blocks)
    for column in np.ascontiguousarray(ids.T):
        one, two, events = model.predict()
        event = np.where((column == two) & (events[:, 0] > 0), 0, np.where((column == one) & (events[:, 1] > 0), 1, 2))
        _narrow(low, width, _ALL, *_share(events, event))
        literal = np.flatnonzero(event == 2)
        _narrow_to_ids(low, width, literal, column[literal], order0)
        model.learn(column, event)
        rows = _settled(low, width)
        while len(rows):
            out[rows, used[rows]] = low[rows] >> _U64(56)
            used[rows] += 1
            low[rows] <<= _BYTE
            width[rows] <<= _BYTE
            rows = _settled(low, width, rows)
    for shift in range(56, -8, -8):
        out[every, used] = low >> _U64(shift) & _U64(255)
        used += 1
    return [row[:n].tobytes() for row, n in zip(out, used.tolist(), strict=True)]


def _decode_blocks(coded: list[bytes], length: int, order0: _Frequencies) -> np.ndarray:
    blocks = len(coded)
    model = _Model(blocks)
    sizes = np.fromiter(map(len, coded), np.int64, blocks)
    data = np.frombuffer(b"".join(coded) + bytes(8), _U8)
    at = np.cumsum(sizes) - sizes
    code = np.zeros(blocks, _U64)
    for _ in range(8):
        code = code << _BYTE | data[at]
        at += 1
    low, width = np.zeros(blocks, _U64), np.full(blocks, 2**64 - 1, _U64)
    ids, owners = np.zeros((length, blocks), np.uint32), order0.owners()
    for column in ids:
        one, two, events = model.predict()
        first, second = events[:, 0], events[:, 0] + events[:, 1]
        place = ((code - low) // (width // (second + events[:, 2]).astype(_U64))).astype(np.int64)
        event = (place >= first).astype(np.int64) + (place >= second)
        _narrow(low, width, _ALL, *_share(events, event))
        literal = np.flatnonzero(event == 2)
        found = owners[(code[literal] - low[literal]) // (width[literal] >> order0.bits)]
        _narrow_to_ids(low, width, literal, found, order0)
        column[:] = np.where(event == 0, two, one)
        column[literal] = found
        model.learn(column.copy(), event)
        rows = _settled(low, width)
        while len(rows):
            code[rows] = code[rows] << _BYTE | data[at[rows]]
            at[rows] += 1
            low[rows] <<= _BYTE
            width[rows] <<= _BYTE
            rows = _settled(low, width, rows)
    return np.ascontiguousarray(ids.T)


def encode_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Code ids below 2**24 as one chunk."""
    if len(ids) == 0:
        return np.array([0, block_ids, 0], "<u4").tobytes()
    if int(ids.max()) >= 1 << 24:
        raise ValueError("ids must be below 2**24")
    blocks = np.zeros((-(-len(ids) // block_ids), block_ids), np.uint32)
    blocks.reshape(-1)[: len(ids)] = ids
    order0 = _Frequencies.of(blocks.reshape(-1))
    coded, shares = _encode_blocks(blocks, order0), order0.to_bytes()
    table = np.array([[len(c), zlib.crc32(b.astype("<u4").tobytes())] for c, b in zip(coded, blocks, strict=True)], "<u4")
    return np.array([len(ids), block_ids, len(shares)], "<u4").tobytes() + table.tobytes() + shares + b"".join(coded)


def decode_ids(chunk: bytes) -> np.ndarray:
    """The ids of a chunk; a block that does not fit its checksum raises an error."""
    count, block_ids, shares = np.frombuffer(chunk, "<u4", 3).tolist()
    n = -(-count // block_ids)
    if n == 0:
        return np.zeros(0, np.uint32)
    table = np.frombuffer(chunk, "<u4", 2 * n, 12).reshape(n, 2).astype(np.int64)
    first = 12 + 8 * n
    order0 = _Frequencies.from_bytes(chunk[first : first + shares])
    ends = first + shares + np.cumsum(table[:, 0])
    blocks = _decode_blocks([chunk[e - s : e] for e, s in zip(ends.tolist(), table[:, 0].tolist(), strict=True)], block_ids, order0)
    for k, block in enumerate(blocks):
        if zlib.crc32(block.astype("<u4").tobytes()) != table[k, 1]:
            raise ValueError(f"block {k} does not match its checksum")
    return blocks.reshape(-1)[:count]
