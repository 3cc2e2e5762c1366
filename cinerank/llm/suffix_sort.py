"""Find repeated strings of a fixed length in a block of texts by sorting its suffixes.

A difference cover is a set of positions modulo a period such that any two positions
reach the cover after the same number of steps, fewer than the period. The suffixes at
cover positions are ranked first. Then the others are sorted: those that agree on their
first bytes for longer than a step to the cover are told apart by the ranks they reach,
so no pair is ever compared byte by byte, and memory stays at a few integers per byte.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
#: Every difference modulo 31 occurs between two of these.
COVER = (0, 1, 3, 8, 12, 18)
MIN_LENGTH = 2 * PERIOD + 2
MAX_BLOCK = 1 << 21

_covered = np.isin(np.arange(2 * PERIOD), [*COVER, *(c + PERIOD for c in COVER)])
_steps = np.stack([_covered[i : i + PERIOD] for i in range(PERIOD)])
#: Steps after which positions of these two residues both lie in the cover.
STEPS = (_steps[:, None, :] & _steps[None, :, :]).argmax(2)


def _order(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys``, and a rank for each place in it; equal keys share a rank."""
    packed = keys << np.uint64(bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
    packed >>= np.uint64(bits)
    rank = np.zeros(len(keys), np.uint64)
    np.cumsum(packed[1:] != packed[:-1], out=rank[1:])
    return order, rank


def _ranks(keys: np.ndarray, bits: int) -> np.ndarray:
    order, rank = _order(keys, bits)
    out = np.empty_like(rank)
    out[order] = rank
    return out


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ascending positions ``starts`` begin a string of ``length`` bytes that
    also begins at another of them. ``data`` holds at most ``MAX_BLOCK`` bytes."""
    if length < MIN_LENGTH or len(data) > MAX_BLOCK:
        raise ValueError(f"strings of at least {MIN_LENGTH} bytes in blocks of at most {MAX_BLOCK} bytes")
    repeated = np.zeros(len(starts), bool)
    if len(starts) < 2:
        return repeated
    n, bits = len(data), int(len(data) + length).bit_length()
    width = np.uint64(bits)
    text = np.concatenate([data, np.zeros(length + PERIOD, np.uint8)]).astype(np.uint64)
    head = np.zeros(n, np.uint64)
    for k in range(5):
        head = head << np.uint64(8) | text[k : k + n]
    head = _ranks(head, bits)
    pad = np.zeros(length + PERIOD, np.uint64)
    for step in (5, 10, PERIOD - 20):
        head = _ranks(head << width | np.concatenate([head, pad])[step : step + n], bits)
    head = np.concatenate([head, pad])

    depth = (length - PERIOD + 1) // PERIOD * PERIOD
    sample = np.flatnonzero(np.isin(np.arange(n) % PERIOD, COVER))
    reach, known = head.copy(), PERIOD
    while known < depth:
        step = min(known, depth - known)
        reach[sample] = _ranks(reach[sample] << width | reach[sample + step], bits)
        known += step

    order, group = _order(head[starts], bits)
    which = order
    while True:
        sizes = np.bincount(group.astype(np.int64))
        many = sizes[group.astype(np.int64)] > 1
        which, group = which[many], group[many]
        if not len(which):
            return repeated
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        sizes = np.diff(np.append(first, len(group)))
        at, pivot = starts[which], starts[np.repeat(which[first + sizes // 2], sizes)]
        step = STEPS[at % PERIOD, pivot % PERIOD]
        side = np.ones(len(at), np.uint64)
        for table, skip in ((reach, step), (head, depth), (head, length - PERIOD)):
            a, b = table[at + skip], table[pivot + skip]
            side = np.where(side == 1, np.where(a < b, np.uint64(0), np.where(a > b, np.uint64(2), np.uint64(1))), side)
        equal = side == 1
        same = np.add.reduceat(equal, first, dtype=np.int64)
        repeated[which[equal & np.repeat(same > 1, sizes)]] = True
        dense = np.repeat(np.arange(len(first), dtype=np.uint64), sizes)
        which, dense, side = which[~equal], dense[~equal], side[~equal]
        order, group = _order(dense * np.uint64(3) + side, bits)
        which = which[order]
        if not len(which):
            return repeated
