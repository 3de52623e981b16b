"""Words and shingles of whole Arrow batches as 64-bit hashes, computed with NumPy.

A batch is cut into slices of about a quarter of a megabyte of text, so arrays
(eight bytes for each byte of text) stay in the CPU cache and memory does not depend on how many long texts a batch holds.  A
text is never cut.  Word hashes come from one prefix sum over the bytes of a
slice: there is no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[[i for i in range(128) if not chr(i).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers 0..n of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h + np.uint64((0x632BE59BD9B4E019 * (2 * seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    h ^= h >> np.uint64(31)
    h *= np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Words:
    """Words of the rows ``first`` to ``first + rows`` of a batch; ``offsets[i]:offsets[i + 1]`` are row i's.

    ``data`` has the bytes of all rows, row i's from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    first: int
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.offsets))


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of whole texts of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        stop = min(n, max(stop, row + 1))
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def words(texts: pa.Array, punctuation: bool = True) -> Iterator[Words]:
    """Hashed words of every text, ASCII letters lower-cased, cut at ASCII white space.

    With ``punctuation=False`` ASCII punctuation separates words as well.
    """
    gaps = _SPACE if punctuation else _PUNCTUATION
    for first, data, offsets in byte_slices(texts):
        n = len(data)
        gap = np.ones(n + 1, bool)
        np.take(gaps, data, out=gap[:n])
        begins = np.zeros(n + 1, bool)
        begins[offsets] = True
        starts = np.empty(n + 1, bool)
        starts[0] = True
        starts[1:] = gap[:-1]
        starts |= begins
        starts &= ~gap
        ends = gap.copy()
        ends |= begins
        ends[1:] &= ~gap[:-1]
        ends[0] = False
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        up, down = _power_tables(n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:n], out=sums[1:])
        yield Words(first, mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets), starts,
                    ends, data, offsets)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted within the row, and the rows' offsets.

    A row with fewer than ``size`` words has one shingle of all its words; a row without words has none.
    """
    factors = [np.uint64(_BASE * (2 * i + 3) & 0xFFFFFFFFFFFFFFFF) for i in range(size)]
    counts = np.diff(w.offsets)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate(([0], np.cumsum(made)))
    at = np.repeat(w.offsets[:-1] - offsets[:-1], made) + np.arange(offsets[-1])
    left = np.repeat(counts, made)
    h = np.zeros(len(at), np.uint64)
    for i, factor in enumerate(factors):
        if i == 0:
            h += w.hashes[at] * factor
        else:
            part = w.hashes[np.minimum(at + i, max(len(w.hashes) - 1, 0))] * factor
            h += np.where(left > i, part, np.uint64(i))
    h = mix(h)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a > 1:
            h[a:b].sort()
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    new[offsets[:-1][made > 0]] = True
    return h[new], np.concatenate(([0], np.cumsum(new)))[offsets]
