"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

The functions run inside Arrow-batched Spark tasks.  They work on the UTF-8 bytes of a whole batch, so no
Python string is made for a word.  Letters outside ASCII are kept as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
SLICE_BYTES = 1 << 21
CHUNK_BYTES = 1 << 24
BASE = 0x9E3779B97F4A7C15
STEP = U64(0xD6E8FEB86659FD93)

BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SIGNS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """``hashes`` of all words in order; text i has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> U64(32))) * STEP
    x = (x ^ (x >> U64(29))) * U64(BASE)
    return x ^ (x >> U64(32))


@lru_cache(maxsize=8)
def _codes(between: bytes) -> np.ndarray:
    """A random number per byte, equal for both cases of an ASCII letter and 0 for bytes between words."""
    lower = np.arange(256)
    lower[65:91] += 32
    codes = mix(lower.astype(U64) + U64(0x51ED27))
    codes[np.frombuffer(between, bool)] = 0
    return codes


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, U64), np.full(size, pow(BASE, -1, 1 << 64), U64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def chunks(batches: Iterator[pa.RecordBatch], text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text is a batch by itself."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.diff(utf8(batch.column(text))[1]))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; a null text has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, between: np.ndarray = BLANKS) -> Words:
    """Hashes of the words of each text, ASCII letters lower-cased; a null text has none.

    ``between`` marks the byte values that separate words.
    """
    data, offsets = utf8(texts)
    if not data.size:
        return Words(np.zeros(0, U64), np.zeros(len(texts) + 1, np.int64))
    inside = ~between[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < data.size]
    starts[edges] = inside[edges]
    begin = np.flatnonzero(starts)
    first = np.searchsorted(begin, offsets)
    codes, hashes = _codes(between.tobytes()), np.empty(begin.size, U64)
    at = 0
    while at < begin.size:
        to = max(at + 1, int(np.searchsorted(begin, begin[at] + SLICE_BYTES)))
        low, high = begin[at], begin[to] if to < begin.size else data.size
        up, down = _powers(max(SLICE_BYTES * 2, 1 << int(high - low).bit_length()))
        sums = np.add.reduceat(codes[data[low:high]] * up[:high - low], begin[at:to] - low)
        hashes[at:to] = mix(sums * down[begin[at:to] - low])
        at = to
    return Words(hashes, first)


def windows(found: Words, size: int) -> Words:
    """Hashes of every run of ``size`` words of each text; a text of fewer words, but not none, is one run."""
    hashes, first = found
    counts = found.counts()
    rolled = np.full(hashes.size, size, U64)
    for k in range(min(size, hashes.size)):
        rolled[:hashes.size - k] = rolled[:hashes.size - k] * STEP + hashes[k:]
    kept = np.ones(hashes.size, bool)
    n = np.maximum(counts - size + 1, np.minimum(counts, 1))
    tail = np.repeat(first[:-1] + n, counts - n) + ramp(counts - n)
    kept[tail] = False
    for i in np.flatnonzero((counts < size) & (counts > 0)):
        value = U64(counts[i])
        for h in hashes[first[i]:first[i + 1]]:
            value = U64((int(value) * int(STEP) + int(h)) & 0xFFFFFFFFFFFFFFFF)
        rolled[first[i]] = value
    return Words(mix(rolled[kept]), np.concatenate(([0], np.cumsum(n))))


def ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after the other."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


def distinct(found: Words) -> Words:
    """The distinct hashes of each text, ascending."""
    hashes, first = found.hashes.copy(), found.first
    for a, b in zip(first[:-1], first[1:]):
        hashes[a:b].sort()
    new = np.ones(hashes.size, bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][first[:-1] < hashes.size]] = True
    return Words(hashes[new], np.concatenate(([0], np.cumsum(new)))[first])


def signed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long type holds them."""
    return x.view(np.int64)
