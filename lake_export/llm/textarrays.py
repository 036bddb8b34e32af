"""Whole texts of an Arrow batch as NumPy arrays: bytes, words and 64-bit word hashes.

A word is a maximal run of characters other than space and U+0009..U+000D. Hashes are
the same in every process, so tasks can name equal words without talking to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(1 << max(16, n.bit_length()), base & MASK, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (in place)."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Words:
    """The words of some consecutive texts: word w is data[start[w]:end[w]], and text t
    has the words first[t]:first[t + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts data[offsets[t]:offsets[t + 1]]; offsets[0] is 0."""
    n = len(data)
    inside = ~BLANK[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # A word's polynomial hash is a difference of prefix sums, shifted back to exponent 0.
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * powers(pow(BASE, -1, 1 << 64), n + 1)[start])
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def text_slices(texts: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, UTF-8 bytes, offsets) for runs of whole texts of about
    `most` bytes each; null texts count as empty."""
    n = len(texts)
    if not n:
        return
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, at, data = texts.buffers()
    at = np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        to = min(n, max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1))
        yield row, to, data[at[row]:at[to]], at[row:to + 1] - at[row]
        row = to
