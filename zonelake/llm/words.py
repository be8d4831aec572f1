"""Word offsets and word hashes of Arrow string batches, computed with numpy.

A word is a run of characters outside space, tab, line feed, vertical tab, form
feed and carriage return. All of these are single bytes in UTF-8, so words are
found on the raw bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

#: The word pattern for the regular expression functions.
WORD = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 21
SLICE_ROWS = (1 << 16) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@dataclass
class Words:
    """Words of several texts: byte offsets, and each text's first word."""

    data: np.ndarray      # bytes of all texts
    text_at: np.ndarray   # byte offset of each text, and the end
    start: np.ndarray     # byte offset of each word
    end: np.ndarray
    first: np.ndarray     # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a string array. Null texts have none. ``lower`` maps A-Z to a-z."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if len(texts) == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(1, np.int64), none, none, np.zeros(1, np.int64))
    _, offsets, raw = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8)[at[0]:at[-1]] if raw is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | cut))
    end = np.flatnonzero(before & (~inside | cut))
    return Words(data, at, start, end, np.searchsorted(start, at))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``limit`` bytes, each with its first row; a longer text stands alone."""
    texts = texts.cast(pa.large_string()) if not pa.types.is_large_string(texts.type) else texts
    if len(texts) == 0:
        return
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    row = 0
    while row < len(texts):
        stop = min(max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1), row + SLICE_ROWS)
        yield row, texts.slice(row, stop - row)
        row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _sized(base: int, n: int) -> np.ndarray:
    return _powers(base, max(SLICE_BYTES, 1 << max(n, 2).bit_length()))[:n]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes.

    A running polynomial over all bytes gives every word's value as one
    difference, which is then shifted to position zero.
    """
    n = len(words.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((words.data + np.uint64(1)) * _sized(_BASE, n), out=sums[1:])
    back = _sized(pow(_BASE, -1, 1 << 64) & _MASK, n)
    value = (sums[words.end] - sums[words.start]) * back[words.start]
    return mix(value + (words.end - words.start).astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` successive words, order included."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + n]
    return mix(out)


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words of each text; 0 for null."""
    return pa.array(np.concatenate([find_words(part).counts for _, part in slices(texts)] or [np.zeros(0, np.int64)]), pa.int64())
