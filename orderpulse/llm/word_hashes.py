"""Hashes of words and of runs of words, computed over whole Arrow batches with numpy.

A text is taken as UTF-8 bytes.  Words are the runs between separator bytes.
A word's hash is a polynomial over its bytes modulo 2**64, read off running
sums, so a batch of texts costs a few array passes and no Python object per
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of BASE modulo 2**64.
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at a time; running sums of this length stay in the CPU cache.
SLICE = 1 << 17

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * BASE)
_letters = np.arange(256)
CASELESS_VALUES = BYTE_VALUES[np.where((_letters >= 65) & (_letters <= 90), _letters + 32, _letters)]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(length, np.uint64)
    up, down = ones.copy(), ones.copy()
    up[1:], down[1:] = BASE, BASE_INVERSE
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def in_slices(column: pa.Array, rows: int = 256) -> Iterator[pa.Array]:
    """Parts of a batch, so that the working memory follows a few texts and not the size of a batch."""
    return (column.slice(i, rows) for i in range(0, len(column), rows))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (one more entry for the end).

    A null text counts as empty.
    """
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, starts, data = column.buffers()
    at = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def find_words(data: np.ndarray, at: np.ndarray, separators: np.ndarray = WHITE_SPACE):
    """Start and end byte of every word, and the index of each text's first word (plus the end)."""
    apart = np.ones(len(data) + 1, bool)
    np.take(separators, data, out=apart[1:])
    inside = ~apart[1:]
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    starts = np.flatnonzero(inside & (apart[:-1] | first[:-1]))
    ends = np.flatnonzero(inside & (np.append(apart[2:], True) | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """One 64-bit hash per word; with ``CASELESS_VALUES`` ASCII letters match in either case."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + SLICE)))
        low, high = int(starts[i]), int(ends[i:j].max())
        size = 1 << max(18, (high - low + 1).bit_length())
        up, down = _powers(size)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[:high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mixed(out)


def hash_shingles(words: np.ndarray, at: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """One hash per run of ``length`` words of each text, and where each text's hashes start.

    A text of fewer words has one shingle made of all of them; a text
    without words has none.
    """
    counts = np.diff(at)
    short = np.flatnonzero((counts > 0) & (counts < length))
    n = np.where(counts >= length, counts - length + 1, (counts > 0).astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(n)])
    if not len(words):
        return np.zeros(0, np.uint64), starts
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    rolled = np.zeros(len(words), np.uint64)
    for j in range(length):
        rolled = rolled * SHINGLE_BASE + padded[j:j + len(words)]
    keep = np.arange(starts[-1]) + np.repeat(at[:-1] - starts[:-1], n)
    out = rolled[keep]
    if len(short):
        joined = np.zeros(len(short), np.uint64)
        for j in range(length - 1):
            inside = j < counts[short]
            here = padded[np.minimum(at[short] + j, len(words))]
            joined = np.where(inside, joined * SHINGLE_BASE + here, joined)
        out[starts[short]] = joined + counts[short].astype(np.uint64)
    return mixed(out), starts


def shingles_of(column: pa.Array, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of every text in an Arrow column of strings, and where each text's start."""
    data, at = text_bytes(column)
    starts, ends, first = find_words(data, at)
    return hash_shingles(hash_words(data, starts, ends), first, length)
