"""Sets of hashed word n-grams (shingles) of whole texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
STEP = np.uint64(0xD6E8FEB86659FD93)

#: Upper-case ASCII letters become lower case; every other byte stays.
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
GAPS = np.zeros(256, bool)
GAPS[[32, *range(9, 14)]] = True


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and BASE^-i modulo 2^64, for i below 2^bits."""
    tables = []
    for base in (BASE, INVERSE):
        table = np.full(1 << bits, base, np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of every word, in order."""
    gap = GAPS[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(20, len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum((LOWERED[data].astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64))
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of WORDS consecutive words; of the whole sequence where it is shorter."""
    if not len(words):
        return words
    size = min(WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * STEP + words[k : len(words) - size + 1 + k]
    return np.unique(mix(total))


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text (no nulls), in order."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        yield shingle_set(word_hashes(data[begin:end]))
