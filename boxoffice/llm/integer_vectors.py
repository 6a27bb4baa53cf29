"""Vectors of whole numbers and their exact inner products.

Components are held as doubles, which represent floor(scale * x) exactly at any size. Sums of
products below 2^53 are exact in doubles too; larger ones are added up with Python's integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Doubles hold every whole number up to here.
EXACT = 2.0**53
LARGEST = 2**63 - 1


def dense(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of lists as a matrix, short lists filled up with zeros."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    size = np.diff(np.asarray(rows.offsets))
    if len(rows) and (size == width).all():
        return np.array(rows.flatten(), np.float64).reshape(-1, width)
    out = np.zeros((len(rows), width))
    at = np.repeat(np.arange(len(rows)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[at] = np.asarray(rows.flatten())
    return out


def widest(*columns: pa.ChunkedArray | pa.Array) -> int:
    whole = (c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns)
    return max(int(np.diff(np.asarray(c.offsets)).max(initial=0)) for c in whole)


def products(vectors: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Inner product of each vector with `one`, as 64-bit integers that stop at +-LARGEST."""
    bounds = np.abs(vectors) @ np.abs(one)
    exact = np.where(bounds < EXACT, vectors @ one, 0).astype(np.int64)
    for i in np.flatnonzero(~(bounds < EXACT)):
        total = sum(int(a) * int(b) for a, b in zip(vectors[i], one, strict=True))
        exact[i] = max(-LARGEST, min(LARGEST, total))
    return exact


def fitting(scores: np.ndarray) -> np.ndarray:
    """The scores, or an error if one of them did not fit into 64 bits."""
    if (np.abs(scores) >= LARGEST).any():
        raise OverflowError("a score does not fit into 64 bits; use a smaller scale")
    return scores
