"""Arrow text columns as numpy arrays of characters.

Text models here work on whole batches of texts at once: the characters of
many texts lie in one array, and a text is a range of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Characters handled at once; a longer text makes a block of its own.
BLOCK_CHARS = 1 << 21
_BASE = 0x9E3779B97F4A7C15


def text_blocks(texts: pa.Array, limit: int = BLOCK_CHARS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` characters: first and last
    position in the column, code points, and where each text begins (with the
    end of the last one). A null text is empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        base = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, base + limit, side="right")))
        points = np.frombuffer("".join(texts.slice(first, last - first).to_pylist()).encode("utf-32-le"), np.uint32)
        yield first, last, points, np.concatenate([[0], ends[first:last] - base])
        first = last


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def hash_sums(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``range_hashes`` needs to hash any range of ``points``."""
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint64(1)) * _powers(_BASE, len(points)), out=sums[1:])
    return sums, _powers(pow(_BASE, -1, 2**64), len(points) + 1)


def range_hashes(sums: tuple[np.ndarray, np.ndarray], begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ranges; equal runs of characters have equal hashes
    wherever they stand."""
    mixed = (sums[0][end] - sums[0][begin]) * sums[1][begin]
    mixed ^= mixed >> np.uint64(31)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def run_hashes(points: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return range_hashes(hash_sums(points), begin, end)
