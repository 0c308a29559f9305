"""Numpy helpers for columns of word hashes that reach Python as Arrow lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Words handled at a time, which bounds a worker's memory whatever the batch holds.
CHUNK_WORDS = 400_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each 64-bit integer (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in [0, 1)."""
    return (x >> np.uint64(11)) * (1.0 / (1 << 53))


def chunks(column: pa.ListArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Parts of a list column: first row, row after the last, their values, and row offsets."""
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_WORDS, "right")) - 1)
        part = offsets[row:end + 1]
        yield row, end, values[part[0]:part[-1]].view(np.uint64), part - part[0]
        row = end


def within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each row, and the row of each. A shorter row that
    has words gives one."""
    length = np.diff(offsets)
    count = np.where(length > 0, np.maximum(length - size + 1, 1), 0)
    row = np.repeat(np.arange(len(length)), count)
    at, end = offsets[:-1][row] + within(count), offsets[1:][row]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        out = mix(out + GOLDEN + np.where(at + k < end, padded[at + k], np.uint64(0)))
    return out, row
