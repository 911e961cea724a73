"""Vectorised NumPy helpers for processing many short runs of consecutive rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start.nonzero()[0]


def run_lengths(starts: np.ndarray, total_rows: int) -> np.ndarray:
    """Return the length of each run, given the start indices and the total row count."""
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], total_rows
    return ends - starts


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return offsets + np.arange(len(offsets))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each with a total weight below ``limit`` excluding its last row."""
    starts = run_starts((weights.cumsum() - weights) // limit).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])
