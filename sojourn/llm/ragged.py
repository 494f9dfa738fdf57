"""NumPy helpers for ragged arrays: variable-length sequences stored contiguously in one flat array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_MULTIPLIER = np.uint64(pow(int(ODD_MULTIPLIER), -1, 2**64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split consecutive items into slices whose total size is at most ``limit`` plus the size of one item."""
    boundaries = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if stop > start
    ]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """For each row, return the index of the first row in its run."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each row within its run."""
    return np.arange(len(is_run_start)) - run_start_indices(is_run_start)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that any subset of the output bits can be used as a hash."""
    values = values * ODD_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= ODD_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def range_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``values[start:end]``. Ranges may overlap."""
    prefix_sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(
        np.cumprod(np.full(len(values), ODD_MULTIPLIER)) * values.astype(np.uint64),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(np.full(len(values), _INVERSE_MULTIPLIER))
    return mixed((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
