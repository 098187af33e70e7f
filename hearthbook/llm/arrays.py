"""NumPy helpers for ragged arrays, stored as a flat array plus segment boundaries."""

from __future__ import annotations

import numpy as np


def lengths_to_bounds(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundaries of consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - lengths_to_bounds(lengths)[:-1], lengths
    )


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    bounds = run_bounds(sorted_values)
    return sorted_values[bounds[:-1]], bounds[1:] - bounds[:-1]


def segmented_cumsum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute cumulative sums that reset at each segment boundary."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))


def find_in_sorted(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``values`` in ``sorted_values`` and return the matching indices in each array."""
    insertion_points = np.searchsorted(sorted_values, values)
    in_bounds = np.flatnonzero(insertion_points < len(sorted_values))
    match_idx = in_bounds[
        sorted_values[insertion_points[in_bounds]] == values[in_bounds]
    ]
    return match_idx, insertion_points[match_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
