"""NumPy helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and offset within its group, for contiguous groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any column differs from the previous row."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_group_start


def mark_duplicates(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in groups of two or more, given a mask of group starts."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Check whether each value occurs in an array sorted in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive batch slices covering all elements.

    The total size of each batch, excluding its last element, is less than ``target_size``.
    """
    starts = np.flatnonzero(
        mark_group_starts((np.cumsum(sizes) - sizes) // target_size)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])
