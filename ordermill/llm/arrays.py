"""Hashing, sliding-window and grouping utilities for task-local integer arrays."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 multipliers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive, element-wise hash of two arrays of 64-bit values."""
    return scramble(left) + right


def combine_sliding_windows(
    values: np.ndarray, width: int, combine: Callable, current_width: int = 1
) -> np.ndarray:
    """Aggregate each sliding window of size `width` from values that each span `current_width` positions."""
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class Groups:
    """A sort-based grouping of rows by unsigned integer key columns.

    Grouping is exact despite hash collisions. Groups are ordered by hash regardless of input order.
    """

    order: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, *columns: np.ndarray, seed: int = 0) -> "Groups":
        """Group rows by sorting on hash, then value, then row index."""
        # Only the high bits are used, and one multiplication mixes those well enough.
        multiplier = scramble(np.array([seed + 1], np.uint64))[0] | np.uint64(1)
        hashes = columns[0] * multiplier
        for column in columns[1:]:
            hashes ^= hashes >> np.uint64(32)
            hashes += column
            hashes *= multiplier

        # Pack row indices into the low bits, as a plain sort is several times faster than argsort.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        hashes &= ~index_mask
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        hashes.sort()
        order = (hashes & index_mask).view(np.int64)
        hashes &= ~index_mask

        is_start = changes(*(column.take(order) for column in columns))
        colliding_hashes = np.unique(hashes[is_start & ~changes(hashes)])
        for start, stop in zip(
            *(hashes.searchsorted(colliding_hashes, side) for side in ("left", "right"))
        ):
            rows = order[start:stop]
            rows[:] = rows[np.lexsort([column[rows] for column in columns])]
            is_start[start:stop] = changes(*(column[rows] for column in columns))
        starts = np.flatnonzero(is_start)
        return cls(order, starts, hashes.take(starts))

    @property
    def first_rows(self) -> np.ndarray:
        """The index of each group's first row."""
        return self.order.take(self.starts)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of rows in each group."""
        return np.diff(self.starts, append=len(self.order))

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate per-row values into one value per group."""
        return ufunc.reduceat(values.take(self.order), self.starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Map each group's value back to its rows, in the original row order."""
        per_row = np.empty(len(self.order), values.dtype)
        per_row[self.order] = np.repeat(values, self.sizes)
        return per_row
