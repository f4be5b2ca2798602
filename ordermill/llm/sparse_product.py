"""Multiplication of two blocks of a sparse binary matrix within a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import changes, concat_ranges

# Dense multiplication is cheaper for columns that contribute to more output cells than this.
_MAX_SPARSE_CELLS = 32
_COLUMNS_PER_CHUNK = 2048


def overlap_counts(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the `left` and `right` sets."""
    a, b = _ByColumn.of(left), _ByColumn.of(right)
    _, a_cols, b_cols = np.intersect1d(
        a.values, b.values, assume_unique=True, return_indices=True
    )
    cell_counts = a.counts[a_cols] * b.counts[b_cols]
    is_sparse = (cell_counts <= _MAX_SPARSE_CELLS) & (
        2 * cell_counts < a.height * b.height
    )

    overlaps = _sparse_overlap_counts(a, a_cols[is_sparse], b, b_cols[is_sparse])
    dense_indices = np.flatnonzero(~is_sparse)
    for start in range(0, len(dense_indices), _COLUMNS_PER_CHUNK):
        chunk = dense_indices[start : start + _COLUMNS_PER_CHUNK]
        overlaps += (a.dense(a_cols[chunk]) @ b.dense(b_cols[chunk]).T).astype(np.int64)
    return overlaps


@dataclass(frozen=True)
class _ByColumn:
    """A compressed sparse column (CSC) matrix with a row per set and a column per distinct value."""

    height: int
    values: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> "_ByColumn":
        values = np.concatenate(sets)
        order = np.argsort(values)
        rows = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
            order
        ]
        starts = np.flatnonzero(changes(values[order]))
        counts = np.diff(starts, append=len(rows))
        return cls(len(sets), values[order[starts]], starts, counts, rows)

    def rows_in(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[columns], self.counts[columns])]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[
            self.rows_in(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return matrix


def _sparse_overlap_counts(
    a: _ByColumn, a_cols: np.ndarray, b: _ByColumn, b_cols: np.ndarray
) -> np.ndarray:
    columns = np.repeat(b_cols, a.counts[a_cols])
    flat_indices = np.repeat(
        a.rows_in(a_cols), b.counts[columns]
    ) * b.height + b.rows_in(columns)
    return np.bincount(flat_indices, minlength=a.height * b.height).reshape(
        a.height, b.height
    )
