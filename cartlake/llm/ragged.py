"""Ragged arrays stored as flat values and row offsets, for vectorized NumPy operations on batches of documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray | list[int]) -> Ragged:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> Ragged:
        return cls.of_sizes(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each given position in ``values``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sums of ``terms``, which must be aligned with ``values``."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(self), np.result_type(terms, np.int64))
        totals[non_empty] = np.add.reduceat(
            terms, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def without_last(self, count: int) -> Ragged:
        """Return a copy with the last ``count`` values of each row dropped."""
        drop_counts = np.minimum(self.sizes, count)
        remaining_values = np.delete(
            self.values, concat_ranges(self.bounds[1:] - drop_counts, drop_counts)
        )
        return Ragged.of_sizes(remaining_values, self.sizes - drop_counts)

    def excerpts(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Ragged:
        """Return ``self[row][start:end]`` for each given row. Ends are clipped to the row length; starts must not exceed it."""
        sizes = np.minimum(ends, self.sizes[rows]) - starts
        return Ragged.of_sizes(
            self.values[concat_ranges(self.bounds[rows] + starts, sizes)], sizes
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter each row by a boolean mask over ``values``."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.bounds))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` over all ``i``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def matrix_to_arrow(matrix: np.ndarray) -> pa.ListArray:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_arrow()
