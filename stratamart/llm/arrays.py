"""NumPy helpers for ragged arrays. `offsets` always holds the start of each row, followed by the end of the last."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(counts)[offsets])


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each row with `ufunc`, using `fill_value` for empty rows."""
    non_empty = offsets[1:] > offsets[:-1]
    result = np.full(len(non_empty), fill_value, values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    ends = counts.cumsum()
    shifts = (starts - ends + counts).repeat(counts)
    return shifts + np.arange(len(shifts))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size is at most `max_size`. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> SparseRows:
        offsets = self.offsets[rows.start : rows.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.columns[entries], self.values[entries]
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix, batching rows that have the same number of entries."""
        if dense.ndim == 1:
            return reduce_rows(np.add, self.values * dense[self.columns], self.offsets)
        sizes = np.diff(self.offsets)
        product = np.zeros((len(self), dense.shape[1]), dense.dtype)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            entries = self.offsets[rows, None] + np.arange(size)
            product[rows] = (
                self.values[entries][:, None]
                @ dense.take(self.columns[entries], axis=0)
            )[:, 0]
        return product

    def transposed(self, num_columns: int) -> SparseRows:
        order = np.argsort(self.columns, kind="stable")
        offsets = sizes_to_offsets(np.bincount(self.columns, minlength=num_columns))
        return SparseRows(
            offsets, offsets_to_row_indices(self.offsets)[order], self.values[order]
        )

    def normalised(self) -> SparseRows:
        """Return the matrix with each row scaled to unit L2 norm."""
        norms = np.sqrt(reduce_rows(np.add, self.values**2, self.offsets))
        return SparseRows(
            self.offsets,
            self.columns,
            self.values / norms.repeat(np.diff(self.offsets)),
        )
