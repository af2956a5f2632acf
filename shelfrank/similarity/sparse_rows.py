"""A batch of sparse vectors as flat NumPy arrays, used by the Arrow functions in the similarity joins."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_TABLE_CELLS = 1 << 19


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def bounded_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split ``sizes`` into consecutive slices that each sum to less than ``target_size``, excluding their last item."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


class SparseRows(NamedTuple):
    """Sparse vectors in row-major coordinate (COO) format. ``owners[e]`` is the row index of entry ``e``."""

    sizes: np.ndarray
    owners: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, indices: pa.ListArray, values: pa.ListArray | None = None
    ) -> "SparseRows":
        """Build from Arrow list arrays. Without ``values``, rows are sets, whose overlap counts are exact in float32."""
        sizes = np.diff(indices.offsets.to_numpy())
        flat_indices = indices.flatten().to_numpy().astype(np.int64, copy=False)
        weights = (
            np.ones(len(flat_indices), np.float32)
            if values is None
            else values.flatten().to_numpy()
        )
        return cls(
            sizes, np.repeat(np.arange(len(sizes)), sizes), flat_indices, weights
        )

    @classmethod
    def of_batch(cls, batch: pa.RecordBatch) -> "SparseRows":
        """Build from a record batch with an ``indices`` column and an optional ``values`` column."""
        return cls.of(
            batch["indices"],
            batch["values"] if "values" in batch.schema.names else None,
        )

    @property
    def starts(self) -> np.ndarray:
        """The offset of each row's first entry."""
        return np.cumsum(self.sizes) - self.sizes

    def compact(self) -> "SparseRows":
        """Remap the indices to a contiguous range starting at 0, for vectors over a large vocabulary."""
        return self._replace(indices=np.unique(self.indices, return_inverse=True)[1])

    def only(self, mask: np.ndarray) -> "SparseRows":
        """Filter the entries by ``mask``, preserving the number of rows."""
        sizes = np.bincount(self.owners[mask], minlength=len(self.sizes))
        return SparseRows(
            sizes, self.owners[mask], self.indices[mask], self.values[mask]
        )

    def less(self, ref_rows: np.ndarray) -> "SparseRows":
        """Subtract row ``ref_rows[i]`` from each row ``i``, unless it references itself, and drop zero entries."""
        row_indices = np.arange(len(ref_rows))
        ref_sizes = self.sizes[ref_rows] * (ref_rows != row_indices)
        ref_entries = np.repeat(
            self.starts[ref_rows] - np.cumsum(ref_sizes) + ref_sizes, ref_sizes
        ) + np.arange(ref_sizes.sum())
        coords = np.r_[
            self.owners << 32 | self.indices,
            np.repeat(row_indices, ref_sizes) << 32 | self.indices[ref_entries],
        ]
        sort_order = np.argsort(coords, kind="stable")
        group_starts = np.flatnonzero(np.diff(coords[sort_order], prepend=-1))
        values = np.add.reduceat(
            np.r_[self.values, -self.values[ref_entries]][sort_order], group_starts
        )
        owners, indices = np.divmod(
            coords[sort_order[group_starts[values != 0]]], 1 << 32
        )
        return SparseRows(
            np.bincount(owners, minlength=len(ref_rows)),
            owners,
            indices,
            values[values != 0],
        )

    def by_size(self, n_entries: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and a matrix of entry offsets for equal-sized rows, about ``n_entries`` entries at a time."""
        starts = self.starts
        for size in np.unique(self.sizes).tolist():
            rows = np.flatnonzero(self.sizes == size)
            for chunk in np.array_split(
                rows, min(len(rows) * size // n_entries + 1, len(rows))
            ):
                yield chunk, starts[chunk, None] + np.arange(size)

    def preceding(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each row."""
        prefix_sums = np.r_[0, np.cumsum(values)]
        return prefix_sums[:-1] - prefix_sums[self.starts][self.owners]

    def as_lists(self, row_indices: np.ndarray, items: np.ndarray) -> pa.ListArray:
        """Group ``items`` into one list per row. ``row_indices`` must be sorted in ascending order."""
        offsets = np.searchsorted(row_indices, np.arange(len(self.sizes) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


class PairDotProducts:
    """Exact dot products of row pairs: scatters chunks of left rows into a dense buffer, then gathers by right index."""

    def __init__(self, left: SparseRows, right: SparseRows, width: int):
        self._left = left
        self._right = right
        self._width = width
        self._left_starts = left.starts
        self._right_starts = right.starts
        self._table = np.zeros(_TABLE_CELLS + 2 * width)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the dot product of each left row ``a[i]`` with right row ``b[i]``. ``a`` must be sorted ascending."""
        left = self._left
        right = self._right
        buffer = self._table
        products = np.empty(len(a))
        for chunk in bounded_slices(
            (np.diff(a, prepend=-1) > 0) * self._width + 4 * right.sizes[b],
            _TABLE_CELLS,
        ):
            is_first = np.diff(a[chunk], prepend=-1) > 0
            sizes = right.sizes[b[chunk]]
            rows = a[chunk][is_first]
            offsets = (np.cumsum(is_first) - 1) * self._width
            left_entries = concat_ranges(self._left_starts[rows], left.sizes[rows])
            buffer_indices = (
                np.repeat(offsets[is_first], left.sizes[rows])
                + left.indices[left_entries]
            )
            buffer[buffer_indices] = left.values[left_entries]
            right_entries = concat_ranges(self._right_starts[b[chunk]], sizes)
            terms = (
                buffer[np.repeat(offsets, sizes) + right.indices[right_entries]]
                * right.values[right_entries]
            )
            products[chunk] = np.bincount(
                np.repeat(np.arange(len(sizes)), sizes), terms, len(sizes)
            )
            buffer[buffer_indices] = 0
        return products
