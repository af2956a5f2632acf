"""NumPy helpers for operators that process Arrow batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with pseudorandom output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_runs(continues_run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths, given a mask of whether each item after the first continues the current run."""
    bounds = np.flatnonzero(np.concatenate(([True], ~continues_run, [True])))
    return bounds[:-1], bounds[1:] - bounds[:-1]


def split_batch_by_size(
    batch: pa.RecordBatch | pa.Array, row_sizes: np.ndarray, limit: int
) -> Iterator:
    """Split a batch into consecutive slices, each with a total size below ``limit`` excluding its last row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_sizes) - row_sizes) // limit, prepend=-1)
    )
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
