"""Compute partition keys and find first occurrences for fixed-size byte windows in a batch of texts."""

from typing import NamedTuple

import numpy as np

from shelfrank.llm.batches import concat_ranges, find_runs, splitmix64_finalize
from shelfrank.llm.suffix_array import build_suffix_arrays

_POSITION_MASK = (1 << 24) - 1
_MAX_MERGED_WINDOWS = 128


class Runs(NamedTuple):
    """Runs of consecutive windows, each with its text index, start offset within that text, and window count."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Return the runs of windows that share an anchor, with each run's anchor hash and anchor occurrence count.

    A window's anchor (minimizer) is its substring of ``anchor_size`` bytes with the smallest hash, the leftmost on
    a tie. It depends only on the window's bytes, so identical windows have the same anchor at any position.
    Each text must be at least ``window_size`` bytes long.
    """
    hashes = _substring_hashes(data, anchor_size)
    minimizers = hashes & ~np.uint64(_POSITION_MASK) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while step := min(width, window_size - anchor_size + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step

    last_starts = offsets[1:] - window_size
    same_anchor = minimizers[1:] == minimizers[:-1]
    same_anchor[offsets[1:-1] - 1] = same_anchor[last_starts[:-1]] = False
    starts, n_windows = find_runs(same_anchor)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts <= last_starts[text_idx]
    keys = hashes[minimizers[starts[in_bounds]] & _POSITION_MASK].view(np.int64)
    text_idx, starts, n_windows = (
        text_idx[in_bounds],
        (starts - offsets[text_idx])[in_bounds],
        n_windows[in_bounds],
    )

    # Periodic text repeats the same anchor every period. Merge those runs, up to a bounded length.
    block_idx = starts // _MAX_MERGED_WINDOWS
    first_idx, n_anchors = find_runs(
        (keys[1:] == keys[:-1])
        & (text_idx[1:] == text_idx[:-1])
        & (block_idx[1:] == block_idx[:-1])
    )
    return (
        Runs(
            text_idx[first_idx],
            starts[first_idx],
            np.add.reduceat(n_windows, first_idx),
        ),
        keys[first_idx],
        n_anchors,
    )


def find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, group_offsets: np.ndarray, window_size: int
) -> Runs:
    """Return the first occurrence of each distinct window within its group, as runs.

    ``group_offsets`` is measured in texts, each of which must be at least ``window_size`` bytes long.
    Each group has one suffix array, in which identical windows are adjacent.
    """
    is_start = np.zeros(len(data), bool)
    is_start[concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)] = True
    suffix_array = build_suffix_arrays(data, offsets[group_offsets])
    suffix_array = suffix_array[is_start[suffix_array]]

    words, width = _words(data, window_size)
    matches = np.arange(len(suffix_array) - 1)
    for shift in (*range(0, window_size - width, width), window_size - width):
        matches = matches[
            words[suffix_array[matches] + shift]
            == words[suffix_array[matches + 1] + shift]
        ]
    same_window = np.zeros(len(suffix_array) - 1, bool)
    same_window[matches] = True

    unique_starts = np.sort(
        np.minimum.reduceat(suffix_array, find_runs(same_window)[0])
    )
    text_idx = np.searchsorted(offsets, unique_starts, "right") - 1
    first_idx, n_windows = find_runs(
        (unique_starts[1:] == unique_starts[:-1] + 1) & (text_idx[1:] == text_idx[:-1])
    )
    return Runs(
        text_idx[first_idx],
        unique_starts[first_idx] - offsets[text_idx[first_idx]],
        n_windows,
    )


def _words(data: np.ndarray, max_width: int) -> tuple[np.ndarray, int]:
    """Return a strided view of the machine word at each byte offset, and its width: 8 bytes if allowed, else 1."""
    width = 8 if max_width >= 8 else 1
    return np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)), width


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of ``length`` bytes at each offset using prefix doubling."""
    words, width = _words(data, length)
    hashes = words.astype(np.uint64)
    while step := min(width, length - width):
        hashes = splitmix64_finalize(hashes[:-step] + width) + hashes[step:]
        width = width + step
    return splitmix64_finalize(hashes)
