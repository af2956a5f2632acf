"""Batched suffix array construction for many short texts using GSACA (Baier, 2016).

Phase one groups suffixes by their longest Lyndon prefix, processing groups in descending order. Phase two sorts each
group by the suffixes that follow those prefixes. No lexicographic renaming or recursion is needed. The algorithm is
sequential within a text, so it is vectorized across texts: each iteration processes the next group of every text.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shelfrank.llm.batches import concat_ranges, find_runs

# Three positions are packed into one sort key.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 2


class _FinalizedGroups(NamedTuple):
    """Finalized groups. Each member is ``repeats`` copies of its Lyndon prefix, followed by the suffix at ``rest``."""

    slots: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text ``data[bounds[i]:bounds[i + 1]]``, stored in the same slice of the result."""
    if len(data) > MAX_BYTES:
        raise ValueError(f"At most {MAX_BYTES} bytes can be sorted at once.")
    if not len(data):
        return np.empty(0, np.int64)
    groups = _SuffixGroups(data, np.unique(bounds))
    for slots, members, repeats, rest in reversed(list(groups.descending())):
        # The suffix after the repeated prefix belongs to a lower group, which is already sorted.
        sort_key = (
            groups.start_of[members] << _POSITION_BITS | repeats
        ) << _POSITION_BITS | groups.slot_of[rest] + 1
        groups.put(members[np.argsort(sort_key)], slots)
    return groups.order


class _SuffixGroups:
    """Suffixes sorted in ``order`` by the known part of their Lyndon prefix, initially the first byte.

    ``left`` and ``right`` form a doubly linked list of each text's positions in unfinalized groups. All finalized
    groups are higher, so ``left`` points to the previous smaller suffix. ``len(data)`` is the sentinel for both ends.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.bounds, self.nowhere = bounds, len(data)
        positions = np.arange(len(data) + 1)
        text_starts = np.repeat(bounds[:-1], np.diff(bounds))
        sorted_keys = np.sort(
            (text_starts << 8 | data) << _POSITION_BITS | positions[:-1]
        )
        self.order = np.empty_like(sorted_keys)
        self.slot_of = np.full_like(positions, -1)
        self.put(sorted_keys & (1 << _POSITION_BITS) - 1, positions[:-1])

        starts, sizes = find_runs(
            sorted_keys[1:] >> _POSITION_BITS == sorted_keys[:-1] >> _POSITION_BITS
        )
        self.start_of = np.empty_like(sorted_keys)
        self.size_at = np.empty_like(sorted_keys)
        self.start_of[self.order], self.size_at[starts] = (
            np.repeat(starts, sizes),
            sizes,
        )
        self.left = positions - 1
        self.right = positions + 1
        self.left[bounds[:-1]] = self.right[bounds[1:] - 1] = self.nowhere

    def put(self, suffixes: np.ndarray, slots: np.ndarray) -> None:
        self.order[slots], self.slot_of[suffixes] = suffixes, slots

    def descending(self) -> Iterator[_FinalizedGroups]:
        """Finalize each text's groups from highest to lowest, appending each prefix to those of preceding suffixes."""
        lower_bounds = self.bounds[:-1]
        upper_bounds = self.bounds[1:]
        while len(upper_bounds):
            starts = self.start_of[self.order[upper_bounds - 1]]
            slots = concat_ranges(starts, upper_bounds - starts)
            members = np.sort(self.order[slots])
            predecessors = self.left[members]
            run_starts, run_lengths = find_runs(predecessors[1:] == members[:-1])
            previous = predecessors[run_starts]
            rest = self.right[members[run_starts + run_lengths - 1]]
            self.right[previous], self.left[rest] = rest, previous
            if len(members) > len(upper_bounds):
                repeats = np.repeat(run_starts + run_lengths, run_lengths) - np.arange(
                    len(members)
                )
                yield _FinalizedGroups(
                    slots, members, repeats, np.repeat(rest, run_lengths)
                )

            runs_with_predecessor = np.flatnonzero(previous != self.nowhere)
            if len(runs_with_predecessor):
                self._promote(
                    previous[runs_with_predecessor], run_lengths[runs_with_predecessor]
                )
            has_more_groups = starts > lower_bounds
            lower_bounds = lower_bounds[has_more_groups]
            upper_bounds = starts[has_more_groups]

    def _promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their current ones, in ascending order of ``repeats``."""
        sorted_keys = np.sort(
            (self.start_of[suffixes] << _POSITION_BITS | repeats) << _POSITION_BITS
            | suffixes
        )
        suffixes = sorted_keys & (1 << _POSITION_BITS) - 1
        new_group = sorted_keys >> _POSITION_BITS
        old_start = sorted_keys >> 2 * _POSITION_BITS
        run_starts, n_promoted = find_runs(old_start[1:] == old_start[:-1])
        source_starts = old_start[run_starts]
        n_remaining = self.size_at[source_starts] - n_promoted
        self.size_at[source_starts] = n_remaining

        old_slots = self.slot_of[suffixes]
        new_slots = concat_ranges(source_starts + n_remaining, n_promoted)
        self.order[old_slots] = -1
        displaced = self.order[new_slots]
        self.put(
            displaced[displaced >= 0],
            old_slots[old_slots < np.repeat(source_starts + n_remaining, n_promoted)],
        )
        self.put(suffixes, new_slots)

        run_starts, sizes = find_runs(new_group[1:] == new_group[:-1])
        starts = new_slots[run_starts]
        self.start_of[suffixes], self.size_at[starts] = np.repeat(starts, sizes), sizes
