"""Bin packing over a length histogram. The cost depends on the capacity rather than the number of pieces.

A pattern is the tuple of piece lengths in one sequence. A plan maps each pattern to its number of sequences.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Fix the sequences known to be part of an optimal packing, then pack the rest with best-fit decreasing."""
    fixed_plan, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_plan + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], dict[int, int]]:
    """Apply the Martello and Toth (1990) reduction and return the fixed sequences and the remaining histogram.

    A fill of one or two pieces is dominant if every other way to fill a sequence's remaining capacity fits into
    the space of those pieces, so choosing it is never worse. Fixing a sequence only removes alternatives, so the
    same fill stays dominant until its pieces run out.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed_plan, n_remaining = Counter(), None
    while n_remaining != (n_remaining := counts.sum()):
        for length in reversed(np.flatnonzero(counts).tolist()):
            while (
                counts[length]
                and (dominant_fill := _find_dominant_fill(length, counts)) is not None
            ):
                pattern = tuple(
                    sorted((length, *map(int, dominant_fill)), reverse=True)
                )
                lengths, required_counts = np.unique(pattern, return_counts=True)
                n_sequences = int((counts[lengths] // required_counts).min())
                counts[lengths] -= n_sequences * required_counts
                fixed_plan[pattern] += n_sequences
    return fixed_plan, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def _find_dominant_fill(length: int, counts: np.ndarray) -> Pattern | None:
    """Return up to two piece lengths that dominate all other fills of the capacity left after ``length``, or None."""
    free_space = len(counts) - 1 - length
    lengths = np.arange(free_space + 1)
    candidates = np.repeat(
        lengths, np.minimum(counts[: free_space + 1] - (lengths == length), 3)
    )
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or candidates[:2].sum() > free_space
    ):
        return tuple(candidates[-1:])
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # Two pieces can fit, but never three. For each candidate, find the longest earlier one that fits with it.
    pair_index = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if (candidates + candidates[pair_index])[pair_index >= 0].max() <= candidates[-1]:
        return (candidates[-1],)
    if (
        pair_index[-1] >= 0
        and candidates[pair_index[-1]] == candidates[pair_index.max()]
    ):
        return candidates[-1], candidates[pair_index[-1]]
    return None


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in. Identical sequences are filled in bulk."""
    groups: list[tuple[int, Pattern, int]] = [(capacity, (), sum(histogram.values()))]
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        while n_pieces:
            free_space, pattern, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, n_pieces)
            n_filled = min(n_sequences, n_pieces // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < n_sequences:
                insort(groups, (free_space, pattern, n_sequences - n_filled))
            n_pieces -= per_sequence * n_filled
    plan = Counter()
    for _, pattern, n_sequences in groups:
        if pattern:
            plan[pattern] += n_sequences
    return plan
