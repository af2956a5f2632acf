"""BagMinHash (Ertl, 2018): signatures whose per-slot collision probability is the weighted Jaccard similarity.

Weights are integer counts. Each weight level of each element has a rate-1 Poisson process whose points are assigned
to random slots. A slot stores the earliest arrival time over the levels covered by the bag. Rather than simulating
each level separately, one process represents a range of levels and is split only while its next point is early
enough to affect the signature, so a weight of a million costs about as much as a weight of a thousand.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from shelfrank.llm.batches import splitmix64_finalize

_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
_POINTS_PER_PASS = 1 << 14


class Bag(NamedTuple):
    """A multiset: distinct 64-bit elements and their positive counts."""

    elements: np.ndarray
    weights: np.ndarray


class _Processes(NamedTuple):
    """Poisson processes over an element's levels ``low + 1, ..., low + span``, with their next arrival ``time``."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    span: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return self._make(field[indices] for field in self)


def word_shingles(text: bytes, shingle_size: int) -> Bag:
    """Hash and count shingles of ``shingle_size`` words. Shorter texts, including empty ones, yield one shingle."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    shingles = np.zeros(max(len(word_hashes) - shingle_size + 1, 1), np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        shingles = (
            shingles * _SPLITMIX_GAMMA + word_hashes[offset : offset + len(shingles)]
        )
    return Bag(*np.unique(shingles, return_counts=True))


def compute_signatures(bags: Sequence[Bag], n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` 32-bit values for each non-empty bag, independent of the other bags."""
    min_times = np.full((len(bags), n_slots), np.inf)
    time_limits = (
        n_slots * (np.log(n_slots) + 3) / np.array([bag.weights.sum() for bag in bags])
    )
    pending = np.arange(len(bags))
    while len(pending):
        levels = _split_to_single_levels(
            _init_level_ranges([bags[index] for index in pending]), time_limits[pending]
        )
        min_times[pending] = _min_points_per_slot(levels, time_limits[pending], n_slots)
        pending = pending[min_times[pending].max(axis=1) > time_limits[pending]]
        time_limits *= 2
    # Cast to float32 to mask last-digit differences in log() across platforms.
    return min_times.astype(np.float32).view(np.uint32)


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    return -np.log(((random_bits >> 12).view(np.int64) + 0.5) * 2.0**-52)


def _concat_processes(parts: Sequence[_Processes]) -> _Processes:
    return _Processes(*map(np.concatenate, zip(*parts)))


def _init_level_ranges(bags: Sequence[Bag]) -> _Processes:
    """Create the initial processes for level ranges 1, 2, 3-4, 5-8 and so on, until each weight is covered."""
    bag_index = np.repeat(np.arange(len(bags)), [len(bag.weights) for bag in bags])
    seed, weight = map(np.concatenate, zip(*bags))
    parts, low = [], 0
    while len(bag_index):
        span = max(low, 1)
        seed = splitmix64_finalize(seed ^ _SPLITMIX_GAMMA)
        bounds = np.full(len(bag_index), low), np.full(len(bag_index), span)
        parts.append(
            _Processes(bag_index, weight, *bounds, seed, _to_exponential(seed) / span)
        )
        low += span
        has_more_levels = weight > low
        bag_index = bag_index[has_more_levels]
        weight = weight[has_more_levels]
        seed = seed[has_more_levels]
    return _concat_processes(parts)


def _split_to_single_levels(
    processes: _Processes, time_limits: np.ndarray
) -> _Processes:
    """Bisect ranges into single levels. One child inherits the parent's arrival time; the other samples a later one."""
    leaves = []
    while len(processes.bag):
        is_active = (processes.low < processes.weight) & (
            processes.time <= time_limits[processes.bag]
        )
        leaves.append(processes.where(is_active & (processes.span == 1)))
        parents = processes.where(is_active & (processes.span > 1))
        half_span = parents.span // 2
        child_seed = splitmix64_finalize(parents.seed + 1)
        sibling_seed = splitmix64_finalize(parents.seed + 2)
        child_low = parents.low + half_span * (child_seed >> 63).view(np.int64)
        sibling_time = parents.time + _to_exponential(sibling_seed) / half_span
        child = parents._replace(low=child_low, span=half_span, seed=child_seed)
        sibling = parents._replace(
            low=2 * parents.low + half_span - child_low,
            span=half_span,
            seed=sibling_seed,
            time=sibling_time,
        )
        processes = _concat_processes([child, sibling])
    return _concat_processes(leaves)


def _min_points_per_slot(
    levels: _Processes, time_limits: np.ndarray, n_slots: int
) -> np.ndarray:
    """Simulate each process past its bag's time limit and return the minimum arrival time per slot."""
    min_times = np.full(len(time_limits) * n_slots, np.inf)
    bag_index = levels.bag
    seed = levels.seed
    time = levels.time
    n_sampled = 0
    while len(bag_index):
        n_points = min(max(_POINTS_PER_PASS // len(bag_index), 1), n_slots)
        random_bits = splitmix64_finalize(
            seed
            + _SPLITMIX_GAMMA
            * np.arange(n_sampled + 1, n_sampled + n_points + 1, dtype=np.uint64)[
                :, None
            ]
        )
        times = np.cumsum(np.vstack([time, _to_exponential(random_bits)]), axis=0)
        slots = ((random_bits & 0xFFFFFFFF) * n_slots >> 32).view(np.int64)
        np.minimum.at(
            min_times, (bag_index * n_slots + slots).ravel(), times[:-1].ravel()
        )
        active = np.flatnonzero(times[-1] <= time_limits[bag_index])
        bag_index = bag_index[active]
        seed = seed[active]
        time = times[-1][active]
        n_sampled = n_sampled + n_points
    return min_times.reshape(-1, n_slots)
