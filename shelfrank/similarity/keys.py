"""Blocking keys: two vectors are compared only if they have a key in common.

Prefix filtering has no false negatives (Bayardo, Ma and Srikant, 2007). MinHash LSH misses a few pairs with a known
probability, but produces far fewer false positives (Broder, 1997; Moulton and Jiang, 2018, for weighted MinHash).
"""

import math
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.similarity.sparse_rows import SparseRows

SEED = 1234

_BANDS_PER_BATCH = 64
_MAX_DRAWS_PER_BATCH = 1 << 18
_RANK_TABLE_CACHE_SIZE = 10

# Maps the ``indices`` and ``values`` of a batch of vectors to one list of blocking keys per vector.
KeyGenerator = Callable[[pa.Array, pa.Array], pa.Array]


def rank_buckets(vectors: DataFrame, width: int, cost: Column) -> np.ndarray:
    """Return each bucket's rank by ascending ``cost``, an aggregate over the ``value`` of its entries."""
    values_col = "values" if "values" in vectors.columns else "indices"
    entries = vectors.select(
        F.inline(F.arrays_zip("indices", values_col)).alias("bucket", "value")
    )
    bucket_costs = entries.groupBy("bucket").agg(cost.alias("cost")).toArrow()
    costs = np.zeros(width)
    costs[bucket_costs["bucket"].to_numpy()] = bucket_costs["cost"].to_numpy()
    return np.argsort(np.argsort(costs, kind="stable"))


def extract_prefixes(
    rows: SparseRows, entry_ranks: np.ndarray, budgets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, bucket and preceding squared weight of entries where that weight fits the row's budget.

    ``entry_ranks`` gives each entry's rank in the global bucket order. If a match can leave at most the row's budget
    of squared weight unmatched, the first bucket shared with any matching row is in this prefix.
    """
    sort_order = np.argsort((rows.owners << 32) + entry_ranks)
    # Any weight above the budget ends the prefix, so cap it to keep large counts from degrading the sum's precision.
    preceding_weight = rows.preceding(
        np.minimum(
            rows.values[sort_order].astype(np.float64) ** 2, budgets[rows.owners] + 1
        )
    )
    in_prefix = preceding_weight <= budgets[rows.owners] + 1e-7
    return (
        rows.owners[in_prefix],
        rows.indices[sort_order][in_prefix],
        preceding_weight[in_prefix],
    )


def _make_key_generator(
    key_func: Callable[[SparseRows], tuple[np.ndarray, ...]],
) -> KeyGenerator:
    def generate_blocking_keys(
        index_lists: pa.Array, value_lists: pa.Array
    ) -> pa.Array:
        rows = SparseRows.of(index_lists, value_lists)
        return rows.as_lists(*key_func(rows)[:2])

    return generate_blocking_keys


def prefix_keys(bucket_ranks: np.ndarray, budget: float) -> KeyGenerator:
    """Return a key generator that emits the buckets in each vector's prefix."""
    return _make_key_generator(
        lambda rows: extract_prefixes(
            rows, bucket_ranks[rows.indices], np.full(len(rows.sizes), budget)
        )
    )


def extract_paired_prefixes(
    rows: SparseRows, bucket_ranks: np.ndarray, split: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys for unit vectors with two equal-norm halves, the second starting at bucket ``split``.

    Two such vectors with cosine similarity above ``sqrt(1/2)`` share a bucket in each half, so a composite key encodes
    the first shared bucket of each. A key is emitted only if the entries from those two buckets onward can still reach
    ``threshold``. A vector with an empty half can only match others with the same half empty, and falls back to its
    regular prefix, encoded as negative keys.
    """
    n_rows = len(rows.sizes)
    in_second_half = rows.indices >= split
    half_prefixes = []
    for half in (rows.only(~in_second_half), rows.only(in_second_half)):
        budgets = np.full(n_rows, 0.5 - 2 * (threshold - 0.5) ** 2)
        row_indices, buckets, preceding_weight = extract_prefixes(
            half, bucket_ranks[half.indices], budgets
        )
        half_prefixes.append(
            pa.table(
                {
                    "owner": row_indices,
                    "bucket": buckets,
                    "reach": np.sqrt(np.abs(0.5 - preceding_weight) / 2),
                }
            )
        )
    pairs = half_prefixes[0].join(
        half_prefixes[1],
        "owner",
        join_type="inner",
        right_suffix="_second",
        use_threads=False,
    )
    row_indices, first_buckets, first_bounds, second_buckets, second_bounds = (
        column.to_numpy() for column in pairs.columns
    )
    can_match = first_bounds + second_bounds >= threshold - 1e-7

    has_empty_half = (
        np.bincount(rows.owners, in_second_half, n_rows) % np.maximum(rows.sizes, 1)
        == 0
    )
    fallback_rows, fallback_buckets, _ = extract_prefixes(
        rows, bucket_ranks[rows.indices], np.where(has_empty_half, 1 - threshold**2, -1)
    )
    row_indices = np.r_[row_indices[can_match], fallback_rows]
    keys = np.r_[
        (first_buckets * len(bucket_ranks) + second_buckets)[can_match],
        -1 - fallback_buckets,
    ]
    sort_order = np.argsort(row_indices, kind="stable")
    return row_indices[sort_order], keys[sort_order]


def paired_prefix_keys(
    bucket_ranks: np.ndarray, split: int, threshold: float
) -> KeyGenerator:
    """Return a key generator that emits each vector's keys from ``extract_paired_prefixes``."""
    return _make_key_generator(
        lambda rows: extract_paired_prefixes(rows, bucket_ranks, split, threshold)
    )


class Bands(NamedTuple):
    """LSH banding scheme with ``count`` keys per vector, each combining ``depth`` MinHash values over ``width`` buckets.

    If ``of_sets`` is true, vectors are treated as sets and all their buckets have equal weight.
    """

    width: int
    depth: int
    count: int
    of_sets: bool = False

    @classmethod
    def for_recall(
        cls, width: int, depth: int, collision_prob: float, recall: float
    ) -> "Bands":
        """Choose enough bands to reach ``recall`` for pairs whose hashes match with probability ``collision_prob``."""
        if not 0 < recall < 1:
            raise ValueError(
                "The recall must lie strictly between 0 and 1; the exact joins miss nothing."
            )
        return cls(
            width,
            depth,
            (
                math.ceil(math.log(1 - recall, 1 - collision_prob**depth))
                if collision_prob < 1
                else 1
            ),
        )

    def keys(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and band keys for non-empty rows, sampling buckets in proportion to squared weight."""
        batch_starts = range(0, self.count, _BANDS_PER_BATCH)
        keys = [
            self._some_keys(rows, first, min(_BANDS_PER_BATCH, self.count - first))
            for first in batch_starts
        ]
        return (
            np.repeat(np.arange(len(rows.sizes)), self.count),
            np.hstack(keys).ravel(),
        )

    def _some_keys(self, rows: SparseRows, first: int, n_bands: int) -> np.ndarray:
        """Compute a batch of band keys. Each hash picks the bucket minimizing exponential draw / squared weight."""
        n_hashes = n_bands * self.depth
        minhash = _minhash_ranks if self.of_sets else _weighted_minhash_buckets
        signatures = minhash(rows, self.width, first, n_hashes)
        multipliers = np.random.default_rng([SEED, first, n_hashes]).integers(
            2**63, size=(n_bands, self.depth)
        )
        return np.einsum(
            "rbh,bh->rb", signatures.reshape(-1, n_bands, self.depth) + 1, multipliers
        )


def _draw_exponentials(width: int, first: int, n_hashes: int) -> np.ndarray:
    return np.random.default_rng([SEED, first]).standard_exponential(
        (width, n_hashes), np.float32
    )


def _weighted_minhash_buckets(
    rows: SparseRows, width: int, first: int, n_hashes: int
) -> np.ndarray:
    draws = _draw_exponentials(width, first, n_hashes)
    scales = (1 / rows.values**2).astype(np.float32)[:, None]
    signatures = np.empty((len(rows.sizes), n_hashes), np.int64)
    for row_indices, entries in rows.by_size(_MAX_DRAWS_PER_BATCH // n_hashes):
        buckets = rows.indices[entries]
        signatures[row_indices] = np.take_along_axis(
            buckets, (draws[buckets] * scales[entries]).argmin(axis=1), 1
        )
    return signatures


@lru_cache(maxsize=_RANK_TABLE_CACHE_SIZE)
def _build_rank_table(width: int, first: int, n_hashes: int) -> np.ndarray:
    """Return each bucket's rank under each unweighted hash. Positive floats sort in the same order as their bits."""
    ranks = np.empty((n_hashes, width), np.min_scalar_type(width))
    buckets = np.arange(width)
    for hash_ranks, draw_bits in zip(
        ranks, _draw_exponentials(width, first, n_hashes).view(np.int32).T, strict=True
    ):
        hash_ranks[
            np.sort(draw_bits.astype(np.int64) << 32 | buckets) & (1 << 32) - 1
        ] = buckets
    return np.ascontiguousarray(ranks.T)


def _minhash_ranks(
    rows: SparseRows, width: int, first: int, n_hashes: int
) -> np.ndarray:
    """Compute MinHash signatures of sets as minimum ranks, which identify the buckets and are much cheaper to find."""
    ranks = _build_rank_table(width, first, n_hashes)
    signatures = np.empty((len(rows.sizes), n_hashes), np.int64)
    for row_indices, entries in rows.by_size(_MAX_DRAWS_PER_BATCH // n_hashes):
        signatures[row_indices] = ranks.take(rows.indices[entries.T], axis=0).min(
            axis=0
        )
    return signatures


def band_keys(bands: Bands) -> KeyGenerator:
    """Return a key generator that emits the LSH band keys of each non-empty vector."""
    return _make_key_generator(bands.keys)
