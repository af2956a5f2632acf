"""Tests for similarity join write volume and memory use when every bucket is common and no blocking key is selective."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.runtime import materialize
from shelfrank.similarity.keys import Bands
from shelfrank.similarity.sparse_rows import SparseRows

N_TWINS, N_ENTRIES, WIDTH = 400, 60, 400
VECTOR_BYTES = 2 * N_TWINS * N_ENTRIES * 12
DUPLICATE_PAIRS = [(n, n + N_TWINS) for n in range(N_TWINS)]


def collect_pair_ids(pairs_df) -> list[tuple]:
    return sorted(
        tuple(sorted(pair)) for pair in pairs_df.select("a.id", "b.id").collect()
    )


def split_in_half(df) -> tuple:
    return df.where(f"id < {N_TWINS}"), df.where(f"id >= {N_TWINS}")


def test_set_bands_and_equal_weight_bands_produce_same_collisions():
    rng = np.random.default_rng(3)
    rows = SparseRows.of(
        pa.array([np.flatnonzero(rng.random(30) < 0.6) for _ in range(40)])
    )
    keys_by_mode = (
        Bands(30, 3, 70, use_sets).keys(rows)[1].reshape(40, 70)
        for use_sets in (False, True)
    )
    weighted_collisions, set_collisions = (
        keys[:, None] == keys for keys in keys_by_mode
    )
    assert (
        weighted_collisions == set_collisions
    ).all() and 0.05 < set_collisions.mean() < 0.2
