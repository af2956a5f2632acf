"""Pairwise comparison of vectors that share a blocking key, in tiles of bounded size.

Rows with the same key form a block. Large blocks are split into slices, and each pair of slices forms a tile with
its own shuffle key, which spreads a hot key across many tasks. A task scores a tile with one matrix multiplication
and emits only the matching pairs, so candidate pairs are never materialized as rows.

A pair matches if ``dot(a, b) >= a.bar + b.bar``. Cosine, Jaccard and Euclidean thresholds all fit this form.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.operators.skew import repartition_by_keys, broadcast_or_salted_join
from shelfrank.runtime import materialize
from shelfrank.similarity.sparse_rows import SparseRows

# LEFT rows are compared with RIGHT rows. BOTH rows are compared with each other (self-join).
LEFT, RIGHT, BOTH = 0, 1, 2

Batches = Iterator[pa.RecordBatch]

_ROWS_PER_CHUNK = 96
_PAIRS_PER_BATCH = 20_000
_TIE_DECIMALS = 10
_WORKING_COLUMNS = (
    "tile",
    "side",
    "bar",
    "indices",
    "values",
    "earlier",
    "family",
    "is_head",
)


def assign_tiles(
    members: DataFrame, rows_per_slice: int, colocate_by: str = "id"
) -> DataFrame:
    """Replace ``block`` with ``tile`` so that each candidate pair lands in exactly one tile.

    ``members`` needs ``id``, ``block`` and ``side`` columns. It is scanned twice, first to find the large blocks.
    Rows with the same value in the ``colocate_by`` column are assigned to the same slice.
    """
    side = F.col("side")
    own_slice = F.col("own_slice")
    other_slice = F.col("other_slice")
    n_left = F.count_if(side != RIGHT).alias("n_left")
    n_right = F.count_if(side != LEFT).alias("n_right")
    large_blocks = materialize(
        members.groupBy("block")
        .agg(n_left, n_right)
        .where(F.greatest("n_left", "n_right") > rows_per_slice)
    )
    if large_blocks.isEmpty():
        return members.withColumnRenamed("block", "tile")

    n_left_slices, n_right_slices = (
        F.greatest(F.ceil(F.col(n) / rows_per_slice), F.lit(1))
        for n in ("n_left", "n_right")
    )
    n_own_slices = F.when(side == RIGHT, n_right_slices).otherwise(n_left_slices)
    n_other_slices = F.when(side == RIGHT, n_left_slices).otherwise(n_right_slices)
    slice_pair = F.when(side == RIGHT, F.array(other_slice, own_slice)).otherwise(
        F.array(own_slice, other_slice)
    )
    return (
        broadcast_or_salted_join(members, large_blocks, ["block"], "id", "left")
        .withColumn("own_slice", F.pmod(F.xxhash64("block", colocate_by), n_own_slices))
        .withColumn("other_slice", F.explode(F.sequence(F.lit(0), n_other_slices - 1)))
        .withColumn(
            "side",
            F.when((side != BOTH) | (own_slice == other_slice), side)
            .when(own_slice < other_slice, LEFT)
            .otherwise(RIGHT),
        )
        .withColumn("tile", F.xxhash64("block", slice_pair))
        .drop("block", "n_left", "n_right", "own_slice", "other_slice")
    )


def assign_tiles_by_keys(
    vectors: DataFrame, keys: Column, rows_per_slice: int
) -> DataFrame:
    """Assign tiles so that vectors sharing any of their blocking ``keys`` are compared.

    Each row carries its lower keys in ``earlier``, so a pair is emitted only once, under its lowest common key.
    If there is no ``side`` column, it defaults to ``BOTH``.
    """
    if "side" not in vectors.columns:
        vectors = vectors.withColumn("side", F.lit(BOTH))
    keyed = materialize(
        vectors.withColumn("keys", F.sort_array(F.array_distinct(keys)))
    )
    members = keyed.select("*", F.posexplode("keys").alias("place", "block"))
    members = members.withColumn("earlier", F.slice("keys", 1, F.col("place"))).drop(
        "keys", "place"
    )
    return assign_tiles(members, rows_per_slice)


def fold_tiles(
    tiled: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Repartition by ``tile`` and apply ``func`` per partition, on batches of one large tile or a few small ones.

    With selective keys most tiles hold a single row; those are filtered out before leaving the JVM.
    """
    side = F.col("side")
    tile_window = Window.partitionBy("tile")
    n_rows = F.count("*").over(tile_window)
    has_pair = (n_rows > 1) & (
        (side == BOTH) | (F.min(side).over(tile_window) < F.max(side).over(tile_window))
    )
    rows = (
        repartition_by_keys(tiled, "tile")
        .withColumn("has_pair", has_pair)
        .where("has_pair")
        .drop("has_pair")
    )
    return rows.sortWithinPartitions("tile").mapInArrow(
        lambda batches: _coalesce_batches(func(_rebatch_by_tile(batches))), schema
    )


def map_tiles(
    tiled: DataFrame,
    func: Callable[[pa.RecordBatch], Batches],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each batch of tiles independently. This is the stateless variant of ``fold_tiles``."""
    return fold_tiles(
        tiled, lambda batches: chain.from_iterable(map(func, batches)), schema
    )


def compare_tiles(tiled: DataFrame, best: int | None = None) -> DataFrame:
    """Return the matching pairs as ``a``, ``b`` and ``dot``. The structs hold ``id`` and any passthrough columns.

    If ``best`` is set, each tile keeps only that many matches per ``a``, ranked by similarity and then lowest id,
    which is sufficient to compute a global top-k.
    """
    working_columns = [name for name in _WORKING_COLUMNS if name in tiled.columns]
    rows = tiled.select(
        *working_columns, F.struct(*tiled.drop(*working_columns).columns).alias("about")
    )
    payload_type = rows.schema["about"].dataType
    schema = (
        StructType().add("a", payload_type).add("b", payload_type).add("dot", "double")
    )
    return map_tiles(rows, partial(_compare_batch, best=best), schema)


def order_pairs_by_id(pairs: DataFrame) -> DataFrame:
    """Swap ``a`` and ``b`` where needed, so that ``a.id < b.id``."""
    a, b = F.col("a"), F.col("b")
    in_order = a["id"] < b["id"]
    return pairs.withColumns(
        {"a": F.when(in_order, a).otherwise(b), "b": F.when(in_order, b).otherwise(a)}
    )


def find_matching_pairs(
    rows: pa.RecordBatch, vectors: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the dot product of each matching pair in a batch of tiles."""
    tile, side, threshold = (rows[name].to_numpy() for name in ("tile", "side", "bar"))
    left = np.flatnonzero(side != RIGHT)
    right = np.flatnonzero(side != LEFT)
    if "family" in rows.schema.names:
        dot_products = _delta_encoded_dot_products(rows, vectors, left, right)
    else:
        dense = _to_dense_matrix(
            vectors,
            _shared_bucket_mask(vectors, side) & (np.bincount(vectors.indices) > 1),
        )
        dot_products = (
            dense @ dense.T if (side == BOTH).all() else dense[left] @ dense[right].T
        )

    # Relax the threshold so rounding errors never drop a match. The caller applies the exact threshold afterwards.
    threshold = (threshold * (1 - 1000 * np.finfo(dot_products.dtype).eps)).astype(
        dot_products.dtype
    )
    i, j = np.unravel_index(
        np.flatnonzero(dot_products >= threshold[left, None] + threshold[right]),
        dot_products.shape,
    )
    a, b = left[i], right[j]
    keep_mask = (tile[a] == tile[b]) & ((side[a] != BOTH) | (a < b))
    if "earlier" in rows.schema.names:
        keep_mask[keep_mask] = ~_have_key_in_common(
            SparseRows.of(rows["earlier"]), a[keep_mask], b[keep_mask]
        )
    return (
        a[keep_mask],
        b[keep_mask],
        dot_products[i[keep_mask], j[keep_mask]].astype(np.float64),
    )


def _compare_batch(rows: pa.RecordBatch, best: int | None) -> Batches:
    a, b, dot = find_matching_pairs(rows, SparseRows.of_batch(rows))
    if best:
        threshold = rows["bar"].to_numpy()
        similarity = np.round(dot / (threshold[a] + threshold[b]), _TIE_DECIMALS)
        order = np.lexsort((rows["about"].field("id").to_numpy()[b], -similarity, a))
        order = order[np.arange(len(a)) - np.searchsorted(a[order], a[order]) < best]
        a, b, dot = a[order], b[order], dot[order]
    for start in range(0, len(a), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        yield pa.record_batch(
            {
                "a": rows["about"].take(a[chunk]),
                "b": rows["about"].take(b[chunk]),
                "dot": dot[chunk],
            }
        )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch rows sorted by tile so that each batch holds one large tile or a few small ones."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        _, starts, sizes = np.unique(
            rows["tile"].to_numpy(), return_index=True, return_counts=True
        )
        boundaries = starts[
            np.r_[True, np.diff(starts // _ROWS_PER_CHUNK) > 0]
            | (sizes >= _ROWS_PER_CHUNK)
        ]
        yield from (rows[start:stop] for start, stop in pairwise(boundaries))
        remainder = [rows[boundaries[-1] :]]
    yield from remainder


def _coalesce_batches(batches: Batches) -> Batches:
    """Combine a task's small output batches into larger ones to reduce transfer overhead."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _PAIRS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _shared_bucket_mask(vectors: SparseRows, side: np.ndarray) -> np.ndarray:
    """Return a mask of the buckets present on both sides. Only these contribute to a dot product."""
    entry_side = side[vectors.owners]
    return (
        np.bincount(vectors.indices, entry_side != LEFT)
        * np.bincount(vectors.indices, entry_side != RIGHT)
        > 0
    )


def _to_dense_matrix(
    vectors: SparseRows, bucket_mask: np.ndarray, row_indices: np.ndarray | None = None
) -> np.ndarray:
    """Build a dense matrix of the selected buckets, with one row per vector unless ``row_indices`` remaps them."""
    row_indices = np.arange(len(vectors.sizes)) if row_indices is None else row_indices
    selected = np.flatnonzero(bucket_mask[vectors.indices])
    dense = np.zeros(
        (row_indices.max() + 1, np.count_nonzero(bucket_mask)), vectors.values.dtype
    )
    dense[
        row_indices[vectors.owners[selected]],
        (np.cumsum(bucket_mask) - 1)[vectors.indices[selected]],
    ] = vectors.values[selected]
    return dense


def _delta_encoded_dot_products(
    rows: pa.RecordBatch, vectors: SparseRows, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute dot products when each ``family`` stores its head in full and the other members as deltas from it.

    Buckets with no deltas are multiplied only once per pair of families.
    """
    tile, side, family, is_head = (
        rows[name].to_numpy(False) for name in ("tile", "side", "family", "is_head")
    )
    order = np.lexsort((~is_head, family, side, tile))
    family_idx = np.empty(len(rows), np.intp)
    family_idx[order], heads = np.cumsum(is_head[order]) - 1, order[is_head[order]]
    is_shared = _shared_bucket_mask(vectors, side)
    has_delta = np.bincount(vectors.indices, ~is_head[vectors.owners]) > 0

    varying = _to_dense_matrix(vectors, is_shared & has_delta)
    common = _to_dense_matrix(vectors, is_shared & ~has_delta, family_idx)
    varying[~is_head] += varying[heads[family_idx[~is_head]]]
    (left_families, left_inverse), (right_families, right_inverse) = (
        np.unique_inverse(family_idx[idx]) for idx in (left, right)
    )
    return (
        varying[left] @ varying[right].T
        + (common[left_families] @ common[right_families].T)[
            np.ix_(left_inverse, right_inverse)
        ]
    )


def _have_key_in_common(keys: SparseRows, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    distinct_keys, key_idx = np.unique(keys.indices, return_inverse=True)
    bitmasks = np.zeros((len(distinct_keys) // 64 + 1, len(keys.sizes)), np.uint64)
    np.bitwise_or.at(
        bitmasks,
        (key_idx // 64, keys.owners),
        np.uint64(1) << (key_idx % 64).astype(np.uint64),
    )
    common_bits = np.zeros(len(a), np.uint64)
    for mask in bitmasks:
        common_bits |= mask[a] & mask[b]
    return common_bits != 0
