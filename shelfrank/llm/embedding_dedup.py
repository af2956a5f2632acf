"""Near-duplicate embedding detection using an exact range join with pivot-based (Voronoi) partitioning.

On the unit sphere, a cosine similarity of at least ``t`` is a distance of at most ``sqrt(2 - 2t)``. Each vector's
primary cell is that of its nearest pivot, and it is replicated to cells whose boundary lies within that distance.
Cells are self-joined independently, with large cells split into tiles of bounded size. Each tile emits link counts
and a spanning forest rather than all matching pairs.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.columns import wrap_rows, unwrap_rows
from shelfrank.llm.components import union_find, with_root
from shelfrank.llm.scratch import scratch_tables
from shelfrank.operators.skew import (
    repartition_by_keys,
    broadcast_or_salted_join,
    top_k_per_group,
)
from shelfrank.runtime import materialize

VECTORS_PER_PIVOT = 256
MAX_PIVOTS = 512
BLOCK_VECTORS = 4096
TILE_VECTORS = 1024

_BLOCKING_KEY = ["label", "width"]
_CELL_KEY = [*_BLOCKING_KEY, "cell"]
_EPSILON = 1e-6


def link_embeddings(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity of at least ``min_cosine``.

    Similarity is computed in double precision. Adds ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` in the connected component) and ``kept`` (whether that is the row's own
    id), replacing any input columns with those names.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null or non-finite
    element. Vectors of different lengths are never linked. Duplicate rows are linked to each other and get the same
    result. ``component_id`` is null only if every id in the component is null. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    wrapped = wrap_rows(vectors, "vec_id", "label", "embedding")
    with scratch_tables(vectors.sparkSession) as write_scratch:
        points = write_scratch(_deduplicate_vectors(wrapped))
        cell_assignments = write_scratch(
            _assign_cells(points, math.sqrt(2 - 2 * min_cosine))
        )
        tile_components = write_scratch(
            _find_tile_components(cell_assignments, min_cosine)
        )

        forest = union_find(tile_components.selectExpr("node as a", "root as b"))
        node_roots = materialize(with_root(points.select("node", "first_id"), forest))
        component_ids = materialize(
            node_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
        )
        linked = points.join(
            tile_components.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        linked = linked.withColumn(
            "n_links", F.zeroifnull("n_links") + F.col("n_copies") - 1
        ).where("n_links > 0")
        linked = materialize(
            linked.join(node_roots.join(component_ids, "root"), "node").select(
                "label", "embedding", "n_links", "component_id"
            )
        )
    component_id = F.coalesce("component_id", "vec_id")
    return unwrap_rows(
        wrapped.join(linked.hint("merge"), ["label", "embedding"], "left"),
        n_links=F.zeroifnull("n_links"),
        component_id=component_id,
        kept=component_id.eqNullSafe(F.col("vec_id")),
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Deduplicate the valid vectors within each label and count their occurrences."""
    is_valid = F.forall("embedding", lambda x: F.abs(x) < math.inf) & F.exists(
        "embedding", lambda x: x != 0
    )
    return (
        df.where(F.col("label").isNotNull() & is_valid)
        .groupBy("label", "embedding")
        .agg(F.count("*").alias("n_copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"width": F.size("embedding"), "node": F.monotonically_increasing_id()}
        )
    )


def _cosine_similarity_matrix(left: pa.Table, right: pa.Table) -> np.ndarray:
    def to_scaled_matrix(table: pa.Table) -> np.ndarray:
        values = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(table), -1)
        )
        # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
        return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])

    a = to_scaled_matrix(left)
    b = to_scaled_matrix(right)
    return a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))


def _assign_cells(points: DataFrame, radius: float) -> DataFrame:
    """Add each point's primary cell (``home``) and all its ``cells``. A label's pivots are its lowest-hash points."""

    def assign_block_cells(block: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by("rank_no")
        distances, inter_pivot_distances = (
            np.sqrt(np.maximum(2 - 2 * _cosine_similarity_matrix(table, pivots), 0))
            for table in (block, pivots)
        )
        primary_cell = distances.argmin(axis=1)[:, None]
        cell_ids = np.arange(len(pivots))
        min_distance = distances.min(axis=1, keepdims=True)
        # By the triangle inequality, a neighbor's pivot is at most 2 * radius farther away than the nearest pivot. In
        # Euclidean space, this bound is scaled by the ratio of the inter-pivot distance to the path via the point.
        bound_scale = np.minimum(
            (inter_pivot_distances[primary_cell[:, 0]] + _EPSILON)
            / np.maximum(distances + min_distance, _EPSILON),
            1,
        )
        in_range = distances - min_distance <= 2 * radius * bound_scale + _EPSILON
        # Replicate in only one direction between any two cells, so each pair is compared once.
        cell_mask = (
            in_range
            & ((cell_ids > primary_cell) == ((cell_ids + primary_cell) % 2 == 0))
        ) | (cell_ids == primary_cell)
        cells = pa.ListArray.from_arrays(
            np.append(0, cell_mask.sum(axis=1).cumsum()), cell_mask.nonzero()[1]
        )
        return block.append_column("home", pa.array(primary_cell[:, 0])).append_column(
            "cells", cells
        )

    points_with_counts = broadcast_or_salted_join(
        points,
        materialize(points.groupBy(*_BLOCKING_KEY).count()),
        _BLOCKING_KEY,
        spread_by="node",
    )
    n_blocks = F.ceil(F.col("count") / BLOCK_VECTORS)
    blocks = points_with_counts.withColumn(
        "block", F.pmod(F.xxhash64("node"), n_blocks)
    )
    blocks = blocks.select(*_BLOCKING_KEY, "block", "node", "n_copies", "embedding")
    pivot_candidates = top_k_per_group(
        points_with_counts.withColumn("draw", F.xxhash64("embedding")),
        _BLOCKING_KEY,
        ["draw", "node"],
        MAX_PIVOTS,
    )
    pivots = materialize(
        pivot_candidates.where(
            (F.col("rank_no") - 1) * VECTORS_PER_PIVOT < F.col("count")
        )
    )
    block_ids = F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block")
    pivots = repartition_by_keys(pivots, "node").select(
        *_BLOCKING_KEY, block_ids, "rank_no", "embedding"
    )

    schema = blocks.withColumns(
        {"home": F.lit(None).cast("long"), "cells": F.lit(None).cast("array<long>")}
    ).schema
    # Both sides share lineage; toDF assigns new attribute ids to avoid ambiguous column references.
    cogroup_key = [*_BLOCKING_KEY, "block"]
    grouped = [
        repartition_by_keys(df.toDF(*df.columns), *cogroup_key).groupBy(*cogroup_key)
        for df in (blocks, pivots)
    ]
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(
            lambda a, b: assign_block_cells(a, b) if len(a) else pa.table({}), schema
        )
    )


def _find_tile_components(cell_assignments: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``(node, n_links, root)`` for each linked point in each tile, where ``root`` is its tile-local root."""

    def join_tile(key: tuple, tile: pa.Table) -> pa.Table:
        block_ids, nodes, n_copies = (
            tile[name].to_numpy() for name in ("block", "node", "n_copies")
        )
        low_block, high_block = (scalar.as_py() for scalar in key[-2:])
        a = np.flatnonzero(block_ids == low_block)
        b = np.flatnonzero(block_ids == high_block)
        is_match = (
            _cosine_similarity_matrix(tile.take(a), tile.take(b)) >= min_cosine
            if len(a) and len(b)
            else np.empty((0, 0), bool)
        )
        a_indices, b_indices = (
            np.triu(is_match, 1) if low_block == high_block else is_match
        ).nonzero()
        a, b = a[a_indices], b[b_indices]
        n_links = (
            np.bincount(a, n_copies[b], len(tile))
            + np.bincount(b, n_copies[a], len(tile))
        ).astype(np.int64)
        return pa.table(
            {
                "node": nodes,
                "n_links": n_links,
                "root": nodes[_find_local_roots(len(tile), a, b)],
            }
        ).filter(n_links > 0)

    members = cell_assignments.withColumn("cell", F.explode("cells")).withColumn(
        "at_home", F.col("cell") == F.col("home")
    )
    is_primary = F.col("at_home")
    n_primary_blocks = F.col("home_blocks")
    n_replica_blocks = F.col("guest_blocks")
    block_counts = members.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count_if(is_primary) / TILE_VECTORS).alias("home_blocks"),
        F.ceil(F.count_if(~is_primary) / TILE_VECTORS).alias("guest_blocks"),
    )
    member_hash = F.xxhash64("node", "cell")
    block_id = F.when(is_primary, F.pmod(member_hash, n_primary_blocks)).otherwise(
        n_primary_blocks + F.pmod(member_hash, n_replica_blocks)
    )
    candidate_blocks = F.sequence(
        F.lit(0),
        n_primary_blocks + F.when(is_primary, n_replica_blocks).otherwise(0) - 1,
    )
    tiles = (
        broadcast_or_salted_join(
            members.drop("cells"),
            materialize(block_counts),
            _CELL_KEY,
            spread_by="node",
        )
        .select(
            *_CELL_KEY,
            "node",
            "n_copies",
            "embedding",
            block_id.alias("block"),
            F.explode(candidate_blocks).alias("partner"),
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )
    tile_key = [*_CELL_KEY, "low", "high"]
    return (
        repartition_by_keys(tiles, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(join_tile, "node long, n_links long, root long")
    )


def _find_local_roots(n_points: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest index in each point's connected component, given a tile's edges ``(a, b)``."""
    roots = np.arange(n_points)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots
