"""Build verified connected components from MinHash band keys without enumerating every pair in a bucket.

Each bucket member is compared with a single hub, and matches are merged with union-find. This resolves a cluster of
near-duplicates with one comparison per member. Members of a bucket that remain in different components are then
compared too, unless an exact bound rules out a match. The result equals that of an all-pairs comparison per bucket.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.components import merge_forests, union_find, with_root
from shelfrank.llm.key_counts import find_duplicate_keys
from shelfrank.llm.scratch import scratch_tables
from shelfrank.operators.skew import broadcast_or_salted_join
from shelfrank.runtime import materialize

MEMBERS_PER_SALT = 256

_SKETCH_COLUMNS = [f"word_{i}" for i in range(16)]
_EPSILON = 1e-9


class Bands(NamedTuple):
    """LSH bucket memberships ``(node, key)``, with one node per distinct text, and ``(key, count)`` for shared keys."""

    members: DataFrame
    shared: DataFrame

    @classmethod
    def of_rows(cls, staged: DataFrame) -> "Bands":
        """Build from one row per band, counting keys with built-in functions."""
        return cls(staged, staged.groupBy("key").count().where(F.col("count") > 1))

    @classmethod
    def of_arrays(cls, staged: DataFrame) -> "Bands":
        """Build from one ``keys`` array per node, counting keys with NumPy."""
        return cls(
            staged.select("node", F.explode("keys").alias("key")),
            find_duplicate_keys(staged),
        )


def find_similarity_components(
    bands: Bands,
    lookup_texts: Callable[[DataFrame], DataFrame],
    elements: Callable[[Column], Column],
    threshold: float,
) -> DataFrame:
    """Return the ``(node, root)`` forest linking nodes with a shared band key and Jaccard similarity >= ``threshold``.

    ``lookup_texts`` maps a staged table of nodes to ``(node, text)``, and ``elements`` maps a text to an array of
    distinct hashes.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    with scratch_tables(bands.members.sparkSession) as store:
        shared_keys = store(bands.shared)
        candidates = store(
            broadcast_or_salted_join(
                bands.members, shared_keys, ["key"], spread_by="node"
            )
            .groupBy("node")
            .agg(
                F.collect_set("key").alias("keys"), F.sum("count").alias("n_collisions")
            )
        )
        texts = store(lookup_texts(candidates.select("node")))
        is_match = F.col("similarity") >= threshold

        star_edges = store(_build_star_edges(candidates))
        hub_similarities = store(
            _measured(star_edges.select("a", "b").distinct(), texts, elements)
        )
        forest = union_find(hub_similarities.where(is_match))

        members = star_edges.join(hub_similarities, ["a", "b"]).select(
            "key", F.col("a").alias("node"), "similarity"
        )
        unresolved = _filter_multi_component_buckets(
            materialize(with_root(members, forest))
        )
        if unresolved.isEmpty():
            return forest
        sketches = materialize(
            _build_bitmap_sketches(
                texts.join(unresolved.select("node"), "node", "left_semi"), elements
            )
        )
        candidate_pairs = store(
            _find_cross_component_candidates(
                materialize(unresolved.join(sketches, "node")), threshold
            )
        )
        edges = (
            store(_measured(candidate_pairs, texts, elements))
            .where(is_match)
            .selectExpr("root_a as a", "root_b as b")
        )
        return forest if edges.isEmpty() else merge_forests(forest, union_find(edges))


def _build_star_edges(candidates: DataFrame) -> DataFrame:
    """Return ``(key, a, b)`` edges from each non-hub member ``a`` to its bucket's hub ``b`` (most collisions)."""
    members = candidates.select("node", "n_collisions", F.explode("keys").alias("key"))
    hubs = materialize(
        members.groupBy("key").agg(
            F.max(F.struct("n_collisions", "node"))["node"].alias("b")
        )
    )
    return (
        members.select("key", F.col("node").alias("a"))
        .join(hubs, "key")
        .where(F.col("a") != F.col("b"))
    )


def _measured(
    pairs: DataFrame, texts: DataFrame, elements: Callable[[Column], Column]
) -> DataFrame:
    """Add the exact Jaccard ``similarity`` of ``a`` and ``b``. Shuffles texts rather than their larger hash arrays."""
    text_pairs = pairs.join(texts.selectExpr("node as b", "text as text_b"), "b")
    text_pairs = text_pairs.join(texts.selectExpr("node as a", "text as text_a"), "a")
    sets = text_pairs.select(
        *pairs.columns,
        elements(F.col("text_a")).alias("of_a"),
        elements(F.col("text_b")).alias("of_b"),
    )
    sets = sets.withColumn("in_either", F.size(F.array_union("of_a", "of_b")))
    similarity = (F.size("of_a") + F.size("of_b") - F.col("in_either")) / F.col(
        "in_either"
    )
    return sets.select(*pairs.columns, similarity.alias("similarity"))


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components. ``is_stray`` flags those outside the largest one."""
    component_sizes = members.groupBy("key", "root").count()
    buckets = component_sizes.groupBy("key").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.ceil(F.sum("count") / MEMBERS_PER_SALT).alias("n_salts"),
        F.count("*").alias("n_parts"),
    )
    unresolved = members.join(materialize(buckets.where(F.col("n_parts") > 1)), "key")
    return materialize(
        unresolved.withColumn("is_stray", F.col("root") != F.col("largest")).drop(
            "largest", "n_parts"
        )
    )


def _build_bitmap_sketches(
    texts: DataFrame, elements: Callable[[Column], Column]
) -> DataFrame:
    """Compute each set's ``size`` and an XOR bitmap in which each element flips one bit (Sandes et al., 2020)."""
    exploded = texts.select("node", F.explode(elements(F.col("text"))).alias("element"))
    word_index = F.pmod(F.shiftright("element", 6), F.lit(len(_SKETCH_COLUMNS)))
    bit_mask = F.expr("shiftleft(1L, int(element & 63))")
    bitmap_words = (
        F.zeroifnull(F.bit_xor(F.when(word_index == i, bit_mask))).alias(name)
        for i, name in enumerate(_SKETCH_COLUMNS)
    )
    return exploded.groupBy("node").agg(F.count("*").alias("size"), *bitmap_words)


def _find_cross_component_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Pair each ``is_stray`` member with others in its bucket, keeping pairs that could merge two components.

    Pairs are pruned by two bounds: matching sets have similar Jaccard distances to the hub (triangle inequality),
    and the Hamming distance of two sketches is at most the size of the sets' symmetric difference. Large buckets
    are salted, and only their ``is_stray`` members are replicated.
    """
    replicated = members.where("is_stray").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
    )
    salted = members.withColumn("salt", F.pmod(F.xxhash64("node"), "n_salts"))
    pairs = replicated.alias("one").join(salted.alias("other"), ["key", "salt"])
    hamming_distance = sum(
        F.expr(f"bit_count(one.{name} ^ other.{name})") for name in _SKETCH_COLUMNS
    )
    candidates = pairs.where(
        (F.col("one.root") != F.col("other.root"))
        & (~F.col("other.is_stray") | (F.col("one.node") < F.col("other.node")))
        & (
            F.abs(F.col("one.similarity") - F.col("other.similarity"))
            <= 1 - threshold + _EPSILON
        )
        & (
            hamming_distance / (F.col("one.size") + F.col("other.size"))
            <= (1 - threshold) / (1 + threshold) + _EPSILON
        )
    )
    return candidates.selectExpr(
        "one.node a", "other.node b", "one.root root_a", "other.root root_b"
    ).distinct()
