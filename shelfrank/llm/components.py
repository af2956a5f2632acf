"""Connected components using distributed union-find over an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.runtime import materialize


def union_find(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``edges(a, b)``. A component's root is its smallest node.

    Each iteration hooks every root to its smallest neighbor, compresses paths, and keeps only the edges between
    different trees. Every two iterations at least halve the number of trees in a component. High-degree nodes are
    only aggregated or looked up, so no task has to hold an entire component.
    """
    forest = _compress_paths(_hook_to_min_neighbor(edges))
    while not (edges := materialize(_contract_edges(edges, forest))).isEmpty():
        forest = merge_forests(forest, _compress_paths(_hook_to_min_neighbor(edges)))
    return forest


def with_root(
    df: DataFrame, forest: DataFrame, node: str = "node", root: str = "root"
) -> DataFrame:
    """Set the ``root`` column to the root of ``node``. A node missing from the forest is its own root."""
    joined = df.join(
        forest.select(F.col("node").alias(node), F.col("root").alias("found")),
        node,
        "left",
    )
    return joined.withColumn(root, F.coalesce("found", node)).drop("found")


def merge_forests(forest: DataFrame, root_forest: DataFrame) -> DataFrame:
    """Merge ``forest`` with a second forest over its roots, so that every node points directly to its final root."""
    return materialize(
        root_forest.unionByName(with_root(forest, root_forest, node="root"))
    )


def _hook_to_min_neighbor(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return materialize(
        non_loop_edges.groupBy(F.greatest("a", "b").alias("node")).agg(
            F.min(F.least("a", "b")).alias("root")
        )
    )


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Apply pointer jumping, replacing each parent with the grandparent until every node points to a root."""
    while True:
        grandparents = materialize(
            with_root(forest.withColumnRenamed("root", "parent"), forest, node="parent")
        )
        if grandparents.where(F.col("root") != F.col("parent")).isEmpty():
            return forest
        forest = grandparents.select("node", "root")


def _contract_edges(edges: DataFrame, forest: DataFrame) -> DataFrame:
    root_edges = with_root(with_root(edges, forest, "a", "a"), forest, "b", "b")
    return root_edges.where(F.col("a") != F.col("b")).select("a", "b").distinct()
