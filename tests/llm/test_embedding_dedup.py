"""Tests for the pivot-based similarity join against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np

from shelfrank.llm import embedding_dedup
from tests.llm.support import brute_force_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0, 0.0],
    [1.0, None, 0.0],
    [1.0, math.nan, 0.0],
    [math.inf, 0.0, 0.0],
]


def _expected(rows: list[tuple]) -> Counter:
    def normalize(vector, label):
        if (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return label, len(vector), [x / math.hypot(*vector) for x in vector]

    def is_linked(a, b):
        return bool(a and b) and a[:2] == b[:2] and math.sumprod(a[2], b[2]) >= 0.98

    points = [normalize(vector, label) for _, vector, label in rows]
    roots = brute_force_components(points, is_linked)
    expected = Counter()
    for i, (vec_id, *_) in enumerate(rows):
        min_id = min(
            (
                row[0]
                for row, root in zip(rows, roots)
                if root == roots[i] and row[0] is not None
            ),
            default=None,
        )
        expected[
            vec_id,
            sum(is_linked(points[i], other) for other in points) - bool(points[i]),
            min_id,
            min_id == vec_id,
        ] += 1
    return expected


def test_links_across_cells_and_tiles_are_counted_once(spark, monkeypatch):
    for name, value in {
        "VECTORS_PER_PIVOT": 20,
        "BLOCK_VECTORS": 100,
        "TILE_VECTORS": 16,
    }.items():
        monkeypatch.setattr(embedding_dedup, name, value)
    rng = np.random.default_rng(1)
    vectors = [
        *((vector, 0) for vector in rng.normal(size=(300, 3)).tolist()),
        *((vector, 1) for vector in (1 + 0.15 * rng.normal(size=(150, 8))).tolist()),
        *[([1.0, 2.0, 3.0], label) for label in (0, 0, 0, 1, 2, None, None)],
        *[(vector, 0) for vector in INVALID_EMBEDDINGS * 2],
        ([1e300, 1e299], 3),
        ([1e-300, 0.0], 3),
    ]
    rows = [
        (vec_id, *vector)
        for vec_id, vector in zip(rng.permutation(len(vectors)).tolist(), vectors)
    ]
    rows += [rows[5], (None, *vectors[6]), (None, [1.0], 9)]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "kept", "node"
    )
    actual = embedding_dedup.link_embeddings(embeddings_df).collect()
    assert Counter(
        (row.vec_id, row.n_links, row.component_id, row.kept) for row in actual
    ) == _expected(rows)
    assert {row.node for row in actual} == {"node"}


def test_handles_empty_input(spark):
    assert (
        embedding_dedup.link_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    )
