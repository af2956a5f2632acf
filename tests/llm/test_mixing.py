"""Tests for source targets against a reference budget allocation, and copy counts against sampling rates."""

import math
from collections import Counter
from itertools import cycle

import pytest

from shelfrank.llm.mixing import mix_sources, plan_mix
from tests.llm.support import (
    create_documents_df,
    uses_python_worker,
    with_conflicting_columns,
    words,
)

SOURCE_SIZES = {
    "a": 100,
    "B": 3_000,
    "": 600,
    "é": 3_000,
    "￮": 1_200,
    "😀": 2_000,
    None: 1_500,
}
ROWS = [
    (n, "w w \t" * (1 + n % 7), source)
    for n, source in enumerate(Counter(SOURCE_SIZES).elements())
]
ROWS += [
    (-1, None, "silent"),
    (-2, "", "a"),
    (None, "no id", "B"),
    (-3, "long " * 3_000, "B"),
    ROWS[200],
]


def expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_sampled_source_sizes_approximate_targets(spark):
    plan_df = plan_mix(
        with_conflicting_columns(
            create_documents_df(spark, ROWS), "size", "draw", "weight"
        )
    )
    rows = plan_df.collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += len(words(row.text))
        sampled_sizes[row.source] += row.taken
    targets = expected_targets(source_sizes)
    for row in rows:
        assert (row.size, row.source_size, row.draw) == (
            len(words(row.text)),
            source_sizes[row.source],
            "draw",
        )
        assert (
            math.isclose(row.target, targets[row.source])
            and row.taken == row.size * row.n_copies
        )
        assert math.floor(row.rate) <= row.n_copies <= math.ceil(row.rate) <= 2
    assert len(rows) == len(ROWS) and dict(sampled_sizes) == pytest.approx(
        targets, rel=0.06
    )
    assert not uses_python_worker(plan_df)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, ROWS), "n_copies")
    options = {"weights": {"B": 3, None: 1}, "budget": 0.5}
    planned_copies = Counter()
    for row in plan_mix(docs_df, **options).collect():
        planned_copies[row.doc_id, row.source] += row.n_copies
    mixed_df = mix_sources(docs_df.repartition(5), **options)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter((row.doc_id, row.source) for row in mixed_df.collect())
        == +planned_copies
    )
    assert {source for _, source in +planned_copies} == {"B", None}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_input_without_words(spark, rows):
    assert [
        (row.target, row.taken)
        for row in plan_mix(create_documents_df(spark, rows)).collect()
    ] == [(0, 0)] * len(rows)
