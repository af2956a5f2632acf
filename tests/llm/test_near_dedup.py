"""Tests for BagMinHash signatures, and for near-duplicate clusters against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
import pytest

from shelfrank.llm.bag_minhash import Bag, compute_signatures, word_shingles
from shelfrank.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from tests.llm.support import (
    brute_force_components,
    create_documents_df,
    replace_words,
    weighted_jaccard,
    generate_text,
    with_conflicting_columns,
    words,
)

BASE = generate_text(1, 200)
LONG = generate_text(2, 30_000)
REFRAIN = generate_text(3, 10) + " "
TEXTS = [
    *(replace_words(BASE, *range(0, 30 * step, 10)) for step in (6, 0, 3, 1, 5, 2, 4)),
    replace_words(BASE, *range(5, 200, 20)),
    *[generate_text(4, 80)] * 3,
    LONG,
    replace_words(LONG, 9, 29_000),
    f"{LONG[:5_000]} {generate_text(5, 3_000)}",
    REFRAIN * 10,
    REFRAIN * 11,
    REFRAIN * 30,
    "two words",
    "two\twords\n",
    "words two",
    None,
    "",
    " \n",
]
ROWS = [
    *enumerate(TEXTS),
    (40, generate_text(6, 50)),
    (40, generate_text(7, 50)),
    (None, BASE),
    (None, generate_text(8, 50)),
]


def _count_shingles(text: str | None) -> Counter:
    tokens = words(text)
    return Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )


@pytest.fixture(scope="module")
def first():
    return brute_force_components(
        [_count_shingles(text) for _, text in ROWS],
        lambda a, b: weighted_jaccard(a, b) >= 0.8,
    )


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ([1, 1, 1], [1, 1, 2]),
        ([1, 50, 7], [3, 20, 9]),
        ([10**6, 5, 3 * 10**5], [7 * 10**5, 5, 10**6]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(a, b):
    elements = np.array([11, 12, 13], np.uint64)
    sig_a, sig_b = compute_signatures(
        [Bag(elements, np.array(a)), Bag(elements, np.array(b))], 8_192
    )
    assert (sig_a == sig_b).mean() == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.02
    )


def test_signatures_are_independent_of_batching():
    bags = [word_shingles((text or "").encode(), 5) for text in TEXTS]
    assert np.array_equal(
        compute_signatures(bags, 64),
        np.vstack([compute_signatures([bag], 64) for bag in bags]),
    )


def test_clusters_match_weighted_jaccard_components(spark, first):
    actual = find_near_duplicate_clusters(
        with_conflicting_columns(
            create_documents_df(spark, [*ROWS, ROWS[0]]), "kept", "digest"
        )
    ).collect()
    expected = [
        (ROWS[i][0], ROWS[root][0], first.count(root), i == root)
        for i, root in enumerate(first)
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert first[:8] == [0] * 7 + [7] and first[14:17] == [14, 14, 16]


def test_keeps_exactly_one_row_per_cluster(spark, first):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ROWS + ROWS[:9]), "kept"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = Counter((row.doc_id, row.text, row.kept) for row in deduped_df.collect())
    assert actual == Counter((*ROWS[root], "kept") for root in set(first))


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0
