"""Tests for suffix arrays against naive sorting, and passage deduplication against a brute-force sliding window."""

from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.llm import passage_dedup
from shelfrank.llm.suffix_array import build_suffix_arrays
from tests.llm.support import (
    create_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(1, 60)
PHRASE = generate_text(2, 15)
ROWS = [
    (-3, f"{generate_text(3, 40)} {PASSAGE} {generate_text(4, 40)} {PASSAGE}"),
    (1, replace_words(PASSAGE, 30)),
    (2, None),
    (3, ""),
    (4, "a" * 3_000 + "abc" * 700),
    (5, "0123456789" * 10),
    (6, "0123456789" * 10),
    (7, ("0123456789" * 10)[:99]),
    (8, "é" + "漢" * 40 + "è"),
    (9, "ũ" + "漢" * 40 + "é"),
    (10, generate_text(5, 30_000)),
    (11, generate_text(5, 30_000)[::-1] + generate_text(5, 30_000)[-700:]),
    *(
        (
            100 + n,
            f"{generate_text(100 + n % 150, 12)} {PHRASE} {generate_text(300 + n, 12)}",
        )
        for n in range(200)
    ),
    (400, generate_text(6, 50)),
    (400, generate_text(7, 50)),
    (None, f"{generate_text(6, 50)}{generate_text(7, 50)}{generate_text(8, 50)}"),
]


def expected_removals(rows, window: int):
    """Yield the expected (doc_id, n_bytes, removed_spans, kept_bytes) for each row, in corpus order."""
    seen = set()
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), kept_bytes


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(b"\0ab\xff"), max_size=40).map(bytes), max_size=5)
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    offsets = list(accumulate(map(len, texts), initial=0))
    suffixes = sorted(
        (start, text[i:], start + i)
        for text, start in zip(texts, offsets)
        for i in range(len(text))
    )
    expected = [position for *_, position in suffixes]
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(texts), np.uint8), np.array(offsets)
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("window", [100, 7])
def test_removes_exactly_the_duplicate_bytes(spark, monkeypatch, window):
    monkeypatch.setattr(passage_dedup, "PIECE_BYTES", 1_000)
    rows = ROWS if window == 100 else ROWS[:10]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [rows[1], *reversed(rows)]), "n_bytes", "edges"
    )
    actual = passage_dedup.dedup_passages(docs_df, window).collect()
    expected = list(expected_removals(rows, window))
    removals = Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in actual
    )
    assert removals == Counter([expected[1], *expected])
    assert all(
        r.n_removed == sum(span.end - span.start for span in r.removed_spans)
        for r in actual
    )
    assert {r.text for r in actual if r.doc_id in (2, 3, 6)} == {None, ""} and {
        r.edges for r in actual
    } == {"edges"}
    assert [r.text for r in actual if r.doc_id == 9] == ["��"]


def test_handles_empty_input(spark):
    assert passage_dedup.dedup_passages(create_documents_df(spark, [])).count() == 0
