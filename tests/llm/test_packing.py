"""Tests for cached tokenization against the raw tokenizer, plans against exhaustive search, and packing round trips."""

import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfrank.llm import tokenizing
from shelfrank.llm.packing import assemble_sequences, pack_pieces, packing_layout
from shelfrank.llm.packing_plan import (
    best_fit_decreasing,
    plan_sequences,
    reduce_by_dominance,
)
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


@cache
def tokenizer(name: str = tokenizing.DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def expected_pieces(doc_id, text, capacity: int):
    ids = np.array(
        [*tokenizer().encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )
    ends = sorted(range(len(ids), 0, -capacity))
    for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


@pytest.mark.parametrize("name", [tokenizing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_word_caching_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHED_BYTES", 20_000)
    rng = random.Random(1)
    encoder = tokenizing.WordCachingEncoder(tokenizer(name).to_str())
    parts = [
        *"    \n\t\0\x85\xa0 　aé漢😀1.'",
        "'s",
        "'ll",
        "the",
        "à",
        "<|endoftext|>",
        "\n\n",
    ]
    for n_parts in (0, 1, 2, 40, 40, 40):
        texts = [
            "".join(rng.choices(parts, k=rng.randint(0, n_parts)))
            for _ in range(1 + 8 * n_parts)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
        ]


def _optimal_bin_count(lengths: tuple[int, ...], capacity: int) -> int:
    @cache
    def search(n_placed: int, residuals: tuple[int, ...]) -> int:
        if n_placed == len(lengths):
            return len(residuals)
        with_new_bin = (*residuals, capacity)
        next_states = (
            (*residuals[:i], residual - lengths[n_placed], *residuals[i + 1 :])
            for i, residual in enumerate(with_new_bin)
        )
        return min(
            search(n_placed + 1, tuple(sorted(state)))
            for state in next_states
            if min(state) >= 0
        )

    return search(0, ())


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, fixed_bin_sizes = random.Random(2), set()
    for _ in range(400):
        lengths = tuple(
            rng.randint(5, rng.choice((14, 22, 30))) for _ in range(rng.randint(1, 9))
        )
        fixed_bins, remaining = reduce_by_dominance(Counter(lengths), 30)
        assert fixed_bins.total() + _optimal_bin_count(
            tuple(Counter(remaining).elements()), 30
        ) == _optimal_bin_count(lengths, 30)
        plan = plan_sequences(Counter(lengths), 30)
        assert (
            sorted(sum(plan.elements(), ())) == sorted(lengths)
            and max(map(sum, plan)) <= 30
        )
        fixed_bin_sizes |= set(map(len, fixed_bins))
    assert fixed_bin_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_per_piece_best_fit():
    lengths = random.Random(3).choices(range(1, 70), k=2_000)
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 100), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(
        map(sum, best_fit_decreasing(Counter(lengths), 100).elements())
    ) == sorted(loads)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(4)
    histogram = {
        length: rng.randrange(10**13) // (length + 200) for length in range(1, 1025)
    }
    plan = plan_sequences(histogram, 1024)
    assert len(plan) <= 3 * 1024
    assert (
        plan.total()
        <= 1.001 * sum(length * n for length, n in histogram.items()) / 1024
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, generate_text(n, n)) for n in range(60)] + [
        (60, None),
        (None, "no id"),
        (61, generate_text(0, 5_000)),
    ]
    rows += [(62, " a" * 63), (63, " a" * 64), *[rows[9]] * 30]
    pieces_df = tokenizing.tokenize_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "ids"), 64
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "offset", "row_no"), 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked_pieces = Counter()
    spans_by_sequence = defaultdict(list)
    for row in packed_df.collect():
        ids = bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        unpacked_pieces[row.doc_id, row.piece, row.start, row.length, ids] += 1
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    assert unpacked_pieces == Counter(
        piece for row in rows for piece in expected_pieces(*row, 64)
    )
    for offsets, lengths in (
        zip(*sorted(spans)) for spans in spans_by_sequence.values()
    ):
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 64
        )
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= 1.01 * sum(map(len, sequences.values())) / (4 * 64)


def test_pieces_with_invalid_length_get_null_sequence_id(spark):
    rows = pack_pieces(
        spark.createDataFrame([(None,), (0,), (9,), (8,)], "length int"), 8
    ).collect()
    assert {row.length: row.sequence_id for row in rows} == {
        None: None,
        0: None,
        9: None,
        8: 0,
    }


def test_handles_empty_input(spark):
    assert packing_layout(create_documents_df(spark, [])).count() == 0
