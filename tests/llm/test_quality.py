"""Tests for quality metrics against a reference implementation, and predictions against held-out labels."""

import math
import re
from collections import Counter

import pytest

from shelfrank.llm.quality import QualityModel, score_quality
from shelfrank.llm.tables import read_corpus_table, read_trusted_documents
from tests.llm.support import (
    create_documents_df,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
    words,
)

TEXTS = [
    None,
    "",
    " \n\n \n",
    "a b c d",
    "😀 x y\x0bz #*$ <%&|>",
    generate_text(1, 9),
    generate_text(1, 10),
    "same " * 30,
    "one line\n\none line\n one line\n\none line",
    f"{generate_text(2, 5)} {generate_text(3, 40)} {generate_text(2, 5)}",
    f"{generate_text(2, 5)} {generate_text(3, 39)} {generate_text(2, 5)}",
    f"{generate_text(4, 20_000)}\n{generate_text(4, 7)}",
]


def expected_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 10 or 5 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def get_counts(row) -> tuple:
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def test_counts_and_kept_flag_without_trusted_documents(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(TEXTS), (None, TEXTS[6]), (6, TEXTS[6])]
        ),
        "kept",
        "words",
    )
    result_df = score_quality(
        docs_df, QualityModel.fit(docs_df, create_documents_df(spark, []))
    )
    rows = result_df.collect()
    assert len(rows) == len(TEXTS) + 2 and not uses_python_worker(result_df)
    for row in rows:
        assert get_counts(row) == expected_counts(row.text)
        assert (row.kept, row.score, row.words) == (not row.base_failed, 0, "words")


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def count_ngrams(texts):
        return Counter(
            ngram
            for text in texts
            for ngram in [*text.split(), *zip(text.split(), text.split()[1:])]
        )

    trusted_texts = ["red saw cuts red oak", "oak cuts well"] * 5
    junk_texts = ["buy ! buy ! saw"] * 8
    trusted_counts = count_ngrams(trusted_texts)
    corpus_counts = count_ngrams(trusted_texts + junk_texts)
    docs_df = create_documents_df(spark, list(enumerate(trusted_texts + junk_texts)))
    for row in score_quality(
        docs_df, QualityModel.fit(docs_df, docs_df.where("doc_id < 10"), prior=2)
    ).collect():
        ratios = [
            (trusted_counts[g] + 2)
            / (corpus_counts[g] * trusted_counts.total() / corpus_counts.total() + 2)
            for g in count_ngrams([row.text]).elements()
        ]
        assert row.score == pytest.approx(
            sum(map(math.log, ratios)) / len(ratios), abs=1e-3
        )


def test_predictions_agree_with_held_out_labels(spark, sample_folder):
    corpus_dir = str(sample_folder.with_name("sf0.01"))
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    model = QualityModel.fit(
        docs_df, read_trusted_documents(spark, corpus_dir).where("doc_id % 2 = 0")
    )
    held_out_df = score_quality(docs_df.where("doc_id % 2 = 1"), model).where(
        "not base_failed"
    )
    predictions_df = held_out_df.join(
        read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    ).select("quality", "kept")
    confusion = Counter(map(tuple, predictions_df.collect()))
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 10 * confusion[0, True]
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert score_quality(empty_df, QualityModel.fit(empty_df, empty_df)).count() == 0
