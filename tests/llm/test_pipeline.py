"""Tests for each corpus pipeline stage, using the sample documents plus injected edge cases."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfrank.sources.outputs import Output
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    replace_words,
    with_conflicting_columns,
    words,
)

JUNK, COPY, REWRAPPED, NULL, EMPTY, LONG = range(1000, 1006)


@pytest.fixture(scope="module")
def stages(spark, sample_folder, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sample_rows = pq.read_table(sample_folder / "documents.parquet").to_pylist()
    labels = pq.read_table(sample_folder / "labels.parquet")
    clean_ids = {row["doc_id"] for row in labels.to_pylist() if row["quality"]}
    clean_rows = [row for row in sample_rows if row["doc_id"] in clean_ids]
    original = next(
        row
        for row in clean_rows
        if len(words(row["text"])) > 200 and row["text"].count("\n") > 5
    )
    edge_cases = {
        JUNK: " ".join(f"{word.upper()}!!" for word in words(original["text"])),
        COPY: original["text"],
        REWRAPPED: replace_words(" ".join(words(original["text"])), 50),
        NULL: None,
        EMPTY: "",
        LONG: " ".join(
            word
            for text in dict.fromkeys(row["text"] for row in clean_rows)
            for word in words(text)[::-2]
        ),
        None: " ".join(words(original["text"])[::-1]),
    }
    rows = [tuple(row.values()) for row in [*sample_rows, original]]
    rows += [(*item, None, None, None) for item in edge_cases.items()]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "kept",
        "size",
        "n_lines",
        "offset",
    )
    docs_df.coalesce(1).write.parquet(str(corpus_dir / "documents.parquet"))
    pq.write_table(labels, corpus_dir / "labels.parquet")

    corpus_pipeline.run(spark, str(corpus_dir), str(corpus_dir / "work"))
    paths = {
        name: Output(spark, str(corpus_dir / "work" / name)).current().path
        for name, _ in corpus_pipeline.STAGES
    }
    results = {name: spark.read.parquet(path).collect() for name, path in paths.items()}
    return results | {
        "columns": docs_df.columns,
        "good": clean_ids,
        "original": original["doc_id"],
    }


def _ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_all_stages_except_last_preserve_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(stages[name][0].asDict()) == stages["columns"]
        assert {(row.kept, row["size"], row.n_lines) for row in stages[name]} == {
            ("kept", "size", "n_lines")
        }


def test_quality_rules_drop_junk_and_keep_clean_documents(stages):
    kept_ids = set(_ids(stages["quality_rules"]))
    assert (
        not kept_ids & {JUNK, NULL, EMPTY} and {COPY, REWRAPPED, LONG, None} <= kept_ids
    )
    assert len(stages["good"] & kept_ids) >= 0.9 * len(stages["good"])


def test_line_dedup_drops_exact_duplicate_document(stages):
    assert COPY not in _ids(stages["line_dedup"]) and REWRAPPED in _ids(
        stages["line_dedup"]
    )
    assert all(row.n_chars == len(row.text) for row in stages["line_dedup"])


def test_near_dedup_removes_near_duplicates_and_duplicate_rows(stages):
    id_counts = _ids(stages["near_dedup"])
    assert (
        REWRAPPED not in id_counts
        and id_counts[stages["original"]] == 1
        and max(id_counts.values()) == 1
    )


def test_packing_includes_every_source_mix_row(stages):
    id_counts = _ids(stages["source_mix"])
    assert max(id_counts.values()) == 2 and set(id_counts) <= set(
        _ids(stages["near_dedup"])
    )
    assert _ids(row for row in stages["packing"] if row.piece == 0) == id_counts


@pytest.mark.parametrize("step", [step for _, step in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, sample_folder, step):
    assert step(spark, create_documents_df(spark, []), str(sample_folder)).count() == 0
