"""Tests for the corpus jobs on the sample tables against reference implementations of their operators."""

import hashlib
import zlib
from collections import Counter
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

from shelfrank.llm import jobs, jobs_sql
from shelfrank.llm.__main__ import JOBS, main
from shelfrank.runtime import run_concurrently
from tests.llm.support import words
from tests.llm.test_mixing import expected_targets
from tests.llm.test_packing import expected_pieces
from tests.llm.test_passage_dedup import expected_removals
from tests.llm.test_quality import get_counts, expected_counts
from tests.llm.test_secret_scan import SECRET_PATTERNS, expected_spans


@pytest.fixture(scope="module")
def results(spark, sample_folder):
    def run_job(job):
        return job(spark, str(sample_folder)).collect()

    return dict(
        zip(
            JOBS.values(),
            run_concurrently(spark, [partial(run_job, job) for job in JOBS.values()]),
        )
    )


@pytest.fixture(scope="module")
def texts(sample_folder):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(sample_folder / "documents.parquet").to_pylist()
    }


def test_line_dedup_report_has_no_duplicate_lines(results, texts):
    rows = results[jobs.line_dedup_report]
    line_counts = Counter(
        line for row in rows for line in row.text.split("\n") if words(line)
    )
    assert len(rows) == len(texts) and max(line_counts.values()) == 1
    assert line_counts.total() == sum(row.n_lines - row.n_removed_lines for row in rows)


def test_exact_and_near_duplicates_share_a_cluster(results, texts):
    assignments = {
        (texts[row.doc_id], row.class_id) for row in results[jobs.near_duplicate_report]
    }
    assert (
        len(assignments)
        == len(set(texts.values()))
        > len({class_id for _, class_id in assignments})
    )


def test_repeated_passage_report_matches_reference(results, texts):
    assert sorted(map(tuple, results[jobs.repeated_passage_report])) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in expected_removals(
            sorted(texts.items()), 100
        )
    ]


def test_secret_report_matches_reference(results, texts):
    for row in results[jobs.secret_report]:
        spans = expected_spans(texts[row.doc_id])
        pattern_spans = ",".join(
            "{}:{}:{}".format(*span) for span in spans if span[0] in SECRET_PATTERNS
        )
        assert row.spans == ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == list(
            map(pattern_spans.count, SECRET_PATTERNS)
        )


def test_every_document_is_in_one_shard(results, texts):
    assert sorted(row.doc_id for row in results[jobs.shard_documents]) == sorted(texts)


def test_source_mix_targets_match_reference(results):
    rows = results[jobs.source_mix_report]
    targets = expected_targets({row.source: row.source_size for row in rows})
    assert {row.source: row.target for row in rows} == pytest.approx(targets)


def test_embedding_components_match_reference_sql(results, sample_folder):
    conn = duckdb.connect()
    conn.register("embeddings", pq.read_table(sample_folder / "embeddings.parquet"))
    expected = conn.execute(jobs_sql.EMBEDDING_COMPONENTS).fetchall()
    assert sorted(map(tuple, results[jobs.embedding_duplicate_report])) == sorted(
        expected
    )


def test_packing_pieces_and_checksums_match_reference(results, texts):
    pieces = [
        piece
        for document in sorted(texts.items())
        for piece in expected_pieces(*document, 1024)
    ]
    assert sorted(row[:5] for row in results[jobs.packing_report]) == [
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    ]


def test_quality_counts_match_reference(results, texts):
    actual = {row.doc_id: get_counts(row) for row in results[jobs.quality_report]}
    assert actual == {doc_id: expected_counts(text) for doc_id, text in texts.items()}


def test_cli_writes_shards_and_manifest(spark, sample_folder, tmp_path, texts):
    main(["shard_documents", "--tables", str(sample_folder), "--output", str(tmp_path)])
    assert [
        len(pq.read_table(tmp_path / name)) for name in ("shards", "shard_documents")
    ] == [len(texts)] * 2
