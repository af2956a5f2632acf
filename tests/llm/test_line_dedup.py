"""Tests for fuzzy line deduplication against brute-force pairwise comparison."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfrank.llm.jobs import line_dedup_report
from shelfrank.llm.line_dedup import dedup_lines
from shelfrank.llm.line_signatures import LineMatcher, VectorizedLineMatcher
from tests.llm.support import (
    brute_force_components,
    create_documents_df,
    replace_words,
    weighted_jaccard,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
    words,
)

LINE = generate_text(1, 40)
LONG = generate_text(2, 8_000)
NEAR_DUPLICATE_CHAIN = [
    replace_words(LINE, *range(0, 4 * step, 4)) for step in range(9)
]
ROWS = [
    (1, f"{generate_text(3, 20)}\n\n \t\nRead more here\n{generate_text(3, 20)}\n"),
    (2, "\n".join(NEAR_DUPLICATE_CHAIN[::-2])),
    (3, "\n".join(["Read more here.", *NEAR_DUPLICATE_CHAIN[1::2], "ok", "OK", "ok"])),
    (4, None),
    (5, ""),
    (6, LONG),
    (7, f"{replace_words(LONG, 5, 7_000)}\n{'😀漢字' * 9}\n{'😀漢字' * 12}"),
    (8, generate_text(4, 30)),
    (8, generate_text(5, 30)),
    (9, f"{LINE[:110]} {generate_text(6, 20)}"),
    (None, f"{generate_text(4, 30)}\n{generate_text(7, 12)}"),
]


@pytest.fixture(params=[LineMatcher, VectorizedLineMatcher])
def matching(request) -> LineMatcher:
    return request.param()


def _shingles(line: str) -> Counter:
    size = LineMatcher.shingle_chars
    return Counter(
        {line[start : start + size] for start in range(max(len(line) - size + 1, 1))}
    )


def _expected(rows):
    lines = [
        line for _, text in rows for line in (text or "").split("\n") if words(line)
    ]
    roots = brute_force_components(
        list(map(_shingles, lines)), lambda a, b: weighted_jaccard(a, b) >= 0.8
    )
    keep_flags = iter(i == root for i, root in enumerate(roots))
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        kept_lines = [line for line in doc_lines if not words(line) or next(keep_flags)]
        yield doc_id, text and "\n".join(kept_lines), sum(
            bool(words(line)) for line in doc_lines
        ), len(doc_lines) - len(kept_lines)


def test_keeps_one_line_per_component(spark, matching):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*ROWS, ROWS[0]]), "N_Lines", "lines", "survivors"
    )
    result_df = dedup_lines(docs_df, matching)
    rows = result_df.collect()
    expected = list(_expected(ROWS))
    assert Counter(
        (r.doc_id, r.text, r.n_lines, r.n_removed_lines) for r in rows
    ) == Counter([*expected, expected[0]])
    assert (
        expected[1][1] == NEAR_DUPLICATE_CHAIN[8]
        and weighted_jaccard(
            _shingles(NEAR_DUPLICATE_CHAIN[0]), _shingles(NEAR_DUPLICATE_CHAIN[8])
        )
        < 0.8
    )
    assert {(r["row"], r["a.b"], r.lines) for r in rows} == {("row", "a.b", "lines")}
    assert not uses_python_worker(result_df)


def test_handles_empty_input(spark, matching):
    assert dedup_lines(create_documents_df(spark, []), matching).count() == 0


def _content_defined_shingles(line: str):
    data = line.encode("utf-16-le")
    hash_ring = sorted(
        {
            zlib.crc32(data[start : start + 16])
            for start in range(0, max(len(data) - 15, 1), 2)
        }
    )
    for size in [6] * (len(hash_ring) >= 32) + [3] * (len(hash_ring) < 40):
        for start, value in enumerate(hash_ring):
            if start == 0 or hash_ring[start - 1] >> 28 != value >> 28:
                yield (hash_ring[start:] + hash_ring[:start])[:size]


def test_bands_use_smallest_distinct_hashes_regardless_of_shingle_frequency(spark):
    lines = [
        "ok",
        "-" * 500,
        LONG,
        *(LINE[:length] * times for length in range(9, 200, 6) for times in (1, 2, 30)),
    ]
    lines_df = spark.createDataFrame(enumerate(lines), "node long, text string")
    actual_df = LineMatcher().bands(lines_df, store=lambda df: df).members
    band_rows = [
        (node, hashes)
        for node, line in enumerate(lines)
        for hashes in _content_defined_shingles(line)
    ]
    expected_df = spark.createDataFrame(band_rows, "node long, run array<long>").select(
        "node", F.xxhash64("run")
    )
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def _bytes_allocated(spark) -> Counter:
    """Return the cumulative bytes allocated by each JVM executor task thread, keyed by thread ID."""
    java = spark._jvm.java.lang
    new_array = spark.sparkContext._gateway.new_array
    arg_types = new_array(java.Class, 1)
    args = new_array(java.Object, 1)
    bytes_by_thread = Counter()
    arg_types[0] = java.Long.TYPE
    method = java.Class.forName("com.sun.management.ThreadMXBean").getMethod(
        "getThreadAllocatedBytes", arg_types
    )
    for thread in java.Thread.getAllStackTraces().keySet().toArray():
        if thread.getName().startswith("Executor task"):
            args[0] = thread.getId()
            bytes_by_thread[thread.getId()] = method.invoke(
                java.management.ManagementFactory.getThreadMXBean(), args
            )
    return bytes_by_thread


@pytest.mark.parametrize("times", [1, 3])
def test_line_hashes_are_not_copied_per_band(spark, times):
    line = " ".join(str(number) for number in range(100_000, 105_000))
    lines_df = spark.createDataFrame(
        enumerate([line * times] * 20), "node long, text string"
    )

    def measure_allocated_bytes(n_bands: int) -> int:
        before = _bytes_allocated(spark)
        assert (
            len(
                LineMatcher(n_bands=n_bands)
                .bands(lines_df, lambda df: df)
                .members.collect()
            )
            == 20 * n_bands
        )
        return (_bytes_allocated(spark) - before).total()

    bytes_4_bands = measure_allocated_bytes(4)
    bytes_128_bands = measure_allocated_bytes(128)
    assert bytes_128_bands < 1.5 * bytes_4_bands


@pytest.mark.parametrize("n_shingles", [9, 36, 360])
def test_band_recall_at_similarity_threshold(spark, matching, n_shingles):
    length = n_shingles + LineMatcher.shingle_chars - 1
    shift = n_shingles // 9
    texts = [generate_text(pair, 120) for pair in range(500)]
    rows = [
        (2 * pair + side, text[side * shift :][:length])
        for pair, text in enumerate(texts)
        for side in (0, 1)
    ]
    bands_df = matching.bands(
        spark.createDataFrame(rows, "node long, text string"), store=lambda df: df
    ).members
    collisions_df = (
        bands_df.groupBy(F.expr("node div 2 as pair"), "key")
        .agg(F.count_distinct("node").alias("n"))
        .where("n = 2")
    )
    assert collisions_df.select("pair").distinct().count() >= 0.97 * len(texts)
    assert uses_python_worker(bands_df) == isinstance(matching, VectorizedLineMatcher)


def test_job_does_not_use_python_workers(spark, tmp_path, monkeypatch):
    line = generate_text(1, 60)
    docs_df = spark.createDataFrame(
        [(1, line), (2, f"{line}s")], "doc_id long, text string"
    )
    docs_df.selectExpr("*", "'en' lang", "'web' source", "0 n_chars").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    python_worker_flags = []
    get_writer = type(docs_df).write.fget
    monkeypatch.setattr(
        type(docs_df),
        "write",
        property(
            lambda df: python_worker_flags.append(uses_python_worker(df))
            or get_writer(df)
        ),
    )
    report_df = line_dedup_report(spark, str(tmp_path))
    assert dict(report_df.select("doc_id", "n_removed_lines").collect()) == {1: 0, 2: 1}
    assert (
        python_worker_flags
        and not any(python_worker_flags)
        and not uses_python_worker(report_df)
    )
