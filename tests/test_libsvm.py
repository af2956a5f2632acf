"""Parsing, numbering and reducing LibSVM lines. The lines, corrupt ones included, are made up for the tests."""

import random

from pyspark.sql import functions as F

from shelfrank.plans.features import reduce_vectors
from shelfrank.sources import libsvm

OUTCOMES = {
    b" 2.5  007:1e-999 9:0.1E+2 ": "accepted",
    b"2": "accepted",
    b"": "skipped",
    b" # \xff": "skipped",
    b"1 1:2\n": "bad_syntax",
    b"1 1:\xff": "bad_syntax",
    b"1 1:-2": "bad_syntax",
    b"1 2:1 0:1": "index_out_of_range",
    b"1 10:1": "index_out_of_range",
    b"1 " + b"9" * 400 + b":1": "index_out_of_range",
    b"1 3:1 3:1e999": "indices_not_ascending",
    b"1 1:1e999": "not_finite",
    b"1e999": "not_finite",
}


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_parses_lines_in_one_pass_without_higher_order_functions(spark):
    lines = [
        *OUTCOMES,
        *(f"{n} {n % 8 + 1}:{n / 7!r} 9:0".encode() for n in range(700)),
        *OUTCOMES,
    ]
    lines_df = spark.createDataFrame(
        enumerate(lines), "line_id long, raw_line binary"
    ).coalesce(1)
    parsed_df = libsvm.parse_lines(
        lines_df.withColumn("raw_line", F.col("raw_line").cast("string")), width=9
    )
    rows = sorted(parsed_df.drop("raw_line").collect())
    assert [row.outcome for row in rows] == [
        *OUTCOMES.values(),
        *["accepted"] * 700,
        *OUTCOMES.values(),
    ]
    edge_cases = [(2.5, [6, 8], [0, 10]), (2, [], [])]
    typical = [(n, [n % 8, 8], [n / 7, 0]) for n in range(700)]
    assert [row[1:4] for row in rows if row.outcome == "accepted"] == [
        *edge_cases,
        *typical,
        *edge_cases,
    ]
    assert get_optimized_plan(parsed_df).count(
        "parse("
    ) == 1 and "lambdafunction" not in get_optimized_plan(parsed_df)


def test_reduce_vectors_avoids_array_scan_per_selected_bucket(spark):
    rows = [
        (0, 1.0, [3, 5], [0.5, 1.0]),
        (1, 2.0, [5, 9], [1.0, 4.0]),
        (2, 1.0, [3], [0.5]),
        (3, 2.0, [], []),
    ]
    vectors_df = spark.createDataFrame(
        rows, "line_id long, label double, buckets array<int>, weights array<double>"
    )
    reduced_df = reduce_vectors(vectors_df, count=2)
    assert [row.features for row in sorted(reduced_df.collect())] == [
        [0.5, 0],
        [0, 4],
        [0.5, 0],
        [0, 0],
    ]
    assert "array_position" not in get_optimized_plan(reduced_df)


def test_line_ids_are_content_hashes_and_only_duplicates_are_shuffled(spark, tmp_path):
    rng = random.Random(1)
    jvm_sc = spark.sparkContext._jsc.sc()
    lines = [
        "1 " + " ".join(f"{index}:{rng.random()}" for index in range(1, 200))
        for _ in range(200)
    ]
    for name, file_lines in {"a": lines, "b": lines[:1] * 2}.items():
        (tmp_path / name).write_text("\n".join(file_lines))

    def get_shuffle_write_bytes() -> int:
        jvm_sc.listenerBus().waitUntilEmpty()
        return jvm_sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    actual = libsvm.read_lines(spark, str(tmp_path)).collect()
    assert get_shuffle_write_bytes() - bytes_before < sum(map(len, lines)) / 10
    rows = [*((line, 1) for line in lines), (lines[0], 2), (lines[0], 3)]
    expected = spark.createDataFrame(rows, "text string, copy_no long").select(
        F.xxhash64("text", "copy_no"), "text"
    )
    assert sorted(actual) == sorted(expected.collect())
