"""Tests for extendible hash sharding against a reference implementation that splits buckets recursively."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfrank.llm import sharding
from tests.llm.support import (
    create_documents_df,
    generate_text,
    uses_python_worker,
    with_conflicting_columns,
)

LIMIT = 2_000
ROWS = [(n, generate_text(n, 5 + n % 90)) for n in range(300)] + [
    (300, None),
    (301, ""),
    (None, "é" * 40),
]


def _expected_shards(rows: list[tuple[str, int]], prefix: str = "") -> dict[str, str]:
    if sum(size for _, size in rows) <= LIMIT:
        return {hash_bits: f"h{prefix}" for hash_bits, _ in rows}
    child_buckets = (
        [row for row in rows if row[0].startswith(prefix + bit)] for bit in "01"
    )
    return _expected_shards(next(child_buckets), prefix + "0") | _expected_shards(
        next(child_buckets), prefix + "1"
    )


def test_splits_only_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MAX_LEVEL_BITS", 4)
    result_df = sharding.assign_shards(
        with_conflicting_columns(
            create_documents_df(spark, ROWS), "shard", "code", "cell"
        ),
        LIMIT,
    )
    rows = result_df.withColumn(
        "bits", F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    ).collect()
    assert {row.bits: row.shard for row in rows} == _expected_shards(
        [(r.bits, len((r.text or "").encode())) for r in rows]
    )
    assert (
        len(rows) == len(ROWS)
        and len({row.depth for row in rows}) > 1
        and {row.code for row in rows} == {"code"}
    )
    assert not uses_python_worker(result_df)


def test_writes_all_duplicate_and_oversized_rows_using_overflow_pages(spark, tmp_path):
    rows = [*ROWS[:20], *[(7, "x" * 300)] * 100, (8, "y" * 50_000)]
    written_df = sharding.write_shards(
        sharding.assign_shards(create_documents_df(spark, rows), LIMIT), str(tmp_path)
    )
    shards = defaultdict(list)
    for row in written_df.collect():
        shards[row.shard].append(row)
    assert Counter(
        (row.doc_id, row.text) for shard in shards.values() for row in shard
    ) == Counter(rows)
    for shard in shards.values():
        assert {row.shard_bytes for row in shard} == {sum(row.n_bytes for row in shard)}
        assert shard[0].shard_bytes <= LIMIT or len(shard) == 1
    assert len(written_df.inputFiles()) == len(shards)


def test_handles_empty_input(spark, tmp_path):
    assert (
        sharding.write_shards(
            sharding.assign_shards(create_documents_df(spark, [])), str(tmp_path)
        ).count()
        == 0
    )
