"""Tests for the streaming feed jobs under restarts, replays and late or duplicate deliveries."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from shelfrank.streaming import batch_table, jobs
from shelfrank.streaming.batch_table import AppendTable, UpsertTable
from shelfrank.streaming.feed import process_feed
from tests.support.tables import EDGE_CASE_ROWS, append_rows, write_tables

FEED_ROWS = EDGE_CASE_ROWS["judgment_feed"]

# The second batch duplicates a delivery from the first and contains older versions of its judgments.
FIRST = [FEED_ROWS[0], FEED_ROWS[4]]
SECOND = [*FEED_ROWS[1:4], *FEED_ROWS[5:]]


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(
        tmp_path / "tables", **(EDGE_CASE_ROWS | {"judgment_feed": FIRST})
    )


def test_crash_between_write_and_commit_creates_no_duplicates(spark, folder, tmp_path):
    class CrashingTable(AppendTable):
        def add(self, batch_id, df):
            super().add(batch_id, df)
            raise OSError("crash made up for the test")

    def run_stream(table_cls):
        return process_feed(
            folder,
            table_cls(spark, str(tmp_path / "ids"), "delivery_id long"),
            lambda df: df,
        )

    with pytest.raises(StreamingQueryException):
        run_stream(CrashingTable)
    append_rows(Path(folder), "judgment_feed", SECOND)
    assert sorted(
        row.delivery_id for row in run_stream(AppendTable).collect()
    ) == sorted({row[0] for row in FEED_ROWS})


def test_upsert_is_idempotent_across_snapshots_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "BATCHES_PER_SNAPSHOT", 2)
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id long, n long",
        "id",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    for batch_id in (0, 0, 1, 1, 2, 2):
        table.add(
            batch_id, spark.range(batch_id, batch_id + 2).withColumn("n", F.lit(1))
        )
    assert dict(table.read().collect()) == {0: 1, 1: 2, 2: 2, 3: 1}
