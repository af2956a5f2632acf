"""Tests for reading files, quarantining invalid lines and overwriting outputs. All file contents are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfrank import runtime
from shelfrank.plans import ingest
from shelfrank.sources import csv_lines
from shelfrank.sources.outputs import Output
from shelfrank.sources.tables import Tables
from tests.support.tables import EDGE_CASE_ROWS, write_tables


def read_output(spark, output_dir: Path, subdir: str):
    return spark.read.parquet(
        f"{Output(spark, str(output_dir)).current().path}/{subdir}"
    )


def test_rerun_overwrites_accepted_and_quarantined_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "delivered tables", csv_lines=EDGE_CASE_ROWS["csv_lines"]
    )
    for _ in range(2):
        accepted_df = ingest.ingest_judgment_files(spark, data_dir, str(tmp_path))
    assert accepted_df.orderBy("line_id").drop("line_id").collect() == [
        (7, 8, r'a "b", \ \c', 'say "hi"\\', 2.5),
        (7, None, None, None, None),
    ]
    reasons = [
        row.reason
        for row in read_output(spark, tmp_path / "judgments", "quarantine")
        .orderBy("line_id")
        .collect()
    ]
    assert reasons == [
        "bad_quoting",
        "bad_quoting",
        "bad_key",
        "missing_key",
        "bad_key",
        "bad_key",
    ]


def test_malformed_vector_lines_are_quarantined_with_raw_text(spark, tmp_path):
    lines = [
        "2 1:1.5E-4 7:0",
        "",
        "# note",
        "NaN 1:1",
        "2 7:1 1:1",
        "2 20001:1",
        "2 1:1e999",
    ]
    data_dir = write_tables(tmp_path / "tables", vector_lines=list(enumerate(lines)))
    assert ingest.read_labeled_vectors(spark, data_dir, str(tmp_path)).collect() == [
        (0, 2.0, [0, 6], [0.00015, 0.0])
    ]
    assert sorted(read_output(spark, tmp_path / "vectors", "quarantine").collect()) == [
        (3, lines[3], "bad_syntax"),
        (4, lines[4], "indices_not_ascending"),
        (5, lines[5], "index_out_of_range"),
        (6, lines[6], "not_finite"),
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 301))
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 256)
    lines = csv_lines.read_lines(session, str(tmp_path), "judgments").collect()
    assert len({row.line_id for row in lines}) == 600
    assert all(row.raw_line == str(row.line_no) for row in lines)


def _read_delivered_judgments(spark, path) -> tuple[list, dict]:
    tables = Tables(
        spark,
        paths={"judgments": str(path)},
        quarantine=str(path.parent / "quarantine"),
    )
    rows = tables.judgments.select(
        "id", "product_uid", "product_title", "grade"
    ).collect()
    rejected_df = spark.read.parquet(
        Output(spark, f"{tables.quarantine}/judgments").current().path
    )
    return sorted(rows), dict(rejected_df.select("line_no", "reason").collect())


def test_csv_with_header_is_read_by_position_and_invalid_lines_are_quarantined(
    spark, tmp_path
):
    path = tmp_path / "train.csv"
    lines = [
        '1,7,"Saw, 12\\" blade",saw,2.5',
        "2,unknown,Nail,nail,1",
        "2,,Nail,nail,high",
        ",7,a,b,1",
        "1,8,c,d,1",
    ]
    path.write_text("\n".join(["row,item,name,query,mark", *lines]))
    accepted, rejected = _read_delivered_judgments(spark, path)
    assert accepted == [(1, 7, 'Saw, 12" blade', 2.5), (2, None, "Nail", None)]
    assert rejected == {3: "bad_key", 5: "missing_key", 6: "repeated_id"}


def test_parquet_rows_with_null_or_duplicate_ids_are_quarantined(spark, tmp_path):
    rows = [
        ("1", 7, "Saw", "saw", 2.5),
        ("x", 7, "Saw", "saw", 1.0),
        ("1", 8, "Axe", "axe", 1.0),
    ]
    spark.createDataFrame(rows, list("abcde")).coalesce(1).write.parquet(
        str(tmp_path / "train")
    )
    accepted, rejected = _read_delivered_judgments(spark, tmp_path / "train")
    assert (accepted, rejected) == (
        [(1, 7, "Saw", 2.5)],
        {2: "missing_key", 3: "repeated_id"},
    )


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    def write_then_fail(path: str) -> None:
        spark.range(9).write.parquet(path)
        raise OSError("failure made up for the test")

    output = Output(spark, str(tmp_path))
    output.replace_table(spark.range(3))
    with pytest.raises(OSError, match="made up"):
        output.replace(write_then_fail)
    assert spark.read.parquet(output.current().path).count() == 3


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        runtime.get_shared_dir(session)
