"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from shelfrank.session import build_session
from tests.support.tables import EDGE_CASE_ROWS, read_rows, write_tables

pytest.register_assert_rewrite(
    "tests.support.compare",
    "tests.support.model_checks",
    "tests.support.similarity_checks",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> Path:
    """Return the path of the smallest sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def mixed_folder(sample_folder, tmp_path_factory) -> str:
    """Write the sample dataset plus edge-case rows to a temporary folder and return its path."""
    rows = {
        name: sample + EDGE_CASE_ROWS[name]
        for name, sample in read_rows(sample_folder).items()
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **rows)
