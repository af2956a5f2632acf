"""Helpers for running SQL over a directory of tables and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa

from shelfrank.sources.tables import SCHEMAS


class Database:
    """Expose the Parquet tables in a directory as DuckDB views."""

    def __init__(self, data_dir: str):
        self._connection = duckdb.connect()
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            self._connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def table(self, sql: str) -> pa.Table:
        """Run a query and return the result as an Arrow table."""
        return self._connection.sql(sql).to_arrow_table()

    def frame(self, sql: str) -> pd.DataFrame:
        """Run a query and return the result as a pandas DataFrame."""
        return self.table(sql).to_pandas()


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.7g}") if isinstance(value, float) else value)
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, tolerating floating-point error from summation order."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    rows = (
        sorted(zip(*table.to_pydict().values(), strict=True), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*rows, strict=True):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"
