"""Helpers for reading sample tables without Spark and comparing results ignoring row order."""

import math
import os
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import cache
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

TABLES = (
    "access_lines",
    "access_records",
    "host_labels",
    "live_lines",
    "log_deliveries",
    "log_files",
)


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    base_dir = os.environ.get("TEST_DATA_DIR")
    if not base_dir:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(base_dir, scale_factor)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def _to_namespaces(table: pa.Table) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**dict(zip(table.column_names, row)))
        for row in _to_tuples(table)
    ]


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def collect_objects(df: DataFrame) -> list[SimpleNamespace]:
    """Collect a DataFrame like `rows`, but expose the columns as attributes."""
    return _to_namespaces(df.toArrow())


@cache
def load(data_dir: str, name: str) -> list[SimpleNamespace]:
    """Read and cache the rows of a Parquet table."""
    return _to_namespaces(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = f"{data_dir}/{name}.parquet"
            file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(file_glob).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _assert_rows_match(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual_rows = sorted(actual, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert is_match, f"found {actual_row} where {expected_row} was expected"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, ignoring row order."""
    _assert_rows_match(rows(df), expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names and rows, ignoring row order."""
    assert (
        actual.column_names == expected.column_names
    ), f"found columns {actual.column_names}"
    _assert_rows_match(_to_tuples(actual), _to_tuples(expected))
