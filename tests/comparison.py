"""Helpers for comparing Spark and DuckDB results over the same extracts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermill.sql_definitions import expand_includes


def run_sql(source: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement, expanding `${name}` includes, and return its column names and rows."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    result = connection.sql(expand_includes(statement))
    return list(result.columns), result.fetchall()


def sql_rows(source: str, statement: str) -> list[tuple]:
    return run_sql(source, statement)[1]


def assert_matches_sql(result: DataFrame, source: str, statement: str) -> None:
    expected_columns, expected_rows = run_sql(source, statement)
    assert result.columns == expected_columns
    assert_same_rows(result.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: floats within a tolerance, other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 5) if isinstance(value, float) else value)
        for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected
