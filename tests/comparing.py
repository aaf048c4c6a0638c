"""Assertions that compare Spark and DuckDB results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from farehouse.sources.snapshot import SNAPSHOT_TABLES

_SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def open_duckdb(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for name in SNAPSHOT_TABLES:
        path = Path(snapshot_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def assert_result_matches_sql(
    result_df: DataFrame, sql: str, snapshot_dir: str
) -> None:
    """Assert that the result has the same schema and rows as the DuckDB query, ignoring row order."""
    with open_duckdb(snapshot_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, with floats within `tolerance` and NaN equal to NaN."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected):
        equal = len(left) == len(right) and all(
            _values_equal(a, b, tolerance) for a, b in zip(left, right)
        )
        assert equal, f"{left} != {right} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected)


def _values_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        is_close = math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return is_close or (math.isnan(a) and math.isnan(b))
    return a == b


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot change the order."""
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    is_float_column = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in column_order]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (1, value)
