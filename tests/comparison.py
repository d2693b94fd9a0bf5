"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

import math
import os
from datetime import datetime

import duckdb

from castgraph.sources.tables import SCHEMAS
from tests.running import Outcome


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(os.path.join(data_dir, f"{name}.parquet")).create_view(
            name
        )
    return connection.sql(sql)


def assert_matches_sql(result: Outcome, sql: str) -> None:
    """Assert that the result has the same columns, types and rows as the SQL query."""
    expected = run_sql(sql, result.data_dir)
    assert result.table.column_names == expected.columns
    assert duckdb.connect().from_arrow(result.table).types == expected.types
    assert_same_rows(result.rows, expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> list[str]:
    return [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
