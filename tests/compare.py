"""Helpers for comparing results regardless of row order, engine and local time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from pricetrail.queries.duckdb_sql import statement


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps normalized to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(
        normalized,
        key=lambda row: [_sort_key(v) for v in row if not isinstance(v, float)],
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, allowing float error caused by summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_near_rank(
    value: object, values: Iterable, rank: float, slack: float
) -> None:
    """Assert that `value` has a 1-based position in sorted `values` within `slack` of `rank`."""
    positions = [
        position
        for position, candidate in enumerate(sorted(values), 1)
        if candidate == value
    ]
    assert any(abs(position - rank) <= slack for position in positions), (
        value,
        positions,
        rank,
    )


def run_duckdb_query(data_dir: Path, name: str) -> duckdb.DuckDBPyRelation:
    """Run one of the library's DuckDB queries against the tables in `data_dir`."""
    return connect_duckdb(data_dir).sql(statement(name))


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.sql(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
    return connection


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.replace(tzinfo=value.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (1, tuple(map(_sort_key, value)) if isinstance(value, tuple) else value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
