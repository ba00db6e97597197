"""Helpers for collecting results and query plans, and for comparing results with expected rows or a SQL query."""

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from vanewatch import schemas
from vanewatch.sources.tables import get_table_path

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in schemas.TABLES:
        path = get_table_path(data_dir, name)
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
    return connection


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order and converting timestamps to naive UTC."""
    columns = [
        [_normalise_value(value) for value in column.to_pylist()]
        for column in frame.toArrow().columns
    ]
    return list(zip(*columns, strict=True))


def get_physical_plan(frame: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each operator."""
    with redirect_stdout(io.StringIO()) as output:
        frame.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected, strict=False):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert frame.dtypes == list(zip(relation.columns, expected_types, strict=True))
        assert_same_rows(rows_of(frame), relation.fetchall())


def _normalise_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float | int):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> tuple:
    # Sort by non-float columns first, so that floating-point error cannot reorder rows with distinct keys.
    exact_values = [
        (index, value)
        for index, value in enumerate(row)
        if value is not None and not isinstance(value, float)
    ]
    float_values = [
        (index, round(value, 7))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return exact_values, float_values
