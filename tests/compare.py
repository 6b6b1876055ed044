"""Helpers for comparing results against their SQL definitions and expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from rainledger.definitions import load_sql_definition
from rainledger.sources.schemas import TABLE_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def create_duckdb_connection(input_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def fetch_expected_rows(name: str, input_dir: Path | str) -> list[dict]:
    """Run a SQL definition in DuckDB and return its rows as dicts."""
    result = create_duckdb_connection(input_dir).sql(load_sql_definition(name))
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_matches_definition(
    df: DataFrame,
    name: str,
    input_dir: Path | str,
    collected_rows: list[tuple] | None = None,
) -> int:
    """Check column names, types and rows against a SQL definition; return the row count."""
    expected = create_duckdb_connection(input_dir).sql(load_sql_definition(name))
    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    expected_rows = expected.fetchall()
    assert_rows_equal(collected_rows or df, expected_rows)
    return len(expected_rows)


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _sort_rows(rows: DataFrame | list) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    if isinstance(rows, DataFrame):
        rows = collect_rows(rows)
    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
