"""Helpers for comparing Spark results against reference SQL queries run in DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each dataset table registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types, column order and rows match the query, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal as multisets, allowing floating-point error from summation order."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_values_match, found, wanted)
        ), f"{tuple(found)!a} is not {tuple(wanted)!a}"


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-13, abs_tol=1e-11)
    return found == wanted
