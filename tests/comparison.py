"""Helpers for comparing Spark results with DuckDB results or with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from redeemcast.sources.tables import TABLES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "VARCHAR": "string",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over `data_dir` and return its schema (as Spark types) and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table)
        result = connection.execute(sql)
        dtypes = [
            (name, _SPARK_TYPES.get(str(duckdb_type)))
            for name, duckdb_type, *_ in result.description
        ]
        return dtypes, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and order match the query's, as do the rows in any order."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a float tolerance to allow for summation order."""
    actual, expected = (
        sorted(map(_flatten_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _flatten_row(row: Sequence) -> list:
    return [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]


def _sort_key(row: list) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    # Offset by pi to keep round numbers away from rounding boundaries.
    return non_float_keys + [
        f"{value + math.pi:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
