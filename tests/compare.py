"""Order-insensitive DataFrame assertions and related test helpers."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats last, so rounding errors can't reorder rows that differ in other columns."""
    non_floats = [
        (index, repr(value))
        for index, value in enumerate(row)
        if not isinstance(value, float | None)
    ]
    floats = [f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row]
    return non_floats, floats


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=0, abs_tol=tolerance)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by up to ``tolerance``."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, types))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_rows(actual, expected.fetchall())


def values(df: DataFrame, column: Column | str) -> list:
    """Collect the values of one column, in row order."""
    return [value for (value,) in df.select(column).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(Counter(partition_ids).values())
