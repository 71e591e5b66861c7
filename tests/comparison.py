"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from millbook.sources.schemas import SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def sql_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_rows(rows: list) -> list[tuple]:
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the SQL result, ignoring row order. Return the row count."""
    with sql_connection(data_dir) as connection:
        cursor = connection.execute(sql)
        columns = [
            (name, _SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in cursor.description
        ]
        expected = _sort_rows(cursor.fetchall())
    assert result.dtypes == columns, f"Spark gives {result.dtypes}, SQL gives {columns}"
    actual = _sort_rows(result.collect())
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"Spark gives {actual_row}, SQL gives {expected_row}"
    assert len(actual) == len(
        expected
    ), f"Spark gives {len(actual)} rows, SQL gives {len(expected)}"
    return len(actual)
