"""Helpers that compare Spark results with DuckDB results or plain rows as multisets."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from slotwise.dataset import TABLE_SCHEMAS


def connect_duckdb(folder: str | Path):
    """Open a process-local DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point rounding errors cannot reorder the rows."""
    return repr([value for value in row if not isinstance(value, float)]), [
        v for v in row if isinstance(v, float)
    ]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, folder: str | Path) -> None:
    result = connect_duckdb(folder).execute(sql)
    assert actual.columns == [column[0] for column in result.description]
    assert [dtype for _, dtype in actual.dtypes] == [
        _to_spark_type(str(column[1])) for column in result.description
    ]
    assert_same_rows(actual, result.fetchall())


def _to_spark_type(duckdb_type: str) -> str:
    """Map a DuckDB type name to Spark's. DuckDB widens integer sums to 128 bits and decimal sums to 38 digits."""
    type_mapping = {
        "VARCHAR": "string",
        "INTEGER": "int",
        "HUGEINT": "bigint",
        "DECIMAL(38,2)": "decimal(28,2)",
    }
    return type_mapping.get(duckdb_type, duckdb_type.lower())
