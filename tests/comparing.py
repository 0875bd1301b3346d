"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from ordermill.queries.cross_checks import cross_check_sql
from ordermill.storage.scratch import scratch_scope


@dataclass(frozen=True)
class SqlComparisonCase:
    """A Spark query to compare with its reference SQL on a data fixture's tables."""

    query: Callable[[SparkSession, str], DataFrame]
    data_fixture: str
    as_if_large: bool = False

    def __str__(self) -> str:
        return f"{self.query.__name__}-{self.data_fixture}{'-as_if_large' * self.as_if_large}"

    def run(self, spark: SparkSession, data_dir: str) -> None:
        with scratch_scope(spark):
            sql = cross_check_sql(self.query.__name__)
            assert_matches_sql(self.query(spark, data_dir), data_dir, sql)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point differences."""
    columns, expected = run_sql(data_dir, sql)
    assert actual_df.columns == columns
    assert_same_rows(
        [tuple(row.values()) for row in actual_df.toArrow().to_pylist()], expected
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row == expected_row or all(
            map(_agree, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> list:
    return [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]


def _agree(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected
