"""Test helpers for comparing results against expected Python rows and DuckDB queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from keystrand.sources.tables import SCHEMAS


class RecordingSink:
    """A sink that records one column's values for each non-empty write."""

    def __init__(self, column: str):
        self.column, self.writes = column, []

    def write(self, df: DataFrame, batch_id: str | None = None) -> None:
        if values := [row[self.column] for row in df.collect()]:
            self.writes.append(values)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 0.0,
) -> None:
    """Assert that the rows match in any order, including duplicates. NaN equals NaN but is distinct from null."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, tolerance: float = 0.0
) -> None:
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_rows(collect_tuples(actual), collect_tuples(expected), tolerance)


def _sort_key(row: tuple) -> str:
    return repr([value + 0.0 if isinstance(value, float) else value for value in row])


def _values_equal(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
