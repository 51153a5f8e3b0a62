"""Helpers for comparing job output with DuckDB query results or rows computed in Python."""

import json
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DECIMAL(38,0)": "decimal(38,0)",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `input_dir`."""
    conn = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')")
    return conn


def fetch_sql_rows(input_dir: str, sql: str) -> list[tuple]:
    with connect(input_dir) as conn:
        return conn.sql(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def read_metrics(metrics_dir: Path) -> dict:
    """Load the single JSON metrics file in `metrics_dir`."""
    (file,) = metrics_dir.glob("*.json")
    return json.loads(file.read_text())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as `sql` run on `input_dir`."""
    with connect(input_dir) as conn:
        expected = conn.sql(sql)
        types = [SPARK_TYPES[str(column_type)] for column_type in expected.types]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 5) if isinstance(value, float) else value)
        for value in row
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
