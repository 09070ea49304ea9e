"""Helpers for comparing Spark results with DuckDB reference results."""

from datetime import datetime
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from spokelake.definitions import with_shared_ctes

TABLES = ("trips", "trips_prior", "trip_feed", "trip_changes", "load_runs", "stations")

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in data_dir."""
    conn = duckdb.connect(config={"threads": 2})
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return conn


def run_sql(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared CTEs."""
    with connect(data_dir) as conn:
        return conn.sql(with_shared_ctes(query)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    columns = [
        map(strip_timezone, column.to_pylist()) for column in df.toArrow().columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, rounding float sort keys to ignore floating-point error."""

    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that df has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as conn:
        relation = conn.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        expected = sort_rows(relation.fetchall())
    actual = collect_rows(df)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
