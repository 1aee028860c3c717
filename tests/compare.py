"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or an iterable as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def select(sql: str, data_dir: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result` matches the query's column names, order and types, and its rows including duplicates."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", result.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        actual_schema, expected_schema = (
            [column[:2] for column in connection.execute(f"DESCRIBE {name}").fetchall()]
            for name in ("actual", "expected")
        )
        assert (
            actual_schema == expected_schema
        ), f"columns {actual_schema}, expected {expected_schema}"
        missing_rows, extra_rows = (
            connection.execute(
                f"SELECT t::VARCHAR FROM (FROM {left} EXCEPT ALL FROM {right}) t LIMIT 5"
            ).fetchall()
            for left, right in [("expected", "actual"), ("actual", "expected")]
        )
        assert (
            not missing_rows and not extra_rows
        ), f"missing {missing_rows}, surplus {extra_rows}"
