"""Helpers for locating test snapshots and comparing results regardless of row order."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from gridweather.sources.snapshot import TABLE_SCHEMAS


def snapshot_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(statement, data_dir):
    """Run DuckDB SQL against a snapshot whose tables are Parquet files or directories."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(table, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    if not isinstance(table, pa.Table):
        table = table.toArrow()
    table = table.select(columns) if columns else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    # Sort by float columns last so that rounding errors do not change the row order.
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def assert_same_rows(actual, expected):
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        if not all(map(_values_match, actual_row, expected_row)):
            assert actual_row == expected_row


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted and type(got) is type(wanted)
