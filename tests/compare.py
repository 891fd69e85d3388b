"""Helpers for collecting results and comparing them with expected rows or DuckDB output."""

import math
from datetime import datetime, timezone

import duckdb

from tests.builders import EXTRACT_SCHEMAS


def values(df, *columns):
    """Collect a DataFrame's rows as tuples, preserving order and converting timestamps to UTC."""
    rows = (df.select(*columns) if columns else df).collect()
    return [tuple(map(_normalize_value, row)) for row in rows]


def column(df, name):
    return [value for (value,) in values(df, name)]


def assert_rows(df, expected):
    """Assert that a DataFrame matches tuples or another DataFrame, in any order and within float tolerance."""
    expected = values(expected) if hasattr(expected, "collect") else expected
    actual_rows = sorted(values(df), key=_sort_key)
    expected_rows = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows {actual_rows[:10]}, wanted {len(expected_rows)} {expected_rows[:10]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, wanted {expected_row}"


def query_extract(folder, sql):
    """Run a DuckDB query against an extract and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, folder, sql):
    columns, rows = query_extract(folder, sql)
    assert df.columns == columns
    assert_rows(df, rows)


def list_data_files(warehouse, table):
    """Return a table's data files. Spark uses new file names on each write, so equal names mean no rewrite."""
    return set(warehouse.read(table).inputFiles())


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 7) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
