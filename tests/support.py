"""Helpers for building small tables and comparing results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb

from clickgrove.sources.tables import SCHEMAS


def utc(text):
    """Parse a timezone-naive ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def records(df):
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(record.values()) for record in records(df)]


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert expected, "An empty result would prove nothing."
    assert df.columns == columns
    assert_same_rows(collect_tuples(df), expected)


def assert_same_rows(actual, expected):
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for index, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        assert _values_match(
            actual_row, expected_row
        ), f"Row {index} is {actual_row}, expected {expected_row}."
    assert len(actual) == len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if value.tzinfo
            else value
        )
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row):
    """Sort by non-float values first, so rounding error cannot reorder rows that differ in other columns."""
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        (value is None, value != value, value if value == value else 0)
        for value in row
        if _is_float_or_null(value)
    ]


def _is_float_or_null(value):
    return value is None or isinstance(value, float)


def _values_match(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
