"""Helpers for comparing results regardless of row order."""

import math
import os

import duckdb

from tripatlas.sources.data_folder import TABLE_SCHEMAS


def run_sql(statement, data_dir):
    """Run a DuckDB statement against a data directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = f"{data_dir}/{table}.parquet"
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, statement, data_dir):
    columns, rows = run_sql(statement, data_dir)
    assert df.columns == columns
    assert_rows(df, rows)


def assert_rows(df, expected):
    """Assert that the DataFrame has exactly the expected rows, in any order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (df.collect(), expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:5]}"
    for got, wanted in zip(actual, expected, strict=True):
        assert _values_match(got, wanted), f"{got} is not {wanted}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    if value is None:
        return (0, 0)
    return (1, float(f"{value:.9g}") if isinstance(value, float) else value)


def _values_match(got, wanted):
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
