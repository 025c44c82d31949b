"""Helpers for comparing Spark results with expected rows and the reference SQL definitions."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from linkshed.plans.definitions import build_definition_sql


def sorted_rows(result):
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_row_sort_key)


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [round(value, 6) for value in row if isinstance(value, float)]


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def run_duckdb_query(sql, data_dir):
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return an Arrow table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql).to_arrow_table()


def get_reference_rows(name, data_dir):
    return run_duckdb_query(build_definition_sql(name), data_dir).to_pylist()


def assert_matches_sql(actual_df, sql, data_dir):
    expected = run_duckdb_query(sql, data_dir)
    assert (
        actual_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual_df, [row.values() for row in expected.to_pylist()])


def assert_matches_definition(actual_df, name, data_dir):
    assert_matches_sql(actual_df, build_definition_sql(name), data_dir)
