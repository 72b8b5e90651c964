"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa

from claimloom.queries.catalog import discover_queries
from claimloom.schemas import INPUT_TABLES


def get_reference_sql(query):
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_arrow_table(connection, sql):
    return pa.table(connection.sql(sql))


def fetch_rows(connection, sql):
    return fetch_arrow_table(connection, sql).to_pylist()


def to_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def values(df, column):
    return [value for (value,) in to_sorted_tuples(df, column)]


def assert_matches_sql(df, connection, sql):
    _assert_tables_equal(df.toArrow(), fetch_arrow_table(connection, sql))


def assert_same_rows(actual, expected):
    _assert_tables_equal(actual.toArrow(), expected.toArrow())


def _assert_tables_equal(actual, expected):
    assert actual.schema.names == expected.schema.names
    assert [_normalize_type(dtype) for dtype in actual.schema.types] == [
        _normalize_type(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _normalize_type(arrow_type):
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _sorted_rows(table):
    """Return sorted rows, with floats rounded and placed last in the sort key so precision noise cannot reorder them."""
    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]

    def sort_key(row):
        exact_keys = [
            (value is not None, value)
            for value, is_float in zip(row, float_mask)
            if not is_float
        ]
        float_keys = [
            (value is not None, round(value or 0, 6))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact_keys + float_keys

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
