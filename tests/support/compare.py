"""Helpers for running reference SQL in DuckDB and comparing results regardless of row order."""

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.tables import STORED_TYPES

TOLERANCE = 1e-9

Rows = DataFrame | pa.Table | Iterable[tuple]


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for table_name in STORED_TYPES:
            connection.read_parquet(f"{tables_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def rows_of(result: Rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with timestamps normalised to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_to_naive_utc, row)) for row in result), key=_sort_key)


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that both inputs have the same rows, including duplicates, within floating-point tolerance."""
    actual = rows_of(actual)
    expected = rows_of(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _to_naive_utc(value):
    return (
        (value - value.utcoffset()).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return got == wanted
