"""Helpers for comparing results regardless of row order."""

from collections import Counter
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from caudal import plain_sql
from tests.tables import SCHEMAS


def run_sql(
    data_dir: str, query_name: str, replacements: dict[str, str] | None = None
) -> pa.Table:
    """Run one of the library's plain SQL statements in DuckDB, with optional text replacements."""
    statement = plain_sql.statement(query_name)
    for fragment, replacement in (replacements or {}).items():
        assert statement.count(fragment) == 1
        statement = statement.replace(fragment, replacement)
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table()


def sql_rows(data_dir: str, query_name: str) -> list[dict]:
    return run_sql(data_dir, query_name).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_null_safe_sort_key,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, including duplicates. Floats are compared with a rounding tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_rows = _split(actual, float_columns)
    expected_rows = _split(expected, float_columns)

    actual_counts, expected_counts = (
        Counter(exact_values for exact_values, _ in rows)
        for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"
    for (exact_values, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        is_close = actual_floats == expected_floats or actual_floats == pytest.approx(
            expected_floats, rel=1e-9
        )
        assert is_close, f"{exact_values}: {actual_floats} != {expected_floats}"


def _split(table: pa.Table, float_columns: list[str]) -> list[tuple[tuple, tuple]]:
    exact_columns = [name for name in table.column_names if name not in float_columns]
    rows = [
        (
            tuple(_normalize_value(row[name]) for name in exact_columns),
            tuple(row[name] for name in float_columns),
        )
        for row in table.to_pylist()
    ]
    return (
        sorted(rows, key=lambda row: _null_safe_sort_key(row[0] + row[1]))
        if float_columns
        else rows
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.timestamp()
    return tuple(value) if isinstance(value, list) else value


def _null_safe_sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
