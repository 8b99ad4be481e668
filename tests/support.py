"""Helpers for comparing Spark results with SQL and pure-Python reference results."""

from __future__ import annotations

import importlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from tastemill.cli import QUERIES


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for a built-in query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = table.drop_columns(float_cols)
    for name in float_cols:
        keys = keys.append_column(name, pc.round(table[name], 6))
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and tiny float differences."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-11, atol=2e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), field.name


def assert_rows(actual: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected tuples, in any order."""
    table = actual.toArrow()
    columns = list(zip(*expected, strict=True)) or [[]] * table.num_columns
    if len(columns) != table.num_columns:
        pytest.fail(f"expected {len(columns)} columns, got {table.column_names}")
    arrays = [
        pa.array(column, field.type) for column, field in zip(columns, table.schema)
    ]
    assert_same_table(table, pa.table(arrays, table.column_names))
