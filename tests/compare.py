"""Helpers for comparing Spark results with DuckDB reference results."""

from __future__ import annotations

import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from roamlake.queries.definitions import build_query_sql, is_defined
from tests.builders import SCHEMAS, to_sorted_tuples


def parametrize_query(query_name: str, *datasets: str):
    """Parametrize a test so the ``result`` fixture provides the named query's output for each dataset."""
    return pytest.mark.parametrize(
        "name, data", [(query_name, dataset) for dataset in datasets]
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and any SQL definitions it references."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for name in filter(is_defined, set(re.findall(r"\w+", statement))):
            connection.sql(build_query_sql(name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    return run_sql(f"SELECT * FROM {query_name}", data_dir)


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    return to_sorted_tuples(run_sql(statement, data_dir))


def _sort_table(table: pa.Table) -> pa.Table:
    exact_columns = [
        f.name
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    float_columns = [f.name for f in table.schema if pa.types.is_floating(f.type)]
    return table.sort_by(
        [(name, "ascending") for name in exact_columns + float_columns]
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_timestamp(expected_col.type):
            actual_col = actual_col.cast(pa.timestamp("us"))
            expected_col = expected_col.cast(pa.timestamp("us"))
        if pa.types.is_floating(expected_col.type):
            assert actual_col.type == expected_col.type and actual_col.is_null().equals(
                expected_col.is_null()
            ), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif pa.types.is_nested(expected_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.type} against {expected_col.type}"
