"""Helpers for running the reference SQL queries and comparing tables regardless of row order."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelines.queries.plain_sql import load_select_queries
from carelines.sources.schemas import SCHEMAS


def load_duckdb_reference(
    data_dir: str, *extra_sql_paths: Path
) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the input tables in `data_dir` and each reference query's result."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, query in load_select_queries(*extra_sql_paths).items():
        connection.execute(f"CREATE TABLE {name} AS\n{query}")
    return connection


def as_arrow(table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else pa.table(table)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert equal columns, types and rows, including duplicates. Floats are compared within `tolerance`."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert actual.schema.names == expected.schema.names, actual.schema.names
    assert actual.schema.types == expected.schema.types, actual.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.schema.names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{name} differs: {actual_row} != {expected_row}"
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null in different rows"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=tolerance, atol=tolerance, err_msg=name
        )


def physical_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
