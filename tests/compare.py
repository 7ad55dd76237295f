"""Helpers for comparing tables regardless of row order."""

from collections.abc import Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from signalframe.sources.tables import SCHEMAS, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection and load the tables from ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.from_arrow(pq.read_table(table_path(data_dir, name))).create(name)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 2e-9,
) -> None:
    """Assert that column names, types, nulls and values match. Rows are sorted by non-floating-point columns first."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(expected)
    order = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if left.type == pa.float64():
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                left.to_numpy(), right.to_numpy(), err_msg=name
            )


def collect_column(
    df: DataFrame, column: str, order_by: Sequence[str] = ("date",)
) -> list:
    """Collect the values of one column, sorted by the ``order_by`` columns."""
    return [row[column] for row in df.orderBy(*order_by).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
