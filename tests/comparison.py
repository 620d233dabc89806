"""Helpers for comparing query results against reference SQL run in DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loadcube.project.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against views of the project's tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def _normalize_and_sort(table: pa.Table) -> pa.Table:
    """Convert timezone-aware timestamps to UTC and sort by non-float columns, then by floats."""
    columns = {
        name: (
            column.cast(pa.timestamp("us", "UTC"))
            if getattr(column.type, "tz", None)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    float_columns = [
        name for name, column in columns.items() if pa.types.is_floating(column.type)
    ]
    sort_keys = {
        name: column for name, column in columns.items() if name not in float_columns
    }
    sort_keys |= {
        f"rough {name}": columns[name].cast(pa.float32()) for name in float_columns
    }
    sort_keys |= {name: columns[name] for name in float_columns}
    indices = pc.sort_indices(
        pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
    )
    return pa.table(columns).take(indices)


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = _normalize_and_sort(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    expected = _normalize_and_sort(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"the nulls of {name} differ"
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-11, err_msg=name)
        else:
            assert left.equals(right), f"{name} differs"
