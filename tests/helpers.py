"""Helpers for creating and collecting small DataFrames.

Timestamps are written as strings, in UTC for timezone-aware columns.
"""

from __future__ import annotations

import contextlib
import io
from datetime import UTC, date, datetime

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NULL = "<null>"
# Job description for tests whose plans may use Python UDFs and windows over one row per partition.
FREE_STYLE = "free style"


def make_frame(spark: SparkSession, schema: str, *data: tuple) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    spark_schema = StructType.fromDDL(schema)
    columns = {}
    for index, field in enumerate(to_arrow_schema(spark_schema)):
        values = [row[index] for row in data]
        if pa.types.is_timestamp(field.type):
            values = [
                datetime.fromisoformat(v) if isinstance(v, str) else v for v in values
            ]
        columns[field.name] = pa.array(values, field.type)
    return spark.createDataFrame(pa.table(columns), spark_schema)


def read_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a table into pandas for brute-force checks, replacing null strings with `NULL`."""
    table = pd.read_parquet(f"{data_dir}/{name}.parquet")
    return table.fillna(dict.fromkeys(table.select_dtypes(object), NULL))


def _normalize_value(cell: object) -> object:
    if isinstance(cell, datetime):
        naive = cell.astimezone(UTC).replace(tzinfo=None) if cell.tzinfo else cell
        return naive.isoformat(
            " ", "auto" if cell.second or cell.microsecond else "minutes"
        )
    if isinstance(cell, date):
        return cell.isoformat()
    return round(cell, 9) if isinstance(cell, float) else cell


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, rounding floats to nine decimal places."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sort_expected_rows(collect_in_order(df, *columns))


def sort_expected_rows(data) -> list[tuple]:
    """Normalize and sort expected rows to match the output of `rows`."""
    normalized = [tuple(map(_normalize_value, row)) for row in data]
    return sorted(
        normalized, key=lambda row: [(cell is not None, cell) for cell in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan in Spark's formatted explain mode."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
