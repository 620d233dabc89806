"""Schema validation for tables and incoming files."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, when
from pyspark.sql.types import DataType, FractionalType, StringType, TimestampType

from loadcube.functions.columns import named, explode_labelled_columns
from loadcube.functions.parsing import is_blank, parse_number, parse_timestamps
from loadcube.operators.frames import constant_frame, inline_rows, union_all
from loadcube.sources.readers import Schema, as_struct

log = logging.getLogger(__name__)


def find_column_problems(df: DataFrame, schema: Schema) -> dict[str, str]:
    """Map each mismatched column to 'missing_column', 'extra_column' or 'wrong_type'."""
    expected_types = {field.name: field.dataType for field in as_struct(schema)}
    actual_types = {field.name: field.dataType for field in df.schema}
    problems = {
        name: "missing_column" for name in expected_types if name not in actual_types
    }
    for name, data_type in actual_types.items():
        if expected_types.get(name) != data_type:
            problems[name] = "wrong_type" if name in expected_types else "extra_column"
    return problems


def report_column_problems(tables: Mapping[str, tuple[DataFrame, Schema]]) -> DataFrame:
    """Run `find_column_problems` on each table; log a warning and return a row per problem."""
    problem_rows = [
        {"table_name": name, "column_name": column, "problem": problem}
        for name, table in tables.items()
        for column, problem in find_column_problems(*table).items()
    ]
    for row in problem_rows:
        log.warning(
            "%(table_name)s differs from its schema: %(problem)s %(column_name)s", row
        )
    spark = next(df.sparkSession for df, _ in tables.values())
    return constant_frame(
        spark, problem_rows, "table_name string, column_name string, problem string"
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns; missing columns and failed casts become null."""
    expected_schema = as_struct(schema)
    padded_df = df.withColumns(
        {name: lit(None) for name in expected_schema.names if name not in df.columns}
    )
    return padded_df.select(
        *[named(field.name).try_cast(field.dataType) for field in expected_schema]
    )


def _uncastable_value(
    value: Column, actual_type: DataType, expected_type: DataType
) -> Column:
    """Return the value as a string if it cannot be converted to `expected_type`, otherwise null."""
    if not isinstance(actual_type, StringType):
        is_valid = value.try_cast(expected_type).isNotNull()
    elif isinstance(expected_type, TimestampType):
        is_valid = parse_timestamps(value, "UTC").isNotNull()
    elif isinstance(expected_type, FractionalType):
        is_valid = is_blank(value) | parse_number(value).isNotNull()
    else:
        is_valid = is_blank(value) | value.try_cast(expected_type).isNotNull()
    return when(~is_valid, value.cast("string"))


def check_schema(
    lines_df: DataFrame, schema: Schema, ignore: Collection[str] = ()
) -> DataFrame:
    """Return each schema `problem` by incoming file and `column_name`.

    `lines_df` has `file_name` and `line_no` in addition to the data columns. A 'missing_column' or
    'extra_column' is reported for every file. For 'bad_values', `bad_lines` counts the distinct
    lines that fail type conversion, and `first_line` and `example` show the first of them.
    """
    expected_schema = as_struct(schema)
    data_df = lines_df.drop("file_name", "line_no", *ignore)
    structural_problems = [
        {"column_name": name, "problem": problem}
        for name, problem in find_column_problems(data_df, expected_schema).items()
        if problem != "wrong_type"
    ]
    report_schema = "column_name string, problem string, bad_lines long, first_line long, example string"
    report_dfs = [
        lines_df.select("file_name")
        .distinct()
        .select("*", inline_rows(structural_problems, report_schema))
    ]

    cast_failures = {
        field.name: _uncastable_value(
            named(field.name), field.dataType, expected_schema[field.name].dataType
        )
        for field in data_df.schema
        if field.name in expected_schema.names
        and field.dataType != expected_schema[field.name].dataType
    }
    if cast_failures:
        unpivoted_df = lines_df.select(
            "file_name",
            "line_no",
            explode_labelled_columns(cast_failures, "column_name", "cell"),
        )
        grouped_failures = (
            unpivoted_df.dropna(subset=["cell"])
            .distinct()
            .groupBy("file_name", "column_name")
        )
        report_dfs.append(
            grouped_failures.agg(
                lit("bad_values").alias("problem"),
                count("*").alias("bad_lines"),
                F.min("line_no").alias("first_line"),
                min_by("cell", "line_no").alias("example"),
            )
        )
    return union_all(report_dfs)
