"""I/O for small metadata tables with varying schemas: dimension records, mappings and associations.

Each CSV file's schema comes from its own header, and all fields are read as strings to preserve
leading zeros in IDs. Any column order, byte-order marks and CRLF line endings are supported, and
empty strings are read as null. Files with the same header are read in a single scan.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    element_at,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from loadcube import filesystem
from loadcube.functions.columns import labels_where
from loadcube.operators.frames import constant_frame, union_all
from loadcube.sources.readers import CSV_DIALECT, Format, require_columns
from loadcube.sources.writers import write_tables
from loadcube.workspace import run_concurrently

# Separates the column names in an association table's name, e.g. `sector__subsector`.
SHAPE_SEPARATOR = "__"


def _list_files(spark: SparkSession, root: str, file_format: Format) -> list[str]:
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*.{file_format}"
    )
    return sorted(
        map(unquote, reader.text(filesystem.require_exists(spark, root)).inputFiles())
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _scan_csv_by_header(
    spark: SparkSession, root: str, required: Sequence[str] = ()
) -> list[DataFrame]:
    files_by_header = defaultdict(list)
    files = _list_files(spark, root, Format.CSV)
    read_tasks = {path: partial(filesystem.first_line, spark, path) for path in files}
    for path, line in run_concurrently(spark, read_tasks).items():
        header = tuple(next(csv.reader([line]), ()))
        require_columns(header, required, path)
        if header:
            # An explicit line separator makes Spark preserve line breaks inside quoted fields.
            line_sep = "\r\n" if line.endswith("\r\n") else "\n"
            files_by_header[header, line_sep].append(_escape_glob(path))
    return [
        spark.read.options(
            **CSV_DIALECT, multiLine=True, lineSep=line_sep, mode="FAILFAST"
        ).csv(paths, StructType([StructField(name, StringType()) for name in header]))
        for (header, line_sep), paths in files_by_header.items()
    ]


def _table_name(name_column: str) -> Column:
    """Derive a row's source table name from its file name, or its directory for `part-` files.

    `county.csv`, `county/part-0.csv` and `dimension=county/part-0.csv` all resolve to `county`.
    """
    segments = split("_metadata.file_path", "/")
    file = element_at(segments, -1)
    folder = element_at(segments, -2)
    entry = _percent_decode(when(file.startswith("part-"), folder).otherwise(file))
    # Decode again, since Spark also escapes special characters in partition directory names.
    partition_value = when(
        entry.startswith(f"{name_column}="),
        _percent_decode(substring_index(entry, "=", -1)),
    )
    return coalesce(partition_value, regexp_replace(entry, r"\.csv$", "")).alias(
        name_column
    )


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike in form encoding, `+` is not treated as a space."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _create_empty_frame(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    return constant_frame(spark, [], ", ".join(f"`{name}` string" for name in columns))


def _scan_named_tables(
    spark: SparkSession,
    root: str,
    name_column: str,
    required: Sequence[str],
    optional: Sequence[str],
) -> DataFrame:
    columns = [*required, *optional]
    table_name = _table_name(name_column)
    tables = [
        df.select(table_name, *[column for column in columns if column in df.columns])
        for df in _scan_csv_by_header(spark, root, required)
    ]
    return union_all([_create_empty_frame(spark, [name_column, *columns]), *tables])


def load_dimension_files(
    spark: SparkSession, root: str, attributes: Sequence[str]
) -> DataFrame:
    """Load records from one CSV file or subdirectory per `dimension`. Each needs `id` and `name`.

    Records are deduplicated, with the occurrence count in `copies`. Missing attributes are null.
    """
    records = _scan_named_tables(spark, root, "dimension", ["id", "name"], attributes)
    return records.groupBy(*records.columns).agg(count("*").alias("copies"))


def load_mapping_files(spark: SparkSession, root: str) -> DataFrame:
    """Load one CSV file or subdirectory per `mapping` into a single DataFrame of edges.

    An empty or missing `from_fraction` defaults to 1, and a non-numeric value fails the job. Edges
    with a null `to_id` are flagged as `excluded`.
    """
    edges = _scan_named_tables(
        spark, root, "mapping", ["from_id", "to_id"], ["from_fraction"]
    )
    raw_fraction = coalesce("from_fraction", lit("1"))
    error_expr = raise_error(
        format_string("%s has the fraction '%s'", "mapping", raw_fraction)
    )
    return edges.withColumns(
        {
            "from_fraction": coalesce(raw_fraction.try_cast("double"), error_expr),
            "excluded": isnull("to_id"),
        }
    )


def pattern_shape(dimensions: Sequence[str]) -> Column:
    """Return a pattern's shape: its non-null dimension names, joined by `SHAPE_SEPARATOR`."""
    non_null_dimensions = labels_where({name: isnotnull(name) for name in dimensions})
    return array_join(non_null_dimensions, SHAPE_SEPARATOR)


def _scan_parquet_tables(spark: SparkSession, root: str) -> list[DataFrame]:
    """Read one table per directory of `part-` files and one per standalone Parquet file."""
    files_by_table = defaultdict(list)
    for path in _list_files(spark, root, Format.PARQUET):
        folder, _, name = path.rpartition("/")
        files_by_table[folder if name.startswith("part-") else path].append(
            _escape_glob(path)
        )
    return [spark.read.parquet(*paths) for paths in files_by_table.values()]


def scan_associations(
    spark: SparkSession, paths: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Read CSV or Parquet association files or directories into a single DataFrame of patterns.

    Dimensions missing from a table are null, which acts as a wildcard. Patterns are deduplicated
    and returned with their `shape` and their occurrence count in `copies`.
    """
    tables = [_create_empty_frame(spark, dimensions)]
    for path in paths:
        for table in _scan_csv_by_header(spark, path) + _scan_parquet_tables(
            spark, path
        ):
            unknown = sorted(set(table.columns) - set(dimensions))
            if unknown:
                raise ValueError(
                    f"a table in {path} has columns that are no dimensions: {unknown}"
                )
            tables.append(
                table.select(*[col(name).cast("string") for name in table.columns])
            )
    patterns = union_all(tables).groupBy(*dimensions).agg(count("*").alias("copies"))
    return patterns.select(pattern_shape(dimensions).alias("shape"), "*")


def split_patterns_by_shape(
    patterns: DataFrame, dimensions: Sequence[str]
) -> dict[str, DataFrame]:
    """Split patterns into one DataFrame per shape, keeping only its non-null dimension columns."""
    shape = pattern_shape(dimensions)
    distinct_shapes = [row[0] for row in patterns.select(shape).distinct().collect()]
    return {
        name: patterns.filter(shape == name).select(*name.split(SHAPE_SEPARATOR))
        for name in sorted(distinct_shapes)
        if name
    }


def write_associations(
    patterns: DataFrame, dimensions: Sequence[str], folder: str, overwrite: bool = False
) -> None:
    """Write one CSV table per shape, named after its columns and readable by `scan_associations`.

    `overwrite` replaces the whole directory so that stale tables are not mistaken for new output.
    """
    spark = patterns.sparkSession
    tables = split_patterns_by_shape(patterns, dimensions)
    existing = filesystem.list_names(spark, folder)
    if existing and not overwrite:
        raise FileExistsError(f"{folder} already holds association tables")
    if not all(
        filesystem.has_success_marker(spark, f"{folder}/{name}") for name in existing
    ):
        raise FileExistsError(
            f"{folder} holds more than association tables; it is kept"
        )
    with (
        filesystem.replacing(spark, folder) if existing else nullcontext(folder)
    ) as target:
        filesystem.make_folder(spark, target)
        write_tables(
            {f"{target}/{shape}.{Format.CSV}": table for shape, table in tables.items()}
        )
