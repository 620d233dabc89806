"""Writers for CSV, JSON Lines and Parquet. Each returns the written table, read back lazily.

Strings, timestamps and numbers round-trip losslessly in every format. Existing output raises
FileExistsError unless `overwrite` is set. Even then, only Spark-written tables are replaced, and
only after the new write succeeds. The old table is moved to a `_replaced` directory, which readers
ignore.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from loadcube import filesystem
from loadcube.functions.columns import named
from loadcube.sources.readers import (
    CSV_DIALECT,
    CSV_READ_OPTIONS,
    Format,
    decode_partition_values,
    scan_json_lines,
    encode_partition_values,
)
from loadcube.workspace import run_concurrently, get_parallelism

# Spark's default timestamp formats truncate to milliseconds.
TIMESTAMP_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Table names within the directory of a two-table dataset.
SERIES_TABLE = "load_series"
LOOKUP_TABLE = "load_lookup"
# Expected name prefixes in a table directory, apart from `column=value` partitions.
TABLE_ENTRY_PREFIXES = ("part-", filesystem.SUCCESS_MARKER, "_temporary")

log = logging.getLogger(__name__)


def check_target(df: DataFrame, path: str, overwrite: bool) -> None:
    """Raise if `path` exists, unless `overwrite` is set and it is a table `df` does not read."""
    spark = df.sparkSession
    if not filesystem.exists(spark, path):
        return
    if not overwrite:
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    for name in filesystem.list_names(spark, path):
        if not (name.startswith(TABLE_ENTRY_PREFIXES) or "=" in name):
            raise FileExistsError(
                f"{path} holds {name}, which is no part of a table; it is kept"
            )
    target = urlsplit(filesystem.uri(spark, path))
    for source in map(urlsplit, df.inputFiles()):
        if source.netloc == target.netloc and f"{source.path}/".startswith(
            f"{target.path}/"
        ):
            raise ValueError(f"{path} is an input of the job that would replace it")


@dataclass(frozen=True)
class Table:
    """A DataFrame and its write options. Parquet output can be partitioned by `partition_by`."""

    df: DataFrame
    format: Format = Format.PARQUET
    partition_by: Sequence[str] = ()

    def write(self, path: str) -> None:
        log.info("writing %s", path)
        writer = encode_partition_values(self.df, self.partition_by).write
        # The success marker identifies complete writes, so force it on whatever the cluster config.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        match Format(self.format):
            case Format.PARQUET:
                writer.parquet(
                    path, partitionBy=list(self.partition_by), compression="snappy"
                )
            case Format.JSON_LINES:
                writer.options(**TIMESTAMP_WRITE_OPTIONS).json(
                    path, ignoreNullFields=False
                )
            case Format.CSV:
                writer.options(**CSV_DIALECT | TIMESTAMP_WRITE_OPTIONS, lineSep="\n")
                writer.csv(
                    path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
                )

    def read_back(self, path: str) -> DataFrame:
        spark = self.df.sparkSession
        schema = self.df.schema
        match Format(self.format):
            case Format.PARQUET:
                raw_df = (
                    spark.read.schema(schema)
                    .parquet(path)
                    .select(*map(named, schema.names))
                )
                return decode_partition_values(raw_df, self.partition_by)
            case Format.JSON_LINES:
                return scan_json_lines(spark, path, schema)
            case Format.CSV:
                reader = spark.read.options(**CSV_READ_OPTIONS, lineSep="\n")
                return reader.csv(
                    path, schema, multiLine="string" in dict(self.df.dtypes).values()
                )


def write_tables_staged(
    tables: Mapping[str, Table], overwrite: bool = False
) -> dict[str, DataFrame]:
    """Write tables, keyed by output path, concurrently.

    All paths are validated first, and existing tables are replaced only after every write succeeds,
    so a validation error or failed write never leaves a mix of old and new tables.
    """
    if not tables:
        return {}
    spark = next(iter(tables.values())).df.sparkSession
    for path, table in tables.items():
        check_target(table.df, path, overwrite)
    needs_staging = overwrite and any(filesystem.exists(spark, path) for path in tables)
    with ExitStack() as stack:
        write_tasks = {}
        for path, table in tables.items():
            target = (
                stack.enter_context(filesystem.replacing(spark, path))
                if needs_staging
                else path
            )
            write_tasks[path] = partial(table.write, target)
        run_concurrently(spark, write_tasks)
    return {path: table.read_back(path) for path, table in tables.items()}


def write_table(
    df: DataFrame, path: str, file_format: Format, overwrite: bool = False
) -> DataFrame:
    """Write a table in the given format."""
    return write_tables_staged({path: Table(df, file_format)}, overwrite)[path]


def write_parquet(
    df: DataFrame, path: str, overwrite: bool = False, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Snappy-compressed Parquet, optionally partitioned by `partition_by`."""
    return write_tables_staged({path: Table(df, partition_by=partition_by)}, overwrite)[
        path
    ]


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write CSV with a header. Nulls are written as empty fields and empty strings are quoted."""
    return write_table(df, path, Format.CSV, overwrite)


def write_json_lines(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write one JSON object per line, including null fields."""
    return write_table(df, path, Format.JSON_LINES, overwrite)


def write_compacted(
    df: DataFrame,
    path: str,
    max_files: int,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
    bucket_key: Column | None = None,
) -> DataFrame:
    """Write Parquet with at most `max_files` files per directory.

    For partitioned output, rows are assigned to `max_files` buckets by `bucket_key` (a row hash by
    default), then range-partitioned by partition columns and bucket into evenly sized tasks. Small
    partitions get one file, large ones proportionally more, and partitions are written in parallel.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    if partition_by:
        bucket_key = (
            F.hash(*map(named, df.columns)) if bucket_key is None else bucket_key
        )
        bucketed = df.withColumn("_lot", pmod(bucket_key, lit(max_files)))
        num_partitions = max(max_files, get_parallelism(df.sparkSession))
        repartitioned = bucketed.repartitionByRange(
            num_partitions, *partition_by, "_lot"
        ).drop("_lot")
    else:
        repartitioned = df.repartition(max_files)
    return write_parquet(repartitioned, path, overwrite, partition_by)


def write_tables(
    tables: Mapping[str, DataFrame], overwrite: bool = False
) -> dict[str, DataFrame]:
    """Write DataFrames keyed by output path, inferring each format from the path's extension."""
    table_specs = {
        path: Table(df, Format(path.rpartition(".")[2])) for path, df in tables.items()
    }
    return write_tables_staged(table_specs, overwrite)


def write_series_and_lookup(
    series: DataFrame,
    lookup: DataFrame,
    folder: str,
    overwrite: bool = False,
    series_format: Format = Format.PARQUET,
    lookup_format: Format = Format.PARQUET,
) -> tuple[DataFrame, DataFrame]:
    """Write a series table and its lookup table to the same directory."""
    tables = {
        f"{folder}/{SERIES_TABLE}.{series_format}": series,
        f"{folder}/{LOOKUP_TABLE}.{lookup_format}": lookup,
    }
    written_series, written_lookup = write_tables(tables, overwrite).values()
    return written_series, written_lookup
