"""Layout conversion and compaction of stored datasets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from loadcube import filesystem
from loadcube.functions.columns import named
from loadcube.model import Dataset
from loadcube.operators.layout import unpivot_metrics
from loadcube.operators.lookup import join_lookup, split_series
from loadcube.sources.readers import (
    Schema,
    require_columns,
    scan_csv_inferred,
    scan_json_lines,
    scan_parquet_recursive,
)
from loadcube.sources.writers import (
    write_compacted,
    write_parquet,
    write_series_and_lookup,
)
from loadcube.workspace import stage

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Compaction shuffles consecutive rows in chunks of this size, to keep a series' rows together.
RUN_ROWS = 65_536


def to_one_table(
    spark: SparkSession,
    series_csv: str,
    lookup_json: str,
    output_path: str,
    files: int | None = None,
    overwrite: bool = False,
    time_column: str = "ts",
    lookup_schema: Schema | None = None,
) -> DataFrame:
    """Convert pivoted series in CSV and their lookup in JSON lines to one stacked Parquet table.

    Every series column except `id` and `time_column` is a metric. Unmatched lookup rows are kept,
    with null time and values. `files` sets the number of output files, at the cost of a shuffle.
    """
    raw_series = scan_csv_inferred(spark, series_csv)
    require_columns(raw_series.columns, ["id", time_column], series_csv)
    lookup = scan_json_lines(spark, lookup_json, lookup_schema)
    require_columns(lookup.columns, ["id"], lookup_json)

    # Cast explicitly: schema inference reads empty columns as strings and whole numbers as ints.
    metrics = [name for name in raw_series.columns if name not in ("id", time_column)]
    series_id = col("id").cast("long")
    series = raw_series.select(
        series_id,
        named(time_column).cast("timestamp_ltz").alias("ts"),
        *[named(name).cast("double") for name in metrics],
    )
    # The joins read the series more than once, and Parquet is far cheaper to read than CSV.
    joined = join_lookup(
        stage(series), lookup.withColumn("id", series_id), keep_empty=True
    )
    keys = ["ts", *lookup.drop("id").columns]
    # Repartition before unpivoting to shuffle only a fraction of the data.
    repartitioned = joined if files is None else joined.repartition(files)
    return write_parquet(
        unpivot_metrics(repartitioned, keys, metrics), output_path, overwrite
    )


def to_two_table(
    dataset: Dataset, metrics: Sequence[str], output_dir: str, overwrite: bool = False
) -> Dataset:
    """Write a stacked one-table dataset as pivoted series and a lookup, and return the result."""
    if dataset.pivoted or dataset.lookup is not None:
        raise ValueError("only a stacked one-table dataset can be split")
    dimensions = [name for name in dataset.data_dimensions if name != "metric"]
    tables = split_series(dataset.data, dimensions, dataset.time.columns, metrics)
    series, lookup = write_series_and_lookup(*tables, output_dir, overwrite)
    return replace(dataset, data=series, lookup=lookup, metrics=metrics)


def compact_dataset(
    spark: SparkSession,
    source_dir: str,
    output_path: str,
    partition_by: Sequence[str],
    max_files: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Compact all Parquet files in a directory tree into one partitioned dataset, keeping all rows.

    Each output partition has at most `max_files` files. The default is the source size divided by
    `TARGET_FILE_BYTES`, with a minimum of one file per core.
    """
    source_df = scan_parquet_recursive(spark, source_dir)
    if max_files is None:
        estimated_files = math.ceil(
            filesystem.total_bytes(spark, source_dir) / TARGET_FILE_BYTES
        )
        max_files = max(estimated_files, spark.sparkContext.defaultParallelism)
    chunk_hash = F.hash(
        "_metadata.file_path", floor(col("_metadata.row_index") / RUN_ROWS)
    )
    return write_compacted(
        source_df, output_path, max_files, overwrite, partition_by, chunk_hash
    )
