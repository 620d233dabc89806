"""Incremental file ingestion with Structured Streaming."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadcube.sources.readers import Schema


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read Parquet files under `path` recursively as a streaming DataFrame."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark ignores files modified over a week before the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store_dir: str,
) -> None:
    """Call `process_batch` with each available micro-batch's updated rows and ID, then return.

    Offsets and state are checkpointed in `store_dir/progress`, so the next call resumes where this
    one finished or was interrupted. An interrupted batch is replayed with the same batch ID.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{store_dir}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
