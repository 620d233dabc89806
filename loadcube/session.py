"""SparkSession builder with default tuning settings. None of the settings affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit coalescing, since small shuffle partitions are often exploded over years or hours.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Hourly facts compress to about three bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Avoid a sort when a task writes to only a few partition directories.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("loadcube").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
