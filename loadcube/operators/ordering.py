"""Sorting, row numbering and cumulative aggregation across partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from loadcube.operators.frames import constant_frame
from loadcube.workspace import stage


def sort_result(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending, with nulls first and strings in code point order."""
    return df.orderBy(*columns) if columns else df


def number_rows(
    df: DataFrame, columns: Sequence[str], output_name: str = "position"
) -> DataFrame:
    """Add a 1-based global row number ordered by `columns`.

    An unpartitioned window would send all rows through one task. Instead, rows are numbered within
    each sorted partition and only per-partition statistics are collected to the driver. The
    numbered rows are staged so that task retries cannot change the numbering.
    """
    indexed_df = sort_result(df, columns).withColumns(
        {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    staged_df = stage(indexed_df)
    partitions = sorted(
        staged_df.groupBy("_part").agg(F.min("_serial"), count("*")).collect()
    )
    start_positions = accumulate(
        (row_count for _, _, row_count in partitions), initial=1
    )
    offsets_df = constant_frame(
        df.sparkSession,
        [
            {"_part": partition_id, "_offset": start - min_serial}
            for (partition_id, min_serial, _), start in zip(partitions, start_positions)
        ],
        "_part int, _offset long",
    )
    position = (col("_serial") + col("_offset")).alias(output_name)
    return (
        staged_df.join(offsets_df, "_part")
        .select(position, "*")
        .drop("_part", "_serial", "_offset")
    )


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str], Column],
    value: str,
    output_name: str,
) -> DataFrame:
    """Add the running sum, maximum or minimum of `value` over preceding rows with the same `keys`.

    The result is null for each group's first row. Unlike a plain window, this spreads a hot key
    across tasks: rows are range partitioned, and each partition is seeded with the aggregate of
    the preceding partitions.
    """
    with_tiebreaker_df = df.withColumn("_part", spark_partition_id())
    partitioned_df = with_tiebreaker_df.repartitionByRange(*keys, *order, "_part")
    staged_df = stage(partitioned_df.withColumn("_part", spark_partition_id()))

    def agg_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return agg_func(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    partition_aggs_df = staged_df.groupBy(*keys, "_part").agg(
        agg_func(value).alias(value)
    )
    seeds_df = partition_aggs_df.withColumn(value, agg_preceding(keys, ["_part"]))
    seeded_df = staged_df.withColumn("_own", lit(True)).unionByName(
        seeds_df, allowMissingColumns=True
    )
    result_df = seeded_df.withColumn(
        output_name, agg_preceding([*keys, "_part"], ["_own", *order])
    )
    return result_df.filter("_own").drop("_own", "_part")
