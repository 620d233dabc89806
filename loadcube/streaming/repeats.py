"""Row deduplication within and across micro-batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    count_if,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from loadcube.functions.columns import all_of, named
from loadcube.operators.frames import collect_if_small
from loadcube.operators.joins import join_salted
from loadcube.streaming.upserts import AppendTable
from loadcube.timeaxis import HOUR, to_micros
from loadcube.workspace import stage

# Hours per block of a series. Each block uses a 64-bit bitmap with one bit per hour.
BLOCK_HOURS = 64


def deduplicate_batch(
    spark: SparkSession, path: str, rows: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch to `path` and return its distinct rows not seen in any previous batch.

    A series is keyed by all columns except `ts` and `value`, and its hours are tracked in one
    bitmap per block. If the batch repeats no hour in a block, its rows there are new and need no
    comparison. Rows in the other blocks are shuffled by the full row and compared on every column
    with null-safe equality. Block hash collisions only add candidates, so the result is exact.
    """
    columns = list(map(named, rows.columns))
    hour = _hour(rows)
    series_keys = [named(name) for name in rows.columns if name not in ("ts", "value")]
    slot = pmod(hour, lit(BLOCK_HOURS)).cast("int")
    keyed_df = rows.withColumn("_block", xxhash64(*series_keys, hour - slot))
    history_table = AppendTable(spark, path, keyed_df.columns)
    history_table.upsert(keyed_df, batch_id)

    history_df, batch_df = history_table.split_at(batch_id)
    pruned_history_df = history_df.filter(
        _build_pushdown_filter(batch_df.drop("_block"))
    )
    combined_df = batch_df.withColumn("_own", lit(True)).unionByName(
        pruned_history_df.withColumn("_own", lit(False))
    )
    candidate_blocks_df = stage(
        _find_duplicate_candidate_blocks(combined_df.withColumn("_slot", slot))
    )
    unique_df = join_salted(
        batch_df, candidate_blocks_df, ["_block"], "anti", unique_keys=True
    )
    candidate_rows_df = join_salted(
        combined_df, candidate_blocks_df, ["_block"], "semi", unique_keys=True
    )
    deduplicated_df = candidate_rows_df.groupBy(*columns).agg(
        bool_and("_own").alias("_new")
    )
    return unique_df.select(*columns).unionByName(
        deduplicated_df.filter("_new").drop("_new")
    )


def _find_duplicate_candidate_blocks(rows: DataFrame) -> DataFrame:
    """Return the blocks where a row in the current batch has the same hour as any other row."""
    bitmaps_df = rows.groupBy("_block").agg(
        count_if("_own").alias("rows"),
        expr("bit_or(if(_own, shiftleft(1L, _slot), 0L)) AS own"),
        expr("bit_or(if(_own, 0L, shiftleft(1L, _slot))) AS earlier"),
    )
    return bitmaps_df.filter("rows > bit_count(own) OR (own & earlier) != 0").select(
        "_block"
    )


def _hour(rows: DataFrame) -> Column:
    """Return `ts` as hours since the epoch, or 0 for rows without a timestamp."""
    if dict(rows.dtypes).get("ts") != "timestamp":
        return lit(0)
    return expr(f"zeroifnull(unix_micros(ts) div {to_micros(HOUR)})")


def _build_pushdown_filter(rows: DataFrame) -> Column:
    """Build a predicate on ID and timestamp columns that retains every duplicate of `rows`.

    It is pushed down to the scan, which skips row groups for other series and time ranges.
    """
    filter_builders = {
        "int": _build_id_filter,
        "bigint": _build_id_filter,
        "timestamp": _build_time_range_filter,
    }
    return all_of(
        named(name).isNull() | filter_builders[dtype](rows, named(name))
        for name, dtype in rows.dtypes
        if dtype in filter_builders
    )


def _build_id_filter(rows: DataFrame, column: Column) -> Column:
    ids = collect_if_small(rows.filter(column.isNotNull()).select(column).distinct())
    if ids is None:
        return column.between(*rows.agg(F.min(column), F.max(column)).first())
    return column.isin(ids)


def _build_time_range_filter(rows: DataFrame, column: Column) -> Column:
    bounds = rows.agg(unix_micros(F.min(column)), unix_micros(F.max(column))).first()
    return column.between(
        *[timestamp_micros(lit(bound).cast("long")) for bound in bounds]
    )
