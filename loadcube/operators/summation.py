"""Weighted aggregation for mapping large fact tables: pre-aggregate, remap keys, aggregate again.

Facts are first summed by their source ids. Duplicate rows and hot keys are combined before the
shuffle, so the mapping joins see each id at most once per timestamp.

Hourly facts are also packed into blocks: consecutive hours of a series share one row, with one
column per hour. Join and aggregation costs depend far more on rows and keys than on value columns,
so packing makes them several times cheaper, especially when a series fans out to many targets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from loadcube.functions.columns import named
from loadcube.operators.frames import scale, sum_by, union_all
from loadcube.operators.joins import fits_broadcast, join_salted
from loadcube.timeaxis import HOUR, to_micros
from loadcube.workspace import stage

WEIGHT = "_row_weight"
# Number of value columns per packed row. With many more, the JVM stops compiling generated code.
HOURS_PER_BLOCK = 24

Relabel = Callable[[DataFrame], DataFrame]


def sum_relabelled(
    facts: DataFrame,
    source_keys: Sequence[str],
    relabel: Relabel,
    target_keys: Sequence[str],
    value_cols: Sequence[str],
    tallies: Sequence[str] = (),
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute the weighted sum of facts, grouped by `target_keys`.

    Args:
        facts: The rows to aggregate.
        source_keys: The columns of `facts` that `relabel` needs or that are in `target_keys`.
        relabel: Adds `target_keys` and a `WEIGHT` column, using joins that may drop or duplicate
            rows. It must pass all other columns through, and must not depend on `ts`.
        target_keys: The grouping keys of the result.
        value_cols: The columns to weight and sum.
        tallies: Columns to sum without weights, such as row counts.
        sort_cols: The columns the result will be sorted by. If that keeps each series contiguous,
            the packed rows are range partitioned, so the sort need not shuffle hourly rows.
    """
    sum_cols = [*value_cols, *tallies]
    block_size = (
        HOURS_PER_BLOCK // len(sum_cols) if sum_cols and "ts" in target_keys else 1
    )
    if block_size <= 1:
        relabelled = relabel(sum_by(facts, source_keys, sum_cols))
        return sum_by(scale(relabelled, col(WEIGHT), value_cols), target_keys, sum_cols)

    def build_sums_sql(index: int, name: str) -> str:
        weight_sql = f" * {WEIGHT}" if name in value_cols else ""
        return ", ".join(
            f"sum(_value_{index}_{hour}{weight_sql})" for hour in range(block_size)
        )

    blocks = (
        relabel(_pack_hour_blocks(facts, source_keys, sum_cols, block_size))
        .groupBy(*target_keys)
        .agg(
            bit_or("_filled").alias("_filled"),
            *[
                expr(f"array({build_sums_sql(index, name)})").alias(name)
                for index, name in enumerate(sum_cols)
            ],
        )
    )
    range_keys = list(
        takewhile(lambda name: name in target_keys and name != "ts", sort_cols)
    )
    if range_keys and {*range_keys, "ts"} == set(target_keys):
        blocks = blocks.repartitionByRange(*range_keys)
    return _unpack_hour_blocks(blocks, sum_cols, block_size)


def sum_with_updates(
    cells: DataFrame,
    series: DataFrame,
    updates: DataFrame,
    weights: DataFrame,
    dimensions: Sequence[str],
) -> DataFrame:
    """Compute the weighted sum of the series for each requested cell, after upserting `updates`.

    Args:
        cells: The distinct cells to compute: `dimensions` and `ts`. A null `ts` produces no row.
        series: Hourly rows: `id`, `ts` and `value`.
        updates: One row per `id` and `ts`. Replaces all rows for that key, even with a null value.
        weights: The `WEIGHT` with which each `id` contributes to each combination of `dimensions`.

    Cells, series and updates are packed into the same hour blocks and joined block by block,
    so the series are shuffled only once, as packed rows.
    """
    cell_keys = [*dimensions, "ts"]
    block_keys = ["id", "ts"]
    hour_cols = [f"_hour_{hour}" for hour in range(HOURS_PER_BLOCK)]
    update_cols = [f"_new_{hour}" for hour in range(HOURS_PER_BLOCK)]
    # The `_filled` bitmask marks the requested hours; only those are unpacked at the end.
    cell_blocks = _pack_hour_blocks(cells, cell_keys, [], HOURS_PER_BLOCK)
    contributors = stage(
        join_salted(weights, cell_blocks, dimensions, nulls_equal=True)
    )
    update_blocks = _pack_hour_blocks(
        updates, block_keys, ["value"], HOURS_PER_BLOCK
    ).toDF(*block_keys, "_changed", *update_cols)
    contributors = stage(join_salted(contributors, update_blocks, block_keys, "left"))

    # Add the updated keys without values, so blocks with no existing rows still match in the join.
    existing = union_all(
        [_prune_unused_hours(series, contributors), updates.select(*block_keys)]
    )
    existing_blocks = (
        _pack_hour_blocks(existing, block_keys, ["value"], HOURS_PER_BLOCK)
        .drop("_filled")
        .toDF(*block_keys, *hour_cols)
    )
    latest_values = {
        name: expr(f"if(getbit(_changed, {hour}) = 1, {update_cols[hour]}, {name})")
        for hour, name in enumerate(hour_cols)
    }
    merged = join_salted(contributors, existing_blocks, block_keys).withColumns(
        latest_values
    )
    sums = sum_by(
        scale(merged, col(WEIGHT), hour_cols), [*cell_keys, "_filled"], hour_cols
    )
    blocks = sums.select(*cell_keys, "_filled", array(*hour_cols).alias("value"))
    return _unpack_hour_blocks(blocks, ["value"], HOURS_PER_BLOCK)


def _prune_unused_hours(series: DataFrame, blocks: DataFrame) -> DataFrame:
    """Filter `series` to the hours marked in `blocks`, unless that would require a shuffle."""
    if not fits_broadcast(blocks):
        return series
    required_hours = stage(
        _unpack_hour_blocks(blocks.select("id", "ts", "_filled"), [], HOURS_PER_BLOCK)
    )
    return (
        join_salted(series, required_hours, ["id", "ts"], "semi")
        if fits_broadcast(required_hours)
        else series
    )


def _pack_hour_blocks(
    facts: DataFrame, keys: Sequence[str], value_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Sum facts into blocks of `block_size` hours, with `ts` set to each block's first hour.

    The block start preserves the minutes, so a row not aligned to the hour goes to a separate block
    and round-trips unchanged. The `_filled` bitmask distinguishes a null sum from a missing hour.
    """
    step = to_micros(HOUR)
    hour_offset = expr(
        f"int(zeroifnull(pmod(unix_micros(ts) div {step}, {block_size})))"
    )
    indexed_values = [
        named(name).alias(f"_value_{index}") for index, name in enumerate(value_cols)
    ]
    aligned = facts.select(
        *keys, hour_offset.alias("_hour"), *indexed_values
    ).withColumn("ts", timestamp_micros(unix_micros("ts") - col("_hour") * step))
    agg_exprs = [
        expr(
            f"sum(_value_{index}) FILTER (WHERE _hour = {hour}) AS _value_{index}_{hour}"
        )
        for index in range(len(value_cols))
        for hour in range(block_size)
    ]
    return aligned.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1, _hour)) AS _filled"), *agg_exprs
    )


def _unpack_hour_blocks(
    blocks: DataFrame, value_cols: Sequence[str], block_size: int
) -> DataFrame:
    hour_offset = col("_hour")
    exploded = blocks.withColumn(
        "_hour", explode(sequence(lit(0), lit(block_size - 1)))
    )
    unpacked_cols = {name: named(name)[hour_offset] for name in value_cols}
    unpacked_cols["ts"] = timestamp_micros(
        unix_micros("ts") + hour_offset * to_micros(HOUR)
    )
    populated = exploded.filter(getbit("_filled", hour_offset) == 1)
    return populated.withColumns(unpacked_cols).drop("_hour", "_filled")
