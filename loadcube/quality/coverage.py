"""Checks that every series has each slot of its time axis exactly once.

Each series is encoded as an occupancy string (the `strip` column) with one character per slot: '0'
for no rows, '1' for one row and '2' for duplicates. String functions then find gaps and runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    instr,
    isnotnull,
    isnull,
    length,
    lit,
    nullifzero,
    repeat,
    replace,
    rpad,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from loadcube.functions import clock
from loadcube.functions.columns import all_of, named
from loadcube.operators.time_alignment import build_time_grid
from loadcube.timeaxis import HOURS_PER_WEEK, IntervalLabel, TimeGrid

MISSING, SINGLE, REPEATED = "012"

# Count rows in blocks of adjacent slots. A series' rows are stored contiguously, so partial
# aggregation shrinks the shuffle by a factor of the block size; grouping by slot would not.
SLOTS_PER_BLOCK = 24
REPRESENTATIVE_SLOTS = 12 * HOURS_PER_WEEK


def compute_slot_occupancy(
    df: DataFrame, keys: Sequence[str], slot: Column, num_slots: int
) -> DataFrame:
    """Return each series' occupancy string (`strip`) and null-slot row count (`stray_rows`)."""
    slots_df = df.select(*keys, slot.alias("slot")).withColumns(
        {
            "block": expr(f"int(slot div {SLOTS_PER_BLOCK})"),
            "offset": col("slot") % SLOTS_PER_BLOCK,
        }
    )
    digits = [
        expr(f"string(least(count_if(offset = {offset}), 2))")
        for offset in range(SLOTS_PER_BLOCK)
    ]
    blocks_df = slots_df.groupBy(*keys, "block").agg(
        concat(*digits).alias("digits"), count_if(isnull("slot")).alias("stray_rows")
    )
    block_struct = when(isnotnull("block"), struct("block", "digits"))
    series_df = blocks_df.groupBy(*keys).agg(
        sort_array(collect_list(block_struct)).alias("blocks"),
        F.sum("stray_rows").alias("stray_rows"),
    )

    def prepend_gap(current: Column, index: Column) -> Column:
        previous = coalesce(get("blocks", index - 1)["block"], lit(-1))
        gap = repeat(lit(MISSING), SLOTS_PER_BLOCK * (current["block"] - previous - 1))
        return concat(gap, current["digits"])

    occupancy = rpad(
        array_join(transform("blocks", prepend_gap), ""), num_slots, MISSING
    )
    return series_df.select(*keys, occupancy.alias("strip"), "stray_rows")


def count_slots_in_state(occupancy: Column, state: str) -> Column:
    """Count the slots with the given state in an occupancy string."""
    return (length(occupancy) - length(replace(occupancy, lit(state)))).cast("long")


def first_missing_slot(occupancy: Column) -> Column:
    """Return the index of the first missing slot, or null if there is none."""
    return nullifzero(instr(occupancy, MISSING)) - 1


def compute_time_coverage(
    series_df: DataFrame, keys: Sequence[str], grid: TimeGrid
) -> DataFrame:
    """Compute each series' grid coverage and `complete` flag. Null values count as present."""
    occupancy = col("strip")
    gap_lengths = transform(split(occupancy, f"[^{MISSING}]+"), lambda gap: length(gap))
    occupancy_df = compute_slot_occupancy(
        series_df, keys, clock.grid_slot(col("ts"), grid), grid.size
    )
    return occupancy_df.select(
        *keys,
        count_slots_in_state(occupancy, MISSING).alias("missing_hours"),
        count_slots_in_state(occupancy, REPEATED).alias("repeated_hours"),
        col("stray_rows").alias("off_grid_rows"),
        clock.slot_timestamp(first_missing_slot(occupancy), grid).alias(
            "first_missing"
        ),
        array_max(gap_lengths).cast("long").alias("longest_gap"),
        _is_complete(grid.size).alias("complete"),
    )


def _is_complete(num_slots: int) -> Column:
    return (col("stray_rows") == 0) & (
        count_slots_in_state(col("strip"), SINGLE) == num_slots
    )


def check_time_coverage(
    series_df: DataFrame, keys: Sequence[str], grid: TimeGrid
) -> DataFrame:
    """Return the series with missing, duplicate or off-grid timestamps."""
    return (
        compute_time_coverage(series_df, keys, grid)
        .filter(~col("complete"))
        .drop("complete")
    )


def find_incomplete_series(
    df: DataFrame, keys: Sequence[str], slot: Column, num_slots: int
) -> DataFrame:
    """Return the keys of series that are not exactly `num_slots` consecutive, unique slots."""
    slots_df = df.select(*keys, slot.cast("long").alias("slot"))
    bitmap_stats_df = slots_df.groupBy(*keys, shiftright("slot", 6)).agg(
        count("*").alias("rows"),
        expr("bit_count(bit_or(shiftleft(1L, int(slot & 63))))").alias("filled"),
        F.min("slot").alias("first"),
        F.max("slot").alias("last"),
    )
    sizes = F.sum("rows"), F.sum("filled"), F.max("last") - F.min("first") + 1
    is_complete = all_of(size.eqNullSafe(num_slots) for size in sizes).alias("complete")
    return (
        bitmap_stats_df.groupBy(*keys)
        .agg(is_complete)
        .filter("not complete")
        .drop("complete")
    )


def compute_reporting_profile(
    series_df: DataFrame, value_cols: Sequence[str], grid: TimeGrid
) -> DataFrame:
    """Compute `row_count` and `null_cells` across all series for each grid timestamp.

    This exposes outages that affect many series at once but leave only a small gap in each.
    """
    null_count = sum(named(name).isNull().cast("int") for name in value_cols)
    counts_df = series_df.groupBy("ts").agg(
        count("*").alias("row_count"), F.sum(null_count).alias("null_cells")
    )
    return (
        build_time_grid(series_df.sparkSession, [grid])
        .join(counts_df, "ts", "left")
        .fillna(0)
    )


def representative_slot() -> Column:
    """Return a row's hour index within the twelve representative weeks, or null if invalid."""
    hour_of_week = clock.week_slot(IntervalLabel.BEGINNING)
    return when(
        hour_of_week.isNotNull(), (col("month") - 1) * HOURS_PER_WEEK + hour_of_week
    )


def check_representative_weeks(weeks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the series that do not have each hour of the week exactly once in all 12 months."""
    slot = representative_slot()
    num_slots = REPRESENTATIVE_SLOTS
    occupancy = col("strip")
    complete_months = sum(
        (
            substring(occupancy, start + 1, HOURS_PER_WEEK) == SINGLE * HOURS_PER_WEEK
        ).cast("long")
        for start in range(0, num_slots, HOURS_PER_WEEK)
    )
    invalid_df = compute_slot_occupancy(weeks_df, keys, slot, num_slots).filter(
        ~_is_complete(num_slots)
    )
    return invalid_df.select(
        *keys,
        count_slots_in_state(occupancy, MISSING).alias("missing_slots"),
        count_slots_in_state(occupancy, REPEATED).alias("repeated_slots"),
        col("stray_rows").alias("invalid_rows"),
        complete_months.alias("complete_months"),
    )
