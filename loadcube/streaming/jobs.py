"""Streaming jobs. Each processes the available input, updates its tables and returns the main one.

Rerun a job with the same `store_dir` to ingest new files or resume after an interruption. Results
do not depend on arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    left,
    lit,
    lpad,
    reverse,
    when,
    zeroifnull,
)

from loadcube.analysis.peaks import period_peaks
from loadcube.functions import clock
from loadcube.functions.numeric import or_zero
from loadcube.model import Chain
from loadcube.operators.frames import sum_by
from loadcube.operators.joins import join_salted
from loadcube.operators.lookup import map_lookup, series_factors
from loadcube.operators.mapping import map_to_project
from loadcube.operators.summation import WEIGHT
from loadcube.operators.time_alignment import shift_interval_convention
from loadcube.plans import uploads
from loadcube.quality.coverage import SINGLE, count_slots_in_state, first_missing_slot
from loadcube.streaming.arrivals import process_available_batches
from loadcube.streaming.repeats import deduplicate_batch
from loadcube.streaming.upserts import UpsertTable
from loadcube.timeaxis import IntervalLabel, TimeGrid
from loadcube.workspace import cached, run_concurrently

WORD_BITS = 64


def track_uploads(
    lines_df: DataFrame, metrics: Sequence[str], grid: TimeGrid, store_dir: str
) -> DataFrame:
    """Upsert the latest valid line for each series and hour into `store_dir/latest`.

    Invalid lines go to `store_dir/quarantine`. The table resolves precedence, so the stream is
    stateless and a late-arriving older line never overwrites a newer one.
    """
    spark = lines_df.sparkSession
    latest_table = UpsertTable(
        spark, f"{store_dir}/latest", uploads.HOUR_KEY, uploads.PRECEDENCE
    )
    quarantine_table = UpsertTable(spark, f"{store_dir}/quarantine", uploads.LINE_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            writes = {
                "latest": lambda: latest_table.upsert(
                    uploads.get_latest_valid_lines(batch_df), batch_id
                ),
                "quarantine": lambda: quarantine_table.upsert(
                    uploads.get_rejected_lines(batch_df), batch_id
                ),
            }
            run_concurrently(spark, writes)

    validated_df = uploads.validate_lines(lines_df, metrics, grid)
    process_available_batches(validated_df, process_batch, store_dir)
    return latest_table.read(uploads.get_valid_lines(validated_df).schema)


def track_mapped_totals(
    facts_df: DataFrame,
    mappings: Mapping[str, Chain],
    keys: Sequence[str],
    store_dir: str,
) -> DataFrame:
    """Maintain running totals of mapped `value` and `source_rows` by `keys` in `store_dir/totals`.

    Exact duplicates count once, however far apart they arrive. To detect them, all input rows are
    stored in `store_dir/arrived` and each batch is deduplicated against the previous batches.
    """
    spark = facts_df.sparkSession
    table = UpsertTable(
        spark, f"{store_dir}/totals", keys, totals=["value", "source_rows"]
    )

    def compute_totals(df: DataFrame) -> DataFrame:
        counted_df = df.withColumn("source_rows", lit(1))
        return map_to_project(counted_df, mappings, keys, tallies=["source_rows"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            compute_totals(
                deduplicate_batch(spark, f"{store_dir}/arrived", batch_df, batch_id)
            ),
            batch_id,
        )

    process_available_batches(facts_df, process_batch, store_dir)
    return table.read(compute_totals(facts_df).schema)


def track_coverage(series_df: DataFrame, grid: TimeGrid, store_dir: str) -> DataFrame:
    """Track the time grid coverage of each series `id` in `store_dir/coverage`.

    `complete_through` is the last timestamp of the contiguous run from the start of the grid. A
    series is `ready` when it has every grid timestamp exactly once and no other rows. Its streaming
    state is a bitmap with one bit per timestamp.
    """
    slot, bitmap = col("slot"), col("strip")

    def build_bitmap_word(start: int) -> Column:
        bit = when(
            slot.between(start, start + WORD_BITS - 1),
            expr(f"shiftleft(1L, slot - {start})"),
        )
        return reverse(lpad(F.bin(zeroifnull(bit_or(bit))), WORD_BITS, "0"))

    bitmap_words = concat(*map(build_bitmap_word, range(0, grid.size, WORD_BITS)))
    state_df = (
        series_df.withColumn("slot", clock.grid_slot(col("ts"), grid))
        .groupBy("id")
        .agg(
            left(bitmap_words, lit(grid.size)).alias("strip"),
            count(slot).alias("on_grid_rows"),
            count("*").alias("rows"),
        )
    )
    seen_slots = count_slots_in_state(bitmap, SINGLE)
    contiguous_slots = coalesce(first_missing_slot(bitmap), lit(grid.size))
    coverage_df = state_df.select(
        "id",
        seen_slots.alias("hours_seen"),
        (col("on_grid_rows") - seen_slots).alias("extra_rows"),
        (col("rows") - col("on_grid_rows")).alias("off_grid_rows"),
        when(
            contiguous_slots > 0, clock.slot_timestamp(contiguous_slots - 1, grid)
        ).alias("complete_through"),
        ((seen_slots == grid.size) & (col("rows") == grid.size)).alias("ready"),
    )
    table = UpsertTable(series_df.sparkSession, f"{store_dir}/coverage", ["id"])
    process_available_batches(coverage_df, table.upsert, store_dir)
    return table.read(coverage_df.schema)


def track_daily_peaks(
    series_df: DataFrame,
    lookup_df: DataFrame,
    geography_chain: Chain,
    metrics: Sequence[str],
    grid: TimeGrid,
    store_dir: str,
) -> DataFrame:
    """Maintain the daily total and coincident peak per mapped `geography` in `store_dir/daily`.

    A geography's load is the sum of its series' metrics, treating nulls as 0. Days use the grid's
    time zone. Late data can lower a peak, so hourly loads are also stored in `store_dir/hourly`
    and each batch recomputes the affected days.
    """
    spark = series_df.sparkSession
    day_keys = ["geography", "day"]
    hourly_table = UpsertTable(
        spark, f"{store_dir}/hourly", [*day_keys, "ts"], totals=["value"]
    )
    daily_table = UpsertTable(spark, f"{store_dir}/daily", day_keys)
    factors_df = series_factors(
        map_lookup(lookup_df, {"geography": geography_chain}), ["geography"]
    )

    def compute_hourly_loads(joined_df: DataFrame) -> DataFrame:
        weighted_df = joined_df.withColumn(
            "value", sum(map(or_zero, metrics)) * col(WEIGHT)
        )
        summed_df = sum_by(weighted_df, ["geography", "ts"])
        loads_df = shift_interval_convention(summed_df, grid, IntervalLabel.BEGINNING)
        return loads_df.withColumn("day", clock.local_date("ts", grid.zone))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loads_df = compute_hourly_loads(join_salted(batch_df, factors_df, ["id"]))
        hourly_table.upsert(loads_df, batch_id)
        affected_df = hourly_table.read(loads_df.schema).join(
            hourly_table.keys_changed_by(batch_id), day_keys, "semi"
        )
        daily_table.upsert(period_peaks(affected_df, day_keys), batch_id)

    process_available_batches(series_df, process_batch, store_dir)
    return daily_table.read(
        period_peaks(
            compute_hourly_loads(series_df.join(factors_df, "id")), day_keys
        ).schema
    )
