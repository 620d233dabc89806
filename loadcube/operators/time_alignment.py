"""Time zone and calendar alignment of hourly facts, without changing their resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    dayofyear,
    lit,
    make_date,
    pmod,
    timestamp_micros,
    unix_micros,
)

from loadcube.functions import clock
from loadcube.operators.frames import assert_rows, union_all
from loadcube.operators.records import attach_attributes
from loadcube.timeaxis import (
    HOUR,
    IntervalLabel,
    LeapDay,
    OutOfRangePolicy,
    TimeGrid,
    to_micros,
)


def build_time_grid(spark: SparkSession, ranges: Sequence[TimeGrid]) -> DataFrame:
    """Return every timestamp `ts` of a time dimension made up of one or more ranges."""
    timestamps = union_all(
        spark.range(grid.size).select(clock.slot_timestamp(col("id"), grid).alias("ts"))
        for grid in ranges
    )
    return timestamps.distinct() if len(ranges) > 1 else timestamps


def shift_interval_convention(
    df: DataFrame, source_grid: TimeGrid, target_label: IntervalLabel
) -> DataFrame:
    """Convert `ts` from interval-ending to interval-beginning, or vice versa."""
    steps = source_grid.label.steps_to(target_label)
    return (
        df.withColumn("ts", clock.shift("ts", steps * source_grid.step))
        if steps
        else df
    )


def wrap_time(
    df: DataFrame, grid: TimeGrid, policy: OutOfRangePolicy = OutOfRangePolicy.WRAP
) -> DataFrame:
    """Apply `policy` to rows whose `ts` is outside the grid's range.

    Wrapping shifts timestamps by multiples of the range length and preserves totals: the first five
    hours of a UTC year become the last five of that year at UTC-5. `OutOfRangePolicy.ERROR` fails
    the job that reads the result, so it needs no extra pass over the data.
    """
    ts = col("ts")
    match OutOfRangePolicy(policy):
        case OutOfRangePolicy.WRAP:
            return df.withColumn("ts", clock.wrap(ts, grid))
        case OutOfRangePolicy.DROP:
            return df.filter(clock.in_grid_range(ts, grid))
        case OutOfRangePolicy.ERROR:
            message = concat(
                clock.wall_clock(ts, grid.zone).cast("string"),
                lit(
                    f" is outside {grid.start} to {grid.end}, and wrapping is not allowed"
                ),
            )
            return assert_rows(df, clock.in_grid_range(ts, grid), message)
        case OutOfRangePolicy.KEEP:
            return df


def floor_to_hour(df: DataFrame) -> DataFrame:
    """Truncate `ts` to the start of its UTC hour."""
    epoch_micros = unix_micros("ts")
    return df.withColumn(
        "ts", timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(HOUR))))
    )


def convert_time_zone(df: DataFrame, zone: str) -> DataFrame:
    """Add `local_time` in `zone`. `ts` is kept because local time is ambiguous when DST ends."""
    return df.withColumn("local_time", clock.wall_clock("ts", zone))


def attach_time_zone(
    df: DataFrame, geography_col: str, records: DataFrame
) -> DataFrame:
    """Add a `clock` column with the `time_zone` of each row's geography, or null if invalid."""
    zones = records.select("id", clock.valid_zone(col("time_zone")).alias("clock"))
    return attach_attributes(df, geography_col, zones, ["clock"])


def add_local_time(df: DataFrame, geography_col: str, records: DataFrame) -> DataFrame:
    """Add `local_time` and `offset_minutes` in the time zone of each row's geography, if any."""
    zone = col("clock")
    local_time_cols = {
        "local_time": clock.wall_clock("ts", zone),
        "offset_minutes": clock.utc_offset_minutes("ts", zone),
    }
    return (
        attach_time_zone(df, geography_col, records)
        .withColumns(local_time_cols)
        .drop("clock")
    )


def local_time_to_timestamps(
    df: DataFrame,
    geography_col: str,
    records: DataFrame,
    label: IntervalLabel = IntervalLabel.BEGINNING,
) -> DataFrame:
    """Replace `local_time` with an hour-beginning `ts`, using each geography's time zone.

    Geographies without a valid time zone are dropped. Around a DST transition, two local times can
    map to the same timestamp, and another timestamp can be left with none.
    """
    local_start = col("local_time") + lit(
        label.steps_to(IntervalLabel.BEGINNING) * HOUR
    )
    with_zone = attach_time_zone(df, geography_col, records).filter(
        col("clock").isNotNull()
    )
    with_ts = with_zone.withColumn(
        "ts", clock.from_wall_clock(local_start, col("clock"))
    )
    return with_ts.drop("clock", "local_time")


def adjust_leap_day(df: DataFrame, zone: str, policy: LeapDay) -> DataFrame:
    """Keep or drop 29 February in time zone `zone`, and add an `hour_of_year` index.

    The energy of a dropped day is not redistributed, and later hours are renumbered to close the
    gap. Hours missing from the input do not affect the index.
    """
    date = clock.local_date("ts", zone)
    with_date = df.withColumn("_date", date)
    day_index = dayofyear("_date") - 1
    if LeapDay(policy) is LeapDay.DROP:
        month = F.month("_date")
        day_of_month = dayofmonth("_date")
        with_date = with_date.filter((month != 2) | (day_of_month != 29))
        non_leap_year = lit(2001)
        day_index = dayofyear(make_date(non_leap_year, month, day_of_month)) - 1
    return with_date.withColumn(
        "hour_of_year", 24 * day_index + clock.local_hour("ts", zone)
    ).drop("_date")
