"""Conversions between hourly series, representative weeks, annual and time-invariant values.

Arrays collected in this module have at most one entry per timestamp of a time grid, regardless of
the input row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    dayofmonth,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    make_date,
    map_from_entries,
    month,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    weekday,
    when,
)

from loadcube.functions import clock
from loadcube.functions.columns import named
from loadcube.functions.numeric import or_zero
from loadcube.operators.frames import scale, repartition_for_explode, sum_by
from loadcube.operators.joins import join_salted
from loadcube.operators.layout import unpivot_metrics
from loadcube.operators.summation import HOURS_PER_BLOCK
from loadcube.operators.time_alignment import adjust_leap_day, attach_time_zone
from loadcube.timeaxis import (
    HOUR,
    HOURS_PER_COMMON_YEAR,
    HOURS_PER_WEEK,
    IntervalLabel,
    LeapDay,
    TimeGrid,
    to_micros,
)
from loadcube.workspace import stage


def repeat_over_grid(df: DataFrame, grid: TimeGrid) -> DataFrame:
    """Repeat every row for each timestamp `ts` of a grid."""
    slots = df.withColumn("_slot", explode(sequence(lit(0), lit(grid.size - 1))))
    return slots.withColumn("ts", clock.slot_timestamp(col("_slot"), grid)).drop(
        "_slot"
    )


def join_time_invariant(
    series: DataFrame, time_invariant: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join a time-invariant dataset onto every timestamp of a series.

    `time_invariant` must be unique on `join_keys`. Unmatched series rows get null values.
    """
    return series.join(stage(time_invariant), list(join_keys), "left")


def _interval_start(grid: TimeGrid) -> Column:
    return clock.shift("ts", grid.label.steps_to(IntervalLabel.BEGINNING) * grid.step)


def _require_hourly(grid: TimeGrid) -> None:
    if grid.step != HOUR:
        raise ValueError(
            f"hourly values cannot be put on a grid with steps of {grid.step}"
        )


def expand_representative_week(
    weeks: DataFrame,
    label: IntervalLabel,
    grid: TimeGrid,
    geography_col: str,
    records: DataFrame,
) -> DataFrame:
    """Expand one representative week per month over a grid, in each geography's local time.

    Each timestamp `ts` is joined on its local month, weekday and hour, so the hour that repeats
    when DST ends is used twice. Invalid slots and geographies without a valid time zone are
    dropped. The calendar has one row per zone and timestamp, however many geographies there are.
    """
    _require_hourly(grid)
    zone = col("clock")
    start = _interval_start(grid)
    zones = records.select(clock.valid_zone(col("time_zone")).alias("clock")).distinct()
    calendar = repeat_over_grid(zones, grid).withColumns(
        {
            "month": month(clock.local_date(start, zone)),
            "_slot": clock.hour_of_week(start, zone),
        }
    )
    weeks_in_range = weeks.filter(col("month").isin(*grid.months_anywhere))
    with_slot = attach_time_zone(weeks_in_range, geography_col, records).withColumn(
        "_slot", clock.week_slot(label)
    )
    expanded = with_slot.join(stage(calendar), ["clock", "month", "_slot"])
    return expanded.drop("clock", "_slot", "month", "day_of_week", "hour")


def filter_valid_weeks(
    weeks: DataFrame, geography_col: str, records: DataFrame
) -> DataFrame:
    """Keep representative-week rows with a valid slot and a geography with a valid time zone."""
    records_with_zone = records.filter(clock.valid_zone(col("time_zone")).isNotNull())
    valid_weeks = weeks.filter(clock.week_slot(IntervalLabel.BEGINNING).isNotNull())
    return join_salted(
        valid_weeks,
        records_with_zone.select(col("id").alias(geography_col)),
        [geography_col],
        "semi",
    )


def to_representative_week(
    series: DataFrame, keys: Sequence[str], value_col: str, zone: str
) -> DataFrame:
    """Aggregate hourly series with hour-beginning timestamps to one week per month.

    Rows with the same timestamp are first averaged into one reading. The result has the number of
    `readings` per slot and their `mean`, `min` and `max`.

    Up to five timestamps share a slot in a month. Their averages are packed into a single row,
    so even the first shuffle is a fraction of the input size.
    """
    with_date = series.filter(named(value_col).isNotNull()).withColumn(
        "_date", clock.local_date("ts", zone)
    )
    week_index = floor((dayofmonth("_date") - 1) / 7)
    slot_cols = {
        "month": month("_date"),
        "day_of_week": weekday("_date"),
        "hour": clock.local_hour("ts", zone),
    }
    first_week_micros = unix_micros("ts") - week_index * to_micros(
        HOURS_PER_WEEK * HOUR
    )
    with_slot = with_date.withColumns(
        {**slot_cols, "_week": week_index, "_in_first_week": first_week_micros}
    )
    weekly_means = [
        avg(when(col("_week") == index, named(value_col))) for index in range(5)
    ]
    packed = with_slot.groupBy(*keys, *slot_cols, "_in_first_week").agg(
        array(*weekly_means).alias("_weekly")
    )
    readings = packed.withColumn("reading", explode("_weekly"))
    return readings.groupBy(*keys, *slot_cols).agg(
        count("reading").alias("readings"),
        avg("reading").alias("mean"),
        F.min("reading").alias("min"),
        F.max("reading").alias("max"),
    )


def annual_to_hourly(
    annual: DataFrame,
    zone: str,
    additive: bool = True,
    leap_day: LeapDay = LeapDay.KEEP,
) -> DataFrame:
    """Expand each annual row to every hour-beginning `ts` of its `time_year` in time zone `zone`.

    An additive `value` is divided evenly among the hours. A non-additive one repeats unchanged.
    """

    def get_year_start_micros(year: Column) -> Column:
        midnight = make_date(year, lit(1), lit(1)).cast("timestamp_ntz")
        return unix_micros(clock.from_wall_clock(midnight, zone))

    year, step = col("time_year"), to_micros(HOUR)
    with_bounds = repartition_for_explode(annual).withColumns(
        {
            "_first": get_year_start_micros(year),
            "_stop": get_year_start_micros(year + 1),
        }
    )
    keep_leap_day = LeapDay(leap_day) is LeapDay.KEEP
    if additive:
        hours_in_year = (col("_stop") - col("_first")) / step
        num_hours = hours_in_year if keep_leap_day else HOURS_PER_COMMON_YEAR
        with_bounds = with_bounds.withColumn("value", col("value") / num_hours)
    hour_starts = explode(sequence("_first", col("_stop") - step, lit(step)))
    hourly = with_bounds.withColumn("ts", hour_starts).withColumn(
        "ts", timestamp_micros("ts")
    )
    if not keep_leap_day:
        hourly = adjust_leap_day(hourly, zone, LeapDay.DROP).drop("hour_of_year")
    return hourly.drop("_first", "_stop")


def shape_annual_totals(
    totals: DataFrame, loads: DataFrame, keys: Sequence[str], grid: TimeGrid
) -> DataFrame:
    """Distribute each total over a grid in proportion to a weekly load shape.

    The shape is the sum of hour-beginning `loads`, grouped by `keys` and hour of the week in the
    grid's time zone. Hours without loads have weight 0. Null totals produce no rows, and neither
    do shapes whose total weight over the grid is not positive.
    """
    _require_hourly(grid)
    with_hour = loads.withColumn("_hour", clock.hour_of_week("ts", grid.zone))
    weekly_loads = sum_by(with_hour, [*keys, "_hour"])
    shapes = weekly_loads.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("_hour", "value"))).alias("_shape")
    )
    hour_of_week = clock.hour_of_week(_interval_start(grid), grid.zone)
    weights = repeat_over_grid(shapes, grid).select(
        *keys, "ts", or_zero(try_element_at("_shape", hour_of_week)).alias("_weight")
    )
    with_weight_sum = weights.withColumn(
        "_sum", F.sum("_weight").over(Window.partitionBy(*keys))
    )
    joined = with_weight_sum.filter(col("_sum") > 0).join(
        totals.filter(isnotnull("value")), list(keys)
    )
    return scale(joined, col("_weight") / col("_sum")).drop("_weight", "_sum")


def _collect_observations(
    series: DataFrame, keys: Sequence[str], metrics: Sequence[str], grid: TimeGrid
) -> DataFrame:
    """Collect a sorted array of observed slots and their means for each series and metric.

    The means of consecutive hours are packed into one row to reduce the size of the first shuffle.
    """
    block_size = max(HOURS_PER_BLOCK // (2 * len(metrics)), 1)
    with_slot = series.withColumn(
        "_slot", clock.grid_slot(col("ts"), grid)
    ).withColumns(
        {
            "_offset": col("_slot") % block_size,
            "_first": col("_slot") - col("_slot") % block_size,
        }
    )

    def average_by_offset(name: str) -> Column:
        return array(
            [avg(when(col("_offset") == n, named(name))) for n in range(block_size)]
        )

    def collect_points(name: str) -> Column:
        value = named(name)[col("_offset")]
        point = struct(
            (col("_first") + col("_offset")).alias("slot"), value.alias("value")
        )
        return sort_array(collect_list(when(value.isNotNull(), point)))

    blocks = with_slot.groupBy(*keys, "_first").agg(
        *[average_by_offset(name).alias(name) for name in metrics]
    )
    hourly = repartition_for_explode(blocks, keys).withColumn(
        "_offset", explode(lit(list(range(block_size))))
    )
    return hourly.groupBy(*keys).agg(
        *[collect_points(name).alias(name) for name in metrics]
    )


def fill_time_gaps(
    series: DataFrame, keys: Sequence[str], metrics: Sequence[str], grid: TimeGrid
) -> DataFrame:
    """Fill gaps in pivoted series, returning one stacked row per metric and grid timestamp.

    `origin` records how each value was derived:

    * observed: the mean of the hour's non-null values. Values off the grid are ignored.
    * interpolated: linear interpolation between the nearest observations on either side.
    * extended: forward- or backward-filled, when there are observations on only one side.
    * empty: null, because the series has no observations for the metric.

    Each segment between consecutive observations is exploded in place, which avoids joining or
    sorting the full grid.
    """
    slot = col("_slot")
    observations = _collect_observations(series, keys, metrics, grid)
    points = unpivot_metrics(observations, keys, metrics, "_points")
    endpoints = arrays_zip(
        array_prepend("_points", None).alias("_from"),
        array_append("_points", None).alias("_to"),
    )
    left, right = col("_from"), col("_to")
    start = coalesce(left.slot, lit(0))
    stop = coalesce(right.slot, lit(grid.size))
    segments = points.select(*keys, "metric", inline(endpoints)).filter(start < stop)
    expanded = segments.withColumn("_slot", explode(sequence(start, stop - 1)))

    is_interpolated = (slot > left.slot) & right.isNotNull()
    interpolated_value = left.value + (right.value - left.value) * (
        slot - left.slot
    ) / (right.slot - left.slot)
    origin = (
        when(slot == left.slot, "observed")
        .when(is_interpolated, "interpolated")
        .when(left.isNotNull() | right.isNotNull(), "extended")
        .otherwise("empty")
    )
    return expanded.select(
        *keys,
        "metric",
        clock.slot_timestamp(slot, grid).alias("ts"),
        when(is_interpolated, interpolated_value)
        .otherwise(coalesce(left.value, right.value))
        .alias("value"),
        origin.alias("origin"),
    )
