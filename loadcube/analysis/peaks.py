"""Peak, ramp and duration analysis of hourly loads.

All functions expect pre-aggregated loads: one non-null `value` per series and `ts`. A series'
window therefore holds at most one row per timestamp, regardless of the number of source fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lag,
    last,
    month,
    row_number,
    struct,
    unix_micros,
    when,
)

from loadcube.functions import clock
from loadcube.functions.numeric import round_for_comparison, ratio_if_positive
from loadcube.timeaxis import HOUR, to_micros


def peak_aggregate(load_col: str, *extra_cols: str) -> Column:
    """Aggregate to a struct with the `ts`, `load` and `extra_cols` of the earliest peak row."""
    return F.max(
        struct(
            round_for_comparison(col(load_col)).alias("level"),
            (-unix_micros("ts")).alias("earliness"),
            "ts",
            col(load_col).alias("load"),
            *extra_cols,
        )
    )


def coincident_peak(
    loads: DataFrame, component_col: str, system_keys: Sequence[str]
) -> DataFrame:
    """Return each component's own peak, its system's peak and its contribution to the latter.

    `coincident` is the component's load in the system's peak hour, or 0 if missing, so the
    contributions sum to the system peak.
    """
    with_system_df = loads.withColumn(
        "system", F.sum("value").over(Window.partitionBy(*system_keys, "ts"))
    )
    component_peaks = with_system_df.groupBy(component_col, *system_keys).agg(
        peak_aggregate("value").alias("own"),
        peak_aggregate("system", "value").alias("seen"),
    )
    # A component may have no row for the system's peak hour, so take the max across components.
    peaks = component_peaks.withColumn(
        "top", F.max("seen").over(Window.partitionBy(*system_keys))
    )
    in_peak_hour = col("seen.ts") == col("top.ts")
    return peaks.select(
        component_col,
        *system_keys,
        col("top.ts").alias("system_peak_ts"),
        col("top.load").alias("system_peak"),
        col("own.ts").alias("own_peak_ts"),
        col("own.load").alias("own_peak"),
        when(in_peak_hour, col("seen.value")).otherwise(0.0).alias("coincident"),
    )


def monthly_peaks(
    loads: DataFrame, keys: Sequence[str], component_cols: Sequence[str], zone: str
) -> DataFrame:
    """Return one year's `energy`, `peak` and component loads at peak per series and `month`.

    Months are in `zone`. Load is the sum of `component_cols`, treating nulls as 0. `hours` is the
    month's row count, and `is_annual_peak` flags the first month with the series' highest peak.
    """
    filled_df = loads.fillna(0.0, list(component_cols)).withColumn(
        "value", sum(map(col, component_cols))
    )
    monthly_df = filled_df.groupBy(
        *keys, month(clock.local_date("ts", zone)).alias("month")
    ).agg(
        count("*").alias("hours"),
        F.sum("value").alias("energy"),
        peak_aggregate("value", *component_cols).alias("top"),
    )
    annual_peak = F.max("top").over(Window.partitionBy(*keys))
    return monthly_df.select(
        *keys,
        "month",
        "hours",
        "energy",
        col("top.ts").alias("peak_ts"),
        col("top.load").alias("peak"),
        *[col("top")[name].alias(f"peak_{name}") for name in component_cols],
        (col("top.ts") == annual_peak["ts"]).alias("is_annual_peak"),
    )


def load_duration_curve(loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `hour_rank` by descending load, with cumulative `time_share` and `energy_share`."""
    series_window = Window.partitionBy(*keys)
    rank_window = series_window.orderBy(desc("_level"), "ts")
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rank = row_number().over(rank_window).cast("long")
    energy = F.sum("value")
    curve_cols = {
        "hour_rank": rank,
        "time_share": rank / count("*").over(series_window),
        "energy_share": ratio_if_positive(
            energy.over(running_window), energy.over(series_window)
        ),
    }
    return (
        loads.withColumn("_level", round_for_comparison(col("value")))
        .withColumns(curve_cols)
        .drop("_level")
    )


def find_high_load_periods(
    loads: DataFrame, keys: Sequence[str], share_of_peak: float
) -> DataFrame:
    """Find maximal runs of consecutive high-load hours in each series.

    A load is high if it is positive and at least `share_of_peak` times the series peak. Returns
    `start_ts`, `end_ts`, `hours`, `total` and `peak` for each run.
    """
    series_window = Window.partitionBy(*keys)
    time_window = series_window.orderBy("ts")
    load, is_high = col("value"), col("high")
    threshold = round_for_comparison(share_of_peak * F.max(load).over(series_window))
    continues_run = lag(is_high).over(time_window) & (
        lag("ts").over(time_window) == clock.shift("ts", -HOUR)
    )
    high_load_df = (
        loads.withColumn("high", (load > 0) & (round_for_comparison(load) >= threshold))
        .withColumn("start_ts", when(continues_run, None).otherwise(col("ts")))
        .filter(is_high)
        .withColumn("start_ts", last("start_ts", ignorenulls=True).over(time_window))
    )
    return high_load_df.groupBy(*keys, "start_ts").agg(
        F.max("ts").alias("end_ts"),
        count("*").alias("hours"),
        F.sum(load).alias("total"),
        F.max(load).alias("peak"),
    )


def daily_load(loads: DataFrame, keys: Sequence[str], zone: Column | str) -> DataFrame:
    """Compute `hours`, `total`, `peak`, `load_factor` and `max_ramp` per calendar `day`.

    A ramp is the change in load from exactly one hour earlier, even across a day boundary.
    """
    prev_hour_offset = -to_micros(HOUR)
    time_window = Window.partitionBy(*keys).orderBy(unix_micros("ts"))
    prev_hour_window = time_window.rangeBetween(prev_hour_offset, prev_hour_offset)
    load = col("value")
    ramps = loads.withColumn("ramp", load - F.max(load).over(prev_hour_window))
    return ramps.groupBy(*keys, clock.local_date("ts", zone).alias("day")).agg(
        count("*").alias("hours"),
        F.sum(load).alias("total"),
        F.max(load).alias("peak"),
        ratio_if_positive(avg(load), F.max(load)).alias("load_factor"),
        round_for_comparison(F.max("ramp")).alias("max_ramp"),
    )


def period_peaks(loads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `hours`, `total`, `peak` and `peak_ts`, grouped by `keys`."""
    peak = peak_aggregate("value")
    return loads.groupBy(*keys).agg(
        count("*").alias("hours"),
        F.sum("value").alias("total"),
        peak["load"].alias("peak"),
        peak["ts"].alias("peak_ts"),
    )
