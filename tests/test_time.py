"""Tests for time alignment, resampling, and model year interpolation and projection."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from loadcube.operators import growth, time_alignment, time_resolution
from loadcube.timeaxis import IntervalLabel, LeapDay, OutOfRangePolicy, TimeGrid
from tests.helpers import rows

YEAR_GRID = TimeGrid.of_year(2012, "Etc/GMT+5")


def test_time_grid_deduplicates_overlapping_ranges(spark):
    ranges = [
        TimeGrid("2012-01-01 00:00", "2012-01-01 01:00", "Etc/GMT+5"),
        TimeGrid("2012-01-01 06:00", "2012-01-01 07:00", "UTC"),
    ]
    assert rows(time_alignment.build_time_grid(spark, ranges)) == [
        (f"2012-01-01 0{hour}:00",) for hour in (5, 6, 7)
    ]


@pytest.mark.parametrize(
    "outside, expected",
    [
        (OutOfRangePolicy.WRAP, ["2012-01-01 05:00", "2013-01-01 04:00"]),
        (OutOfRangePolicy.DROP, ["2012-01-01 05:00"]),
        (OutOfRangePolicy.KEEP, ["2012-01-01 04:00", "2012-01-01 05:00"]),
    ],
)
def test_wrap_time_applies_out_of_range_policy(frame, outside, expected):
    df = frame("ts timestamp", ("2012-01-01 04:00",), ("2012-01-01 05:00",))
    assert rows(time_alignment.wrap_time(df, YEAR_GRID, outside)) == list(zip(expected))


def test_wrap_time_error_policy_raises_on_out_of_range_timestamp(frame):
    df = frame("ts timestamp", ("2013-01-01 05:00",))
    with pytest.raises(PySparkException, match="2013-01-01 00:00:00 is outside"):
        time_alignment.wrap_time(df, YEAR_GRID, OutOfRangePolicy.ERROR).collect()


@pytest.mark.parametrize("policy, hours", [(LeapDay.KEEP, 8784), (LeapDay.DROP, 8760)])
def test_hour_of_year_is_contiguous_after_leap_day_adjustment(spark, policy, hours):
    adjusted_df = time_alignment.adjust_leap_day(
        time_alignment.build_time_grid(spark, [YEAR_GRID]), YEAR_GRID.zone, policy
    )
    assert [hour_of_year for _, hour_of_year in rows(adjusted_df)] == list(range(hours))


def test_representative_hour_repeats_at_dst_fall_back(frame):
    sunday_ending_2am = ("a", 11, 6, 2, 1.0)
    sunday_ending_midnight = ("a", 11, 0, 0, 2.0)
    weeks_df = frame(
        "place string, month int, day_of_week int, hour int, value double",
        sunday_ending_2am,
        sunday_ending_midnight,
        ("a", 11, 6, 24, 9.0),
        ("zoneless", 11, 6, 2, 9.0),
    )
    geo_df = frame(
        "id string, time_zone string", ("a", "America/New_York"), ("zoneless", None)
    )
    grid = TimeGrid("2012-11-04 00:00", "2012-11-04 23:00", "America/New_York")
    hourly_df = time_resolution.expand_representative_week(
        weeks_df, IntervalLabel.ENDING, grid, "place", geo_df
    )
    assert rows(hourly_df, "ts", "value") == [
        ("2012-11-04 05:00", 1.0),
        ("2012-11-04 06:00", 1.0),
        ("2012-11-05 04:00", 2.0),
    ]


def test_repeated_dst_hour_counts_as_two_readings(frame):
    data = [
        ("2012-11-04 05:00", 1.0),
        ("2012-11-04 05:00", 3.0),
        ("2012-11-04 06:00", 5.0),
    ]
    series_df = frame(
        "ts timestamp, v double",
        *data,
        ("2012-11-11 06:00", 8.0),
        ("2012-11-18 06:00", None),
    )
    week_df = time_resolution.to_representative_week(
        series_df, [], "v", "America/New_York"
    )
    assert rows(week_df) == [(11, 6, 1, 3, 5.0, 2.0, 8.0)]


@pytest.mark.parametrize(
    "leap_day, hours", [(LeapDay.KEEP, 8784), (LeapDay.DROP, 8760)]
)
def test_annual_to_hourly_preserves_annual_totals(frame, leap_day, hours):
    annual_df = frame(
        "time_year int, value double", (2040, 3.0), (2050, 5.0), (None, 7.0)
    )
    hourly_df = time_resolution.annual_to_hourly(
        annual_df, "America/Denver", leap_day=leap_day
    )
    totals_df = hourly_df.groupBy("time_year").agg(count_distinct("ts"), F.sum("value"))
    assert rows(totals_df) == [(2040, hours, 3.0), (2050, 8760, 5.0)]


def test_time_gaps_are_filled_from_nearest_observations(frame):
    series_df = frame(
        "id long, ts timestamp, v double",
        (1, "2012-01-01 01:00", 1.0),
        (1, "2012-01-01 01:00", 3.0),
        (1, "2012-01-01 02:00", None),
        (1, "2012-01-01 04:00", 8.0),
        (2, "2012-01-01 02:30", 9.0),
    )
    grid = TimeGrid("2012-01-01 00:00", "2012-01-01 05:00", "UTC")
    filled_rows = rows(time_resolution.fill_time_gaps(series_df, ["id"], ["v"], grid))
    assert [row[3:] for row in filled_rows] == [
        (2.0, "extended"),
        (2.0, "observed"),
        (4.0, "interpolated"),
        (6.0, "interpolated"),
        (8.0, "observed"),
        (8.0, "extended"),
        *[(None, "empty")] * 6,
    ]


def test_interpolation_weights_are_linear_and_do_not_extrapolate(spark):
    weights_df = growth.interpolation_weights(
        spark, [2020, 2010, 2040], [2005, 2010, 2025, 2041]
    )
    assert rows(weights_df) == [
        ("2010", "2010", 1.0),
        ("2020", "2025", 0.75),
        ("2040", "2025", 0.25),
    ]


def test_derived_rates_and_fitted_trends_match_projection_inputs(frame):
    base_df = frame(
        "place string, value double", ("up", 2.0), ("down", 5.0), ("unrated", 1.0)
    )
    rates_df = frame("place string, rate double", ("up", 0.03), ("down", -0.01))
    projected_df = growth.project_growth(
        base_df, rates_df, ["place"], 2018, [2018, 2030, 2050]
    )
    annual_df = projected_df.withColumn("time_year", col("model_year").cast("int"))
    expected = [("down", -0.01, 5.0), ("unrated", 0.0, 1.0), ("up", 0.03, 2.0)]
    derived_df = growth.derive_growth_rates(annual_df, ["place"], 2018, 2050)
    assert rows(derived_df, "place", "rate", "first_value") == expected
    fitted_df = growth.fit_growth_trends(annual_df, ["place"], [2018])
    assert rows(fitted_df, "place", "rate", "value_2018") == expected
