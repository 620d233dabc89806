"""Tests for date and time arithmetic, strict parsing and unit conversion."""

import calendar
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo, available_timezones

import pytest
from pyspark.sql.functions import col

from loadcube.functions import clock, numeric, parsing, units
from loadcube.functions.columns import tuple_hash
from loadcube.timeaxis import IntervalLabel, TimeGrid
from tests.helpers import sort_expected_rows, rows, collect_in_order


@pytest.mark.parametrize("zone", ["Etc/GMT+5", "America/Denver", "Asia/Kolkata"])
def test_local_time_fields_match_zoneinfo(frame, zone):
    starts = [datetime(1969, 12, 31, tzinfo=UTC), datetime(2012, 11, 3, 20, tzinfo=UTC)]
    timestamps = [
        start + n * timedelta(minutes=50) for start in starts for n in range(60)
    ]
    result = frame("ts timestamp", *zip(timestamps)).select(
        "ts",
        clock.wall_clock("ts", zone),
        clock.local_date("ts", zone),
        clock.local_hour("ts", zone),
        clock.hour_of_week("ts", zone),
        clock.utc_offset_minutes("ts", zone),
    )
    expected = []
    for ts in timestamps:
        local = ts.astimezone(ZoneInfo(zone))
        hour_of_week = 24 * local.weekday() + local.hour
        offset = local.utcoffset().total_seconds() // 60
        expected.append(
            (
                ts,
                local.replace(tzinfo=None),
                local.date(),
                local.hour,
                hour_of_week,
                offset,
            )
        )
    assert rows(result) == sort_expected_rows(expected)


def test_dst_overlap_uses_earlier_timestamp_and_gap_shifts_forward(frame):
    local_times = frame(
        "label timestamp_ntz", ("2012-03-11 02:30",), ("2012-11-04 01:00",)
    )
    timestamps = local_times.select(clock.from_wall_clock("label", "America/New_York"))
    assert rows(timestamps) == [("2012-03-11 07:30",), ("2012-11-04 05:00",)]


def test_wall_clock_supports_every_valid_time_zone(frame):
    names = [*available_timezones(), "+05:00", "PST", "america/denver", "", None]
    zones = frame("name string", *zip(names)).withColumn(
        "zone", clock.valid_zone(col("name"))
    )
    local = clock.wall_clock(
        clock.timestamp_literal("2012-01-01 00:00:00", "UTC"), col("zone")
    )
    rejected = {
        name for name, time in rows(zones.select("name", local)) if time is None
    }
    assert rejected - clock.NON_ZONES == {"+05:00", "PST", "america/denver", "", None}


def test_weekdays_in_month_matches_calendar(frame):
    pairs = [(month, weekday) for month in range(1, 13) for weekday in range(7)]
    counts = frame("month int, weekday int", *pairs).select(
        "*", clock.weekdays_in_month(2012, col("month"), col("weekday"))
    )
    assert rows(counts) == [
        (
            month,
            weekday,
            sum(week[weekday] > 0 for week in calendar.monthcalendar(2012, month)),
        )
        for month, weekday in pairs
    ]


def test_time_grid_counts_elapsed_hours():
    assert TimeGrid.of_year(2012, "Etc/GMT+5").size == 8784
    assert TimeGrid.of_year(2050, "America/Denver").size == 8760
    assert TimeGrid("2012-11-04 00:00", "2012-11-04 23:00", "America/Denver").size == 25
    period_ending_grid = TimeGrid(
        "2012-01-01 01:00", "2013-01-01 00:00", "UTC", IntervalLabel.ENDING
    )
    assert list(period_ending_grid.years) == [2012]
    assert TimeGrid("2012-01-01 00:00", "2012-01-07 23:00", "UTC").months_anywhere == [
        1,
        12,
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        ("2012-01-02 00:00", "2012-01-01 00:00", "UTC"),
        ("2012-01-01 00:00", "2012-01-01 00:30", "UTC"),
        ("2012-01-01 00:00", "2012-01-02 00:00", "Mars/Olympus"),
        ("2012-01-01 00:00+01:00", "2012-01-02 00:00", "UTC"),
    ],
)
def test_time_grid_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        TimeGrid(*arguments)


def test_parse_number_accepts_only_well_formed_finite_numbers(frame):
    valid = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "5.": 5.0, "1E-3": 0.001}
    # Synthetic values, deliberately malformed for this test.
    invalid = [
        "NaN",
        "inf",
        "1e999",
        "0,5",
        "0.5d",
        "−1",
        "１",
        "1\n",
        "\t1",
        ".",
        "",
        None,
    ]
    raw_df = frame("cell string", *zip([*valid, *invalid]))
    parsed = collect_in_order(raw_df.select(parsing.parse_number(col("cell"))))
    assert parsed == list(zip([*valid.values(), *[None] * len(invalid)]))


def test_parse_timestamps_uses_given_time_zone_and_format(frame):
    raw_values = [
        "2012-02-29 23:00:00",
        "2011-02-29 23:00:00",
        "2012-02-29",
        "29/02/2012 23h",
    ]
    parsed = frame("text string", *zip(raw_values)).select(
        parsing.parse_timestamps(col("text"), "Etc/GMT+5"),
        parsing.parse_timestamps(col("text"), "Etc/GMT+5", "dd/MM/yyyy HH'h'"),
    )
    expected_ts = "2012-03-01 04:00"
    assert collect_in_order(parsed) == [
        (expected_ts, None),
        (None, None),
        (None, None),
        (None, expected_ts),
    ]


def test_timestamp_from_invalid_parts_is_null(frame):
    data = [(2012, 1, 1, 23), (2012, 1, 1, 24), (2012, 2, 30, 0), (2**31 - 1, 1, 1, 0)]
    parts = frame("y int, m int, d int, h int", *data)
    timestamps = parts.select(
        parsing.timestamp_from_parts(*map(col, "ymdh"), "Etc/GMT+5")
    )
    assert collect_in_order(timestamps) == [
        ("2012-01-02 04:00",),
        (None,),
        (None,),
        (None,),
    ]


def test_growth_rate_edge_cases(frame):
    data = [
        (1.0, 4.0),
        (0.0, 0.0),
        (2.0, 0.0),
        (-1.0, -4.0),
        (0.0, 1.0),
        (1.0, -1.0),
        (None, 1.0),
    ]
    rates = frame("a double, b double", *data).select(
        numeric.growth_rate(col("a"), col("b"), 2)
    )
    assert collect_in_order(rates) == list(zip([1.0, 0.0, -1.0, 1.0, None, None, None]))


def test_tuple_hash_distinguishes_null_positions(frame):
    tuples = frame(
        "a string, b string", ("x", None), (None, "x"), ("x", ""), (None, None)
    )
    assert len(set(rows(tuples.select(tuple_hash(["a", "b"]))))) == 4


def test_converts_compatible_units_and_rejects_energy_to_power():
    assert units.factor("MWh", "trillion_btu") == pytest.approx(3.41214163e-6)
    assert units.factor("MW", "kw", units.POWER) == 1000
    with pytest.raises(ValueError, match="cannot convert"):
        units.factor("kWh", "kw")
