"""Timestamp arithmetic and time zone conversion.

Spark's date functions interpret timestamps in the session time zone. These helpers use epoch
microseconds and explicit time zones, so their results do not depend on that setting.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    ceil,
    col,
    date_from_unix_date,
    dayofmonth,
    expr,
    from_utc_timestamp,
    last_day,
    lit,
    make_date,
    pmod,
    split,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
    when,
)

from loadcube.timeaxis import (
    HOUR,
    HOURS_PER_WEEK,
    IntervalLabel,
    TimeGrid,
    epoch_micros,
    to_micros,
)

# Time zone database entries that the JVM rejects as zone IDs.
NON_ZONES = {"Factory", "ROC", "localtime"}


@cache
def _zone_names() -> str:
    return ",".join(sorted(available_timezones() - NON_ZONES))


def _ntz_epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _local_micros(ts: Column | str, zone: Column | str) -> Column:
    return unix_micros(from_utc_timestamp(ts, zone))


def whole(elapsed_micros: Column, unit: timedelta) -> Column:
    """Floor-divide a duration in microseconds by `unit`."""
    unit_micros = lit(to_micros(unit))
    return call_function(
        "div", elapsed_micros - pmod(elapsed_micros, unit_micros), unit_micros
    )


def valid_zone(zone: Column) -> Column:
    """Return `zone` if it is an IANA name, else null. Use on dimension tables, not fact tables."""
    return when(array_contains(split(lit(_zone_names()), ","), zone), zone)


def timestamp_literal(wall_clock_text: str, zone: str) -> Column:
    """Build a timestamp literal suitable for predicate pushdown."""
    return timestamp_micros(lit(epoch_micros(wall_clock_text, zone)))


def shift(ts: Column | str, offset: timedelta) -> Column:
    """Shift a timestamp by a fixed duration."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def wall_clock(ts: Column | str, zone: Column | str) -> Column:
    """Convert a timestamp to local time (TIMESTAMP_NTZ) in `zone`, a zone name or a Column."""
    return timestamp_add("MICROSECOND", _local_micros(ts, zone), _ntz_epoch())


def from_wall_clock(local_time: Column | str, zone: Column | str) -> Column:
    """Convert a local time in `zone` to a UTC timestamp.

    Ambiguous times (DST overlaps) resolve to the earlier instant. Nonexistent times (DST gaps)
    shift forward by the length of the gap.
    """
    as_if_utc = timestamp_micros(
        timestamp_diff("MICROSECOND", _ntz_epoch(), local_time)
    )
    return to_utc_timestamp(as_if_utc, zone)


def utc_offset_minutes(ts: Column | str, zone: Column | str) -> Column:
    """Return the UTC offset (local time minus UTC) in minutes."""
    return (
        (_local_micros(ts, zone) - unix_micros(ts)) / to_micros(timedelta(minutes=1))
    ).cast("int")


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Return the calendar date of a timestamp in `zone`."""
    return date_from_unix_date(
        whole(_local_micros(ts, zone), timedelta(days=1)).cast("int")
    )


def local_hour(ts: Column | str, zone: Column | str) -> Column:
    """Return the hour of day (0-23) of a timestamp in `zone`."""
    return pmod(whole(_local_micros(ts, zone), HOUR), lit(24)).cast("int")


def hour_of_week(ts: Column | str, zone: Column | str) -> Column:
    """Return the hour of week (0-167, from Monday 00:00) of a timestamp in `zone`."""
    epoch_hour_of_week = 72  # 1 January 1970 was a Thursday.
    hours = whole(_local_micros(ts, zone), HOUR) + epoch_hour_of_week
    return pmod(hours, lit(HOURS_PER_WEEK)).cast("int")


def week_slot(label: IntervalLabel) -> Column:
    """Return the starting hour of week for a representative-week row, or null if it is invalid.

    The week wraps around: with hour-ending labels, Monday 00:00 maps to Sunday's last hour.
    """
    day, hour = col("day_of_week"), col("hour")
    is_valid = col("month").between(1, 12) & day.between(0, 6) & hour.between(0, 23)
    start = 24 * day + hour + label.steps_to(IntervalLabel.BEGINNING)
    return when(is_valid, pmod(start, lit(HOURS_PER_WEEK)))


def days_in_month(year: int, month: Column) -> Column:
    """Return the number of days in a month."""
    return dayofmonth(last_day(make_date(lit(year), month, lit(1))))


def weekdays_in_month(year: int, month: Column, weekday: Column) -> Column:
    """Count the occurrences of a weekday (Monday = 0) in a month."""
    first_day = pmod(weekday - F.weekday(make_date(lit(year), month, lit(1))), lit(7))
    return ceil((days_in_month(year, month) - first_day) / 7)


def in_grid_range(ts: Column, grid: TimeGrid) -> Column:
    """Check whether a timestamp is in the grid's half-open range [first, last + step)."""
    start = grid.first_micros
    stop = grid.last_micros + grid.step_micros
    return (ts >= timestamp_micros(lit(start))) & (ts < timestamp_micros(lit(stop)))


def wrap(ts: Column | str, grid: TimeGrid) -> Column:
    """Wrap a timestamp into the grid's range, modulo the length of that range."""
    offset = pmod(
        unix_micros(ts) - grid.first_micros, lit(grid.size * grid.step_micros)
    )
    return timestamp_micros(offset + grid.first_micros)


def grid_slot(ts: Column, grid: TimeGrid) -> Column:
    """Return a timestamp's zero-based grid index, or null if it is not on the grid."""
    elapsed = unix_micros(ts) - grid.first_micros
    on_grid = in_grid_range(ts, grid) & (elapsed % grid.step_micros == 0)
    return when(on_grid, (elapsed / grid.step_micros).cast("int"))


def slot_timestamp(slot: Column, grid: TimeGrid) -> Column:
    """Return the timestamp at a grid index."""
    return timestamp_micros(slot.cast("long") * grid.step_micros + grid.first_micros)
