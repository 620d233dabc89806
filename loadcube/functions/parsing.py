"""Strict parsers for raw text. Invalid input returns null instead of raising.

Spark's built-in casts are too permissive for input validation: they accept `NaN`, `inf` and `0.5d`
as numbers and a date without a time as a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    trim,
    try_make_timestamp_ntz,
    try_to_timestamp,
    when,
)

from loadcube.functions.clock import from_wall_clock
from loadcube.functions.numeric import is_finite

DECIMAL_NUMBER = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
DATE_AND_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
FOUR_DIGITS = r"\A[0-9]{4}\z"


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal number with optional sign, exponent and surrounding spaces."""
    number = when(text.rlike(DECIMAL_NUMBER), text).try_cast("double")
    return when(is_finite(number), number)


def is_blank(text: Column) -> Column:
    """Check whether a value is missing: null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def parse_timestamps(text: Column, zone: str, pattern: str | None = None) -> Column:
    """Parse a local time string in `zone` into a timestamp.

    The text must be exactly `yyyy-MM-dd HH:mm:ss`, unless another Spark datetime pattern is given.
    """
    if pattern is None:
        local_time = when(text.rlike(DATE_AND_TIME), text.try_cast("timestamp_ntz"))
        return from_wall_clock(local_time, zone)
    return try_to_timestamp(concat(text, lit(f" {zone}")), lit(f"{pattern} VV"))


def timestamp_from_parts(
    year: Column, month: Column, day: Column, hour: Column, zone: str
) -> Column:
    """Build a timestamp from a local date and hour (0-23) in `zone`."""
    local_time = try_make_timestamp_ntz(year, month, day, hour, lit(0), lit(0))
    return from_wall_clock(when(year.between(0, 9999), local_time), zone)


def year_number(record_id: Column) -> Column:
    """Parse an id of exactly four ASCII digits as a year. Others, like `2013_2050`, return null."""
    return when(record_id.rlike(FOUR_DIGITS), record_id.try_cast("int"))
