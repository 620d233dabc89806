"""Time axis types for datasets and the columns each type uses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from enum import StrEnum
from typing import ClassVar
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

HOUR = timedelta(hours=1)
HOURS_PER_WEEK = 7 * 24
HOURS_PER_COMMON_YEAR = 365 * 24


class IntervalLabel(StrEnum):
    """Whether a timestamp marks the beginning or the end of its interval."""

    BEGINNING = "period_beginning"
    ENDING = "period_ending"

    def steps_to(self, target: IntervalLabel) -> int:
        """Return the offset in steps (-1, 0 or 1) that converts a timestamp to `target`."""
        return (target == IntervalLabel.ENDING) - (self == IntervalLabel.ENDING)


class OutOfRangePolicy(StrEnum):
    """How to handle timestamps outside the target grid's range."""

    ERROR = "error"
    WRAP = "wrap"
    DROP = "drop"
    KEEP = "keep"


class LeapDay(StrEnum):
    """Whether to keep or drop 29 February."""

    KEEP = "keep"
    DROP = "drop"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def epoch_micros(local_time: str, zone: str) -> int:
    """Convert a naive ISO datetime in an IANA time zone to microseconds since the epoch."""
    try:
        tz = ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, OSError) as error:
        raise ValueError(f"unsupported time zone: {zone!r}") from error
    local_dt = datetime.fromisoformat(local_time)
    if local_dt.tzinfo is not None:
        raise ValueError(
            f"{local_time!r} is read on the clock of {zone} and must have no offset"
        )
    return to_micros(local_dt.replace(tzinfo=tz) - datetime(1970, 1, 1, tzinfo=UTC))


@dataclass(frozen=True)
class TimeGrid:
    """Evenly spaced timestamps from `start` to `end` inclusive, both interpreted in `zone`."""

    start: str
    end: str
    zone: str
    label: IntervalLabel = IntervalLabel.BEGINNING
    step: timedelta = HOUR

    columns: ClassVar[tuple[str, ...]] = ("ts",)

    def __post_init__(self) -> None:
        span_micros = self.last_micros - self.first_micros
        if self.step_micros <= 0 or span_micros < 0 or span_micros % self.step_micros:
            raise ValueError(
                f"steps of {self.step} do not lead from {self.start} to {self.end}"
            )

    @classmethod
    def of_year(cls, year: int, zone: str) -> TimeGrid:
        """Create an hourly, period-beginning grid for a calendar year."""
        return cls(f"{year:04d}-01-01 00:00:00", f"{year:04d}-12-31 23:00:00", zone)

    @property
    def first_micros(self) -> int:
        return epoch_micros(self.start, self.zone)

    @property
    def last_micros(self) -> int:
        return epoch_micros(self.end, self.zone)

    @property
    def step_micros(self) -> int:
        return to_micros(self.step)

    @property
    def size(self) -> int:
        """The number of timestamps in the grid."""
        return (self.last_micros - self.first_micros) // self.step_micros + 1

    @property
    def years(self) -> range:
        """The calendar years in which the intervals start, in the grid's time zone."""
        start_offset = self.label.steps_to(IntervalLabel.BEGINNING) * self.step
        first, last = (
            datetime.fromisoformat(bound) + start_offset
            for bound in (self.start, self.end)
        )
        return range(first.year, last.year + 1)

    @property
    def months_anywhere(self) -> list[int]:
        """The months (1 to 12) that the grid may overlap in any time zone."""
        margin = timedelta(days=2)
        first = datetime.fromisoformat(self.start) - margin
        days = (datetime.fromisoformat(self.end) + margin - first).days + 1
        return sorted({(first + timedelta(days=day)).month for day in range(days + 1)})


@dataclass(frozen=True)
class LocalClock:
    """Hourly timestamps in the local time of each row's geography."""

    label: IntervalLabel = IntervalLabel.BEGINNING

    columns: ClassVar[tuple[str, ...]] = ("local_time",)


@dataclass(frozen=True)
class RepresentativeWeek:
    """One typical week per month, hourly in local time. Monday is day 0."""

    label: IntervalLabel = IntervalLabel.BEGINNING

    columns: ClassVar[tuple[str, ...]] = ("month", "day_of_week", "hour")


@dataclass(frozen=True)
class Annual:
    """One value per year: a total if `additive`, otherwise a stock such as installed capacity."""

    additive: bool = True

    columns: ClassVar[tuple[str, ...]] = ("time_year",)


@dataclass(frozen=True)
class TimeInvariant:
    """Data with no time axis, such as growth rates."""

    columns: ClassVar[tuple[str, ...]] = ()


TimeAxis = TimeGrid | LocalClock | RepresentativeWeek | Annual | TimeInvariant
