"""The data model: a sparse cube of values keyed by seven record dimensions and by time.

Record ids are always strings and match exactly; nulls never match. There are three main table types:

* records: `id`, `name` and any attributes. Duplicate records are allowed.
* edges: `from_id`, `to_id` and optionally `from_fraction`. A null target excludes the source, and
  a null or missing fraction defaults to 1. A chain is a sequence of edge tables applied in order.
* facts: dimension columns, time columns and either `metric` with `value` (stacked) or one value
  column per metric (pivoted).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import StrEnum

from pyspark.sql import DataFrame

from loadcube.timeaxis import (
    Annual,
    LocalClock,
    OutOfRangePolicy,
    RepresentativeWeek,
    TimeAxis,
    TimeGrid,
)

DIMENSIONS = (
    "geography",
    "sector",
    "subsector",
    "metric",
    "model_year",
    "weather_year",
    "scenario",
)

Chain = Sequence[DataFrame]
# Either an explicit list of ids or a DataFrame with an `id` column, such as a subset's members.
Ids = Sequence[str] | DataFrame
Selection = Mapping[str, Ids]


class MappingType(StrEnum):
    """The declared cardinality and weighting of a mapping, validated by `quality.mappings`."""

    ONE_TO_ONE = "one_to_one"
    ONE_TO_ONE_MULTIPLIERS = "one_to_one_explicit_multipliers"
    ONE_TO_MANY_MULTIPLIERS = "one_to_many_explicit_multipliers"
    MANY_TO_ONE_AGGREGATION = "many_to_one_aggregation"
    MANY_TO_ONE_ASSIGNMENT = "many_to_one_assignment"
    MANY_TO_MANY_MULTIPLIERS = "many_to_many_explicit_multipliers"

    @property
    def merges(self) -> bool:
        """Whether multiple sources can map to one target, requiring mapped rows to be summed."""
        return self.startswith("many_to_")


@dataclass(frozen=True)
class Dataset:
    """A fact table and its storage layout.

    Attributes:
        data: The fact table. In the two-table layout, it holds time series keyed by `id`.
        time: The time axis, which defines the time columns of `data`.
        lookup: In the two-table layout, the dimension ids for each series `id`. Multiple rows may
            reference the same series, scaled by an optional `scaling_factor`.
        metrics: The value columns of a pivoted dataset; None if it is stacked.
        trivial: The constant id of each single-record dimension, which is not stored as a column.
        rates: Whether the values are rates, such as growth rates. Rates are copied on
            disaggregation, averaged on aggregation, and never summed by a query.
    """

    data: DataFrame
    time: TimeAxis
    lookup: DataFrame | None = None
    metrics: Sequence[str] | None = None
    trivial: Mapping[str, str] = field(default_factory=dict)
    rates: bool = False

    @property
    def pivoted(self) -> bool:
        return self.metrics is not None

    @property
    def values(self) -> list[str]:
        """The value columns of `data`."""
        return list(self.metrics) if self.pivoted else ["value"]

    @property
    def lookup_dimensions(self) -> list[str]:
        """The dimension columns of the lookup table."""
        columns = [] if self.lookup is None else self.lookup.columns
        return [name for name in DIMENSIONS if name in columns]

    @property
    def data_dimensions(self) -> list[str]:
        """The dimension columns of `data`."""
        return [name for name in DIMENSIONS if name in self.data.columns]

    @property
    def dimensions(self) -> list[str]:
        """All dimensions of the dataset, regardless of storage layout."""
        present = {*self.data_dimensions, *self.lookup_dimensions, *self.trivial}
        return [
            name
            for name in DIMENSIONS
            if name in present or (name == "metric" and self.pivoted)
        ]


@dataclass(frozen=True)
class Source:
    """A dataset and its mappings to a project's dimensions.

    Attributes:
        dataset: The stored fact data.
        mappings: The mapping chain for each dimension that does not already use project ids.
        outside: The policy for timestamps or years outside the project's time grid.
        scale: A factor applied to all values, such as 1000 to convert MWh to kWh.
        zones: Mapped geography records with a `time_zone` column, used to convert local times.
        metric_base: The target metric dimension, if the project has more than one. Values with
            different bases, such as energy and capacity, are never combined.
    """

    dataset: Dataset
    mappings: Mapping[str, Chain] = field(default_factory=dict)
    outside: OutOfRangePolicy = OutOfRangePolicy.ERROR
    scale: float = 1.0
    zones: DataFrame | None = None
    metric_base: str | None = None

    def __post_init__(self) -> None:
        unknown = sorted(set(self.mappings) - set(self.dataset.dimensions))
        if unknown:
            raise ValueError(
                f"mappings for dimensions that the dataset lacks: {unknown}"
            )

    def mapped(self, **chains: Chain) -> Source:
        """Return a copy with the mapping chains of the given dimensions added or replaced."""
        return replace(self, mappings={**self.mappings, **chains})

    @property
    def uses_local_clocks(self) -> bool:
        """Whether a row's timestamp depends on the time zone of its mapped geography."""
        return isinstance(self.dataset.time, LocalClock | RepresentativeWeek)

    @property
    def wraps_years(self) -> bool:
        """Whether annual values apply to the project's time range regardless of their year."""
        return (
            isinstance(self.dataset.time, Annual)
            and self.outside == OutOfRangePolicy.WRAP
        )


@dataclass(frozen=True)
class Requirement:
    """The ids that a fact column must cover after applying a mapping chain."""

    column: str
    ids: Ids
    chain: Chain = ()


@dataclass(frozen=True)
class Submission:
    """A submitted dataset and the validation requirements for adding it to a project.

    Attributes:
        dataset: The raw tables, with their stored schemas.
        data_schema: The declared schema of the data table, as a DDL string.
        records: The records of each dimension to validate, largest dimension first. Every
            combination of records is expected to have rows.
        series_keys: The data columns that uniquely identify a time series.
        lookup_schema: The declared schema of the lookup table, if any.
        required: The project records that the dataset must cover, keyed by dimension name.
        declared_gaps: Patterns matching the combinations that are known to be missing.
        implied: Additional pattern columns that are record attributes, mapped to their dimension.
            A pattern that constrains any other column exempts no combinations.
        years: The years that every series in an annual dataset must cover.
        any_start: Whether a series may start at any time step as long as it spans the length of
            its grid, as is the case for series in each geography's local time.
    """

    dataset: Dataset
    data_schema: str
    records: Mapping[str, DataFrame]
    series_keys: Sequence[str]
    lookup_schema: str | None = None
    required: Mapping[str, Requirement] = field(default_factory=dict)
    declared_gaps: DataFrame | None = None
    implied: Mapping[str, str] = field(default_factory=dict)
    years: range | None = None
    any_start: bool = False


@dataclass(frozen=True)
class Project:
    """A time grid and the lazily loaded datasets that are mapped onto it."""

    grid: TimeGrid
    sources: Mapping[str, Callable[[], Source]]
    submissions: Mapping[str, Callable[[], Submission]] = field(default_factory=dict)
