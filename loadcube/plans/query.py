"""Queries on a project or a single dataset: map, union, aggregate, format and write."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from loadcube.model import Chain, Dataset, Project, Selection, Source
from loadcube.operators.aggregation import aggregate_supplemental, union_datasets
from loadcube.operators.filters import filter_dimensions
from loadcube.operators.frames import sum_by
from loadcube.operators.layout import pivot_dimension, project_columns
from loadcube.operators.ordering import number_rows, sort_result
from loadcube.operators.rates import COUNT, average_rates, replicate_rates
from loadcube.operators.records import replace_ids_with_names
from loadcube.operators.time_alignment import convert_time_zone
from loadcube.plans.harmonize import harmonize, restrict_source
from loadcube.sources.readers import Format
from loadcube.sources.writers import write_table
from loadcube.timeaxis import OutOfRangePolicy, TimeGrid


@dataclass(frozen=True)
class Aggregation:
    """Group by `keys` after mapping some dimensions to supplemental `views`.

    `dataset_id` may be a key. `function` is sum, min, max, mean or count.
    """

    keys: Sequence[str]
    views: Mapping[str, Chain] = field(default_factory=dict)
    function: str = "sum"


@dataclass(frozen=True)
class Pivot:
    """Pivot a dimension into one value column per listed id."""

    dimension: str
    ids: Sequence[str]


@dataclass(frozen=True)
class Output:
    """The output path and write options for a result."""

    path: str
    format: Format = Format.PARQUET
    overwrite: bool = False


@dataclass(frozen=True)
class ResultSettings:
    """Post-processing settings for the mapped rows, applied in the order listed.

    Attributes:
        aggregations: Aggregations to apply in sequence.
        filters: Ids to keep in the aggregated result.
        pivot: Return the result pivoted instead of stacked.
        time_zone: Add a `local_time` column in this time zone.
        names: Dimension records by column, used to add `<column>_name` next to its ids.
        replace_ids: Replace the ids with those names instead of adding a column.
        sort_columns: Columns to sort by, ascending.
        numbered: Add each row's `position` in the sort order.
        renames: New names for columns of the result.
        output: Write the result, and return the written table.
    """

    aggregations: Sequence[Aggregation] = ()
    filters: Selection = field(default_factory=dict)
    pivot: Pivot | None = None
    time_zone: str | None = None
    names: Mapping[str, DataFrame] = field(default_factory=dict)
    replace_ids: bool = False
    sort_columns: Sequence[str] = ()
    numbered: bool = False
    renames: Mapping[str, str] = field(default_factory=dict)
    output: Output | None = None

    def __post_init__(self) -> None:
        if self.numbered and not self.sort_columns:
            raise ValueError("rows can only be numbered in the order of sort_columns")


def project_query(
    sources: Mapping[str, Callable[[], Source]],
    grid: TimeGrid | None,
    excluded: Collection[str] = (),
    filters: Selection | None = None,
    result: ResultSettings = ResultSettings(),
) -> DataFrame:
    """Map datasets to a project, combine them and format the result.

    Args:
        sources: A loader function for each dataset id. Excluded datasets are never loaded.
        grid: The project's time grid, or None to keep each dataset's own time axis.
        excluded: Dataset ids to skip.
        filters: Project ids to keep, as a list or as records, such as `subset_members` or a
            `mapping_preimage`. They are pushed down to the inputs, before any mapping.
        result: Aggregation and formatting settings. Unless they are aggregated, the rows of a
            project with several datasets are kept separate by `dataset_id`.
    """
    loaded_sources = {
        name: restrict_source(load_source(), filters or {})
        for name, load_source in sources.items()
        if name not in excluded
    }
    if not loaded_sources:
        raise ValueError("the query has no source dataset that is not excluded")

    aggregations = list(result.aggregations)
    _validate_aggregations(loaded_sources.values(), aggregations)
    if aggregations and aggregations[0].function == "sum":
        first_agg = aggregations.pop(0)
        cube = _map_with_sum_pushdown(
            loaded_sources, grid, first_agg, {} if aggregations else result.filters
        )
    elif len(sources) == 1 and not aggregations:
        cube = harmonize(*loaded_sources.values(), grid, order=result.sort_columns)
    else:
        cube = union_datasets(
            {name: harmonize(source, grid) for name, source in loaded_sources.items()}
        )
    for agg in aggregations:
        cube = _aggregate(cube, agg)
    return _format_result(cube, result)


def query_project(
    project: Project,
    dataset_ids: Sequence[str],
    filters: Selection | None = None,
    result: ResultSettings = ResultSettings(),
) -> DataFrame:
    """Run `project_query` on the given datasets of a project, using its time grid."""
    selected_sources = {name: project.sources[name] for name in dataset_ids}
    return project_query(selected_sources, project.grid, filters=filters, result=result)


def dataset_query(
    dataset: Dataset,
    mappings: Mapping[str, Chain],
    grid: TimeGrid | None = None,
    wrap: bool = False,
    result: ResultSettings = ResultSettings(),
    zones: DataFrame | None = None,
) -> DataFrame:
    """Map the listed dimensions of one dataset, and its time axis if a grid is given.

    Other dimensions keep the dataset's own ids. Without `wrap`, an hour or a year outside the grid
    is an error.
    """
    source = Source(
        dataset,
        mappings,
        OutOfRangePolicy.WRAP if wrap else OutOfRangePolicy.ERROR,
        zones=zones,
    )
    return project_query({"dataset": lambda: source}, grid, result=result)


def _validate_aggregations(
    sources: Collection[Source], aggregations: Sequence[Aggregation]
) -> None:
    rate_flags = {source.dataset.rates for source in sources}
    metric_bases = {source.metric_base for source in sources} - {None}
    for agg in aggregations:
        if True in rate_flags and agg.function == "sum":
            raise ValueError("rates cannot be summed; take their mean")
        if len(rate_flags) > 1:
            raise ValueError("rates cannot be aggregated together with quantities")
        if len(metric_bases) > 1 and not {"dataset_id", "metric"} & set(agg.keys):
            raise ValueError(
                f"values on {sorted(metric_bases)} must stay apart by dataset_id or metric"
            )


def _aggregate(cube: DataFrame, agg: Aggregation) -> DataFrame:
    if COUNT not in cube.columns:
        return aggregate_supplemental(cube, agg.views, agg.keys, agg.function)
    if agg.function == "mean":
        return average_rates(cube, agg.views, agg.keys)
    aggregated = aggregate_supplemental(
        replicate_rates(cube, agg.views), {}, agg.keys, agg.function
    )
    return aggregated.withColumn(COUNT, isnotnull("value").cast("long"))


def _map_with_sum_pushdown(
    sources: Mapping[str, Source],
    grid: TimeGrid | None,
    agg: Aggregation,
    filters: Selection,
) -> DataFrame:
    """Push the first sum down into each source's mapping, so the base cube is never built."""
    cubes = {
        name: _sum_source(source, grid, agg, filters)
        for name, source in sources.items()
    }
    combined = union_datasets(cubes)
    if len(cubes) > 1 and "dataset_id" not in agg.keys:
        return sum_by(combined, agg.keys)
    return combined.select(*agg.keys, "value")


def _sum_source(
    source: Source, grid: TimeGrid | None, agg: Aggregation, filters: Selection
) -> DataFrame:
    """Map and sum a source directly to the views, pushing `filters` down to its inputs."""
    keep = [key for key in agg.keys if key != "dataset_id"]
    if source.uses_local_clocks and "geography" in agg.views:
        # Time zones are defined on the base geography, so convert local time before its view.
        base_cube = harmonize(source, grid, list(dict.fromkeys([*keep, *agg.views])))
        return aggregate_supplemental(base_cube, agg.views, keep)
    view_chains = {
        key: [*source.mappings.get(key, ()), *view] for key, view in agg.views.items()
    }
    selection = {
        key: ids for key, ids in filters.items() if key in source.dataset.dimensions
    }
    return harmonize(
        restrict_source(source.mapped(**view_chains), selection), grid, keep
    )


def _format_result(cube: DataFrame, result: ResultSettings) -> DataFrame:
    df = filter_dimensions(cube, result.filters)
    if result.pivot:
        keys = df.drop(result.pivot.dimension, "value", COUNT).columns
        df = pivot_dimension(df, keys, result.pivot.dimension, result.pivot.ids)
    if result.time_zone:
        df = _move_column_after(
            convert_time_zone(df, result.time_zone), "local_time", "ts"
        )
    for column, records in result.names.items():
        name_column = column if result.replace_ids else f"{column}_name"
        with_names = replace_ids_with_names(
            df.withColumn(name_column, col(column)), {name_column: records}
        )
        df = (
            with_names
            if result.replace_ids
            else _move_column_after(with_names, name_column, column)
        )
    if result.numbered:
        df = sort_result(number_rows(df, result.sort_columns), ["position"])
    else:
        df = sort_result(df, result.sort_columns)
    df = df.withColumnsRenamed(dict(result.renames))
    if output := result.output:
        return write_table(df, output.path, output.format, output.overwrite)
    return df


def _move_column_after(df: DataFrame, column: str, anchor: str) -> DataFrame:
    columns = [name for name in df.columns if name != column]
    columns.insert(columns.index(anchor) + 1, column)
    return project_columns(df, columns)
