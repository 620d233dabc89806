"""Map a dataset to a project's dimensions and time grid.

Mapping is linear, so its steps may run in any order. Spark does not push aggregations through
joins, so the order is chosen here: steps that reduce the row count run first, and steps that
expand it (metrics, years, hours) run last.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, format_string, lit

from loadcube.functions.numeric import row_total
from loadcube.model import Chain, Dataset, Ids, Selection, Source
from loadcube.operators import time_alignment, time_resolution
from loadcube.operators.filters import filter_by_supplemental
from loadcube.operators.frames import (
    assert_rows,
    scale,
    repartition_for_explode,
    sum_by,
)
from loadcube.operators.layout import select_metric_columns, unpivot_metrics
from loadcube.operators.lookup import apply_scaling_factor, map_lookup
from loadcube.operators.mapping import (
    apply_mapping_chain,
    apply_mapping_chains,
    map_single_record,
    map_to_project,
    mapping_preimage,
    restrict_targets,
)
from loadcube.operators.rates import COUNT, average_rates
from loadcube.sources.datasets import stack_dataset
from loadcube.timeaxis import (
    HOUR,
    Annual,
    IntervalLabel,
    LocalClock,
    OutOfRangePolicy,
    RepresentativeWeek,
    TimeGrid,
    TimeInvariant,
)


def harmonize(
    source: Source,
    grid: TimeGrid | None = None,
    keep: Sequence[str] | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Map a dataset and sum it into a stacked cube. Rates are averaged and include `rate_count`.

    Wrapping maps every year of an annual dataset to the grid, each as a separate model year.

    Args:
        source: The dataset and its mappings. A mapping applies even if its dimension is not kept.
        grid: The project's time grid. If None, the dataset keeps its own time columns.
        keep: The dimension and time columns of the result. Defaults to all of them.
        order: The columns of a downstream sort, which can then often avoid a shuffle.
    """
    dataset = source.dataset
    available = [*dataset.dimensions, *(grid or dataset.time).columns]
    keep = available if keep is None else list(keep)
    if unknown := sorted(set(keep) - set(available)):
        raise ValueError(f"cannot keep {unknown}; the dataset has {available}")

    if dataset.rates:
        return _map_rates(source, grid, keep)
    if grid is None:
        cube = _map_and_sum(source, keep, order)
    elif isinstance(dataset.time, TimeGrid):
        aligned = _align_time(dataset.data, dataset.time, grid, source.outside)
        cube = _map_and_sum(
            replace(source, dataset=replace(dataset, data=aligned)), keep, order
        )
    else:
        cube = _change_time_axis(source, grid, keep)
    return cube.select(*keep, (col("value") * source.scale).alias("value"))


def _align_time(
    df: DataFrame, source_grid: TimeGrid, grid: TimeGrid, policy: OutOfRangePolicy
) -> DataFrame:
    if source_grid.step != grid.step:
        raise ValueError(
            f"the dataset has steps of {source_grid.step} and the project of {grid.step}"
        )
    shifted = time_alignment.shift_interval_convention(df, source_grid, grid.label)
    return time_alignment.wrap_time(shifted, grid, policy)


def _map_rates(source: Source, grid: TimeGrid | None, keep: Sequence[str]) -> DataFrame:
    time, rates = source.dataset.time, scale(
        stack_dataset(source.dataset), source.scale
    )
    if grid and isinstance(time, TimeGrid):
        rates = _align_time(rates, time, grid, source.outside)
    elif grid and not isinstance(time, TimeInvariant):
        raise ValueError(
            f"rates by {time.columns} cannot be put on a grid; query them without one"
        )
    means = average_rates(
        rates, source.mappings, [name for name in keep if name in rates.columns]
    )
    if "ts" in keep and "ts" not in rates.columns:
        means = time_resolution.repeat_over_grid(repartition_for_explode(means), grid)
    return means.select(*keep, "value", COUNT)


def _map_and_sum(
    source: Source, keep: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    dataset = source.dataset
    if dataset.metrics and "metric" not in (*keep, *source.mappings):
        summed = dataset.data.withColumn("value", row_total(dataset.metrics))
        source = replace(source, dataset=replace(dataset, data=summed, metrics=None))
    stored_columns = [
        *dataset.data_dimensions,
        *dataset.lookup_dimensions,
        *dataset.time.columns,
    ]
    keys = [name for name in keep if name in stored_columns]
    return _map_implicit_dimensions(
        _map_stored_dimensions(source, keys, order), source, keys, keep
    )


def _map_stored_dimensions(
    source: Source, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Map the dimensions stored as columns, and sum to one row per key in the stored layout."""
    dataset = source.dataset
    data_mappings, lookup_mappings = (
        {name: chain for name, chain in source.mappings.items() if name in dimensions}
        for dimensions in (dataset.data_dimensions, dataset.lookup_dimensions)
    )
    if dataset.lookup is None:
        return map_to_project(
            dataset.data, data_mappings, keys, dataset.values, order=order
        )
    series = apply_mapping_chains(
        dataset.data, data_mappings, dataset.values, salted=True
    )
    return apply_scaling_factor(
        series, map_lookup(dataset.lookup, lookup_mappings), keys, dataset.values
    )


def _map_implicit_dimensions(
    cube: DataFrame, source: Source, keys: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Add and map the dimensions not stored as columns: pivoted metrics and trivial dimensions."""
    dataset = source.dataset
    mappings = source.mappings
    if "ts" in keys and any(mappings.get(dimension) for dimension in dataset.trivial):
        cube = repartition_for_explode(cube, keys)
    if dataset.pivoted:
        cube = unpivot_metrics(cube, keys, dataset.metrics)
        if chain := mappings.get("metric"):
            cube = sum_by(apply_mapping_chain(cube, "metric", chain), [*keys, "metric"])
    for dimension, record_id in dataset.trivial.items():
        if chain := mappings.get(dimension):
            cube = map_single_record(cube, dimension, record_id, chain)
        elif dimension in keep:
            cube = cube.withColumn(dimension, lit(record_id))
    return cube if set(cube.columns) == {*keep, "value"} else sum_by(cube, keep)


def _change_time_axis(source: Source, grid: TimeGrid, keep: Sequence[str]) -> DataFrame:
    """Aggregate a dataset on its own time axis before converting it to the grid."""
    time = source.dataset.time
    dimensions = [name for name in keep if name != "ts"]
    if source.uses_local_clocks:
        if source.zones is None:
            raise ValueError("a dataset on local clocks needs the zones of its places")
        dimensions = list(dict.fromkeys([*dimensions, "geography"]))
    if source.wraps_years:
        grid_year = explode(lit(list(grid.years)))
        totals = _map_and_sum(_with_model_years(source), dimensions)
        cube = totals.withColumn("time_year", grid_year)
    else:
        cube = _map_and_sum(source, [*dimensions, *time.columns])

    hour_beginning_grid = replace(grid, label=IntervalLabel.BEGINNING, step=HOUR)
    match time:
        case LocalClock(label):
            timestamped = time_alignment.local_time_to_timestamps(
                cube, "geography", source.zones, label
            )
            return sum_by(
                _align_time(timestamped, hour_beginning_grid, grid, source.outside),
                keep,
            )
        case RepresentativeWeek(label):
            cube = time_resolution.expand_representative_week(
                cube, label, grid, "geography", source.zones
            )
        case Annual(additive):
            annual = _filter_years_to_grid(cube, grid, source.outside)
            hourly = time_resolution.annual_to_hourly(annual, grid.zone, additive)
            hourly_policy = (
                OutOfRangePolicy.KEEP
                if source.outside == OutOfRangePolicy.KEEP
                else OutOfRangePolicy.DROP
            )
            cube = _align_time(hourly, hour_beginning_grid, grid, hourly_policy)
        case TimeInvariant():
            cube = time_resolution.repeat_over_grid(cube, grid)
    return cube if {*dimensions, "ts"} == set(keep) else sum_by(cube, keep)


def _with_model_years(source: Source) -> Source:
    """Derive `model_year` from an annual source's `time_year`, unless it is already stored."""
    dataset = source.dataset
    if "model_year" in (*dataset.data_dimensions, *dataset.lookup_dimensions):
        return source
    if "model_year" not in dataset.trivial or source.mappings.get("model_year"):
        raise ValueError(
            "wrapped years stay apart only under a stored or unmapped model_year"
        )
    data = dataset.data.withColumn("model_year", col("time_year").cast("string"))
    trivial = {
        name: record_id
        for name, record_id in dataset.trivial.items()
        if name != "model_year"
    }
    return replace(source, dataset=replace(dataset, data=data, trivial=trivial))


def _filter_years_to_grid(
    annual: DataFrame, grid: TimeGrid, policy: OutOfRangePolicy
) -> DataFrame:
    in_range = col("time_year").isin(*grid.years)
    if policy == OutOfRangePolicy.ERROR:
        error_template = f"year %s is outside {grid.start} to {grid.end}, and wrapping is not allowed"
        return assert_rows(annual, in_range, format_string(error_template, "time_year"))
    return annual if policy == OutOfRangePolicy.KEEP else annual.filter(in_range)


def push_down_selection(source: Source, selection: Selection) -> Dataset:
    """Filter a dataset to the data that maps to the selected project ids.

    The selection is translated back through the mappings and pushed down to the scan and the
    lookup. Pivoted value columns that map to no selected metric are pruned. The result keeps the
    dataset's own ids and layout.
    """
    dataset = source.dataset
    data, lookup, metrics = dataset.data, dataset.lookup, dataset.metrics
    for dimension, ids in selection.items():
        chain = source.mappings.get(dimension, ())
        if dimension in dataset.data_dimensions:
            data = filter_by_supplemental(data, dimension, chain, ids)
        elif dimension in dataset.lookup_dimensions:
            lookup = filter_by_supplemental(lookup, dimension, chain, ids)
        elif dimension in dataset.trivial:
            if not _find_source_ids([dataset.trivial[dimension]], chain, ids):
                data = data.limit(0)
        elif dimension == "metric" and dataset.pivoted:
            metrics = _find_source_ids(dataset.metrics, chain, ids)
            data = data.drop(*[name for name in dataset.metrics if name not in metrics])
        else:
            raise ValueError(
                f"cannot select by {dimension}; the dataset has {dataset.dimensions}"
            )
    return replace(dataset, data=data, lookup=lookup, metrics=metrics)


def _find_source_ids(
    source_ids: Sequence[str], chain: Chain, target_ids: Ids
) -> list[str]:
    selected_ids = mapping_preimage(chain, target_ids) if chain else target_ids
    if isinstance(selected_ids, DataFrame):
        return select_metric_columns(source_ids, selected_ids)
    return [record_id for record_id in source_ids if record_id in selected_ids]


def restrict_source(source: Source, selection: Selection) -> Source:
    """Return a source that reads only the data the selection needs and maps only to its ids."""
    if source.wraps_years:
        source = _with_model_years(source)
    mappings = {
        name: (
            restrict_targets(chain, selection[name])
            if chain and name in selection
            else chain
        )
        for name, chain in source.mappings.items()
    }
    return replace(
        source, dataset=push_down_selection(source, selection), mappings=mappings
    )
