"""How each dataset is mapped onto the project's base dimensions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from loadcube.model import Dataset, Source
from loadcube.operators.growth import project_growth
from loadcube.operators.mapping import map_replicate, reversed_mapping
from loadcube.operators.records import attribute_mapping
from loadcube.operators.units import build_unit_mapping
from loadcube.project import datasets
from loadcube.project.tables import ProjectTables
from loadcube.sources.datasets import stack_dataset
from loadcube.timeaxis import OutOfRangePolicy

# The project's base dimension of each type. Capacities and profiles use separate metric bases.
BASE_DIMENSIONS = {
    "geography": "county",
    "sector": "sector",
    "subsector": "subsector",
    "metric": "end_use",
    "model_year": "model_year",
    "weather_year": "weather_year",
    "scenario": "scenario",
}


def base_records(tables: ProjectTables, columns: Iterable[str]) -> dict[str, DataFrame]:
    """Return the base dimension records for each column, skipping non-dimension columns."""
    return {
        name: tables.records(BASE_DIMENSIONS[name])
        for name in columns
        if name in BASE_DIMENSIONS
    }


def buildings(tables: ProjectTables) -> Source:
    """Return the building source in each end use's unit, keeping series that run an hour early."""
    mappings = {
        "geography": tables.chain("tract", "county"),
        "subsector": tables.chain("building_type", "subsector"),
        "metric": tables.metric_chain("building_metric", "end_use"),
        "model_year": tables.chain("building_year", "model_year"),
    }
    return Source(
        datasets.buildings(tables),
        mappings,
        OutOfRangePolicy.KEEP,
        metric_base="end_use",
    )


def homes(tables: ProjectTables) -> Source:
    """Return the home source in kWh for its model year; see `project_home_load` for other years."""
    mappings = {
        "geography": tables.chain("home_county", "county"),
        "subsector": tables.chain("home_type", "subsector"),
        "metric": tables.chain("home_metric", "end_use"),
        "scenario": tables.chain("home_scenario", "scenario"),
    }
    return Source(
        datasets.homes(tables), mappings, OutOfRangePolicy.WRAP, metric_base="end_use"
    )


def charging(tables: ProjectTables) -> Source:
    """Return the vehicle charging source in kWh. Its counties and years need no mapping."""
    mappings = {
        "subsector": tables.chain("ev_bin", "subsector"),
        "metric": tables.chain("ev_metric", "end_use"),
    }
    zones = tables.records("county")
    return Source(
        datasets.charging(tables), mappings, zones=zones, metric_base="end_use"
    )


def solar(
    tables: ProjectTables,
    dataset: Dataset,
    outside: OutOfRangePolicy = OutOfRangePolicy.ERROR,
) -> Source:
    """Return a source with the mappings shared by solar output, profiles and capacities."""
    mappings = {
        "geography": tables.chain("tract", "county"),
        "subsector": tables.chain("panel", "subsector"),
        "model_year": tables.chain("solar_year", "model_year"),
    }
    return Source(dataset, mappings, outside)


def solar_profiles(tables: ProjectTables, outside: OutOfRangePolicy) -> Source:
    """Return the source for hourly kWh per installed kW, using the profile metric base."""
    source = solar(tables, datasets.solar_profiles(tables), outside)
    return replace(source, metric_base="profile_base")


def solar_capacities(tables: ProjectTables, outside: OutOfRangePolicy) -> Source:
    """Return the source for installed kW, mapped to the capacity metric base."""
    source = solar(tables, datasets.solar_capacities(tables), outside)
    mapped = source.mapped(metric=tables.chain("solar_metric", "capacity_base"))
    return replace(mapped, metric_base="capacity_base")


def growth_rates(tables: ProjectTables) -> Source:
    """Return the benchmark growth rate source, replicated from each division to its counties."""
    division_to_county = reversed_mapping(tables.chain("county", "state", "division"))
    return Source(datasets.growth_rates(tables), {"geography": [division_to_county]})


def end_use_to_fuel(tables: ProjectTables) -> DataFrame:
    """Return the mapping edges from each project end use to its fuel."""
    return attribute_mapping(tables.records("end_use"), "fuel_id")


def map_to_fuels(
    tables: ProjectTables, source: Source, metric_dimension: str
) -> Source:
    """Map a source's metrics to fuels in kWh and wrap its timestamps into the project's range."""
    kwh_mapping = build_unit_mapping(tables.records(metric_dimension), "kWh")
    chain = [
        kwh_mapping,
        tables.edges(metric_dimension, "end_use"),
        end_use_to_fuel(tables),
    ]
    return replace(source.mapped(metric=chain), outside=OutOfRangePolicy.WRAP)


def benchmark_rates(tables: ProjectTables) -> DataFrame:
    """Return the growth `rate` per `division`, `outlook_type` and `outlook_metric`."""
    stacked_df = stack_dataset(datasets.growth_rates(tables))
    rates_df = stacked_df.select("geography", "subsector", "metric", "value")
    return rates_df.toDF("division", "outlook_type", "outlook_metric", "rate")


def project_home_load(
    tables: ProjectTables, base_df: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Project mapped home load to other model years at the benchmark's growth rates.

    Each (county, subsector, end use) grows at the mean of the non-null benchmark rates it maps to.
    """
    mapping_paths = {
        "geography": ("county", "state", "division"),
        "subsector": ("subsector", "outlook_type"),
        "metric": ("end_use", "outlook_metric"),
    }
    rates_df = benchmark_rates(tables)
    for column, path in mapping_paths.items():
        rates_df = map_replicate(rates_df, path[-1], column, tables.chain(*path))
    avg_rates_df = rates_df.groupBy(*mapping_paths).agg(avg("rate").alias("rate"))
    return project_growth(
        base_df, avg_rates_df, list(mapping_paths), datasets.HOME_YEAR, years
    )
