"""Seasonal load analysis of the full-year building and home model runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from loadcube.analysis.peaks import monthly_peaks
from loadcube.functions import units
from loadcube.model import Chain, Dataset, Source
from loadcube.operators.frames import expand_over, scale, union_labelled
from loadcube.operators.layout import pivot_dimension
from loadcube.operators.records import attribute_mapping, record_ids
from loadcube.operators.time_alignment import floor_to_hour
from loadcube.plans.harmonize import harmonize
from loadcube.project import datasets
from loadcube.project.datasets import PROJECT_YEAR, PROJECT_ZONE
from loadcube.project.tables import ProjectTables
from loadcube.timeaxis import OutOfRangePolicy

SERIES_KEYS = ["geography", "scenario"]


def seasonal_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly electricity use, peak hour and peak contributions by state and scenario.

    Shows whether a scenario, such as heat pumps, shifts the annual peak to another season.
    Building load is identical in every scenario. Timestamps are floored to the hour, and those
    outside the project year are wrapped into it.
    """
    tables = ProjectTables(spark, data_dir)
    buildings_df = _harmonize_hourly(
        datasets.building_year_electricity(tables), geography=tables.tract_to_state()
    )
    to_state = attribute_mapping(tables.records("county"), "state")
    homes_df = _harmonize_hourly(
        datasets.home_year_electricity(tables),
        geography=[*tables.chain("home_county", "county"), to_state],
        scenario=tables.chain("home_scenario", "scenario"),
    )
    scenarios_df = record_ids(tables.records("scenario"), "scenario")
    components = {
        "buildings_kwh": expand_over(
            scale(buildings_df, units.factor("MWh", "kWh")), scenarios_df
        ),
        "homes_kwh": homes_df,
    }
    non_null_df = union_labelled(components, "part").dropna(subset="value")
    loads_df = pivot_dimension(
        non_null_df, [*SERIES_KEYS, "ts"], "part", list(components)
    )
    renames = {"geography": "state", "energy": "kwh", "peak": "peak_kwh"}
    return monthly_peaks(
        loads_df, SERIES_KEYS, list(components), PROJECT_ZONE
    ).withColumnsRenamed(renames)


def _harmonize_hourly(dataset: Dataset, **mappings: Chain) -> DataFrame:
    hourly_dataset = replace(dataset, data=floor_to_hour(dataset.data))
    return harmonize(
        Source(hourly_dataset, mappings, OutOfRangePolicy.WRAP),
        PROJECT_YEAR,
        [*mappings, "ts"],
    )
