"""Hourly load estimates for building subsectors that are in the benchmark but not modelled."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcube.functions import units
from loadcube.model import Source
from loadcube.operators.frames import scale, sum_by
from loadcube.operators.growth import project_growth
from loadcube.operators.mapping import map_disaggregate
from loadcube.operators.records import attach_attributes
from loadcube.operators.time_alignment import floor_to_hour
from loadcube.plans.derivation import derive_dataset, open_derived_dataset
from loadcube.plans.harmonize import harmonize
from loadcube.project import datasets, sources
from loadcube.project.datasets import PROJECT_YEAR
from loadcube.project.tables import ProjectTables
from loadcube.sources.datasets import stack_dataset
from loadcube.timeaxis import OutOfRangePolicy
from loadcube.workspace import run_concurrently, resolve_output_folder, stage

BASE_YEAR = 2018
DATASET_NAME = "unmodelled_load"


def derive_unmodelled_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    subsectors: Sequence[str] = ("sundry", "unlisted"),
    growing_like: str = "sundry",
) -> DataFrame:
    """Save a dataset of hourly kWh for unmodelled subsectors by county and model year.

    Each state's 2018 benchmark electricity is projected at its division's growth rates, then
    disaggregated to counties and hours in proportion to modelled building electricity.
    """
    tables = ProjectTables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    tasks = {
        "totals": lambda: stage(_projected_totals(tables, subsectors, growing_like)),
        "shapes": lambda: stage(_hourly_weights(tables)),
    }
    totals_df, weights_df = run_concurrently(spark, tasks).values()
    keys = ["geography", "state", "model_year"]
    hourly_df = map_disaggregate(totals_df, "state", weights_df).select(
        *keys, "ts", "value"
    )
    expected_series_df = (
        weights_df.select("geography", "state").distinct().join(totals_df, "state")
    )
    records = {**sources.base_records(tables, keys), "state": tables.records("state")}
    derive_dataset(
        hourly_df,
        PROJECT_YEAR,
        records,
        output_root,
        DATASET_NAME,
        overwrite,
        expected_series_df,
    )
    saved_df = open_derived_dataset(spark, output_root, DATASET_NAME).data
    return saved_df.withColumnsRenamed({"geography": "county", "value": "kwh"})


def _projected_totals(
    tables: ProjectTables, subsectors: Sequence[str], growing_like: str
) -> DataFrame:
    benchmark_df = stack_dataset(datasets.outlook_electricity(tables)).dropna(
        subset="value"
    )
    filtered_df = benchmark_df.filter(
        (col("time_year") == BASE_YEAR) & col("subsector").isin(*subsectors)
    )
    base_df = filtered_df.withColumnsRenamed(
        {"geography": "state", "metric": "outlook_metric"}
    )
    with_division_df = attach_attributes(
        base_df, "state", tables.records("state"), ["division"]
    )
    rates_df = sources.benchmark_rates(tables).filter(
        col("outlook_type") == growing_like
    )
    join_keys = ["division", "outlook_metric"]
    projected_df = project_growth(
        with_division_df, rates_df, join_keys, BASE_YEAR, tables.model_years()
    )
    return scale(
        sum_by(projected_df, ["state", "model_year"]),
        units.factor("trillion_btu", "kWh"),
    )


def _hourly_weights(tables: ProjectTables) -> DataFrame:
    buildings = datasets.building_year_electricity(tables)
    hourly_buildings = replace(buildings, data=floor_to_hour(buildings.data))
    source = Source(
        hourly_buildings,
        {"geography": tables.chain("tract", "county")},
        OutOfRangePolicy.WRAP,
    )
    loads_df = harmonize(source, PROJECT_YEAR, ["geography", "ts"]).filter("value > 0")
    weights_df = loads_df.withColumnRenamed("value", "weight")
    return attach_attributes(
        weights_df, "geography", tables.records("county"), ["state"]
    )
