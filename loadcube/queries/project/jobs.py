"""Project queries, single-dataset queries, and jobs that derive datasets from their results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from loadcube.functions.units import KWH_PER_MWH
from loadcube.model import DIMENSIONS, Selection, Source
from loadcube.operators.time_resolution import filter_valid_weeks
from loadcube.plans.derivation import derive_dataset, open_derived_dataset
from loadcube.plans.harmonize import harmonize
from loadcube.plans.query import (
    Aggregation,
    Output,
    Pivot,
    ResultSettings,
    dataset_query,
    project_query,
    query_project,
)
from loadcube.project import datasets, sources
from loadcube.project.datasets import HOME_METRICS, PROJECT_WEEK, PROJECT_YEAR
from loadcube.project.definition import load_project
from loadcube.project.tables import ProjectTables
from loadcube.sources.readers import Format
from loadcube.timeaxis import OutOfRangePolicy
from loadcube.workspace import resolve_output_folder, stage


def _build_result_output(
    spark: SparkSession, output_dir: str | None, overwrite: bool
) -> Output:
    return Output(
        f"{resolve_output_folder(spark, output_dir)}/table.parquet", overwrite=overwrite
    )


def project_query_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    filters: Selection | None = None,
) -> DataFrame:
    """Map building load to project counties, subsectors, end uses, units, years and time grid."""
    source_factories = {
        "buildings": partial(sources.buildings, ProjectTables(spark, data_dir))
    }
    settings = ResultSettings(output=_build_result_output(spark, output_dir, overwrite))
    return project_query(
        source_factories, PROJECT_WEEK, filters=filters, result=settings
    )


def project_query_five_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    filters: Selection | None = None,
) -> DataFrame:
    """Map building load to project dimensions, interpolating decades to five-year steps."""
    tables = ProjectTables(spark, data_dir)
    source_factories = {"buildings": partial(sources.buildings, tables)}
    mappings = {"model_year": tables.chain("model_year", "five_year")}
    settings = ResultSettings(
        aggregations=[Aggregation([*DIMENSIONS, "ts"], mappings)],
        output=_build_result_output(spark, output_dir, overwrite),
    )
    return project_query(
        source_factories, PROJECT_WEEK, filters=filters, result=settings
    )


def _query_homes(
    tables: ProjectTables, geography_levels: list[str], wrap: bool, output: Output
) -> DataFrame:
    """Map home load to the given geography and the project's end uses and week, and write it.

    Western counties' weeks end after the project week, so the query fails unless `wrap` is set.
    """
    mappings = {
        "geography": tables.chain("home_county", *geography_levels),
        "metric": tables.metric_chain("home_metric", "end_use"),
    }
    sort_columns = ["scenario", "geography", "subsector", "metric", "ts", "model_year"]
    settings = ResultSettings(sort_columns=sort_columns, output=output)
    return dataset_query(datasets.homes(tables), mappings, PROJECT_WEEK, wrap, settings)


def dataset_query_own_geography(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    wrap: bool = True,
) -> DataFrame:
    """Write sorted home load by source geography, mapped to the project's end uses and week."""
    output = _build_result_output(spark, output_dir, overwrite)
    return _query_homes(ProjectTables(spark, data_dir), [], wrap, output)


def dataset_query_project_county(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    wrap: bool = True,
) -> DataFrame:
    """Write sorted home load mapped to the project's counties, end uses and week."""
    output = _build_result_output(spark, output_dir, overwrite)
    return _query_homes(ProjectTables(spark, data_dir), ["county"], wrap, output)


def dataset_query_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    wrap: bool = True,
) -> DataFrame:
    """Write sorted home load by state, mapped to the project's end uses and week."""
    output = _build_result_output(spark, output_dir, overwrite)
    return _query_homes(
        ProjectTables(spark, data_dir), ["county", "state"], wrap, output
    )


def project_query_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    states: Sequence[str] = ("CY", "DU", "KE"),
    time_zone: str = "America/Denver",
) -> DataFrame:
    """Write a CSV report of hourly home load for the given states.

    The report is pivoted by metric, with state names, row numbers and timestamps in `time_zone`.
    """
    tables = ProjectTables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    mappings = {
        "geography": tables.chain("home_county", "county"),
        "scenario": tables.chain("home_scenario", "scenario"),
    }
    homes = Source(datasets.homes(tables), mappings, OutOfRangePolicy.WRAP)
    state_aggregation = Aggregation(
        ["geography", "scenario", "metric", "ts"],
        {"geography": tables.chain("county", "state")},
    )
    settings = ResultSettings(
        aggregations=[state_aggregation],
        filters={"geography": states},
        pivot=Pivot("metric", HOME_METRICS),
        time_zone=time_zone,
        names={"geography": tables.records("state")},
        sort_columns=["geography_name", "geography", "scenario", "ts"],
        numbered=True,
        renames={"geography": "state", "geography_name": "state_name"},
        output=Output(f"{output_root}/report.csv", Format.CSV, overwrite),
    )
    return project_query({"homes": lambda: homes}, PROJECT_WEEK, result=settings)


def project_query_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2040 peak kWh of combined building and charging load by region name and fuel."""
    tables = ProjectTables(spark, data_dir)
    source_factories = {
        "buildings": lambda: sources.map_to_fuels(
            tables, sources.buildings(tables), "building_metric"
        ),
        "charging": lambda: sources.map_to_fuels(
            tables, sources.charging(tables), "ev_metric"
        ),
    }
    region_mappings = {
        "geography": tables.chain("county", "state", "division", "region")
    }
    settings = ResultSettings(
        aggregations=[
            Aggregation(["geography", "metric", "ts"], region_mappings),
            Aggregation(["geography", "metric"], function="max"),
        ],
        names={"geography": tables.records("region")},
        replace_ids=True,
        sort_columns=["geography", "metric"],
        renames={"geography": "region", "metric": "fuel_id", "value": "peak_kwh"},
    )
    return project_query(
        source_factories,
        PROJECT_WEEK,
        filters={"model_year": ["2040"]},
        result=settings,
    )


def project_query_multi_metric(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    wrap: bool = True,
) -> DataFrame:
    """Query solar profiles and installed capacities together, by state, model year and hour.

    The profiles' UTC year and the capacities' years differ from the project year, so the query
    fails unless `wrap` is set. Each capacity is repeated for every hour, not split across hours.
    """
    tables = ProjectTables(spark, data_dir)
    group_keys = ["dataset_id", "geography", "metric", "model_year", "ts"]
    settings = ResultSettings(
        aggregations=[
            Aggregation(group_keys, {"geography": tables.chain("county", "state")})
        ],
        renames={"geography": "state"},
        output=_build_result_output(spark, output_dir, overwrite),
    )
    project = load_project(tables, wrap)
    return query_project(
        project, ["solar_profiles", "solar_capacities"], result=settings
    )


def map_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average county growth rates by planning area, subsector and merged end use."""
    tables = ProjectTables(spark, data_dir)
    mappings = {
        "geography": tables.chain("county", "area"),
        "metric": tables.chain("outlook_metric", "outlook_use"),
    }
    settings = ResultSettings(
        aggregations=[
            Aggregation(["geography", "subsector", "metric"], mappings, "mean")
        ],
        renames={"geography": "area", "value": "rate"},
    )
    source_factories = {"growth_rate": partial(sources.growth_rates, tables)}
    return project_query(source_factories, grid=None, result=settings)


def union_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union building and home kWh by dataset id, county, end use and hour, excluding charging."""
    tables = ProjectTables(spark, data_dir)

    def create_buildings_source() -> Source:
        mappings = {
            "geography": tables.chain("tract", "county"),
            "metric": tables.chain("building_metric", "end_use"),
        }
        return Source(
            datasets.buildings(tables),
            mappings,
            OutOfRangePolicy.WRAP,
            scale=KWH_PER_MWH,
        )

    def create_homes_source() -> Source:
        mappings = {
            "geography": tables.chain("home_county", "county"),
            "metric": tables.chain("home_metric", "end_use"),
            "scenario": tables.chain("home_scenario", "scenario"),
        }
        return Source(datasets.homes(tables), mappings, OutOfRangePolicy.WRAP)

    source_factories = {
        "buildings": create_buildings_source,
        "homes": create_homes_source,
        "charging": partial(sources.charging, tables),
    }
    aggregation = Aggregation(
        ["dataset_id", "geography", "sector", "metric", "scenario", "ts"]
    )
    return project_query(
        source_factories,
        PROJECT_WEEK,
        excluded=["charging"],
        result=ResultSettings([aggregation]),
    )


def derive_projected_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    years: Sequence[int] = (2020, 2040),
) -> DataFrame:
    """Project hourly home load to `years` at benchmark growth rates, and save the dataset."""
    tables = ProjectTables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    keys = ["geography", "subsector", "metric", "scenario"]
    base_df = stage(harmonize(sources.homes(tables), keep=[*keys, "ts"]))
    projected_df = sources.project_home_load(tables, base_df, years).select(
        *keys, "model_year", "ts", "value"
    )
    model_year_col = explode(lit([f"{year:04}" for year in years]))
    expected_series_df = (
        base_df.select(*keys).distinct().withColumn("model_year", model_year_col)
    )
    records = sources.base_records(tables, projected_df.columns)
    derive_dataset(
        projected_df,
        PROJECT_WEEK,
        records,
        output_root,
        "projected_homes",
        overwrite,
        expected_series_df,
    )
    return open_derived_dataset(spark, output_root, "projected_homes").data


def derive_mapped_charging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Expand the charging weeks over the project year in local time, and save the dataset."""
    tables = ProjectTables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    group_keys = ["geography", "subsector", "metric", "model_year", "ts"]
    source = sources.charging(tables)
    hourly_df = harmonize(source, PROJECT_YEAR, group_keys)
    valid_weeks_df = filter_valid_weeks(source.dataset.data, "geography", source.zones)
    expected_series_df = harmonize(
        replace(source, dataset=replace(source.dataset, data=valid_weeks_df)),
        keep=group_keys[:-1],
    )
    records = sources.base_records(tables, group_keys)
    derive_dataset(
        hourly_df,
        PROJECT_YEAR,
        records,
        output_root,
        "mapped_charging",
        overwrite,
        expected_series_df,
    )
    return open_derived_dataset(spark, output_root, "mapped_charging").data
