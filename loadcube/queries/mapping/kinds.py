"""Queries that apply a stored mapping to a dataset, one for each of the six mapping types.

Types that cannot merge records are applied row by row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadcube.model import MappingType, Source
from loadcube.operators.lookup import join_lookup
from loadcube.operators.mapping import map_dimension, map_single_record
from loadcube.plans.harmonize import harmonize
from loadcube.project import datasets
from loadcube.project.datasets import BUILDING_METRICS, CHARGING_METRICS
from loadcube.project.tables import ProjectTables


def map_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the scenario of each home load row to the project's scenario ID."""
    tables = ProjectTables(spark, data_dir)
    edges_df = tables.edges("home_scenario", "scenario")
    return map_dimension(
        tables["home_loads"], "scenario", edges_df, MappingType.ONE_TO_ONE
    )


def map_one_to_one_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each building row to its project subsector and apply the mapping's multiplier."""
    tables = ProjectTables(spark, data_dir)
    loads_df = join_lookup(tables["load_series"], tables["load_lookup"])
    edges_df = tables.edges("building_type", "subsector")
    mapping_type = MappingType.ONE_TO_ONE_MULTIPLIERS
    mapped_df = map_dimension(
        loads_df, "subsector", edges_df, mapping_type, BUILDING_METRICS
    )
    return mapped_df.select("geography", "sector", "subsector", "ts", *BUILDING_METRICS)


def map_one_to_many_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the single-year building series to each of the project's model years."""
    tables = ProjectTables(spark, data_dir)
    dataset = datasets.building_series(tables)
    source_year = dataset.trivial["model_year"]
    chain = tables.chain("building_year", "model_year")
    mapped_df = map_single_record(
        dataset.data, "model_year", source_year, chain, BUILDING_METRICS
    )
    return mapped_df.select("id", "model_year", "ts", *BUILDING_METRICS)


def map_many_to_one_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installed solar kW from tracts to counties, leaving other dimensions unchanged."""
    tables = ProjectTables(spark, data_dir)
    capacities_df = datasets.solar_capacities(tables).data
    edges_df = tables.edges("tract", "county")
    return map_dimension(
        capacities_df, "geography", edges_df, MappingType.MANY_TO_ONE_AGGREGATION
    )


def map_many_to_many_multipliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the charging weeks to planning areas, splitting counties that span multiple areas."""
    tables = ProjectTables(spark, data_dir)
    weeks_df = tables["charging_weeks"].drop("subsector")
    edges_df = tables.edges("county", "area")
    mapping_type = MappingType.MANY_TO_MANY_MULTIPLIERS
    return map_dimension(
        weeks_df, "geography", edges_df, mapping_type, CHARGING_METRICS
    )


def map_many_to_one_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each tract's weekly building MWh from ten-year to five-year steps."""
    tables = ProjectTables(spark, data_dir)
    to_decades = {"model_year": tables.chain("building_year", "model_year")}
    source = Source(datasets.buildings(tables), to_decades)
    decadal_df = harmonize(source, keep=["geography", "metric", "model_year"])
    edges_df = tables.edges("model_year", "five_year")
    return map_dimension(
        decadal_df, "model_year", edges_df, MappingType.MANY_TO_ONE_ASSIGNMENT
    )
