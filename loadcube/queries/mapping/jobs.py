"""Queries that map dataset dimensions, convert units and analyze the mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull, lit

from loadcube.functions import units as unit_tables
from loadcube.functions.numeric import or_zero
from loadcube.functions.parsing import year_number
from loadcube.model import Source
from loadcube.operators import lookup, mapping, mapping_graph, units
from loadcube.operators.frames import expand_over, sum_by, union_labelled
from loadcube.operators.records import attach_attributes, attribute_mapping
from loadcube.plans.harmonize import harmonize, restrict_source
from loadcube.project import datasets, sources
from loadcube.project.datasets import BUILDING_METRICS, PROJECT_WEEK, PROJECT_YEAR
from loadcube.project.tables import ProjectTables
from loadcube.timeaxis import OutOfRangePolicy
from loadcube.workspace import stage


def map_to_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map home loads to four project dimensions at once, in each end use's unit."""
    tables = ProjectTables(spark, data_dir)
    metric_chain = tables.metric_chain("home_metric", "end_use")
    mappings = sources.homes(tables).mapped(metric=metric_chain).mappings
    keys = [*mappings, "ts"]
    loads_df = tables["home_loads"].withColumn("source_rows", lit(1))
    totals_df = mapping.map_to_project(
        loads_df, mappings, keys, tallies=["source_rows"]
    )
    with_units_df = attach_attributes(
        totals_df, "metric", tables.records("end_use"), ["unit"]
    )
    return with_units_df.select(*keys, "unit", "value", "source_rows")


def map_to_planning_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly building MWh by planning area, splitting counties that span areas."""
    tables = ProjectTables(spark, data_dir)
    to_area = {"geography": tables.chain("tract", "county", "area")}
    source = Source(datasets.buildings(tables), to_area, OutOfRangePolicy.KEEP)
    hourly_df = harmonize(source, PROJECT_WEEK, ["geography", "sector", "metric", "ts"])
    return hourly_df.withColumnRenamed("geography", "area")


def map_with_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly commercial building MWh by county; the mapping excludes other subsectors."""
    tables = ProjectTables(spark, data_dir)
    mappings = {
        "geography": tables.chain("tract", "county"),
        "subsector": tables.chain("building_type", "subsector", "trade"),
    }
    mapped_lookup_df = lookup.map_lookup(tables["load_lookup"], mappings)
    return lookup.apply_scaling_factor(
        tables["load_series"], mapped_lookup_df, [*mappings, "ts"], BUILDING_METRICS
    )


def map_solar_profiles(
    spark: SparkSession, data_dir: str, wrap: bool = True
) -> DataFrame:
    """Map solar profiles to the project's counties and time grid, interpolated to model year 2030.

    The profiles cover a UTC year, so their first five hours are out of range and raise an error
    unless `wrap` is set.
    """
    tables = ProjectTables(spark, data_dir)
    out_of_range_policy = OutOfRangePolicy.WRAP if wrap else OutOfRangePolicy.ERROR
    source = sources.solar(tables, datasets.solar_profiles(tables), out_of_range_policy)
    keys = ["geography", "sector", "subsector", "metric", "model_year", "ts"]
    return harmonize(
        restrict_source(source, {"model_year": ["2030"]}), PROJECT_YEAR, keys
    )


def map_solar_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map installed solar kW to the project's base capacity metrics by county and model year."""
    tables = ProjectTables(spark, data_dir)
    source = sources.solar(tables, datasets.solar_capacities(tables))
    to_base = mapping.restrict_targets(
        tables.chain("solar_metric", "capacity_base"), tables.records("capacity_base")
    )
    keys = ["geography", "sector", "subsector", "metric", "model_year"]
    mapped_df = harmonize(source.mapped(metric=to_base), keep=keys)
    return mapped_df.select(
        *keys, year_number(col("model_year")).alias("time_year"), "value"
    )


def map_annual_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the annual benchmark by building group and end use, in trillion Btu and MWh."""
    tables = ProjectTables(spark, data_dir)
    mappings = {
        "subsector": tables.chain("outlook_type", "outlook_group"),
        "metric": tables.chain("outlook_metric", "outlook_use"),
    }
    keys = ["geography", "subsector", "metric", "time_year"]
    totals_df = harmonize(Source(datasets.annual_outlook(tables), mappings), keep=keys)
    mwh_col = col("value") * unit_tables.factor("trillion_btu", "MWh")
    annual_df = totals_df.filter(isnotnull("time_year"))
    return annual_df.select(
        *keys, col("value").alias("trillion_btu"), mwh_col.alias("mwh")
    )


def compose_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compose a direct weighted tract-to-region mapping via counties and planning areas."""
    chain = ProjectTables(spark, data_dir).chain("tract", "county", "area", "region")
    return mapping.compose_mappings(chain)


def mapping_preimage(
    spark: SparkSession, data_dir: str, region: str = "sunset"
) -> DataFrame:
    """Return the tracts that map fully or partially to `region` via planning areas."""
    chain = ProjectTables(spark, data_dir).chain("tract", "county", "area", "region")
    return mapping.mapping_preimage(chain, [region])


def map_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate benchmark growth rates to each corresponding tract and project subsector."""
    tables = ProjectTables(spark, data_dir)
    to_type = tables.chain("subsector", "outlook_type")
    to_division = tables.chain("tract", "county", "state", "division")
    rates_df = sources.benchmark_rates(tables).withColumnRenamed(
        "outlook_metric", "metric"
    )
    rates_df = mapping.map_replicate(rates_df, "outlook_type", "subsector", to_type)
    rates_df = mapping.map_replicate(rates_df, "division", "geography", to_division)
    return rates_df.select(
        "geography", "subsector", "metric", "division", "outlook_type", "rate"
    )


def map_disaggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate benchmark state totals to tracts, weighted by modelled building electricity."""
    tables = ProjectTables(spark, data_dir)
    modelled_df = harmonize(
        Source(datasets.building_electricity(tables)), keep=["geography"]
    )
    weights_df = tables.attach_state(modelled_df.withColumnRenamed("value", "weight"))
    outlook_source = Source(datasets.annual_outlook(tables))
    annual_df = harmonize(outlook_source, keep=["geography", "metric", "time_year"])
    totals_df = annual_df.filter(isnotnull("time_year")).withColumnRenamed(
        "geography", "state"
    )
    disaggregated_df = mapping.map_disaggregate(totals_df, "state", weights_df)
    return disaggregated_df.select(
        "geography", "state", "metric", "time_year", "share", "value"
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each dataset's metrics in their stored units and convert energy totals to MWh."""
    tables = ProjectTables(spark, data_dir)
    datasets_by_metric_dim = {
        "home_metric": datasets.homes(tables),
        "building_metric": datasets.building_series(tables),
        "ev_metric": datasets.charging(tables),
        "outlook_metric": datasets.annual_outlook(tables),
        "solar_metric": datasets.solar_capacities(tables),
    }
    totals_by_metric_dim = {
        metric_dim: harmonize(Source(dataset), keep=["metric"])
        for metric_dim, dataset in datasets_by_metric_dim.items()
    }
    totals_df = union_labelled(totals_by_metric_dim, "dimension")
    converted_df = units.convert_units(
        totals_df, tables["dimension_records"], "MWh", keys=["dimension"]
    )
    renamed_df = converted_df.withColumnsRenamed(
        {"value": "stored", "converted": "mwh"}
    )
    return renamed_df.select(
        "dimension", "metric", "unit", "stored", "mwh", "convertible"
    )


def apply_scaling_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale shared solar profiles by installed capacity to hourly kWh per region and model year."""
    tables = ProjectTables(spark, data_dir)
    to_region = [
        *tables.tract_to_state(),
        attribute_mapping(tables.records("state"), "region"),
    ]
    source = Source(datasets.solar_output(tables), {"geography": to_region})
    hourly_df = harmonize(source, keep=["geography", "model_year", "ts"])
    return hourly_df.toDF("region", "model_year", "ts", "kwh")


def mapping_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted transitive closure of the record mappings across dimensions."""
    return mapping_graph.mapping_closure(ProjectTables(spark, data_dir).all_edges())


def common_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum home kWh by scenario and zone (a connected component of counties and planning areas)."""
    tables = ProjectTables(spark, data_dir)
    edges_df = stage(mapping_graph.connected_zones(tables.edges("county", "area")))
    zones_df = edges_df.groupBy("zone").agg(
        count_distinct("to_id").alias("areas"),
        count_distinct("from_id").alias("counties"),
    )
    county_kwh_df = stage(sum_by(tables["home_loads"], ["geography", "scenario"]))
    to_zone = [
        tables.edges("home_county", "county"),
        edges_df.select("from_id", col("zone").alias("to_id")).distinct(),
    ]
    zone_kwh_df = mapping.map_to_project(
        county_kwh_df, {"geography": to_zone}, ["geography", "scenario"]
    )
    spine_df = expand_over(zones_df, county_kwh_df.select("scenario").distinct())
    joined_df = spine_df.join(
        zone_kwh_df.toDF("zone", "scenario", "kwh"), ["zone", "scenario"], "left"
    )
    return joined_df.withColumn("kwh", or_zero("kwh"))
