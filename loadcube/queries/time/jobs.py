"""Queries that convert the project's datasets between time zones, calendars and resolutions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadcube.model import Dataset, Source
from loadcube.operators import time_alignment, time_resolution
from loadcube.operators.layout import pivot_dimension
from loadcube.operators.lookup import apply_scaling_factor, map_lookup
from loadcube.operators.records import attach_attributes
from loadcube.plans.harmonize import harmonize, restrict_source
from loadcube.project import datasets
from loadcube.project.datasets import (
    BUILDING_HOURS,
    BUILDING_METRICS,
    PROJECT_WEEK,
    PROJECT_YEAR,
    PROJECT_ZONE,
)
from loadcube.project.tables import ProjectTables
from loadcube.timeaxis import LeapDay, LocalClock, OutOfRangePolicy, TimeGrid

# A leap year and a non-leap year.
HOURLY_YEARS = (2040, 2050)


def geography_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly building MWh in each county's local time, spanning the end of DST."""
    tables = ProjectTables(spark, data_dir)
    counties = tables.records("county")
    keys = ["geography", "ts"]
    lookup = map_lookup(
        tables["load_lookup"], {"geography": tables.chain("tract", "county")}
    )
    hourly = apply_scaling_factor(tables["load_series"], lookup, keys, BUILDING_METRICS)
    shifted = time_alignment.shift_interval_convention(
        hourly, BUILDING_HOURS, PROJECT_WEEK.label
    )
    localized = time_alignment.add_local_time(shifted, "geography", counties)
    return attach_attributes(localized, "geography", counties, ["time_zone"]).select(
        *keys, "time_zone", "local_time", "offset_minutes", *BUILDING_METRICS
    )


def align_local_series(series: DataFrame, tables: ProjectTables) -> DataFrame:
    """Align building series to the project week and aggregate them to county MWh.

    The input's `local_time` marks the start of each hour. `source_rows` counts the input rows per
    output hour, which exposes gaps and overlaps caused by DST transitions.
    """
    value_columns = ["source_rows", *BUILDING_METRICS]
    with_row_count = series.withColumn("source_rows", lit(1.0))
    source = Source(
        Dataset(with_row_count, LocalClock(), tables["load_lookup"], value_columns),
        {"geography": tables.chain("tract", "county")},
        OutOfRangePolicy.WRAP,
        zones=tables.records("county"),
    )
    aligned = harmonize(source, PROJECT_WEEK, ["geography", "metric", "ts"])
    pivoted = pivot_dimension(aligned, ["geography", "ts"], "metric", value_columns)
    return pivoted.withColumn("source_rows", col("source_rows").cast("long"))


def annual_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each state's 2040 and 2050 benchmark electricity evenly into hourly values."""
    outlook = Source(datasets.outlook_electricity(ProjectTables(spark, data_dir)))
    annual = harmonize(outlook, keep=["geography", "time_year"])
    selected_years = annual.filter(col("time_year").isin(*HOURLY_YEARS))
    hourly = time_resolution.annual_to_hourly(selected_years, PROJECT_ZONE)
    return hourly.select("geography", "time_year", "ts", "value")


def repeat_annual_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat each state's installed solar capacity (kW) for every hour of 2040 and 2050."""
    tables = ProjectTables(spark, data_dir)
    source = Source(
        datasets.solar_capacities(tables), {"geography": tables.tract_to_state()}
    )
    annual = harmonize(source, keep=["geography", "time_year"])
    selected_years = annual.filter(col("time_year").isin(*HOURLY_YEARS))
    hourly = time_resolution.annual_to_hourly(
        selected_years, PROJECT_ZONE, additive=False
    )
    return hourly.select(
        col("geography").alias("state"), "time_year", "ts", col("value").alias("kw")
    )


def shape_annual_totals(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Disaggregate annual benchmark dwelling electricity using each state's weekly home profile."""
    tables = ProjectTables(spark, data_dir)
    dwellings = restrict_source(
        Source(datasets.outlook_electricity(tables)), {"subsector": ["dwellings"]}
    )
    annual = harmonize(dwellings, keep=["geography", "time_year"])
    totals = annual.filter(col("time_year") == year)
    to_state = {"geography": tables.chain("home_county", "county", "state")}
    homes = Source(datasets.home_electricity(tables), to_state)
    loads = harmonize(
        restrict_source(homes, {"scenario": ["as_built"]}), keep=["geography", "ts"]
    )
    grid = TimeGrid.of_year(year, PROJECT_ZONE)
    hourly = time_resolution.shape_annual_totals(totals, loads, ["geography"], grid)
    return hourly.select(col("geography").alias("state"), "ts", "value")


def adjust_leap_day(
    spark: SparkSession, data_dir: str, policy: LeapDay = LeapDay.DROP
) -> DataFrame:
    """Convert leap-year UTC solar profiles to 8,760-hour profiles in the project time zone."""
    profiles = ProjectTables(spark, data_dir)["solar_profiles"]
    wrapped = time_alignment.wrap_time(profiles, PROJECT_YEAR)
    adjusted = time_alignment.adjust_leap_day(wrapped, PROJECT_ZONE, policy)
    return adjusted.select("id", "ts", "hour_of_year", "electricity_pv")


def to_representative_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each solar profile to one representative week per month."""
    profiles = ProjectTables(spark, data_dir)["solar_profiles"]
    weeks = time_resolution.to_representative_week(
        profiles, ["id"], "electricity_pv", PROJECT_ZONE
    )
    return weeks.withColumnsRenamed(
        {"mean": "mean_pv", "min": "min_pv", "max": "max_pv"}
    )


def fill_time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hours in the building series and fill gaps to cover the full time grid."""
    series = ProjectTables(spark, data_dir)["load_series"]
    return time_resolution.fill_time_gaps(
        series, ["id"], BUILDING_METRICS, BUILDING_HOURS
    )
