"""Hourly load and energy yield analyses, and benchmark comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from loadcube.analysis import calibration, comparison, peaks, yields
from loadcube.functions import units
from loadcube.model import Source
from loadcube.operators.mapping import map_to_project
from loadcube.operators.records import attach_attributes, attribute_mapping
from loadcube.operators.time_alignment import attach_time_zone
from loadcube.plans.harmonize import harmonize, restrict_source
from loadcube.project import datasets
from loadcube.project.datasets import PROJECT_WEEK, PROJECT_ZONE, WEATHER_YEAR
from loadcube.project.tables import ProjectTables
from loadcube.sources.datasets import stack_dataset
from loadcube.timeaxis import HOURS_PER_COMMON_YEAR, OutOfRangePolicy

COUNTY_SERIES = ("county", "scenario")
# Benchmark year that model outputs are compared against.
BENCHMARK_YEAR = 2018


def _county_electricity(tables: ProjectTables) -> DataFrame:
    """Aggregate hourly home electricity (kWh) by county and scenario."""
    to_county = {"geography": tables.chain("home_county", "county")}
    source = Source(datasets.home_electricity(tables), to_county)
    loads_df = harmonize(source, keep=["geography", "scenario", "ts"])
    return loads_df.withColumnRenamed("geography", "county")


def coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's home electricity peak hour, with county coincident and peak loads."""
    tables = ProjectTables(spark, data_dir)
    loads_df = attach_attributes(
        _county_electricity(tables), "county", tables.records("county"), ["state"]
    )
    peaks_df = peaks.coincident_peak(
        loads_df.filter(isnotnull("state")), "county", ["scenario", "state"]
    )
    return peaks_df.withColumnsRenamed(
        {
            "system_peak_ts": "state_peak_ts",
            "system_peak": "state_peak_kwh",
            "own_peak": "own_peak_kwh",
            "coincident": "coincident_kwh",
        }
    )


def load_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each county's hours by descending home electricity load, with cumulative energy."""
    loads_df = _county_electricity(ProjectTables(spark, data_dir))
    return peaks.load_duration_curve(loads_df, COUNTY_SERIES).withColumnRenamed(
        "value", "kwh"
    )


def high_load_spells(
    spark: SparkSession, data_dir: str, share_of_peak: float = 0.8
) -> DataFrame:
    """Find periods of consecutive hours when a county's home electricity load is near its peak."""
    loads_df = _county_electricity(ProjectTables(spark, data_dir))
    periods_df = peaks.find_high_load_periods(loads_df, COUNTY_SERIES, share_of_peak)
    return periods_df.withColumnsRenamed({"total": "kwh", "peak": "peak_kwh"})


def local_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home electricity total, peak, load factor and max ramp-up by county and local day."""
    tables = ProjectTables(spark, data_dir)
    loads_df = attach_time_zone(
        _county_electricity(tables), "county", tables.records("county")
    )
    daily_df = peaks.daily_load(
        loads_df.filter(isnotnull("clock")), COUNTY_SERIES, col("clock")
    )
    return daily_df.withColumnsRenamed({"total": "kwh", "peak": "peak_kwh"})


def net_load(spark: SparkSession, data_dir: str, solar_year: str = "2040") -> DataFrame:
    """Compute hourly net load (kWh) by county for the project week.

    Net load is building and home demand minus solar generation for `solar_year`.
    """
    tables = ProjectTables(spark, data_dir)
    keys = ["geography", "ts"]
    tract_mappings = {"geography": tables.chain("tract", "county")}
    home_county_mappings = {"geography": tables.chain("home_county", "county")}
    building_source = Source(
        datasets.building_electricity(tables),
        tract_mappings,
        OutOfRangePolicy.DROP,
        units.KWH_PER_MWH,
    )
    home_source = restrict_source(
        Source(datasets.homes(tables), home_county_mappings, OutOfRangePolicy.WRAP),
        {"scenario": ["as_built"], "metric": datasets.HOME_ELECTRICITY},
    )
    solar_all_years = Source(
        datasets.solar_output(tables), tract_mappings, OutOfRangePolicy.DROP
    )
    solar_source = restrict_source(solar_all_years, {"model_year": [solar_year]})
    balance_df = comparison.net_balance(
        demand={
            "buildings_kwh": harmonize(building_source, PROJECT_WEEK, keys),
            "homes_kwh": harmonize(home_source, PROJECT_WEEK, keys),
        },
        supply={"solar_kwh": harmonize(solar_source, PROJECT_WEEK, keys)},
        keys=keys,
    )
    return balance_df.withColumnsRenamed({"geography": "county", "net": "net_kwh"})


def compare_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly energy and hourly peak of heat pump and as-built homes by state and fuel."""
    tables = ProjectTables(spark, data_dir)
    mappings = {
        "geography": tables.chain("home_county", "county", "state"),
        "metric": [attribute_mapping(tables.records("home_metric"), "fuel_id")],
    }
    non_null_df = tables["home_loads"].filter(isnotnull("value"))
    loads_df = map_to_project(non_null_df, mappings, [*mappings, "scenario", "ts"])
    comparison_df = comparison.compare_scenarios(
        loads_df, list(mappings), "as_built", "heat_pumps"
    )
    return comparison_df.withColumnsRenamed(
        {
            "geography": "state",
            "metric": "fuel_id",
            "base_total": "base_kwh",
            "other_total": "other_kwh",
        }
    )


def solar_monthly_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly solar generation (kWh) and capacity factor by tract and model year."""
    solar = datasets.solar_output(ProjectTables(spark, data_dir))
    monthly_df = yields.monthly_yield(
        solar.data,
        solar.lookup,
        ["geography", "model_year"],
        "electricity_pv",
        WEATHER_YEAR,
        PROJECT_ZONE,
    )
    return monthly_df.withColumnsRenamed({"capacity": "kw", "energy": "kwh"})


def annual_charging_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-weighted annual charging kWh and peak load by county and model year."""
    dataset = datasets.charging(ProjectTables(spark, data_dir))
    keys = ["geography", "model_year"]
    annual_df = yields.annualize_weeks(
        dataset.data, keys, dataset.metrics, dataset.time.label, WEATHER_YEAR
    )
    return annual_df.withColumnsRenamed(
        {
            "ev_home": "home_kwh",
            "ev_work": "work_kwh",
            "ev_fast": "fast_kwh",
            "peak": "peak_kwh",
        }
    )


def compare_to_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare annualized modelled building energy with the benchmark, using its IDs and unit."""
    tables = ProjectTables(spark, data_dir)
    mappings = {
        "geography": tables.chain("tract", "county", "state"),
        "subsector": tables.chain("building_type", "subsector", "outlook_type"),
        "metric": tables.chain("building_metric", "end_use", "outlook_metric"),
    }
    scale_factor = (
        units.factor("MWh", "trillion_btu") * HOURS_PER_COMMON_YEAR / PROJECT_WEEK.size
    )
    modelled_df = harmonize(
        Source(datasets.buildings(tables), mappings, scale=scale_factor),
        keep=list(mappings),
    )
    outlook_df = stack_dataset(datasets.annual_outlook(tables))
    benchmark_df = outlook_df.filter(col("time_year") == BENCHMARK_YEAR)
    comparison_df = comparison.compare_to_benchmark(
        modelled_df, benchmark_df, list(mappings)
    )
    return comparison_df.withColumnRenamed("geography", "state")


def calibrate_to_outlook(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Calibrate tract-level building electricity to benchmark shares by state and building type."""
    tables = ProjectTables(spark, data_dir)
    to_type = {"subsector": tables.chain("building_type", "subsector", "outlook_type")}
    source = Source(datasets.building_electricity(tables), to_type)
    totals_df = harmonize(source, keep=["geography", "subsector"])
    tract_totals_df = totals_df.withColumn("state", col("geography"))
    to_state = {"state": tables.chain("tract", "county", "state")}
    modelled_df = map_to_project(
        tract_totals_df, to_state, ["geography", "state", "subsector"]
    )
    unpivoted_df = stack_dataset(datasets.outlook_electricity(tables))
    outlook_df = unpivoted_df.withColumnRenamed("geography", "state")
    benchmark_df = outlook_df.filter(col("time_year") == BENCHMARK_YEAR)
    calibrated_df = calibration.calibrate(
        modelled_df, benchmark_df, ("state", "subsector"), iterations
    )
    return calibrated_df.withColumnsRenamed(
        {"value": "mwh", "calibrated": "calibrated_mwh"}
    )
