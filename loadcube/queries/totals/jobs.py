"""Aggregations and statistics for the project's datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loadcube.functions.units import KWH_PER_MWH
from loadcube.model import Dataset, Source
from loadcube.operators import aggregation, statistics
from loadcube.operators.mapping import apply_mapping_chain, reachable_pairs
from loadcube.plans.harmonize import harmonize, push_down_selection
from loadcube.plans.query import Aggregation, ResultSettings, dataset_query
from loadcube.project import datasets
from loadcube.project.datasets import HOME_ELECTRICITY, SOLAR_HOURS
from loadcube.project.tables import SELECTORS, ProjectTables
from loadcube.sources.writers import write_json_lines
from loadcube.workspace import resolve_output_folder


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, max, mean and counts per metric for the four raw hourly tables."""
    tables = ProjectTables(spark, data_dir)
    raw_datasets = {
        "home_loads": datasets.homes(tables),
        "load_series": datasets.building_series(tables),
        "solar_profiles": Dataset(
            tables["solar_profiles"], SOLAR_HOURS, metrics=["electricity_pv"]
        ),
        "charging_weeks": datasets.charging(tables),
    }
    return statistics.summary_stats(raw_datasets)


def summary_stats_by(
    spark: SparkSession, data_dir: str, dimension: str = "geography"
) -> DataFrame:
    """Compute summary statistics for the three load datasets by their unmapped `dimension` IDs."""
    tables = ProjectTables(spark, data_dir)
    loads = {
        "homes": datasets.homes(tables),
        "buildings": datasets.buildings(tables),
        "charging": datasets.charging(tables),
    }
    return statistics.summary_stats(loads, by=[dimension])


def summary_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write statistics of stored electricity values (kWh) as JSON, with subtotals at each level."""
    tables = ProjectTables(spark, data_dir)

    def compute_county_partials(dataset: Dataset, *to_county: DataFrame) -> DataFrame:
        partials = statistics.compute_partial_statistics(dataset, ["geography"])
        return apply_mapping_chain(partials, "geography", to_county, values=())

    buildings = compute_county_partials(
        datasets.building_electricity(tables), tables.edges("tract", "county")
    )
    homes = push_down_selection(
        Source(datasets.homes(tables)), {"metric": HOME_ELECTRICITY}
    )
    partials = {
        "buildings": statistics.scale_statistics(buildings, KWH_PER_MWH),
        "homes": compute_county_partials(
            homes, reachable_pairs(tables.chain("home_county", "county"))
        ),
        "charging": compute_county_partials(datasets.charging(tables)),
    }
    groups = {"buildings_homes": ["buildings", "homes"]}
    rollup = statistics.summary_rollup(partials, groups, fuel=lit("electricity"))
    return write_json_lines(
        rollup, f"{resolve_output_folder(spark, output_dir)}/statistics.json", overwrite
    )


def aggregate_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hourly home load by planning area, then compute count, sum, max and mean over time."""
    tables = ProjectTables(spark, data_dir)
    keys = ["geography", "scenario", "metric"]
    to_area = {"geography": tables.chain("home_county", "county", "area")}
    hourly = harmonize(Source(datasets.homes(tables), to_area), keep=[*keys, "ts"])
    agg_funcs = {
        "hours": "count",
        "value_sum": "sum",
        "value_max": "max",
        "value_mean": "mean",
    }
    aggregated = aggregation.aggregate_dimensions(hourly, keys, agg_funcs)
    return aggregated.withColumnRenamed("geography", "area")


def aggregate_supplemental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the week's building MWh by two supplemental dimensions: division and each model year."""
    tables = ProjectTables(spark, data_dir)
    to_project = {
        "geography": tables.chain("tract", "county"),
        "model_year": tables.chain("building_year", "model_year"),
    }
    to_supplemental = {
        "geography": tables.chain("county", "state", "division"),
        "model_year": tables.chain("model_year", "every_year"),
    }
    agg_spec = Aggregation(
        ["geography", "sector", "metric", "model_year"], to_supplemental
    )
    result_settings = ResultSettings([agg_spec], renames={"geography": "division"})
    return dataset_query(datasets.buildings(tables), to_project, result=result_settings)


def aggregate_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hourly home MWh by end-use selector, fuel and scenario. Selectors may overlap."""
    tables = ProjectTables(spark, data_dir)
    to_end_use = {"metric": tables.chain("home_metric", "end_use")}
    source = Source(datasets.homes(tables), to_end_use, scale=1 / KWH_PER_MWH)
    hourly = harmonize(source, keep=["metric", "scenario", "ts"])
    totals = aggregation.aggregate_subset(
        hourly,
        "metric",
        tables.records("end_use"),
        SELECTORS,
        ["scenario", "ts"],
        ["fuel_id"],
    )
    return totals.withColumnRenamed("value", "mwh")


def collapse_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hourly home kWh by geography and scenario, across all subsectors and metrics."""
    homes = ProjectTables(spark, data_dir)["home_loads"]
    totals = aggregation.collapse_dimension(
        homes, ["geography", "scenario", "ts"], {"subsector": "all_subsectors"}
    )
    return totals.select("geography", "subsector", "scenario", "ts", "value")


def approx_load_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p95 and p99 home load by geography, scenario and metric."""
    homes = ProjectTables(spark, data_dir)["home_loads"]
    return statistics.approx_percentiles(
        homes, ["geography", "scenario", "metric"], [50, 95, 99]
    )


def approx_dimension_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of home samples, series and series hours.

    Counts are reported per geography and overall.
    """
    series_keys = ["sample_id", "scenario", "metric"]
    distinct_keys = {
        "samples": ["sample_id"],
        "series": series_keys,
        "series_hours": [*series_keys, "ts"],
    }
    homes = ProjectTables(spark, data_dir)["home_loads"]
    return statistics.approx_distinct_profile(homes, "geography", distinct_keys)
