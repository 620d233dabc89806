"""Queries for year-over-year changes in capacity and energy use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcube.functions.numeric import is_finite
from loadcube.functions.parsing import year_number
from loadcube.model import Source
from loadcube.operators import growth
from loadcube.operators.layout import pivot_dimension
from loadcube.plans.harmonize import harmonize
from loadcube.project import datasets
from loadcube.project.datasets import HOME_YEAR, OUTLOOK_METRICS
from loadcube.project.tables import ProjectTables
from loadcube.sources.datasets import stack_dataset
from loadcube.sources.writers import write_csv
from loadcube.workspace import resolve_output_folder


def interpolate_model_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate annual solar capacity (kW) between model years by tract, sector and panel."""
    capacities_df = datasets.solar_capacities(ProjectTables(spark, data_dir)).data
    return growth.interpolate_years(capacities_df, ["geography", "sector", "subsector"])


def interpolate_charging_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each county's stored charging kWh per month between its own model years.

    Missing decades are interpolated. Values are not extrapolated beyond a county's year range.
    """
    keys = ["geography", "metric", "month"]
    source = Source(datasets.charging(ProjectTables(spark, data_dir)))
    totals_df = harmonize(source, keep=[*keys, "model_year"])
    annual_df = totals_df.withColumn("time_year", year_number(col("model_year")))
    model_year_col = col("time_year").cast("string").alias("model_year")
    interpolated_df = growth.interpolate_years(annual_df, keys)
    return interpolated_df.select(
        "geography", "metric", model_year_col, "month", "value"
    )


def derive_growth_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return the benchmark's annual growth rates from 2018 to 2050.

    The rates are also written as a pivoted CSV with no time dimension.
    """
    annual_df = stack_dataset(datasets.annual_outlook(ProjectTables(spark, data_dir)))
    rates_df = growth.derive_growth_rates(
        annual_df, ["geography", "subsector", "metric"], HOME_YEAR, 2050
    )
    wide_df = pivot_dimension(
        rates_df, ["geography", "subsector"], "metric", OUTLOOK_METRICS, "rate"
    )
    write_csv(
        wide_df,
        f"{resolve_output_folder(spark, output_dir)}/growth_rates.csv",
        overwrite,
    )
    return rates_df


def fit_growth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exponential solar capacity trends by tract and sector, and predict 2030 and 2060 kW."""
    capacities_df = datasets.solar_capacities(ProjectTables(spark, data_dir)).data
    finite_df = capacities_df.filter(is_finite(col("value")))
    trends_df = growth.fit_growth_trends(
        finite_df, ["geography", "sector"], [2030, 2060]
    )
    return trends_df.withColumnsRenamed(
        {"value_2030": "kw_2030", "value_2060": "kw_2060"}
    )
