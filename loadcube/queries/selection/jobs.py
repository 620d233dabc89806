"""Queries that filter the project's fact tables without changing their ids or values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loadcube.model import Selection
from loadcube.operators import filters
from loadcube.operators.lookup import join_lookup
from loadcube.project.datasets import BUILDING_METRICS, PROJECT_ZONE
from loadcube.project.tables import ProjectTables

HEATING_COOLING_SELECTION = {
    "geography": ("H03-902", "H04-902", "H05-902", "H03-904"),
    "subsector": ("bungalow", "terrace", "garden_flat"),
    "metric": ("el_cool", "el_heat", "gas_heat"),
}


def filter_dimensions(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = HEATING_COOLING_SELECTION,
    start: str = "2012-10-30 00:00:00",
    end: str = "2012-11-02 23:00:00",
) -> DataFrame:
    """Filter home load by dimension ids and by a time range in the project time zone."""
    filtered_df = filters.filter_dimensions(
        ProjectTables(spark, data_dir)["home_loads"], selection
    )
    return filters.filter_time_range(filtered_df, PROJECT_ZONE, start, end)


def filter_by_supplemental(
    spark: SparkSession, data_dir: str, states: Sequence[str] = ("CY", "DU")
) -> DataFrame:
    """Return the building series for tracts in the given states."""
    tables = ProjectTables(spark, data_dir)
    tract_to_state = tables.chain("tract", "county", "state")
    lookup_df = filters.filter_by_supplemental(
        tables["load_lookup"], "geography", tract_to_state, states
    )
    joined_df = join_lookup(tables["load_series"], lookup_df)
    return joined_df.select("geography", "sector", "subsector", "ts", *BUILDING_METRICS)


def filter_by_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows for commercial or residential homes with commercial or industrial end uses."""
    tables = ProjectTables(spark, data_dir)
    filtered_by_type_df = filters.filter_by_subset(
        tables["home_loads"],
        "subsector",
        tables.records("subsector"),
        ["in_com", "in_res"],
        tables.chain("home_type", "subsector"),
    )
    return filters.filter_by_subset(
        filtered_by_type_df,
        "metric",
        tables.records("end_use"),
        ["in_com", "in_ind"],
        tables.chain("home_metric", "end_use"),
    )
