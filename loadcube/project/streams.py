"""Project streaming jobs. Each takes a stream from `read_parquet_stream` and its own directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadcube.project.datasets import (
    BUILDING_ELECTRICITY,
    BUILDING_HOURS,
    BUILDING_METRICS,
)
from loadcube.project.tables import ProjectTables
from loadcube.streaming import jobs


def latest_uploads(lines: DataFrame, store: str) -> DataFrame:
    """Return the latest accepted value for each building series and hour."""
    return jobs.track_uploads(lines, BUILDING_METRICS, BUILDING_HOURS, store)


def county_load(homes: DataFrame, tables: ProjectTables, store: str) -> DataFrame:
    """Aggregate hourly home kWh by county, scenario and metric, deduplicating redelivered rows."""
    mappings = {
        "geography": tables.chain("home_county", "county"),
        "scenario": tables.chain("home_scenario", "scenario"),
    }
    totals_df = jobs.track_mapped_totals(
        homes, mappings, [*mappings, "metric", "ts"], store
    )
    return totals_df.withColumnsRenamed({"geography": "county", "value": "kwh"})


def series_coverage(series: DataFrame, store: str) -> DataFrame:
    """Track each building series' time coverage and whether it is ready to use."""
    return jobs.track_coverage(series, BUILDING_HOURS, store)


def daily_peak(series: DataFrame, tables: ProjectTables, store: str) -> DataFrame:
    """Compute each state's daily building electricity total and coincident peak in MWh."""
    lookup_df = tables["load_lookup"]
    tract_to_state = tables.tract_to_state()
    daily_df = jobs.track_daily_peaks(
        series, lookup_df, tract_to_state, BUILDING_ELECTRICITY, BUILDING_HOURS, store
    )
    return daily_df.withColumnsRenamed(
        {"geography": "state", "total": "mwh", "peak": "peak_mwh"}
    )
