"""Dataset definitions for the project's fact tables: layouts, time axes and trivial dimensions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.functions import col, isnotnull, isnull

from loadcube.model import Dataset
from loadcube.operators.lookup import FACTOR, capacity_from_lookup
from loadcube.project.tables import ProjectTables
from loadcube.timeaxis import (
    Annual,
    IntervalLabel,
    RepresentativeWeek,
    TimeGrid,
    TimeInvariant,
)

# UTC-5 all year. The tz database inverts the sign.
PROJECT_ZONE = "Etc/GMT+5"
WEATHER_YEAR = 2012
HOME_YEAR = 2018

PROJECT_WEEK = TimeGrid("2012-10-29 00:00:00", "2012-11-04 23:00:00", PROJECT_ZONE)
PROJECT_YEAR = TimeGrid.of_year(WEATHER_YEAR, PROJECT_ZONE)
BUILDING_HOURS = TimeGrid(
    "2012-10-29 01:00:00", "2012-11-05 00:00:00", PROJECT_ZONE, IntervalLabel.ENDING
)
BUILDING_YEAR = TimeGrid(
    "2012-01-01 01:00:00", "2013-01-01 00:00:00", PROJECT_ZONE, IntervalLabel.ENDING
)
SOLAR_HOURS = TimeGrid.of_year(WEATHER_YEAR, "UTC")

HOME_ELECTRICITY = ("el_plug", "el_cool", "el_heat")
HOME_METRICS = (*HOME_ELECTRICITY, "gas_heat")
BUILDING_ELECTRICITY = ("bld_cooling", "bld_fans")
BUILDING_METRICS = (*BUILDING_ELECTRICITY, "bld_heating")
CHARGING_METRICS = ("ev_home", "ev_work", "ev_fast")
OUTLOOK_ELECTRICITY = ("el_chill", "el_vent", "el_warm", "el_misc")
OUTLOOK_METRICS = (*OUTLOOK_ELECTRICITY, "gas_warm")

_WEATHER = {"weather_year": str(WEATHER_YEAR)}
_HOME_TRIVIAL = {"sector": "res", "model_year": str(HOME_YEAR), **_WEATHER}
_BUILDING_TRIVIAL = {"scenario": "baseline", "model_year": "2012", **_WEATHER}
_SOLAR_TRIVIAL = {"scenario": "baseline", **_WEATHER}
_OUTLOOK_TRIVIAL = {
    "sector": "com",
    "scenario": "baseline",
    "model_year": "2013_2050",
    "weather_year": "2013_2050",
}


def homes(tables: ProjectTables) -> Dataset:
    """Return hourly kWh of sampled homes for one week in each county's local standard time."""
    return Dataset(tables["home_loads"], PROJECT_WEEK, trivial=_HOME_TRIVIAL)


def home_electricity(tables: ProjectTables) -> Dataset:
    """Return the non-null home loads for electric end uses."""
    return _filter_home_electricity(homes(tables))


def home_year_electricity(tables: ProjectTables) -> Dataset:
    """Return a full year of non-null electric end-use loads for a smaller sample of homes."""
    return _filter_home_electricity(
        Dataset(tables["year_homes"], PROJECT_YEAR, trivial=_HOME_TRIVIAL)
    )


def _filter_home_electricity(dataset: Dataset) -> Dataset:
    has_electric_value = col("metric").isin(*HOME_ELECTRICITY) & isnotnull("value")
    return replace(dataset, data=dataset.data.filter(has_electric_value))


def building_series(tables: ProjectTables) -> Dataset:
    """Return the stored building series in MWh, with hour-ending timestamps and no lookup."""
    return Dataset(
        tables["load_series"], BUILDING_HOURS, None, BUILDING_METRICS, _BUILDING_TRIVIAL
    )


def buildings(tables: ProjectTables) -> Dataset:
    """Return the building series with their lookup by tract, sector and building type."""
    return replace(building_series(tables), lookup=tables["load_lookup"])


def building_electricity(tables: ProjectTables) -> Dataset:
    """Return the building loads for electric end uses."""
    return replace(buildings(tables), metrics=BUILDING_ELECTRICITY)


def building_year_electricity(tables: ProjectTables) -> Dataset:
    """Return a full year of electric end-use loads for typical buildings shared by many tracts."""
    series = tables["year_series"]
    lookup = tables["year_lookup"]
    return Dataset(
        series, BUILDING_YEAR, lookup, BUILDING_ELECTRICITY, _BUILDING_TRIVIAL
    )


def solar_output(tables: ProjectTables) -> Dataset:
    """Return hourly kWh of rooftop solar by tract: shared profiles scaled by installed kW."""
    profiles = tables["solar_profiles"]
    lookup = tables["solar_lookup"]
    return Dataset(profiles, SOLAR_HOURS, lookup, ["electricity_pv"], _SOLAR_TRIVIAL)


def solar_profiles(tables: ProjectTables) -> Dataset:
    """Return hourly kWh per installed kW, using the project's metric id."""
    profiles = tables["solar_profiles"].withColumnRenamed(
        "electricity_pv", "pv_profile"
    )
    lookup = tables["solar_lookup"].drop(FACTOR)
    return Dataset(profiles, SOLAR_HOURS, lookup, ["pv_profile"], _SOLAR_TRIVIAL)


def solar_capacities(tables: ProjectTables) -> Dataset:
    """Return installed kW by tract and year."""
    capacities = capacity_from_lookup(tables["solar_lookup"])
    trivial = {"metric": "installed", **_SOLAR_TRIVIAL}
    return Dataset(capacities, Annual(additive=False), trivial=trivial)


def charging(tables: ProjectTables) -> Dataset:
    """Return EV charging in kWh by county, as one hour-ending representative week per month."""
    trivial = {"sector": "trans", "scenario": "baseline", **_WEATHER}
    time = RepresentativeWeek(IntervalLabel.ENDING)
    return Dataset(
        tables["charging_weeks"], time, metrics=CHARGING_METRICS, trivial=trivial
    )


def annual_outlook(tables: ProjectTables) -> Dataset:
    """Return the benchmark energy use in trillion Btu per year by state and building type."""
    df = tables["outlooks"].filter(col("dataset") == "annual_use")
    return Dataset(df, Annual(), metrics=OUTLOOK_METRICS, trivial=_OUTLOOK_TRIVIAL)


def outlook_electricity(tables: ProjectTables) -> Dataset:
    """Return the benchmark's electric end uses."""
    return replace(annual_outlook(tables), metrics=OUTLOOK_ELECTRICITY)


def growth_rates(tables: ProjectTables) -> Dataset:
    """Return the benchmark's growth rates by division and building type; 0.01 is 1% per year."""
    df = tables["outlooks"].filter(
        (col("dataset") == "growth_rate") & isnull("time_year")
    )
    return Dataset(
        df,
        TimeInvariant(),
        metrics=OUTLOOK_METRICS,
        trivial=_OUTLOOK_TRIVIAL,
        rates=True,
    )
