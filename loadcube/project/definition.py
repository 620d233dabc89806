"""The load project definition: its datasets, their mappings and their validation requirements."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadcube.model import Dataset, Project, Requirement, Submission
from loadcube.project import datasets, sources
from loadcube.project.tables import SCHEMAS, ProjectTables
from loadcube.timeaxis import OutOfRangePolicy

OUTLOOK_YEARS = range(2013, 2051)


def load_project(tables: ProjectTables, wrap: bool = True) -> Project:
    """Build the full-year project. Without `wrap`, out-of-range solar hours and years fail."""
    policy = OutOfRangePolicy.WRAP if wrap else OutOfRangePolicy.ERROR
    return Project(
        grid=datasets.PROJECT_YEAR,
        sources={
            "buildings": partial(sources.buildings, tables),
            "homes": partial(sources.homes, tables),
            "charging": partial(sources.charging, tables),
            "solar_profiles": partial(sources.solar_profiles, tables, policy),
            "solar_capacities": partial(sources.solar_capacities, tables, policy),
            "growth_rate": partial(sources.growth_rates, tables),
        },
        submissions={
            "buildings": partial(_build_buildings_submission, tables),
            "solar": partial(_build_solar_submission, tables),
            "homes": partial(_build_homes_submission, tables),
            "charging": partial(_build_charging_submission, tables),
            "annual_use": partial(_build_annual_use_submission, tables),
            "growth_rate": partial(_build_growth_rate_submission, tables),
        },
    )


def _records(
    tables: ProjectTables, geography: str, subsector: str
) -> dict[str, DataFrame]:
    return {
        "geography": tables.records(geography),
        "subsector": tables.records(subsector),
    }


def _require_all_counties(tables: ProjectTables, *via: str) -> dict[str, Requirement]:
    chain = tables.chain(*via, "county")
    return {"county": Requirement("geography", tables.records("county"), chain)}


def _build_tract_submission(
    tables: ProjectTables,
    dataset: Dataset,
    series_table: str,
    lookup_table: str,
    subsector: str,
) -> Submission:
    return Submission(
        replace(
            dataset,
            data=tables.as_stored(series_table),
            lookup=tables.as_stored(lookup_table),
        ),
        data_schema=SCHEMAS[series_table],
        lookup_schema=SCHEMAS[lookup_table],
        records=_records(tables, "tract", subsector),
        series_keys=["id"],
        required=_require_all_counties(tables, "tract"),
    )


def _build_buildings_submission(tables: ProjectTables) -> Submission:
    dataset = datasets.buildings(tables)
    submission = _build_tract_submission(
        tables, dataset, "load_series", "load_lookup", "building_type"
    )
    gaps = tables["declared_gaps"]
    return replace(submission, declared_gaps=gaps, implied={"sector": "subsector"})


def _build_solar_submission(tables: ProjectTables) -> Submission:
    dataset = datasets.solar_output(tables)
    return _build_tract_submission(
        tables, dataset, "solar_profiles", "solar_lookup", "panel"
    )


def _build_homes_submission(tables: ProjectTables) -> Submission:
    return Submission(
        replace(datasets.homes(tables), data=tables.as_stored("home_loads")),
        data_schema=SCHEMAS["home_loads"],
        records=_records(tables, "home_county", "home_type"),
        series_keys=["sample_id", "scenario", "metric"],
        required=_require_all_counties(tables, "home_county"),
        any_start=True,
    )


def _build_charging_submission(tables: ProjectTables) -> Submission:
    return Submission(
        replace(datasets.charging(tables), data=tables.as_stored("charging_weeks")),
        data_schema=SCHEMAS["charging_weeks"],
        records=_records(tables, "county", "ev_bin"),
        series_keys=["geography", "subsector", "model_year"],
        required=_require_all_counties(tables),
    )


def _build_outlook_submission(
    tables: ProjectTables, dataset: Dataset, name: str, geography: str
) -> Submission:
    return Submission(
        replace(
            dataset, data=tables.as_stored("outlooks").filter(col("dataset") == name)
        ),
        data_schema=SCHEMAS["outlooks"],
        records=_records(tables, geography, "outlook_type"),
        series_keys=["geography", "subsector"],
    )


def _build_annual_use_submission(tables: ProjectTables) -> Submission:
    submission = _build_outlook_submission(
        tables, datasets.annual_outlook(tables), "annual_use", "state"
    )
    return replace(submission, years=OUTLOOK_YEARS)


def _build_growth_rate_submission(tables: ProjectTables) -> Submission:
    return _build_outlook_submission(
        tables, datasets.growth_rates(tables), "growth_rate", "division"
    )
