"""Expected combinations of dimension records for the building dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadcube.project import datasets
from loadcube.project.tables import ProjectTables
from loadcube.quality import associations


def lookup_records(tables: ProjectTables) -> dict[str, DataFrame]:
    """Return the records of each dimension in the building lookup table."""
    return {
        "geography": tables.records("tract"),
        "sector": tables.records("building_sector"),
        "subsector": tables.records("building_type"),
    }


def building_records(tables: ProjectTables) -> dict[str, DataFrame]:
    """Return the records of each non-trivial dimension of the building dataset."""
    return {**lookup_records(tables), "metric": tables.records("building_metric")}


def valid_pairs(tables: ProjectTables) -> DataFrame:
    """Return each building type (`subsector`) with its single expected `sector`."""
    return tables.records("building_type").select(
        "sector", col("id").alias("subsector")
    )


def expected_combinations(tables: ProjectTables) -> DataFrame:
    """Return the cross product of valid sector/subsector pairs, tracts and metrics."""
    return associations.expected_associations(
        building_records(tables), [valid_pairs(tables)]
    )


def present_combinations(tables: ProjectTables) -> DataFrame:
    """Return the combinations that have a value in the building dataset."""
    return associations.get_present_associations(datasets.buildings(tables))


def find_association_problems(tables: ProjectTables) -> DataFrame:
    """Return the combinations that are unexpected, missing, or present but declared missing."""
    present = present_combinations(tables)
    expected = expected_combinations(tables)
    return associations.check_associations(present, expected, tables["declared_gaps"])
