"""Data quality checks for the project's datasets, dimension records and mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcube.model import Requirement
from loadcube.operators.frames import union_labelled
from loadcube.operators.lookup import lookup_with_series
from loadcube.operators.records import subset_members
from loadcube.plans import admission, validation
from loadcube.project import expectations
from loadcube.project.datasets import BUILDING_HOURS, BUILDING_METRICS, SOLAR_HOURS
from loadcube.project.definition import load_project
from loadcube.project.tables import SCHEMAS, ProjectTables
from loadcube.quality import (
    associations,
    coverage,
    mappings,
    records,
    requirements,
    schema,
)
from loadcube.sources.metadata import write_associations
from loadcube.sources.readers import scan_parquet
from loadcube.sources.writers import write_csv
from loadcube.workspace import resolve_output_folder, stage

# Declared schema of the uploaded files.
EXPECTED_UPLOAD_SCHEMA = """
    id bigint, ts_text timestamp_ltz, year int, month int, day int, hour int,
    bld_cooling double, bld_fans double, bld_lighting double"""


def validate_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Run all validation checks on the building dataset and write each check's violations."""
    tables = ProjectTables(spark, data_dir)
    dataset_expectations = validation.Expectations(
        series_schema=SCHEMAS["load_series"],
        lookup_schema=SCHEMAS["load_lookup"],
        grid=BUILDING_HOURS,
        records=expectations.lookup_records(tables),
        valid_pairs=expectations.valid_pairs(tables),
        declared_gaps=tables["declared_gaps"],
    )
    series_df = tables.as_stored("load_series")
    lookup_df = tables.as_stored("load_lookup")
    path = f"{resolve_output_folder(spark, output_dir)}/offenders.parquet"
    return validation.validate_dataset(
        series_df, lookup_df, dataset_expectations, path, overwrite
    )


def validate_project(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Run the validation checks on all six input datasets and write the violations."""
    path = f"{resolve_output_folder(spark, output_dir)}/offenders.parquet"
    return admission.validate_project(
        load_project(ProjectTables(spark, data_dir)), path, overwrite
    )


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, extra columns and type mismatches in each uploaded file."""
    uploads_df = scan_parquet(spark, f"{data_dir}/load_uploads.parquet")
    return schema.check_schema(
        uploads_df, EXPECTED_UPLOAD_SCHEMA, ignore=["received_at"]
    )


def check_dimension_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown or null IDs and duplicate or unused dimension records for three datasets."""
    tables = ProjectTables(spark, data_dir)
    home_columns = {
        "home_county": "geography",
        "home_type": "subsector",
        "home_scenario": "scenario",
        "home_metric": "metric",
    }
    fact_tables = [
        (tables["home_loads"], home_columns),
        (tables["charging_weeks"], {"county": "geography", "ev_bin": "subsector"}),
        (tables["load_lookup"], {"tract": "geography", "building_type": "subsector"}),
    ]
    return records.check_dimension_records(fact_tables, tables.all_records())


def check_trivial_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dimensions that a dataset incorrectly declares as trivial (single-record)."""
    tables = ProjectTables(spark, data_dir)

    def check_table(
        table_name: str, *implicit_dims: str, **stored_dims: str
    ) -> DataFrame:
        trivial_dims = dict.fromkeys([*implicit_dims, "weather_year"]) | stored_dims
        return records.check_trivial_dimensions(
            tables[table_name], trivial_dims, tables["dimension_records"]
        )

    reports = {
        "homes": check_table(
            "home_loads", "home_sector", "home_year", home_scenario="scenario"
        ),
        "buildings": check_table(
            "load_lookup",
            "building_year",
            "building_scenario",
            building_sector="sector",
        ),
        "solar": check_table("solar_lookup", "solar_scenario", solar_year="model_year"),
    }
    return union_labelled(reports, "dataset")


def check_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate edges, unknown or unmapped IDs, and mapping type violations.

    A mapping's type constrains its cardinality and weights.
    """
    tables = ProjectTables(spark, data_dir)
    return mappings.check_mapping(tables["mapping_edges"], tables["dimension_records"])


def audit_mapping_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much home energy each mapping preserves, excludes or loses."""
    tables = ProjectTables(spark, data_dir)
    column_by_mapping = {
        "home_county_to_county": "geography",
        "home_type_to_subsector": "subsector",
        "home_type_to_outlook_group_draft": "subsector",
        "home_metric_to_end_use": "metric",
    }
    audit_df = mappings.audit_mapping_totals(
        tables["home_loads"], tables["mapping_edges"], column_by_mapping, ["scenario"]
    )
    return audit_df.withColumnsRenamed({"input": "input_kwh", "output": "output_kwh"})


def check_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report building and solar series with missing, duplicate or off-grid hourly timestamps."""
    tables = ProjectTables(spark, data_dir)
    reports = {
        "buildings": coverage.check_time_coverage(
            tables["load_series"], ["id"], BUILDING_HOURS
        ),
        "solar": coverage.check_time_coverage(
            tables["solar_profiles"], ["id"], SOLAR_HOURS
        ),
    }
    return union_labelled(reports, "dataset")


def hourly_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count building rows and nulls per hour of the time grid to detect outages across series."""
    series_df = ProjectTables(spark, data_dir)["load_series"]
    return coverage.compute_reporting_profile(
        series_df, BUILDING_METRICS, BUILDING_HOURS
    )


def check_representative_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report charging series that do not cover each hour of the twelve weeks exactly once."""
    weeks_df = ProjectTables(spark, data_dir)["charging_weeks"]
    return coverage.check_representative_weeks(
        weeks_df, ["geography", "subsector", "model_year"]
    )


def check_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned series or lookup IDs and duplicate keys in the building and solar data."""
    tables = ProjectTables(spark, data_dir)
    dimensions = ["geography", "sector", "subsector"]
    reports = {
        "buildings": records.check_lookup_ids(
            tables["load_series"], tables["load_lookup"], dimensions
        ),
        "solar": records.check_lookup_ids(
            tables["solar_profiles"],
            tables["solar_lookup"],
            [*dimensions, "model_year"],
        ),
    }
    violations_df = union_labelled(reports, "dataset")
    return violations_df.select(
        "dataset", "problem", "id", *dimensions, "model_year", "row_count"
    )


def expected_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List expected building dimension combinations, marked required unless declared missing."""
    tables = ProjectTables(spark, data_dir)
    expected_df = expectations.expected_combinations(tables)
    df = associations.count_declarations(
        expected_df, tables["declared_gaps"], expected_df.columns
    )
    return df.withColumn("required", col("declarations") == 0)


def missing_associations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write a CSV of all building dimension combinations that have no data."""
    tables = ProjectTables(spark, data_dir)
    observed_df = expectations.present_combinations(tables)
    dim_records = expectations.building_records(tables)
    path = f"{resolve_output_folder(spark, output_dir)}/missing_associations.csv"
    return write_csv(
        associations.missing_associations(observed_df, dim_records), path, overwrite
    )


def check_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report building associations that are unexpected, missing or present but declared missing."""
    return expectations.find_association_problems(ProjectTables(spark, data_dir))


def compact_missing_associations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write missing building associations as minimal patterns, one CSV per set of dimensions."""
    tables = ProjectTables(spark, data_dir)
    observed_df = expectations.present_combinations(tables)
    dim_records = expectations.building_records(tables)
    patterns_df = stage(
        associations.compact_missing_associations(observed_df, dim_records)
    )
    patterns_dir = f"{resolve_output_folder(spark, output_dir)}/missing_patterns"
    write_associations(patterns_df, list(dim_records), patterns_dir, overwrite)
    return patterns_df


def check_required_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report required project dimension records missing from the home or solar dataset."""
    tables = ProjectTables(spark, data_dir)

    def require_all_records(column: str, source_dim: str, base_dim: str) -> Requirement:
        return Requirement(
            column, tables.records(base_dim), tables.chain(source_dim, base_dim)
        )

    residential_ids = subset_members(tables.records("end_use"), ["in_res"])
    home_requirements = {
        "county": require_all_records("geography", "home_county", "county"),
        "scenario": require_all_records("scenario", "home_scenario", "scenario"),
        "end_use": Requirement(
            "metric", residential_ids, tables.chain("home_metric", "end_use")
        ),
    }
    solar_requirements = {
        "county": require_all_records("geography", "tract", "county"),
        "model_year": require_all_records("model_year", "solar_year", "model_year"),
        "subsector": Requirement(
            "subsector", ["rooftop"], tables.chain("panel", "subsector")
        ),
        "sector": Requirement("sector", ["res", "com"]),
    }
    reports = {
        "homes": requirements.check_required_single(
            tables["home_loads"], home_requirements
        ),
        "solar": requirements.check_required_single(
            tables["solar_lookup"], solar_requirements
        ),
    }
    return union_labelled(reports, "dataset")


def check_required_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report commercial subsectors and residential flats missing from each county's buildings."""
    tables = ProjectTables(spark, data_dir)
    counties_df = tables.records("county")
    commercial_ids = subset_members(tables.records("subsector"), ["in_com"])
    required_combinations = [
        {"geography": counties_df, "sector": ["com"], "subsector": commercial_ids},
        {"geography": counties_df, "sector": ["res"], "subsector": ["flats"]},
    ]
    to_project = {
        "geography": tables.chain("tract", "county"),
        "subsector": tables.chain("building_type", "subsector"),
    }
    matched_df = lookup_with_series(tables["load_lookup"], tables["load_series"])
    missing_df = requirements.check_required_multi(
        matched_df, to_project, required_combinations
    )
    return missing_df.withColumnRenamed("has_data", "county_has_data")
