"""Queries that reshape and aggregate facts by dimension id, name, attribute or id component."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadcube.functions.clock import local_date, shift
from loadcube.functions.columns import explode_labelled_columns
from loadcube.model import DIMENSIONS
from loadcube.operators import layout, records
from loadcube.operators.frames import sum_by, union_labelled
from loadcube.operators.lookup import apply_scaling_factor
from loadcube.project.datasets import BUILDING_METRICS, CHARGING_METRICS, PROJECT_ZONE
from loadcube.project.tables import SELECTORS, ProjectTables
from loadcube.timeaxis import HOUR

SOLAR_YEARS = ("2020", "2028", "2032", "2040", "2050")
# The components of a vehicle bin's id, in order. Each has the dimension `ev_<component>`.
BIN_COMPONENTS = ("household", "income", "setting", "body", "range")


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids and their row counts for each table and dimension."""
    tables = ProjectTables(spark, data_dir)

    def count_rows_by_id(df: DataFrame) -> DataFrame:
        return records.distinct_ids(
            df, [name for name in DIMENSIONS if name in df.columns]
        )

    table_names = ["home_loads", "load_lookup", "solar_lookup", "charging_weeks"]
    return union_labelled(
        {name: count_rows_by_id(tables[name]) for name in table_names}, "table_name"
    )


def subset_to_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert subsector and end-use subsets to mapping edges from records to selectors."""
    records_df = ProjectTables(spark, data_dir)["dimension_records"]
    membership_df = records_df.filter(col("dimension").isin("subsector", "end_use"))
    return records.subset_to_mapping(membership_df, SELECTORS, ["dimension"])


def pivot_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return installed solar kW by tract, sector and panel type, pivoted on model year."""
    lookup_df = ProjectTables(spark, data_dir)["solar_lookup"]
    group_keys = ["geography", "sector", "subsector"]
    return layout.pivot_dimension(
        lookup_df, group_keys, "model_year", SOLAR_YEARS, "scaling_factor", "kw_"
    )


def replace_ids_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily building MWh with tract, type and metric ids replaced by display names."""
    tables = ProjectTables(spark, data_dir)
    group_keys = ["geography", "subsector", "day"]
    series_df = tables["load_series"].withColumn(
        "day", local_date(shift("ts", -HOUR), PROJECT_ZONE)
    )
    daily_df = apply_scaling_factor(
        series_df, tables["load_lookup"], group_keys, BUILDING_METRICS
    )
    dimension_records = {
        "geography": tables.records("tract"),
        "subsector": tables.records("building_type"),
    }
    with_names_df = records.replace_ids_with_names(daily_df, dimension_records)
    unpivoted_df = layout.unpivot_metrics(with_names_df, group_keys, BUILDING_METRICS)
    with_metric_names_df = records.replace_ids_with_names(
        unpivoted_df, {"metric": tables.records("building_metric")}
    )
    return with_metric_names_df.select(
        "geography", "subsector", "metric", "day", "value"
    )


def attach_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly building MWh by state, region and fuel.

    Unmatched attributes are null, so no load is dropped.
    """
    tables = ProjectTables(spark, data_dir)
    lookup_df = tables.attach_state(tables["load_lookup"])
    hourly_df = apply_scaling_factor(
        tables["load_series"], lookup_df, ["state", "ts"], BUILDING_METRICS
    )
    with_region_df = records.attach_attributes(
        hourly_df, "state", tables.records("state"), ["region"]
    )
    unpivoted_df = layout.unpivot_metrics(
        with_region_df, ["state", "region", "ts"], BUILDING_METRICS
    )
    metrics_df = tables.records("building_metric")
    with_fuel_df = records.attach_attributes(
        unpivoted_df, "metric", metrics_df, ["fuel_id"]
    )
    return sum_by(with_fuel_df, ["state", "region", "fuel_id", "ts"])


def cross_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every possible vehicle bin, whether it has a record, and its charging row count."""
    tables = ProjectTables(spark, data_dir)
    bins_df = records.cross_dimensions(
        {name: tables.records(f"ev_{name}") for name in BIN_COMPONENTS}
    )
    listed_df = records.record_ids(tables.records("ev_bin"), "id").withColumn(
        "listed", lit(True)
    )
    row_counts_df = (
        tables["charging_weeks"].groupBy("subsector").count().toDF("id", "fact_rows")
    )
    joined_df = bins_df.join(listed_df, "id", "left").join(row_counts_df, "id", "left")
    filled_df = joined_df.fillna({"listed": False, "fact_rows": 0})
    return filled_df.withColumnRenamed("range", "battery_range")


def split_composite_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stored charging kWh by model year, separately for each vehicle bin component."""
    value_columns = ["row_count", *CHARGING_METRICS]
    weeks_df = ProjectTables(spark, data_dir)["charging_weeks"].withColumn(
        "row_count", lit(1)
    )
    bin_totals_df = sum_by(weeks_df, ["subsector", "model_year"], value_columns)
    components = {name: col(name) for name in BIN_COMPONENTS}
    exploded_components = explode_labelled_columns(
        components, "component", "component_id"
    )
    split_df = records.split_composite_id(
        bin_totals_df, "subsector", BIN_COMPONENTS
    ).select("*", exploded_components)
    return sum_by(split_df, ["component", "component_id", "model_year"], value_columns)
