"""Jobs that extract, convert, upsert or materialize the project's stored datasets."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from loadcube.functions.clock import local_date, shift
from loadcube.functions.columns import explode_labelled_columns
from loadcube.functions.numeric import row_total
from loadcube.model import Dataset, Source
from loadcube.operators.filters import filter_dimensions, filter_record_ids
from loadcube.operators.frames import union_labelled
from loadcube.operators.layout import unpivot_metrics
from loadcube.operators.lookup import map_lookup, series_factors
from loadcube.plans import conversion, extraction, uploads
from loadcube.plans.harmonize import harmonize
from loadcube.plans.refresh import refresh_cells
from loadcube.project import datasets
from loadcube.project.datasets import (
    BUILDING_HOURS,
    BUILDING_METRICS,
    HOME_METRICS,
    PROJECT_ZONE,
)
from loadcube.project.tables import ProjectTables
from loadcube.sources.versions import materialize, read_latest, write_version
from loadcube.sources.writers import write_tables
from loadcube.timeaxis import HOUR, OutOfRangePolicy
from loadcube.workspace import run_concurrently, resolve_output_folder, stage

# Dimension record ids that define a small pilot project.
PILOT_SELECTION = {
    "county": ("03902", "03904", "04902", "04904"),
    "subsector": ("clinic", "office_tower", "house", "ev_car"),
    "end_use": ("room_cooling", "heat_gas", "ev_slow"),
}


def extract_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    counties: Sequence[str] = PILOT_SELECTION["county"],
    end: str = "2012-11-01 00:00:00",
) -> DataFrame:
    """Extract building electricity for `counties` up to `end`, overwriting any previous extract."""
    tables = ProjectTables(spark, data_dir)
    selection = extraction.ExtractSelection(
        places=filter_record_ids(tables["tracts"], "county", counties),
        metrics=tables.records("building_metric").filter(
            col("fuel_id") == "electricity"
        ),
        end=end,
        zone=PROJECT_ZONE,
    )
    series_df, lookup_df = extraction.extract_dataset(
        spark,
        "buildings",
        selection,
        data_dir,
        resolve_output_folder(spark, output_dir),
        overwrite=True,
    )
    unpivoted_df = unpivot_metrics(
        series_df, ["id", "ts"], series_df.drop("id", "ts").columns
    )
    return union_labelled({"lookup": lookup_df, "series": unpivoted_df}, "kind")


def split_profiles_capacities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    county: str = "03902",
    model_year: str = "2030",
) -> DataFrame:
    """Filter solar data to one county and model year, and split it into profiles and capacities."""
    tables = ProjectTables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    dimension_filters = {
        "geography": extraction.DimensionFilter(
            [county], tables.edges("tract", "county"), tables["tracts"]
        ),
        "model_year": extraction.DimensionFilter(
            [model_year], tables.edges("solar_year", "model_year")
        ),
    }
    written_tables = extraction.split_profiles_capacities(
        spark,
        data_dir,
        f"{output_root}/profiles",
        f"{output_root}/capacities",
        dimension_filters,
        renames={"electricity_pv": "pv_profile"},
        source_tables=("solar_profiles", "solar_lookup"),
        overwrite=overwrite,
    )
    tables_by_kind = {
        "lookup": written_tables.lookup,
        "profile": written_tables.profiles.withColumnRenamed("pv_profile", "value"),
        "capacity": written_tables.capacities,
    }
    return union_labelled(tables_by_kind, "kind").select(
        "kind",
        "id",
        "geography",
        "model_year",
        "sector",
        "subsector",
        "ts",
        "time_year",
        "value",
    )


def subset_project(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    selection: Mapping[str, Sequence[str]] = PILOT_SELECTION,
) -> DataFrame:
    """Write the project filtered by county, subsector and end use, and return its row counts."""
    if unknown := sorted(set(selection) - set(PILOT_SELECTION)):
        raise ValueError(
            f"cannot select in {unknown}; choose from {list(PILOT_SELECTION)}"
        )
    tables = ProjectTables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)

    def build_subset_task(
        dataset: Dataset, **mapping_paths: tuple[str, ...]
    ) -> Callable[[], Dataset]:
        """Return a callable that filters `dataset` to the selection.

        Each mapping path runs from a column's source dimension to one that `selection` may filter.
        """
        mappings = {
            column: tables.chain(*path) for column, path in mapping_paths.items()
        }
        base_dimensions = {column: path[-1] for column, path in mapping_paths.items()}
        selected_ids = {
            column: selection[dimension]
            for column, dimension in base_dimensions.items()
            if dimension in selection
        }
        return partial(
            extraction.subset_dataset, Source(dataset, mappings), selected_ids
        )

    tasks = {
        "buildings": build_subset_task(
            datasets.buildings(tables),
            geography=("tract", "county"),
            subsector=("building_type", "subsector"),
            metric=("building_metric", "end_use"),
        ),
        "homes": build_subset_task(
            datasets.homes(tables),
            geography=("home_county", "county"),
            subsector=("home_type", "subsector"),
            metric=("home_metric", "end_use"),
        ),
        "charging": build_subset_task(
            datasets.charging(tables),
            geography=("county",),
            subsector=("ev_bin", "subsector"),
            metric=("ev_metric", "end_use"),
        ),
    }
    buildings, homes, charging = run_concurrently(spark, tasks).values()
    county_selection = {
        name: ids for name, ids in selection.items() if name == "county"
    }
    subset_tables = {
        "dimension_records": extraction.subset_records(
            tables["dimension_records"], selection
        ),
        "mapping_edges": extraction.subset_edges(tables["mapping_edges"], selection),
        "tracts": filter_dimensions(tables["tracts"], county_selection),
        "load_lookup": buildings.lookup,
        "load_series": buildings.data,
        "home_loads": homes.data,
        "charging_weeks": charging.data,
    }
    written_tables = write_tables(
        {f"{output_root}/{name}.parquet": df for name, df in subset_tables.items()},
        overwrite,
    )

    group_key_by_table = {
        "dimension_records": "dimension",
        "mapping_edges": "mapping",
        "tracts": "county",
        "load_series": "id",
    }
    items_by_table = {
        name: df.select(
            col(group_key_by_table.get(name, "geography")).cast("string").alias("item")
        )
        for name, df in zip(subset_tables, written_tables.values())
    }
    items_df = union_labelled(items_by_table, "table_name")
    return items_df.groupBy("table_name", "item").agg(count("*").alias("row_count"))


def to_two_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Sum home load over samples, and write it as a pivoted series table and a lookup table."""
    homes = datasets.homes(ProjectTables(spark, data_dir))
    converted = conversion.to_two_table(
        homes, HOME_METRICS, resolve_output_folder(spark, output_dir), overwrite
    )
    return converted.lookup.join(converted.data, "id")


def compact_homes(
    spark: SparkSession,
    root: str,
    output: str,
    max_files: int | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Compact home load files, partitioning by scenario and metric, and return a summary.

    The summary has one row per scenario, metric and geography, for reconciliation with the source.
    """
    partition_columns = ["scenario", "metric"]
    compacted_df = conversion.compact_dataset(
        spark, root, output, partition_columns, max_files, overwrite
    )
    return compacted_df.groupBy(*partition_columns, "geography").agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_values"),
        count_distinct("sample_id").alias("samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("value").alias("total"),
    )


def ingest_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse the uploaded lines, quarantine invalid ones, and return the status of each line."""
    lines_df = ProjectTables(spark, data_dir)["load_uploads"]
    output_root = resolve_output_folder(spark, output_dir)
    accepted_df, rejected_df = uploads.ingest_uploads(
        lines_df, BUILDING_METRICS, BUILDING_HOURS, output_root, overwrite
    )
    status_columns = [*uploads.LINE_KEY, "status", "id"]
    parsed_df = accepted_df.withColumn("status", lit("ok")).select(
        *status_columns, "ts", *BUILDING_METRICS
    )
    return parsed_df.unionByName(
        rejected_df.select(*status_columns), allowMissingColumns=True
    )


def upsert_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploads into the building series and write a new version.

    The merge starts from the latest version in `output_dir`, or the project table if none exists.
    """
    tables = ProjectTables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    latest_df = read_latest(spark, f"{output_root}/series")
    series_df = tables["load_series"] if latest_df is None else latest_df
    return uploads.upsert_series(
        series_df, tables["load_uploads"], BUILDING_METRICS, BUILDING_HOURS, output_root
    )


def materialize_mapped_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize mapped building electricity, and summarize it by county, subsector and day.

    A rerun with the same `output_dir` reuses the materialized table and skips the mapping.
    """

    def build_mapped_table() -> DataFrame:
        source = _build_electricity_source(ProjectTables(spark, data_dir))
        return harmonize(source, keep=["geography", "subsector", "ts"])

    mapped_df = materialize(
        spark,
        resolve_output_folder(spark, output_dir),
        "building_electricity",
        build_mapped_table,
    )
    report_keys = {
        "county": col("geography"),
        "subsector": col("subsector"),
        "day": local_date(shift("ts", -HOUR), PROJECT_ZONE).cast("string"),
    }
    exploded_df = mapped_df.select(
        explode_labelled_columns(report_keys, "report", "item"), "value"
    )
    return exploded_df.groupBy("report", "item").agg(
        count("*").alias("cells"),
        F.sum("value").alias("total"),
        F.max("value").alias("peak"),
    )


def refresh_mapped_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh county electricity from uploads, marking updated and inserted cells.

    The mapped series are materialized as the first version, unless `output_dir` already has one.
    The result is the next version, which reuses all cells unaffected by the uploads.
    """
    tables = ProjectTables(spark, data_dir)
    output_root = resolve_output_folder(spark, output_dir)
    source = _build_electricity_source(tables)
    dimensions = ["geography", "subsector"]
    build_mapped_table = partial(
        harmonize, source, datasets.PROJECT_WEEK, [*dimensions, "ts"]
    )
    validated_df = uploads.validate_lines(
        tables["load_uploads"], BUILDING_METRICS, BUILDING_HOURS
    )
    hourly_columns = [
        "id",
        shift("ts", -HOUR).alias("ts"),
        row_total(source.dataset.metrics).alias("value"),
    ]
    lookup_df = map_lookup(source.dataset.lookup, source.mappings)
    tasks = {
        "stored": lambda: materialize(
            spark, output_root, "county_electricity", build_mapped_table
        ),
        "changes": lambda: stage(
            uploads.get_latest_valid_lines(validated_df).select(hourly_columns)
        ),
        "factors": lambda: series_factors(lookup_df, dimensions),
    }
    series_df = source.dataset.data.select(hourly_columns)
    refreshed_df = refresh_cells(
        series=series_df, dimensions=dimensions, **run_concurrently(spark, tasks)
    )
    renames = {"geography": "county", "value": "mwh", "previous": "previous_mwh"}
    return write_version(
        refreshed_df, f"{output_root}/county_electricity"
    ).withColumnsRenamed(renames)


def _build_electricity_source(tables: ProjectTables) -> Source:
    mappings = {
        "geography": tables.chain("tract", "county"),
        "subsector": tables.chain("building_type", "subsector"),
    }
    return Source(
        datasets.building_electricity(tables), mappings, OutOfRangePolicy.KEEP
    )
