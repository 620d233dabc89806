"""Extraction of consistent subsets from datasets and whole projects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcube.functions.columns import all_of
from loadcube.model import Dataset, Selection, Source
from loadcube.operators.filters import filter_time_range
from loadcube.operators.layout import project_columns, select_metric_columns
from loadcube.operators.lookup import (
    FACTOR,
    capacity_from_lookup,
    restrict_lookup,
    restrict_series,
)
from loadcube.operators.mapping import restrict_targets
from loadcube.plans.harmonize import push_down_selection
from loadcube.sources.readers import Format, scan_parquet, scan_parquet_recursive
from loadcube.sources.writers import (
    LOOKUP_TABLE,
    SERIES_TABLE,
    write_tables,
    write_series_and_lookup,
)


@dataclass(frozen=True)
class ExtractSelection:
    """The geography records, metric records and time range (up to `end`) to extract."""

    places: DataFrame
    metrics: DataFrame
    end: str
    zone: str


def extract_dataset(
    spark: SparkSession,
    name: str,
    selection: ExtractSelection,
    source_dir: str,
    output_dir: str,
    overwrite: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Filter a two-table Parquet dataset and write it as CSV and JSON lines to `output_dir/name`.

    The series stay pivoted and are exactly those referenced by the filtered lookup. Returns the
    written series and lookup.
    """
    if not selection.end:
        raise ValueError("the selection has no end time")
    series = scan_parquet(spark, f"{source_dir}/{SERIES_TABLE}.parquet")
    lookup = scan_parquet(spark, f"{source_dir}/{LOOKUP_TABLE}.parquet")

    series_in_range = filter_time_range(series, selection.zone, end=selection.end)
    metrics = select_metric_columns(series.drop("id", "ts").columns, selection.metrics)
    filtered_lookup = restrict_lookup(lookup, {"geography": selection.places})
    filtered_series = restrict_series(
        project_columns(series_in_range, ["id", "ts", *metrics]), filtered_lookup
    )
    dataset_dir = f"{output_dir}/{name}"
    return write_series_and_lookup(
        filtered_series,
        filtered_lookup,
        dataset_dir,
        overwrite,
        Format.CSV,
        Format.JSON_LINES,
    )


@dataclass(frozen=True)
class DimensionFilter:
    """The target project ids to keep, their mapping edges, and optionally the source records."""

    targets: Sequence[str]
    edges: DataFrame
    records: DataFrame | None = None


@dataclass(frozen=True)
class ProfilesAndCapacities:
    """The tables written by `split_profiles_capacities`."""

    profiles: DataFrame
    lookup: DataFrame
    capacities: DataFrame


def split_profiles_capacities(
    spark: SparkSession,
    source_dir: str,
    profiles_dir: str,
    capacities_dir: str,
    filters: Mapping[str, DimensionFilter],
    renames: Mapping[str, str] | None = None,
    source_tables: tuple[str, str] = (SERIES_TABLE, LOOKUP_TABLE),
    overwrite: bool = False,
) -> ProfilesAndCapacities:
    """Filter a dataset of scaled profiles using its mappings, and split it into two datasets.

    The normalized profiles and their lookup are written to `profiles_dir`, with the records and
    edges that map to each dimension filter's targets. The scaling factors are written to
    `capacities_dir` as an annual one-table dataset. Source ids are not remapped.
    """
    profiles, lookup = (
        scan_parquet_recursive(spark, f"{source_dir}/{table}.parquet")
        for table in source_tables
    )
    metadata = {}
    for dimension, dimension_filter in filters.items():
        (edges,) = restrict_targets([dimension_filter.edges], dimension_filter.targets)
        source_ids = edges.select(col("from_id").alias("id"))
        lookup = restrict_lookup(lookup, {dimension: source_ids})
        metadata[f"{profiles_dir}/mappings/{dimension}.csv"] = edges
        if dimension_filter.records is not None:
            records = dimension_filter.records.join(source_ids, "id", "semi")
            metadata[f"{profiles_dir}/dimensions/{dimension}.csv"] = records

    renamed = project_columns(profiles, profiles.columns, renames)
    facts = {
        f"{profiles_dir}/{SERIES_TABLE}.parquet": restrict_series(renamed, lookup),
        f"{profiles_dir}/{LOOKUP_TABLE}.parquet": lookup.drop(FACTOR),
        f"{capacities_dir}/capacities.parquet": capacity_from_lookup(lookup),
    }
    written = write_tables(facts | metadata, overwrite)
    return ProfilesAndCapacities(*(written[path] for path in facts))


def subset_records(
    records: DataFrame, selection: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Filter records to the selected ids. Dimensions not in `selection` are left unfiltered."""
    return records.filter(_is_selected("dimension", "id", selection))


def subset_edges(edges: DataFrame, selection: Mapping[str, Sequence[str]]) -> DataFrame:
    """Drop edges with an unselected or null endpoint in any dimension listed in `selection`."""
    conditions = (
        _is_selected(f"{side}_dimension", f"{side}_id", selection)
        for side in ("from", "to")
    )
    return edges.filter(all_of(conditions))


def _is_selected(
    dimension_col: str, id_col: str, selection: Mapping[str, Sequence[str]]
) -> Column:
    return all_of(
        (col(dimension_col) != name) | col(id_col).isin(list(ids))
        for name, ids in selection.items()
    )


def subset_dataset(source: Source, selection: Selection) -> Dataset:
    """Filter a dataset to rows that map to the selected project ids; drop unreferenced series."""
    dataset = push_down_selection(source, selection)
    if dataset.lookup is None:
        return dataset
    return replace(dataset, data=restrict_series(dataset.data, dataset.lookup))
