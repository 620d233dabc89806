"""Queries that sample the home dataset and train models on load shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loadcube.analysis import classification, clustering, sampling
from loadcube.project.datasets import BUILDING_METRICS, PROJECT_ZONE
from loadcube.project.tables import ProjectTables
from loadcube.sources.writers import write_parquet
from loadcube.workspace import resolve_output_folder


def sample_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Write a 10% sample of homes stratified by geography, and estimate each stratum's total."""
    homes_df = ProjectTables(spark, data_dir)["home_loads"]
    sample_df = sampling.sample_dataset(
        homes_df, ["geography"], "sample_id", one_in=10, seed=seed
    )
    written_df = write_parquet(
        sample_df,
        f"{resolve_output_folder(spark, output_dir)}/sample.parquet",
        overwrite,
    )
    estimates_df = sampling.estimate_totals(written_df, ["geography"], "sample_id")
    return estimates_df.withColumnsRenamed(
        {"units": "sample_ids", "estimate": "estimated_kwh"}
    )


def cluster_load_shapes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Group home samples into five clusters by daily plug load profile and write the centroids."""
    homes_df = ProjectTables(spark, data_dir)["home_loads"]
    profiles_df = clustering.compute_daily_profiles(
        homes_df, "sample_id", used=col("metric") == "el_plug"
    )
    assignments_df, centroids_df = clustering.cluster_profiles(
        profiles_df, clusters=5, seed=seed
    )
    write_parquet(
        centroids_df,
        f"{resolve_output_folder(spark, output_dir)}/mean_shapes.parquet",
        overwrite,
    )
    return assignments_df.select("sample_id", "peak_hour", "cluster", "distance")


def infer_building_type(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Predict the building type of each series from its load shape.

    Labelled IDs divisible by five are held out from training to measure accuracy.
    """
    tables = ProjectTables(spark, data_dir)
    features_df = classification.shape_features(
        tables["load_series"], BUILDING_METRICS, PROJECT_ZONE
    )
    building_types_df = tables.records("building_type")
    labels_df = classification.series_labels(
        tables["load_lookup"], "subsector", building_types_df
    )
    return classification.infer_labels(
        features_df, labels_df, held_out=col("id") % 5 == 0, seed=seed
    )
