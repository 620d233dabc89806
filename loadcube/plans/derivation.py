"""Saving a query's result as a dataset that later queries can use as a source.

The dataset directory contains `data.parquet`, `dimensions.parquet` with the referenced dimension
records, and the dataset spec in `dataset.json`. The spec is written last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from loadcube import filesystem
from loadcube.model import Dataset
from loadcube.operators.frames import union_labelled
from loadcube.operators.records import distinct_ids
from loadcube.sources.datasets import DatasetSpec, TableFile, open_dataset, read_spec
from loadcube.sources.readers import Format
from loadcube.sources.writers import Table, write_tables_staged
from loadcube.timeaxis import TimeAxis


def derive_dataset(
    cube: DataFrame,
    time_axis: TimeAxis,
    records: Mapping[str, DataFrame],
    store_dir: str,
    name: str,
    overwrite: bool = False,
    series: DataFrame | None = None,
) -> None:
    """Write a stacked cube to `store_dir/name`, along with the dimension `records` it references.

    The data is partitioned by `model_year`, if present. An id without a record gets one with the id
    as its name. Ids are read from the written cube, unless `series`, a smaller DataFrame with the
    same ids, is given.
    """
    dataset_dir = f"{store_dir}/{name}"
    table = TableFile("data.parquet", Format.PARQUET, cube.schema.toNullable().toDDL())
    data_path = f"{dataset_dir}/{table.path}"
    records_path = f"{dataset_dir}/dimensions.parquet"
    pending_tables = {
        data_path: Table(cube, partition_by=sorted({"model_year"} & set(cube.columns)))
    }
    if series is None:
        series = write_tables_staged(pending_tables, overwrite)[data_path]
        pending_tables = {}

    records_by_column = {column: df.drop("dimension") for column, df in records.items()}
    all_records = union_labelled(records_by_column, "dimension").distinct()
    used_records = distinct_ids(series, list(records)).join(
        all_records, ["dimension", "id"], "left"
    )
    output_records = used_records.withColumn("name", coalesce("name", "id")).drop(
        "row_count"
    )
    pending_tables[records_path] = Table(output_records, partition_by=["dimension"])
    write_tables_staged(pending_tables, overwrite)

    spark = cube.sparkSession
    spec_path = f"{dataset_dir}/dataset.json"
    if overwrite:
        filesystem.move_to_backup(spark, spec_path)
    filesystem.write_text(spark, spec_path, DatasetSpec(table, time_axis).to_json())


def open_derived_dataset(spark: SparkSession, store_dir: str, name: str) -> Dataset:
    """Open a dataset that `derive_dataset` saved, in this session or an earlier one."""
    return open_dataset(spark, read_spec(spark, f"{store_dir}/{name}/dataset.json"))
