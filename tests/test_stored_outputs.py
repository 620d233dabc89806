"""Tests for the persisted outputs and rerun behaviour of the end-to-end jobs."""

import csv
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadcube.model import Source
from loadcube.plans import conversion, extraction
from loadcube.plans.derivation import derive_dataset, open_derived_dataset
from loadcube.plans.harmonize import harmonize
from loadcube.queries.project import jobs as project
from loadcube.queries.storage import jobs as storage
from loadcube.sources.writers import write_parquet
from loadcube.timeaxis import Annual
from tests.helpers import NULL, read_table, rows


def test_to_one_table_joins_lookup_and_unpivots_series(spark, tmp_path):
    (tmp_path / "series.csv").write_text(
        "id,timestamp,cool,heat\n1,2012-01-01T06:00:00Z,2,\n9,2012-01-01T06:00:00Z,3,\n"
    )
    (tmp_path / "lookup.json").write_text(
        '{"id": 1, "geography": "06073"}\n{"id": 2, "geography": "08031"}\n'
    )
    paths = [
        str(tmp_path / name) for name in ("series.csv", "lookup.json", "one.parquet")
    ]
    unpivoted_df = conversion.to_one_table(
        spark, *paths, files=1, time_column="timestamp"
    )
    assert len(unpivoted_df.inputFiles()) == 1
    assert rows(unpivoted_df) == [
        (None, "08031", "cool", None),
        (None, "08031", "heat", None),
        ("2012-01-01 06:00", "06073", "cool", 2.0),
        ("2012-01-01 06:00", "06073", "heat", None),
    ]


def test_to_two_table_assigns_unique_id_per_dimension_tuple(
    spark, awkward_dir, tmp_path
):
    result_df = storage.to_two_table(spark, awkward_dir, str(tmp_path))
    keys = result_df.columns[1:5]
    metrics = result_df.columns[5:]
    sums = (
        read_table(awkward_dir, "home_loads")
        .groupby([*keys, "metric"])
        .value.sum(min_count=1)
    )
    actual = result_df.fillna(NULL).toArrow().to_pandas().set_index(keys).sort_index()
    assert actual.index.tolist() == sums.unstack().index.tolist()
    np.testing.assert_allclose(actual[metrics], sums.unstack()[metrics], atol=1e-11)
    lookup = rows(spark.read.parquet(str(tmp_path / "load_lookup.parquet")))
    ids = {row[0] for row in lookup} - {None}
    dimension_tuples = {row[1:] for row in lookup}
    assert len(ids) == len(dimension_tuples) == len(lookup)


def test_compaction_preserves_rows_and_ignores_non_parquet_files(
    spark, frame, tmp_path
):
    df = frame(
        "kind string, v double", ("007", 1.0), ("007", 1.0), ("a/b", None), (None, 2.0)
    )
    for subdir in ("x/1", "y/2/3"):
        write_parquet(df, str(tmp_path / "in" / subdir))
    (tmp_path / "in" / "x" / "notes.txt").write_text("This is no Parquet file.")
    paths = str(tmp_path / "in"), str(tmp_path / "out")
    assert rows(conversion.compact_dataset(spark, *paths, ["kind"])) == rows(
        df.union(df)
    )
    rerun_df = conversion.compact_dataset(
        spark, *paths, ["kind"], max_files=1, overwrite=True
    )
    assert rows(rerun_df) == rows(df.union(df)) and len(rerun_df.inputFiles()) == 3


def test_extract_overwrites_previous_output(spark, tiny_dir, tmp_path):
    first_run_rows = rows(storage.extract_dataset(spark, tiny_dir, str(tmp_path)))
    assert (
        rows(storage.extract_dataset(spark, tiny_dir, str(tmp_path))) == first_run_rows
    )
    part_file = next((tmp_path / "buildings" / "load_series.csv").glob("part-*"))
    assert part_file.read_text().splitlines()[0] == "id,ts,bld_cooling,bld_fans"
    assert list((tmp_path / "buildings" / "load_lookup.json").glob("part-*.json"))


def test_extract_requires_source_end_time_and_valid_time_zone(
    spark, frame, tiny_dir, tmp_path
):
    ids_df = frame("id string")
    selection = extraction.ExtractSelection(
        ids_df, ids_df, "2012-11-01 00:00:00", "UTC"
    )

    def run_extract(source_dir=tiny_dir, **overrides):
        extraction.extract_dataset(
            spark, "cut", replace(selection, **overrides), source_dir, str(tmp_path)
        )

    with pytest.raises(FileNotFoundError):
        run_extract(str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="no end time"):
        run_extract(end="")
    with pytest.raises(ValueError, match="unsupported time zone"):
        run_extract(zone="Mars/Olympus")
    assert not list(tmp_path.iterdir())


def test_solar_split_writes_related_dimension_records_and_mappings(
    spark, tiny_dir, tmp_path
):
    storage.split_profiles_capacities(spark, tiny_dir, str(tmp_path))
    profiles_dir = tmp_path / "profiles"
    series = pq.read_table(profiles_dir / "load_series.parquet")
    assert series.column_names == ["id", "ts", "pv_profile"]
    assert (
        "scaling_factor"
        not in pq.read_table(profiles_dir / "load_lookup.parquet").column_names
    )
    reader = spark.read.options(header=True, escape='"', multiLine=True)
    tracts_df = reader.csv(str(profiles_dir / "dimensions/geography.csv"))
    assert set(rows(tracts_df, "county")) == {("03902",)}
    assert set(
        rows(reader.csv(str(profiles_dir / "mappings/model_year.csv")), "to_id")
    ) == {("2030",)}
    with pytest.raises(FileExistsError):
        storage.split_profiles_capacities(spark, tiny_dir, str(tmp_path))


def test_subset_project_prunes_unused_value_columns(spark, tiny_dir, tmp_path):
    storage.subset_project(
        spark, tiny_dir, str(tmp_path), selection={"end_use": ["heat_gas", "ev_slow"]}
    )
    series = pq.read_table(tmp_path / "load_series.parquet")
    assert series.column_names == ["id", "ts", "bld_heating"]
    weeks = pq.read_table(tmp_path / "charging_weeks.parquet")
    assert weeks.column_names[6:] == ["ev_home", "ev_work"]
    assert len(list(tmp_path.iterdir())) == 7


def test_upsert_series_rerun_leaves_values_unchanged(spark, tiny_dir, tmp_path):
    first_run_df = storage.upsert_series(spark, tiny_dir, str(tmp_path))
    rerun_df = storage.upsert_series(spark, tiny_dir, str(tmp_path))
    assert rows(rerun_df.drop("origin")) == rows(first_run_df.drop("origin"))
    assert set(rows(rerun_df, "origin")) == {("kept",), ("updated",)}
    statuses = set(
        pq.read_table(tmp_path / "quarantine" / "v000002")["status"].to_pylist()
    )
    assert statuses and "ok" not in statuses


def test_reports_reuse_materialized_table_without_source_dataset(
    spark, tiny_dir, tmp_path
):
    expected = rows(storage.materialize_mapped_dataset(spark, tiny_dir, str(tmp_path)))
    assert (
        rows(storage.materialize_mapped_dataset(spark, "absent", str(tmp_path)))
        == expected
    )


def test_dataset_query_output_is_globally_sorted(spark, small_dir, tmp_path):
    project.dataset_query_own_geography(spark, small_dir, str(tmp_path))
    part_files = sorted((tmp_path / "table.parquet").glob("part-*"))
    keys = ["scenario", "geography", "subsector", "metric", "ts", "model_year"]
    actual = pa.concat_tables(
        pq.read_table(part_file, columns=keys) for part_file in part_files
    )
    assert len(part_files) > 1
    assert actual == actual.sort_by(
        [(key, "ascending") for key in keys], null_placement="at_start"
    )


def test_report_output_is_sorted_by_position(spark, small_dir, tmp_path):
    project.project_query_report(spark, small_dir, str(tmp_path))
    positions = []
    for part_file in sorted((tmp_path / "report.csv").glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            positions += [int(row["position"]) for row in csv.DictReader(csv_file)]
    assert positions and positions == list(range(1, len(positions) + 1))


def test_derived_dataset_can_be_used_as_query_source(spark, frame, tmp_path):
    df = frame(
        "geography string, time_year int, value double",
        ("01", 2020, 1.0),
        ("new", 2020, 2.0),
    )
    geo_df = frame(
        "id string, name string", ("01", "One"), ("01", "One"), ("02", "Unused")
    )
    geo_df = geo_df.selectExpr("'county' AS dimension", "*")
    derive_dataset(
        df.limit(1), Annual(), {"geography": geo_df}, str(tmp_path), "yearly"
    )
    derive_dataset(
        df, Annual(), {"geography": geo_df}, str(tmp_path), "yearly", overwrite=True
    )
    dataset = open_derived_dataset(spark, str(tmp_path), "yearly")
    assert rows(harmonize(Source(dataset), keep=["time_year"])) == [(2020, 3.0)]
    dimensions_df = spark.read.parquet(str(tmp_path / "yearly" / "dimensions.parquet"))
    assert rows(dimensions_df) == [
        ("01", "One", "geography"),
        ("new", "new", "geography"),
    ]
