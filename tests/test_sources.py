"""Tests for table readers and writers, metadata files, dataset specs and table versioning."""

import math
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, raise_error, when

from loadcube.sources import metadata, readers, versions, writers
from loadcube.sources.datasets import DatasetSpec, TableFile, load_dataset, open_dataset
from loadcube.sources.readers import Format
from loadcube.timeaxis import Annual, IntervalLabel, RepresentativeWeek, TimeGrid
from tests.helpers import rows

# Synthetic strings that break naive CSV handling.
EDGE_CASE_STRINGS = [
    "007",
    " x ",
    "",
    None,
    'a,"b"',
    "\\",
    "a\r\nb",
    "a\nb",
    "a\rb",
    "#c",
    "é",
    "null",
]
TWO_HOUR_GRID = TimeGrid(
    "2012-01-01 01:00", "2012-01-01 02:00", "Etc/GMT+5", IntervalLabel.ENDING
)


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.mark.parametrize("file_format", Format)
def test_values_round_trip_in_every_format(frame, tmp_path, file_format):
    numbers = [0.1 + 0.2, 1e-300, -math.inf, None]
    data = [
        (
            text,
            numbers[n % 4],
            "2012-11-04 06:00:00.000123",
            "2012-10-07 02:15:00.000001",
            2**62 + n,
        )
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = frame(
        "text string, v double, ts timestamp, wall timestamp_ntz, id long", *data
    )
    written_df = writers.write_table(df, str(tmp_path / "table"), file_format)
    assert written_df.orderBy("id").toArrow().to_pylist() == df.toArrow().to_pylist()


def test_csv_schema_is_applied_by_column_name(spark, tmp_path):
    path = write(tmp_path / "t.csv", "\ufeffweight,extra,id\r\n0.5,x,06073\r\n,y,00001")
    typed_df = readers.scan_csv_typed(spark, path, "id string, weight double")
    assert rows(typed_df) == [("00001", None), ("06073", 0.5)]
    assert dict(readers.scan_csv_inferred(spark, path).dtypes)["id"] == "int"
    with pytest.raises(ValueError, match=r"lacks the columns \['name'\]"):
        readers.scan_csv_typed(spark, path, "id string, name string")


def test_csv_part_files_with_inconsistent_column_order_raise(spark, tmp_path):
    write(tmp_path / "a.csv", "x,y\n1,2\n")
    write(tmp_path / "b.csv", "y,x\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        readers.scan_csv_typed(spark, str(tmp_path), "x int, y int").collect()


def test_partition_values_preserve_leading_zeros(spark, frame, tmp_path):
    path = str(tmp_path / "table")
    df = frame("n int, geography string", (1, "06073"))
    writers.write_parquet(df, path, partition_by=["geography"])
    typed_df = readers.scan_parquet_typed(spark, path, "geography string, n double")
    assert rows(typed_df) == [("06073", 1.0)] and dict(typed_df.dtypes)["n"] == "double"


def test_missing_source_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        readers.scan_parquet_recursive(spark, str(tmp_path / "absent"))


def test_replacing_output_requires_overwrite_flag(frame, tmp_path):
    path = str(tmp_path / "table")
    original_df = writers.write_parquet(frame("n int", (1,)), path)
    with pytest.raises(FileExistsError):
        writers.write_parquet(frame("n int", (2,)), path)
    with pytest.raises(ValueError, match="is an input"):
        writers.write_parquet(original_df, path, overwrite=True)
    assert rows(original_df) == [(1,)]
    assert rows(writers.write_parquet(frame("n int", (2,)), path, overwrite=True)) == [
        (2,)
    ]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert rows(readers.scan_parquet(original_df.sparkSession, str(backup_dir))) == [
        (1,)
    ]
    assert rows(
        readers.scan_parquet_recursive(original_df.sparkSession, str(tmp_path))
    ) == [(2,)]


def test_overwrite_rejects_non_table_directory(frame, tmp_path):
    notes_path = write(tmp_path / "notes.txt", "keep me")
    with pytest.raises(FileExistsError, match="no part of a table"):
        writers.write_csv(frame("n int", (1,)), str(tmp_path), overwrite=True)
    assert Path(notes_path).read_text() == "keep me"


def test_series_is_not_written_if_lookup_already_exists(frame, tmp_path):
    df = frame("id int", (1,))
    writers.write_parquet(df, str(tmp_path / "load_lookup.parquet"))
    with pytest.raises(FileExistsError):
        writers.write_series_and_lookup(df, df, str(tmp_path))
    assert not (tmp_path / "load_series.parquet").exists()


def test_compaction_allocates_files_by_partition_size(spark, tmp_path):
    df = spark.range(20_000).withColumn(
        "kind", when(col("id") < 50, "few").otherwise("many")
    )
    written_df = writers.write_compacted(
        df, str(tmp_path / "t"), 3, partition_by=["kind"]
    )
    file_counts = [
        len(list(tmp_path.glob(f"t/kind={kind}/*.snappy.parquet")))
        for kind in ("few", "many")
    ]
    assert file_counts == [1, 3] and written_df.count() == 20_000
    assert len(writers.write_compacted(df, str(tmp_path / "flat"), 2).inputFiles()) == 2


def test_dimension_files_require_only_id_and_name_columns(spark, tmp_path):
    write(
        tmp_path / "county.csv",
        '\ufeffname,state,id\r\n" A,\r\n""B"" ",CY,03902\r\nC,,03904',
    )
    write(tmp_path / "span" / "part-0.csv", "id,name\n2013_2050,All\n2013_2050,All\n")
    write(tmp_path / "a b+c [1].csv", "id,name,other\nx,X,ignored\n")
    write(tmp_path / "readme.txt", "This is no table.")
    assert rows(metadata.load_dimension_files(spark, str(tmp_path), ["state"])) == [
        ("a b+c [1]", "x", "X", None, 1),
        ("county", "03902", ' A,\r\n"B" ', "CY", 1),
        ("county", "03904", "C", None, 1),
        ("span", "2013_2050", "All", None, 2),
    ]
    write(tmp_path / "nameless.csv", "id\n1\n")
    with pytest.raises(ValueError, match="nameless.csv lacks"):
        metadata.load_dimension_files(spark, str(tmp_path), [])


def test_mapping_files_support_any_column_order(spark, tmp_path):
    write(tmp_path / "plain.csv", "from_id,to_id\r\n01,\r\n")
    write(tmp_path / "middle.csv", "from_id,from_fraction,to_id\n01,0.5,2020\n01,,2030")
    assert rows(metadata.load_mapping_files(spark, str(tmp_path))) == [
        ("middle", "01", "2020", 0.5, False),
        ("middle", "01", "2030", 1.0, False),
        ("plain", "01", None, 1.0, True),
    ]
    write(tmp_path / "worded.csv", "from_id,to_id,from_fraction\na,b,half\n")
    with pytest.raises(PySparkException, match="worded has the fraction 'half'"):
        metadata.load_mapping_files(spark, str(tmp_path)).collect()


def test_association_tables_round_trip(spark, frame, tmp_path):
    dimensions = ["geography", "sector"]
    patterns_df = frame(
        "geography string, sector string", (" ", None), ("01", "com"), (None, "res")
    )
    metadata.write_associations(patterns_df, dimensions, str(tmp_path / "csv"))
    writers.write_parquet(
        frame("sector string", ("res",)), str(tmp_path / "more.parquet")
    )
    single_csv_path = write(tmp_path / "single.csv", "sector,geography\ncom,01\n")
    paths = [str(tmp_path / "csv"), str(tmp_path / "more.parquet"), single_csv_path]
    assert rows(metadata.scan_associations(spark, paths, dimensions)) == [
        ("geography", " ", None, 1),
        ("geography__sector", "01", "com", 2),
        ("sector", None, "res", 2),
    ]
    with pytest.raises(FileExistsError):
        metadata.write_associations(patterns_df, dimensions, str(tmp_path / "csv"))
    with pytest.raises(ValueError, match="no dimensions"):
        metadata.scan_associations(spark, [single_csv_path], ["sector"])


def test_all_layouts_load_identical_rows(spark, frame, tmp_path):
    stacked_rows = [
        ("06073", "cool", "2012-01-01 06:00", 3.0),
        ("06073", "fans", "2012-01-01 06:00", None),
    ]
    schema = "geography string, metric string, ts timestamp, value double"
    writers.write_parquet(frame(schema, *stacked_rows), str(tmp_path / "one.parquet"))
    lookup_file = TableFile(
        write(
            tmp_path / "lookup.json",
            '{"scaling_factor": 2, "geography": "06073", "id": 1}\n',
        ),
        Format.JSON_LINES,
        "id long, geography string, scaling_factor double",
    )
    timestamp_file = TableFile(
        write(
            tmp_path / "instants.csv",
            "fans,cool,timestamp,id\n,1.5,2012-01-01 01:00:00-05:00,1\n",
        ),
        Format.CSV,
        "id long, timestamp timestamp, cool double, fans double",
        renames={"timestamp": "ts"},
    )
    date_parts_file = TableFile(
        write(
            tmp_path / "parts.csv",
            "id,year,month,day,hour,cool,fans\n1,2012,1,1,1,1.5,\n",
        ),
        Format.CSV,
        "id long, year int, month int, day int, hour int, cool double, fans double",
    )
    trivial_dims = {"scenario": "baseline"}
    specs = [
        DatasetSpec(
            TableFile(str(tmp_path / "one.parquet"), Format.PARQUET, schema),
            TWO_HOUR_GRID,
            trivial=trivial_dims,
        ),
        DatasetSpec(
            timestamp_file, TWO_HOUR_GRID, lookup_file, ["cool", "fans"], trivial_dims
        ),
        DatasetSpec(
            date_parts_file, TWO_HOUR_GRID, lookup_file, ["cool", "fans"], trivial_dims
        ),
    ]
    for spec in specs:
        assert rows(load_dataset(spark, spec)) == [
            (*row[:2], "baseline", *row[2:]) for row in stacked_rows
        ]


@pytest.mark.parametrize(
    "time",
    [TWO_HOUR_GRID, Annual(additive=False), RepresentativeWeek(IntervalLabel.ENDING)],
)
def test_dataset_spec_json_round_trip(time):
    table_file = TableFile("somewhere", Format.CSV, "id long, v double", {"v": "w"})
    spec = DatasetSpec(table_file, time, table_file, ["w"], {"sector": "res"})
    assert DatasetSpec.from_json(spec.to_json()) == spec


def test_failed_write_leaves_previous_version_readable(spark, frame, tmp_path):
    root = str(tmp_path)
    assert versions.read_latest(spark, root) is None
    versions.write_version(frame("n int", (1,)), root)
    with pytest.raises(PySparkException, match="stopped"):
        versions.write_version(
            spark.range(1).select(raise_error("stopped").cast("int").alias("n")), root
        )
    assert rows(versions.read_latest(spark, root)) == [(1,)]
    versions.write_version(frame("n int", (2,)), root)
    assert rows(versions.read_latest(spark, root)) == [(2,)]


def test_versions_are_readable_with_success_markers_disabled(spark, frame, tmp_path):
    config_key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(config_key, "false")
    try:
        versions.write_version(frame("n int", (1,)), str(tmp_path))
    finally:
        spark.conf.unset(config_key)
    assert rows(versions.read_latest(spark, str(tmp_path))) == [(1,)]


def test_materialize_reuses_committed_version_unless_refreshed(spark, frame, tmp_path):
    build_calls = []

    def build():
        build_calls.append(True)
        return frame("n int", (len(build_calls),))

    # Simulate partial output from an interrupted run.
    write(tmp_path / "kept" / "v000001" / "part-0.parquet", "half a file")
    assert rows(versions.materialize(spark, str(tmp_path), "kept", build)) == [(1,)]
    assert rows(versions.materialize(spark, str(tmp_path), "kept", build)) == [(1,)]
    versions.materialize(spark, str(tmp_path), "kept", build, refresh=True)
    assert rows(spark.table("kept")) == [(2,)]


def test_failed_overwrite_preserves_series_and_lookup(spark, frame, tmp_path):
    original_df = frame("id long", (1,))
    writers.write_series_and_lookup(original_df, original_df, str(tmp_path))
    failing_df = spark.range(9).filter(assert_true(col("id") < 5).isNull())
    with pytest.raises(Exception, match="is not true"):
        writers.write_series_and_lookup(
            frame("id long", (2,)), failing_df, str(tmp_path), overwrite=True
        )
    assert [rows(spark.read.parquet(str(path))) for path in tmp_path.iterdir()] == [
        [(1,)]
    ] * 2


def test_empty_strings_round_trip_in_partition_column(spark, frame, tmp_path):
    df = frame(
        "kind string, n int", ("", 1), (None, 2), ('""', 3), ('"', 4), ('"a"', 5)
    )
    path = str(tmp_path / "table")
    assert rows(writers.write_compacted(df, path, 1, partition_by=["kind"])) == rows(df)
    assert rows(readers.scan_parquet_typed(spark, path, df.schema)) == rows(df)


def test_single_file_partitions_are_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(8000).withColumn("kind", col("id") % 4)
    written_df = writers.write_compacted(
        df, str(tmp_path / "t"), 1, partition_by=["kind"]
    )
    assert len(written_df.inputFiles()) == 4
    assert len({Path(path).name.split("-")[1] for path in written_df.inputFiles()}) >= 3


def test_overwriting_associations_removes_stale_tables(frame, tmp_path):
    schema = "sector string, metric string"
    output_dir = tmp_path / "gaps"
    for pattern in [("com", None), (None, "fans")]:
        metadata.write_associations(
            frame(schema, pattern), ["sector", "metric"], str(output_dir), True
        )
    assert [path.name for path in output_dir.iterdir()] == ["metric.csv"]


@pytest.mark.parametrize(
    ("name", "content", "schema", "pattern"),
    [
        ("t.csv", "ts\n2012-11-04 01:00:00\n", "ts timestamp", None),
        ("t.csv", "ts\n2012-11-04T07:00:00Z\n", "ts timestamp", None),
        ("t.csv", "ts\n2012-11-04 01:00:00\n", "ts timestamp_ntz", None),
        ("t.json", '{"ts": "04/11/2012 01:00"}', "ts timestamp", "dd/MM/yyyy HH:mm"),
        (
            "t.csv",
            "year,month,day,hour\n2012,11,4,1",
            "year int,month int,day int,hour int",
            None,
        ),
    ],
)
def test_all_layouts_are_parsed_in_declared_time_zone(
    spark, tmp_path, name, content, schema, pattern
):
    table_file = TableFile(
        write(tmp_path / name, content), name[2:], schema, time_format=pattern
    )
    spec = DatasetSpec(table_file, TimeGrid.of_year(2012, "America/Denver"))
    assert rows(open_dataset(spark, spec).data) == [("2012-11-04 07:00",)]
