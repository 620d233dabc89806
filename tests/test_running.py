"""Tests for the CLI and the shared checkpoint directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from loadcube import cli, workspace
from loadcube.project.tables import SCHEMAS
from loadcube.queries import discover_queries
from loadcube.sources.datasets import DatasetSpec, TableFile
from loadcube.sources.readers import Format
from loadcube.timeaxis import TimeInvariant


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )


def test_run_writes_to_specified_output_paths(spark, tiny_dir, tmp_path):
    output_args = [
        "--output-dir",
        str(tmp_path),
        "--result",
        str(tmp_path / "report"),
        "--format",
        "csv",
    ]
    cli.main(["run", "ingest_uploads", "--data", tiny_dir, *output_args])
    assert {path.name for path in tmp_path.iterdir()} == {
        "accepted.parquet",
        "quarantine.parquet",
        "report",
    }


def test_run_passes_parameters_to_query(spark, tiny_dir, tmp_path):
    options = [
        "--parameters",
        '{"policy": "keep"}',
        "--result",
        str(tmp_path / "hours"),
    ]
    cli.main(["run", "adjust_leap_day", "--data", tiny_dir, *options])
    assert max(pq.read_table(tmp_path / "hours")["hour_of_year"].to_pylist()) == 8783


def test_load_prints_dataset_in_long_format(spark, tmp_path, capsys):
    (tmp_path / "rates.csv").write_text("geography,heat\n06073,0.25\n")
    table_file = TableFile(
        str(tmp_path / "rates.csv"), Format.CSV, "geography string, heat double"
    )
    (tmp_path / "rates.json").write_text(
        DatasetSpec(table_file, TimeInvariant(), metrics=["heat"]).to_json()
    )
    cli.main(["load", str(tmp_path / "rates.json")])
    assert "|06073|heat|0.25|" in capsys.readouterr().out.replace(" ", "")


def test_stream_processes_available_input_files(frame, tiny_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    series_df = frame(SCHEMAS["load_series"], (1, "2012-10-29 06:00", 1.0, 1.0, 1.0))
    pq.write_table(series_df.toArrow(), tmp_path / "inbox" / "first.parquet")
    path_args = [f"--{name}={tmp_path / name}" for name in ("inbox", "store", "result")]
    cli.main(["stream", "series_coverage", "--data", tiny_dir, *path_args])
    assert pq.read_table(tmp_path / "result")["hours_seen"].to_pylist() == [1]


def test_stage_writes_to_checkpoint_dir(spark):
    (path,) = workspace.stage(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
