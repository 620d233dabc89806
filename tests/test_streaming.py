"""Streaming tests for late data, duplicate rows, and exactly-once recovery after a failure."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadcube.project.tables import SCHEMAS
from loadcube.streaming import jobs
from loadcube.streaming.arrivals import process_available_batches, read_parquet_stream
from loadcube.streaming.upserts import UpsertTable
from loadcube.timeaxis import IntervalLabel, TimeGrid
from tests.helpers import rows

SERIES_SCHEMA = "id long, ts timestamp, v double"
THREE_HOUR_GRID = TimeGrid(
    "2012-01-01 01:00", "2012-01-01 03:00", "UTC", IntervalLabel.ENDING
)


def hour(n: int) -> str:
    return f"2012-01-01 {n:02d}:00"


class StreamInputDirectory:
    """Input directory for a test stream that reads one Parquet file per micro-batch."""

    def __init__(self, frame, base_dir, schema):
        self.frame = frame
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.store = str(base_dir / "store")
        self.folder.mkdir()
        self.stream = read_parquet_stream(
            frame(schema).sparkSession, str(self.folder), schema, 1
        )

    def deliver(self, *records):
        path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(self.frame(self.schema, *records).toArrow(), path)
        return path


def test_upsert_keeps_latest_row_across_compactions_and_replays(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], merge_every=2)
    schema = "key string, n int"
    assert rows(table.read(frame(schema).schema)) == []
    for batch_id, row in enumerate([("a", 9), ("b", 8), ("a", 7), (None, 6)]):
        table.upsert(frame(schema, row), batch_id)
    table.upsert(frame(schema, ("a", 99)), 3)
    (tmp_path / "000000000004-since-000000000000-ab").mkdir()
    assert rows(table.read()) == [(None, 6), ("a", 7), ("b", 8)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 2


def test_small_batches_do_not_rewrite_large_table(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], merge_every=3)
    table.upsert(spark.range(100_000).selectExpr("id", "xxhash64(id) AS n"), 0)
    for batch_id in range(1, 13):
        table.upsert(frame("id long, n long", (batch_id % 5, batch_id)), batch_id)
    assert rows(table.read().filter("id < 5")) == [
        (0, 10),
        (1, 11),
        (2, 12),
        (3, 8),
        (4, 9),
    ]
    assert spark.read.parquet(f"{tmp_path}/*").count() < 100_100
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) <= 5


def test_streaming_totals_accumulate_across_compactions(spark, frame, tmp_path):
    source = StreamInputDirectory(frame, tmp_path, "key string, n long")
    for n in (1, 2, 4, 8):
        source.deliver(("a", n), ("b", None))
    table = UpsertTable(
        spark, f"{source.store}/totals", ["key"], totals=["n"], merge_every=2
    )
    process_available_batches(source.stream, table.upsert, source.store)
    assert rows(table.read()) == [("a", 15), ("b", None)]


@pytest.mark.parametrize("written_before_the_stop", [False, True])
def test_totals_recover_from_mid_batch_failure(
    frame, tmp_path, monkeypatch, written_before_the_stop
):
    source = StreamInputDirectory(
        frame, tmp_path, "sample long, place string, value double"
    )
    mappings = {
        "place": [frame("from_id string, to_id string", ("a", "x"), ("b", "x"))]
    }
    original_upsert = UpsertTable.upsert

    def fail_on_second_batch(table, changes_df, batch_id):
        if batch_id == 0 or written_before_the_stop:
            original_upsert(table, changes_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    source.deliver((1, "a", 1.0), (2, "b", None))
    source.deliver((1, "a", 1.0), (1, "a", 2.0), (2, "b", None))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "upsert", fail_on_second_batch)
        jobs.track_mapped_totals(source.stream, mappings, ["place"], source.store)
    source.deliver((1, "a", 2.0), (3, "b", 4.0))
    totals_df = jobs.track_mapped_totals(
        source.stream, mappings, ["place"], source.store
    )
    assert rows(totals_df) == [("x", 7.0, 4)]


def test_out_of_order_upload_does_not_overwrite_newer_record(spark, frame, tmp_path):
    def make_row(file_name, received_at, value):
        return (
            file_name,
            1,
            received_at,
            1,
            "2012-01-01 02:00:00",
            *[None] * 4,
            value,
            None,
            None,
        )

    source = StreamInputDirectory(frame, tmp_path, SCHEMAS["load_uploads"])
    source.deliver(make_row("new", hour(9), "2"), make_row("bad", hour(10), "n/a"))
    jobs.track_uploads(source.stream, ["bld_cooling"], THREE_HOUR_GRID, source.store)
    source.deliver(make_row("old", hour(8), "1"), make_row("bad", hour(10), "n/a"))
    latest_df = jobs.track_uploads(
        source.stream, ["bld_cooling"], THREE_HOUR_GRID, source.store
    )
    assert rows(latest_df) == [(1, hour(2), hour(9), "new", 1, 2.0)]
    quarantine_df = UpsertTable(
        spark, f"{source.store}/quarantine", ["file_name", "line_no"]
    ).read()
    assert rows(quarantine_df, "bld_cooling", "status") == [("n/a", "bad_value")]


def test_late_row_fills_coverage_gap_despite_old_file_mtime(frame, tmp_path):
    source = StreamInputDirectory(frame, tmp_path, SERIES_SCHEMA)
    source.deliver((1, hour(1), 1.0), (1, hour(3), None))
    coverage_df = jobs.track_coverage(source.stream, THREE_HOUR_GRID, source.store)
    assert rows(coverage_df) == [(1, 2, 0, 0, hour(1), False)]
    os.utime(source.deliver((1, hour(2), 1.0), (2, hour(4), 1.0)), (10**9, 10**9))
    coverage_df = jobs.track_coverage(source.stream, THREE_HOUR_GRID, source.store)
    assert rows(coverage_df) == [(1, 3, 0, 0, hour(3), True), (2, 0, 0, 1, None, False)]


def test_late_correction_lowers_daily_peak_after_failure_recovery(
    frame, tmp_path, monkeypatch
):
    source = StreamInputDirectory(frame, tmp_path, SERIES_SCHEMA)
    lookup = frame("id long, geography string", (1, "a"))

    def run_daily_peaks():
        return rows(
            jobs.track_daily_peaks(
                source.stream, lookup, [], ["v"], THREE_HOUR_GRID, source.store
            )
        )

    def fail_between_table_writes(table, batch_id):
        raise RuntimeError("stopped")

    source.deliver((1, hour(1), 5.0), (1, hour(2), 3.0))
    assert run_daily_peaks() == [("a", "2012-01-01", 2, 8.0, 5.0, hour(0))]
    source.deliver((1, hour(1), -4.0), (1, hour(3), None))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "keys_changed_by", fail_between_table_writes)
        run_daily_peaks()
    assert run_daily_peaks() == [("a", "2012-01-01", 3, 4.0, 3.0, hour(1))]
