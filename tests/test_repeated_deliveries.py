"""Tests that redelivered rows are deduplicated without keeping per-row state."""

import math
import random

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from loadcube.streaming import jobs
from loadcube.streaming.arrivals import read_parquet_stream
from loadcube.streaming.repeats import deduplicate_batch
from loadcube.streaming.upserts import AppendTable
from tests.helpers import sort_expected_rows, rows

FACTS_SCHEMA = "sample long, place string, kind string, ts timestamp, value double"


def test_store_uses_only_a_few_bytes_per_row(spark, frame, tmp_path):
    facts_df = spark.range(168_000, numPartitions=2).select(
        expr("id div 168 AS sample"),
        lit("a").alias("place"),
        timestamp_seconds(col("id") % 168 * 3600).alias("ts"),
        lit(1.0).alias("value"),
    )
    input_dir = str(tmp_path / "inbox")
    store_dir = tmp_path / "store"
    facts_df.write.parquet(input_dir)
    mappings = {"place": [frame("from_id string, to_id string", ("a", "x"))]}
    stream_df = read_parquet_stream(spark, input_dir, facts_df.schema, 1)
    totals_df = jobs.track_mapped_totals(stream_df, mappings, ["place"], str(store_dir))
    assert rows(totals_df) == [("x", 168_000.0, 168_000)]
    assert (
        sum(path.stat().st_size for path in store_dir.rglob("*") if path.is_file())
        < 4 * 168_000
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_deduplicates_rows_across_batches(request, spark, frame, tmp_path, shuffled):
    if shuffled:
        request.getfixturevalue("without_broadcasts")
    timestamps = [
        None,
        "1969-12-31 23:00",
        "1970-01-01 00:00",
        "1970-01-01 00:30",
        "1970-01-03 15:00",
    ]
    column_values = [
        [None, 1, 2],
        [None, "a"],
        [None, "a"],
        timestamps,
        [None, 1.0, 2.0],
    ]
    rng, seen = random.Random(0), set()
    for batch_id, size in enumerate([50, 0, 50]):
        batch_rows = [tuple(map(rng.choice, column_values)) for _ in range(size)]
        deduplicated_df = deduplicate_batch(
            spark, str(tmp_path), frame(FACTS_SCHEMA, *batch_rows), batch_id
        )
        assert rows(deduplicated_df) == sort_expected_rows(set(batch_rows) - seen)
        seen.update(batch_rows)


def test_deduplicates_signed_zeros_and_nans(spark, frame, tmp_path):
    deduplicate_batch(
        spark, str(tmp_path), frame("value double", (0.0,), (math.nan,)), 0
    )
    next_batch_df = frame("value double", (-0.0,), (math.nan,), (1.0,))
    assert rows(deduplicate_batch(spark, str(tmp_path), next_batch_df, 1)) == [(1.0,)]


def test_deduplicates_high_cardinality_ids(spark, tmp_path):
    deduplicate_batch(spark, str(tmp_path), spark.range(0, 4000, 2), 0)
    deduplicated_df = deduplicate_batch(
        spark, str(tmp_path), spark.range(1000, 3001), 1
    )
    assert rows(deduplicated_df) == [(n,) for n in range(1001, 3000, 2)]


def test_compaction_preserves_batch_membership(spark, frame, tmp_path):
    table = AppendTable(spark, str(tmp_path), ["n"], merge_every=2)
    for batch_id in (0, 1, 2, 2):
        table.upsert(frame("n int", (7,)), batch_id)
    earlier_df, latest_df = table.split_at(2)
    assert (rows(earlier_df), rows(latest_df)) == ([(7,), (7,)], [(7,)])
    with pytest.raises(FileNotFoundError, match="lacks batch 3"):
        table.upsert(frame("n int", (7,)), 4)
