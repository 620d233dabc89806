"""Tests that upserting changes into series uses bounded task memory regardless of table size."""

import json

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, timestamp_seconds

from loadcube.operators import joins
from loadcube.plans.uploads import merge_series
from loadcube.workspace import stage
from tests.helpers import rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")


def hours(range_df, value):
    ts = timestamp_seconds(col("id") % 168 * 3600)
    return range_df.select(
        expr("id div 168 AS id"), ts.alias("ts"), lit(value).alias("v")
    )


def test_task_memory_does_not_grow_with_stored_row_count(spark, event_log):
    changes_df = stage(hours(spark.range(0, 1000, 10), 2.0))
    (log_path,) = [
        path for path in event_log.iterdir() if not path.name.startswith(".")
    ]
    flush_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty

    def measure_peak_memory(num_rows):
        flush_events()
        with log_path.open("rb") as events:
            events.seek(log_path.stat().st_size)
            merged_df = merge_series(
                hours(spark.range(num_rows, numPartitions=4), 1.0), changes_df
            )
            counts = rows(merged_df.groupBy("origin", "v").count())
            flush_events()
            tasks = [
                json.loads(line)
                for line in events
                if b"SparkListenerTaskEnd" in line[:40]
            ]
        assert counts == [("kept", 1.0, num_rows - 100), ("updated", 2.0, 100)]
        return max(task["Task Metrics"]["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(2_000_000) - measure_peak_memory(100_000) < 4 << 20


@pytest.mark.parametrize("copies", [0, 20_000])
def test_large_change_set_increases_partition_count(spark, monkeypatch, copies):
    monkeypatch.setattr(joins, "KEYS_PER_TASK", 250)
    duplicates_df = spark.range(copies).select((col("id") % 2 * 7999).alias("id"))
    series_df = hours(spark.range(8000).union(duplicates_df), 1.0)
    merged_df = merge_series(series_df, stage(hours(spark.range(6000, 9000), 2.0)))
    unchanged_count = 6000 + copies // 2
    expected = [
        ("inserted", 2.0, 1000),
        ("kept", 1.0, unchanged_count),
        ("updated", 2.0, 2000),
    ]
    assert rows(merged_df.groupBy("origin", "v").count()) == expected
    assert (
        merged_df.filter("origin = 'kept'")
        .select(spark_partition_id())
        .distinct()
        .count()
        == 12
    )
