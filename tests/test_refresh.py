"""Tests for the correctness and shuffle volume of incremental cube refreshes."""

import json
import math

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds

from loadcube.operators.frames import sum_by
from loadcube.operators.lookup import series_factors
from loadcube.plans.refresh import refresh_cells
from loadcube.workspace import stage
from tests.helpers import sort_expected_rows, rows

HOURLY_SCHEMA = "id long, ts timestamp, value double"
CELLS_SCHEMA = "geography string, ts timestamp, value double"
SERIES, WEEK, PLACES = 1000, 168, 10


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture
def refresh_week(spark, event_log):
    """Return a function that updates every nth hourly value in a week of data from 1 to 2.

    The function returns the increase in the total and the number of rows shuffled.
    """
    (log_path,) = [
        path for path in event_log.iterdir() if not path.name.startswith(".")
    ]
    flush_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty

    def make_hourly_df(step, value):
        ts = timestamp_seconds(col("id") % WEEK * 3600).alias("ts")
        range_df = spark.range(0, SERIES * WEEK, step, numPartitions=4)
        return stage(
            range_df.select(expr(f"id div {WEEK} AS id"), ts, value.alias("value"))
        )

    def run_refresh(nth):
        series_df = make_hourly_df(1, lit(1.0))
        changes_df = make_hourly_df(nth, lit(2.0))
        lookup_df = spark.range(SERIES).withColumn(
            "geography", (col("id") % PLACES).cast("string")
        )
        stored_df = stage(sum_by(series_df.join(lookup_df, "id"), ["geography", "ts"]))
        factors = series_factors(lookup_df, ["geography"])
        flush_events()
        with log_path.open("rb") as events:
            events.seek(log_path.stat().st_size)
            cells = rows(
                refresh_cells(stored_df, series_df, changes_df, factors, ["geography"])
            )
            flush_events()
            tasks = [
                json.loads(line)
                for line in events
                if b"SparkListenerTaskEnd" in line[:40]
            ]
        shuffle_metrics = [
            task["Task Metrics"]["Shuffle Write Metrics"] for task in tasks
        ]
        total_delta = sum(value - previous for *_, value, previous, _ in cells)
        return total_delta, sum(
            metrics["Shuffle Records Written"] for metrics in shuffle_metrics
        )

    return run_refresh


def test_widespread_changes_shuffle_fewer_rows_than_are_stored(
    refresh_week, without_broadcasts
):
    total_delta, shuffled_rows = refresh_week(nth=25)
    assert total_delta == SERIES * WEEK / 25
    assert shuffled_rows < SERIES * WEEK / 2


def test_single_change_does_not_shuffle_other_days_or_geographies(refresh_week):
    total_delta, shuffled_rows = refresh_week(nth=SERIES * WEEK)
    assert total_delta == 1
    assert shuffled_rows < 5 * SERIES / PLACES


def test_refresh_handles_nulls_duplicates_and_subhourly_timestamps(frame, either_join):
    last_hour = "2012-06-01 23:00"
    half_past = "2012-06-01 23:30"
    next_day = "2012-06-02 00:00"
    prior_hour = "2012-06-01 22:00"
    pre_epoch = "1969-12-31 22:30"
    lookup_rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, None),
        (3, "b"),
        (4, "b"),
        (None, "a"),
    ]
    factors = series_factors(
        frame("id long, geography string", *lookup_rows), ["geography"]
    )
    series_df = frame(
        HOURLY_SCHEMA,
        *[
            (1, last_hour, 1.0),
            (1, last_hour, 1.0),
            (1, last_hour, None),
            (1, half_past, 10.0),
            (1, prior_hour, 5.0),
        ],
        *[(2, last_hour, math.nan), (2, half_past, 100.0), (2, next_day, math.inf)],
        *[
            (3, last_hour, 7.0),
            (3, last_hour, 7.0),
            (3, pre_epoch, 2.0),
            (3, None, 4.0),
            (None, last_hour, 9.0),
        ],
    )
    changes_df = frame(
        HOURLY_SCHEMA,
        *[
            (1, half_past, 20.0),
            (2, last_hour, 3.0),
            (3, last_hour, None),
            (4, pre_epoch, 6.0),
            (4, next_day, 8.0),
        ],
        *[(1, None, 9.0), (None, prior_hour, 9.0), (5, prior_hour, 9.0)],
    )
    unchanged = [
        ("a", prior_hour, 10.0),
        ("a", next_day, math.inf),
        (None, half_past, 100.0),
        ("b", None, 4.0),
    ]
    updated = [
        ("a", last_hour, 7.0, None),
        ("a", half_past, 140.0, 120.0),
        (None, last_hour, 3.0, None),
        ("b", last_hour, None, 14.0),
        ("b", pre_epoch, 8.0, 2.0),
    ]
    stored_df = frame(
        CELLS_SCHEMA,
        *unchanged,
        *[(geo, ts, previous) for geo, ts, _, previous in updated],
    )
    expected = [
        *[(geo, ts, value, value, "kept") for geo, ts, value in unchanged],
        *[(*cell, "revised") for cell in updated],
        ("b", next_day, 8.0, None, "added"),
    ]
    assert rows(
        refresh_cells(stored_df, series_df, changes_df, factors, ["geography"])
    ) == sort_expected_rows(expected)


def test_refresh_handles_empty_changes_or_empty_series(frame, either_join):
    ts = "2012-06-01 00:00"
    factors = series_factors(
        frame("id long, geography string", (1, "a")), ["geography"]
    )
    single_row_df = frame(HOURLY_SCHEMA, (1, ts, 2.0))
    empty_df = frame(HOURLY_SCHEMA)
    unchanged_df = refresh_cells(
        frame(CELLS_SCHEMA, ("a", ts, 2.0)),
        single_row_df,
        empty_df,
        factors,
        ["geography"],
    )
    assert rows(unchanged_df) == [("a", ts, 2.0, 2.0, "kept")]
    inserted_df = refresh_cells(
        frame(CELLS_SCHEMA), empty_df, single_row_df, factors, ["geography"]
    )
    assert rows(inserted_df) == [("a", ts, 2.0, None, "added")]
