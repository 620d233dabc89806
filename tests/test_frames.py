"""Tests for generic DataFrame operators, including code paths used only for large inputs."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_micros, when

from loadcube.operators import frames, joins, layout, ordering
from loadcube.operators.filters import (
    filter_dimensions,
    filter_record_ids,
    filter_time_range,
)
from loadcube.operators.summation import WEIGHT, sum_relabelled
from loadcube.project.tables import ProjectTables
from loadcube.workspace import stage
from tests.helpers import sort_expected_rows, get_physical_plan, rows


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_expand_over_returns_cross_product_without_nested_loop(
    frame, monkeypatch, block_bytes
):
    monkeypatch.setattr(frames, "BLOCK_BYTES", block_bytes)
    records = [("007", 0.1), ('"q"\n', 1e-300), ("é", None), ("é", None), (None, -2.0)]
    expanded = frames.expand_over(
        frame("n int", (1,), (2,)), frame("id string, w double", *records)
    )
    assert rows(expanded) == sort_expected_rows(
        (n, *record) for n in (1, 2) for record in records
    )
    assert "NestedLoop" not in get_physical_plan(
        expanded
    ) and "Cartesian" not in get_physical_plan(expanded)


def test_expand_over_preserves_microseconds(spark, frame):
    timestamps = spark.range(1000).select(timestamp_micros("id").alias("ts"))
    assert rows(frames.expand_over(frame("n int", (1,)), timestamps), "ts") == rows(
        timestamps
    )


def test_dataframe_without_input_files_is_not_assumed_broadcastable(spark):
    assert not joins.fits_broadcast(spark.range(10**11))


def test_expand_over_empty_records_returns_no_rows(frame):
    assert rows(frames.expand_over(frame("n int", (1,)), frame("id string"))) == []


def test_global_sum_returns_a_row_only_for_non_empty_input(frame):
    assert rows(frames.sum_by(frame("value double"), [])) == []
    assert rows(frames.sum_by(frame("value double", (None,)), [])) == [(None,)]


@pytest.mark.parametrize("value_count", [1, 4, 30])
def test_packed_sums_match_row_by_row_sums(frame, value_count):
    rng = random.Random(value_count)
    value_columns = [f"v.{index}" for index in range(value_count)]
    facts = [
        (
            rng.choice("abc"),
            datetime(1970, 1, 1, tzinfo=UTC)
            + timedelta(
                hours=rng.randint(-40, 40),
                microseconds=rng.choice([0, 0, 1, 18 * 10**8]),
            ),
            1,
            *[rng.choice([None, 0.0, 0.5, -3.0]) for _ in value_columns],
        )
        for _ in range(400)
    ]
    facts.append(("a", None, 1, *[1.0] * value_count))
    edges = [("a", "x", 0.5), ("a", "x", 0.25), ("a", "y", 2.0), ("b", "x", 0.0)]
    groups = defaultdict(list)
    for place, ts, _, *values in facts:
        for target, weight in [edge[1:] for edge in edges if edge[0] == place]:
            groups[target, ts].append(
                [None if value is None else value * weight for value in values]
            )

    def sum_non_null(values):
        non_null = [value for value in values if value is not None]
        return sum(non_null) if non_null else None

    value_schema = ", ".join(f"`{name}` double" for name in value_columns)
    weights = frame(f"place string, target string, {WEIGHT} double", *edges)
    summed = sum_relabelled(
        frame(f"place string, ts timestamp, n int, {value_schema}", *facts),
        ["place", "ts"],
        lambda df: df.join(weights, "place"),
        ["target", "ts"],
        value_columns,
        tallies=["n"],
    )
    expected = [
        (*key, *map(sum_non_null, zip(*group)), len(group))
        for key, group in groups.items()
    ]
    assert rows(summed) == sort_expected_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, frame, without_broadcasts, how):
    n = col("id")
    key = when(n % 3 == 0, 7).when(n % 3 == 1, n).when(n % 2 == 0, 8)
    facts = spark.range(3000, numPartitions=8).select(key.alias("key"))
    lookup = frame(
        "key int, name string", (7, "a"), (7, "b"), (1, "c"), (None, "d"), (-1, "e")
    )
    salted = joins.join_salted(facts, lookup, ["key"], how)
    assert rows(salted) == rows(facts.join(lookup, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, frame, without_broadcasts
):
    duplicates = stage(spark.range(4000, numPartitions=8).select(lit(7).alias("key")))
    joined = joins.join_salted(duplicates, frame("key int", (7,)), ["key"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = rows(joined.groupBy(spark_partition_id()).count(), "count")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        len(partition_sizes) > 1 and sum(count for (count,) in partition_sizes) == 4000
    )


@pytest.mark.parametrize(
    "limit, fits", [("1MB", True), ("1k", True), ("100b", False), ("-1", False)]
)
def test_fits_broadcast_respects_broadcast_threshold(
    spark, without_broadcasts, limit, fits
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert joins.fits_broadcast(stage(spark.range(1, numPartitions=1))) == fits


def test_unpivot_and_pivot_round_trip(frame):
    wide_df = frame(
        "id int, `a.b` double, `c d` double", (1, 1.0, None), (None, 2.0, 3.0)
    )
    long_df = layout.unpivot_metrics(wide_df, ["id"], ["a.b", "c d"])
    assert long_df.count() == 4
    assert rows(
        layout.pivot_dimension(long_df, ["id"], "metric", ["a.b", "c d"])
    ) == rows(wide_df)
    assert rows(layout.unpivot_metrics(wide_df, ["id"], [])) == []


@pytest.mark.parametrize("inline_limit", [1000, 1])
def test_duplicate_filter_ids_do_not_duplicate_rows(frame, monkeypatch, inline_limit):
    monkeypatch.setattr(frames, "MAX_INLINE_ROWS", inline_limit)
    facts = frame("place string", ("01",), ("01",), ("1",), (" 01",), (None,))
    ids = frame("id string", ("01",), ("01",), (None,))
    assert rows(filter_record_ids(facts, "place", ids)) == [("01",), ("01",)]
    assert rows(filter_dimensions(facts, {"place": ["01", "01"]})) == [("01",), ("01",)]
    assert rows(filter_dimensions(facts, {"place": []})) == []


def test_filters_are_pushed_down_to_scan(spark, tiny_dir):
    homes = ProjectTables(spark, tiny_dir)["home_loads"]
    filtered = filter_dimensions(homes, {"metric": ["el_cool", "el_heat"]})
    plan = get_physical_plan(
        filter_time_range(filtered, "Etc/GMT+5", end="2012-11-01 00:00:00").select(
            "value"
        )
    )
    assert "In(metric, [el_cool,el_heat])" in plan and "LessThanOrEqual(ts," in plan
    assert "ReadSchema: struct<metric:string,ts:timestamp,value:double>" in plan


def test_rows_are_numbered_across_partitions(spark):
    row_count = 200_003
    permuted = spark.range(row_count).select((col("id") * 7919 % row_count).alias("n"))
    numbered = ordering.number_rows(permuted, ["n"])
    assert len(numbered.inputFiles()) > 1
    assert rows(numbered.groupBy(col("position") - col("n")).count()) == [
        (1, row_count)
    ]
