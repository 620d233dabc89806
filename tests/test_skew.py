"""Tests that hot keys and join fan-out do not cause partition skew."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from loadcube.model import MappingType
from loadcube.operators import mapping
from loadcube.operators.graph import connected_components
from loadcube.operators.lookup import map_lookup
from loadcube.operators.ordering import aggregate_preceding_rows
from loadcube.operators.records import dimension_product
from loadcube.quality.associations import expected_associations
from loadcube.workspace import stage, get_parallelism
from tests.helpers import sort_expected_rows, rows

EDGES_SCHEMA = "from_id string, to_id string"


@pytest.fixture(params=["broadcast", "shuffled"], autouse=True)
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


def assert_balanced_partitions(df, total_rows):
    partition_sizes = [
        count for (count,) in rows(df.groupBy(spark_partition_id()).count(), "count")
    ]
    assert sum(partition_sizes) == total_rows
    assert max(partition_sizes) <= 2 * total_rows / get_parallelism(df.sparkSession)


def places(spark, num_rows):
    return stage(
        spark.range(num_rows, numPartitions=1).select(col("id").cast("string"))
    )


@pytest.mark.parametrize("strict", [False, True])
def test_one_to_one_mapping_of_hot_key_avoids_skew(spark, frame, strict):
    scenario = when(col("id") % 3 == 0, "a").otherwise("b").alias("scenario")
    facts_df = spark.range(40_000).select("id", scenario, lit(1.0).alias("value"))
    edges_df = frame(EDGES_SCHEMA, ("a", "x"), ("b", "y"))
    mapped_df = mapping.map_dimension(
        facts_df, "scenario", edges_df, MappingType.ONE_TO_ONE, strict=strict
    )
    assert_balanced_partitions(mapped_df, 40_000)


def test_high_fan_out_replication_avoids_skew(spark, frame):
    edges_df = places(spark, 5000).select(
        col("id").alias("from_id"), lit("d").alias("to_id")
    )
    rates_df = frame("division string, rate int", *[("d", n) for n in range(20)])
    assert_balanced_partitions(
        mapping.map_replicate(rates_df, "division", "tract", [edges_df]), 100_000
    )


@pytest.mark.parametrize("expand", [dimension_product, expected_associations])
def test_cartesian_product_of_dimensions_avoids_skew(spark, expand):
    assert_balanced_partitions(
        expand({"a": places(spark, 5000), "b": places(spark, 20)}), 100_000
    )


def test_map_lookup_with_hot_key_avoids_skew(spark, frame):
    lookup_df = spark.range(200_000).withColumn(
        "subsector", expr("if(id % 3 = 0, 'a', 'b')")
    )
    edges_df = frame(EDGES_SCHEMA, ("a", "x"), ("b", "y"))
    assert_balanced_partitions(
        map_lookup(lookup_df, {"subsector": [edges_df]}), 200_000
    )


def test_map_lookup_aggregates_duplicate_rows(frame):
    lookup_df = frame("id long, geography string", (1, "a"), (1, "a"))
    assert rows(
        map_lookup(lookup_df, {"geography": [frame(EDGES_SCHEMA, ("a", "x"))]})
    ) == [(1, "x", 2.0)]


def test_running_totals_for_hot_key_span_partitions(frame):
    rng = random.Random(0)
    prior_values = defaultdict(list)
    expected = []
    data = [
        (rng.choice(["hot", "hot", "hot", None, "z"]), n, n % 7) for n in range(600)
    ]
    for key, position, value in data:
        expected.append(
            (
                key,
                position,
                value,
                sum(prior_values[key]) if prior_values[key] else None,
            )
        )
        prior_values[key].append(value)
    df = frame("key string, turn int, value long", *data).repartition(3)
    totals_df = aggregate_preceding_rows(df, ["key"], ["turn"], F.sum, "value", "sum")
    assert rows(totals_df) == sort_expected_rows(expected)


def test_connected_components_labels_hub_neighbours_with_min_node_id(frame):
    edges_df = frame(
        "high long, low long", *[(n, 5) for n in range(6, 3000)], (5, 3), (3, 1), (4, 2)
    )
    expected = [(3, 1), (4, 2), *[(n, 1) for n in range(5, 3000)]]
    assert rows(connected_components(edges_df)) == expected
