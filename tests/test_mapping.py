"""Tests for dimension mappings, unit conversion, lookups and mapping graph traversal."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, least, lit, timestamp_seconds

from loadcube.model import MappingType
from loadcube.operators import lookup, mapping, mapping_graph, records, units
from tests.helpers import sort_expected_rows, get_physical_plan, rows

EDGES_SCHEMA = "from_id string, to_id string, from_fraction double"


@pytest.fixture
def facts(frame):
    data = [("a", 1.0), ("b", 10.0), ("gone", 100.0), ("stray", 1000.0), (None, 5.0)]
    return frame("place string, value double", *data)


@pytest.fixture
def edges(frame):
    return frame(
        EDGES_SCHEMA,
        ("a", "x", None),
        ("b", "x", 0.25),
        ("b", "x", 0.25),
        ("gone", None, 1.0),
    )


def test_map_dimension_sums_duplicate_edges_and_drops_unmapped_ids(facts, edges):
    assert rows(mapping.map_dimension(facts, "place", edges)) == [("x", 6.0)]


@pytest.mark.parametrize("kind", MappingType)
def test_only_aggregating_mapping_types_shuffle(facts, edges, kind):
    mapped = mapping.map_dimension(facts, "place", edges, kind)
    assert ("hashpartitioning" in get_physical_plan(mapped)) == kind.startswith(
        "many_to_"
    )


def test_strict_mapping_allows_exclusions_and_rejects_unmatched_ids(facts, edges):
    matched_df = facts.filter(col("place") != "stray")
    assert rows(mapping.map_dimension(matched_df, "place", edges, strict=True)) == [
        ("x", 6.0)
    ]
    with pytest.raises(PySparkException, match="does not cover the id stray"):
        mapping.map_dimension(facts.dropna(), "place", edges, strict=True).collect()
    with pytest.raises(PySparkException, match="does not cover the id null"):
        mapping.map_dimension(
            facts.filter("value = 5"), "place", edges, strict=True
        ).collect()


def test_composed_mapping_matches_chained_mappings(frame, facts, edges):
    chain = [edges, frame(EDGES_SCHEMA, ("x", "p", 0.5), ("x", "q", 3.0))]
    composed = mapping.compose_mappings(chain)
    assert ("b", "q", 1.5, 2) in rows(composed)
    assert rows(mapping.map_dimension(facts, "place", composed)) == [
        ("p", 3.0),
        ("q", 18.0),
    ]
    chained_result = mapping.map_to_project(facts, {"place": chain}, ["place"])
    assert rows(chained_result) == [("p", 3.0), ("q", 18.0)]


def test_map_replicate_ignores_weights_and_duplicate_edges(frame, edges):
    replicated = mapping.map_replicate(
        frame("region string, rate double", ("x", 0.02)), "region", "place", [edges]
    )
    assert rows(replicated, "place", "rate") == [("a", 0.02), ("b", 0.02)]


def test_disaggregation_preserves_totals_and_ignores_non_positive_weights(frame):
    totals = frame("state string, value double", ("s", 8.0), ("t", 5.0))
    data = [
        ("a", "s", 1.0),
        ("b", "s", 3.0),
        ("c", "s", -4.0),
        ("d", "t", 0.0),
        ("e", None, 1.0),
    ]
    disaggregated = mapping.map_disaggregate(
        totals, "state", frame("place string, state string, weight double", *data)
    )
    assert rows(disaggregated, "place", "share", "value") == [
        ("a", 0.25, 2.0),
        ("b", 0.75, 6.0),
    ]


def test_metric_units_are_converted_before_aggregation(frame):
    source_units = frame(
        "id string, unit string", ("a", "kWh"), ("a", "kWh"), ("b", "MWh"), ("c", "kw")
    )
    metric_mapping = frame(
        "from_id string, to_id string", ("a", "all"), ("b", "all"), ("c", "all")
    )
    chain = units.with_unit_conversion(
        [metric_mapping], source_units, frame("id string, unit string", ("all", "MWh"))
    )
    values = frame("metric string, value double", ("a", 500.0), ("b", 2.0), ("c", 7.0))
    assert rows(mapping.map_to_project(values, {"metric": chain}, ["metric"])) == [
        ("all", 2.5)
    ]


def test_composite_ids_round_trip(frame):
    dimensions = {
        "size": frame("id string", ("S",), ("S",), ("",)),
        "body": frame("id string", ("van",)),
    }
    composite = records.cross_dimensions(dimensions)
    assert rows(composite) == [("+van", "", "van"), ("S+van", "S", "van")]
    assert rows(
        records.split_composite_id(composite.select("id"), "id", list(dimensions))
    ) == rows(composite)


def test_unmatched_lookup_rows_are_kept_only_with_keep_empty(frame):
    series_df = frame("id long, v double", (1, 1.0), (1, 1.0), (9, 9.0))
    lookup_df = frame("id long, place string", (1, "a"), (2, "b"), (None, "c"))
    matched_rows = [("a", 1.0), ("a", 1.0)]
    assert rows(lookup.join_lookup(series_df, lookup_df), "place", "v") == matched_rows
    with_unmatched = lookup.join_lookup(series_df, lookup_df, keep_empty=True)
    assert rows(with_unmatched, "place", "v") == [
        *matched_rows,
        ("b", None),
        ("c", None),
    ]


def test_hot_key_in_both_tables_does_not_cause_join_explosion(
    spark, without_broadcasts
):
    n = col("id")
    hot_key = least(n + 1, lit(1)).alias("id")
    series_df = spark.range(300_000).select(
        hot_key, timestamp_seconds(n % 3 * 3600).alias("ts"), lit(0.5).alias("v")
    )
    lookup_df = spark.range(300_000).select(
        hot_key, (n % 20).cast("string").alias("place")
    )
    totals = lookup.apply_scaling_factor(series_df, lookup_df, ["place", "ts"], ["v"])
    assert rows(totals.groupBy("v").count()) == [(0.5 * 100_000 * 15_000, 60)]


def test_series_ids_are_rehashed_on_collision(frame, monkeypatch):
    original_hash = lookup.tuple_hash
    monkeypatch.setattr(
        lookup,
        "tuple_hash",
        lambda columns, seed: original_hash(columns, seed) * min(seed, 1),
    )
    long_df = frame(
        "place string, metric string, value double", ("a", "m", 1.0), (None, "m", 2.0)
    )
    series_df, lookup_df = lookup.split_series(long_df, ["place"], [], ["m"])
    assert rows(lookup_df.join(series_df, "id"), "place", "m") == [
        (None, 2.0),
        ("a", 1.0),
    ]


def compute_closure_bfs(weighted_edges):
    """Run a breadth-first search from each node, summing shortest-path counts and weights."""
    for start in {source for source, _, _ in weighted_edges}:
        visited, frontier, hops = {start}, {start: (1, 1.0)}, 0
        while frontier:
            hops, next_frontier = hops + 1, defaultdict(lambda: (0, 0.0))
            for source, target, weight in weighted_edges:
                if source in frontier and target not in visited:
                    (paths, total), (source_paths, source_weight) = (
                        next_frontier[target],
                        frontier[source],
                    )
                    next_frontier[target] = (
                        paths + source_paths,
                        total + source_weight * weight,
                    )
            frontier = dict(next_frontier)
            visited |= set(frontier)
            yield from (
                (*start, *end, hops, *frontier[end])
                for end in frontier
                if end[0] != start[0]
            )


def test_mapping_closure_matches_bfs_on_deep_cyclic_graph(frame):
    rng = random.Random(1)
    nodes = [(rng.choice("pqr"), str(n)) for n in range(40)]
    node_pairs = [
        *zip(nodes, nodes[1:]),
        *(rng.choices(nodes[:12], k=2) for _ in range(30)),
    ]
    weighted_edges = [
        (source, target, rng.choice([0.5, 1.0, 2.0])) for source, target in node_pairs
    ]
    schema = "from_dimension string, from_id string, to_dimension string, to_id string"
    edges_df = frame(
        f"{schema}, from_fraction double",
        *[(*a, *b, weight) for a, b, weight in weighted_edges],
    )
    expected = sort_expected_rows(compute_closure_bfs(weighted_edges))
    assert max(row[4] for row in expected) > 25
    assert rows(mapping_graph.mapping_closure(edges_df)) == expected


def test_connected_zones_match_naive_union_find_on_deep_graph(frame):
    rng = random.Random(2)
    areas = [f"z{n}" for n in rng.sample(range(1000), 150)]
    adjacent_pairs = [
        *zip(areas[:90], areas[1:91]),
        *(rng.choices(areas[91:], k=2) for _ in range(40)),
    ]
    county_edges = [
        (f"c{n}", area) for n, pair in enumerate(adjacent_pairs) for area in pair
    ]
    zone_by_area = {area: area for area in areas}
    for pair in adjacent_pairs:
        min_zone, max_zone = sorted(zone_by_area[area] for area in pair)
        zone_by_area = {
            area: min_zone if zone == max_zone else zone
            for area, zone in zone_by_area.items()
        }
    edges_df = frame(
        "from_id string, to_id string", *county_edges, ("c0", None), ("lone", None)
    )
    expected = sort_expected_rows(
        {(county, area, zone_by_area[area]) for county, area in county_edges}
    )
    assert rows(mapping_graph.connected_zones(edges_df)) == expected
