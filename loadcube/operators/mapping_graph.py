"""Transitive closure and connected components of mappings, each in about log(depth) passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from loadcube.functions.columns import any_of
from loadcube.operators.frames import keep_min_by, sum_by
from loadcube.operators.graph import connected_components
from loadcube.operators.mapping import edge_weight, valid_edges
from loadcube.workspace import stage

SOURCE_KEY = ("from_dimension", "from_id")
TARGET_KEY = ("to_dimension", "to_id")
VIA_KEY = ("_via_dimension", "_via_id")


def mapping_closure(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure from each record to records in other dimensions.

    `edges` must include `from_dimension` and `to_dimension`. `hops` is the shortest path length,
    `paths` counts the paths of that length, and `from_fraction` sums their weights. Longer paths
    are ignored, so cycles are safe.

    Most records, such as those of the finest geography, have no incoming edges. They can only
    start a path, so they are excluded from the search and joined to its result once.
    """
    direct_paths = edges.filter(col("to_id").isNotNull()).select(
        *SOURCE_KEY,
        *TARGET_KEY,
        lit(1).alias("hops"),
        lit(1).cast("long").alias("paths"),
        edge_weight(edges).alias("from_fraction"),
    )
    inner_paths = direct_paths.join(
        direct_paths.select(*TARGET_KEY).distinct().toDF(*SOURCE_KEY),
        list(SOURCE_KEY),
        "semi",
    )

    # Path doubling: a shortest path of n+1 to 2n hops is an n-hop path plus one of at most n hops.
    closure = stage(_merge_shortest_paths(inner_paths))
    max_hops = 1
    while not (frontier := closure.filter(col("hops") == max_hops)).isEmpty():
        closure = stage(
            _merge_shortest_paths(closure.unionByName(_join_paths(frontier, closure)))
        )
        max_hops = 2 * max_hops

    all_paths = direct_paths.unionByName(_join_paths(direct_paths, closure))
    return _merge_shortest_paths(
        all_paths.filter(col("from_dimension") != col("to_dimension"))
    )


def _join_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    head_df = prefixes.withColumnsRenamed(dict(zip(TARGET_KEY, VIA_KEY))).alias("head")
    tail_df = suffixes.withColumnsRenamed(dict(zip(SOURCE_KEY, VIA_KEY))).alias("tail")
    return head_df.join(tail_df, list(VIA_KEY)).select(
        *SOURCE_KEY,
        *TARGET_KEY,
        (col("head.hops") + col("tail.hops")).alias("hops"),
        (col("head.paths") * col("tail.paths")).alias("paths"),
        (col("head.from_fraction") * col("tail.from_fraction")).alias("from_fraction"),
    )


def _merge_shortest_paths(paths: DataFrame) -> DataFrame:
    """Aggregate the shortest paths between each pair of distinct records."""
    endpoint_keys = [*SOURCE_KEY, *TARGET_KEY]
    not_self_loop = any_of(
        col(src) != col(dst) for src, dst in zip(SOURCE_KEY, TARGET_KEY)
    )
    totals_df = sum_by(
        paths.filter(not_self_loop),
        [*endpoint_keys, "hops"],
        ["paths", "from_fraction"],
    )
    return keep_min_by(totals_df, endpoint_keys, ["hops"])


def connected_zones(edges: DataFrame) -> DataFrame:
    """Label each (`from_id`, `to_id`) pair of a mapping with its connected component as `zone`.

    A zone is the smallest region made up of both whole sources and whole targets, so totals by
    zone need no weights. Each zone is identified by its minimum target id.
    """
    distinct_edges = valid_edges(edges).select("from_id", "to_id").distinct()
    min_targets_df = distinct_edges.groupBy("from_id").agg(F.min("to_id").alias("low"))
    pairs_df = distinct_edges.join(min_targets_df, "from_id").select(
        col("to_id").alias("high"), "low"
    )
    components_df = connected_components(pairs_df).toDF("to_id", "zone")
    joined_df = distinct_edges.join(components_df, "to_id", "left")
    return joined_df.select("from_id", "to_id", coalesce("zone", "to_id").alias("zone"))
