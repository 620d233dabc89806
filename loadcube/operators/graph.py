"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, when

from loadcube.operators.frames import union_all
from loadcube.operators.joins import join_salted
from loadcube.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (high, low) edges linking each non-root node to the minimum node of its component.

    Alternates the large-star and small-star steps from Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    edges = stage(
        edges.filter(col("high") != col("low")).select("high", "low").distinct()
    )
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its neighbourhood minimum, salting to handle skew."""
    joined_df = join_salted(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(_min_neighbours(edges, "high"), "high")
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints_df = union_all(
        edges.select(
            col(endpoint).alias("node"), lit(endpoint == "high").alias("points")
        )
        for endpoint in ("high", "low")
    )
    has_extra_edges = (bool_or("points") & (count("*") > 1)).alias("tangled")
    return endpoints_df.groupBy("node").agg(has_extra_edges).filter("tangled").isEmpty()
