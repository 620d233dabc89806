"""Map facts from one dimension's records to another's using weighted edges.

Each input row produces one output row per matching edge with a non-null target. The output has the
target id and the value multiplied by the edge's fraction. Duplicate edges each contribute, and
stored fractions are never normalized.

Each step of a chain is a separate join against a stored table of known size, so Spark can
broadcast small edge tables and shuffle large ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, lit, raise_error

from loadcube.functions.columns import named
from loadcube.model import Chain, Ids, MappingType
from loadcube.operators.frames import (
    expand_over,
    scale,
    repartition_for_explode,
    sum_by,
)
from loadcube.operators.joins import join_salted
from loadcube.operators.summation import WEIGHT, sum_relabelled
from loadcube.workspace import stage


def edge_weight(edges: DataFrame) -> Column:
    """Return each edge's fraction, defaulting to 1 if null or missing."""
    if "from_fraction" not in edges.columns:
        return lit(1.0)
    return coalesce("from_fraction", lit(1.0))


def valid_edges(edges: DataFrame) -> DataFrame:
    """Return `from_id`, `to_id` and a non-null `from_fraction` for edges with a non-null target."""
    return edges.filter(col("to_id").isNotNull()).select(
        "from_id", "to_id", edge_weight(edges).alias("from_fraction")
    )


def apply_mapping_chain(
    df: DataFrame,
    dimension: str,
    chain: Chain,
    values: Sequence[str] = ("value",),
    salted: bool = False,
) -> DataFrame:
    """Map one dimension through a chain without aggregating, dropping excluded and unmapped ids.

    Use `salted` for unaggregated facts, where a single id may account for most of the rows.
    """
    for edges in chain:
        step_df = valid_edges(edges).toDF(dimension, "_to", "_weight")
        joined_df = (
            join_salted(df, step_df, [dimension])
            if salted
            else df.join(step_df, dimension)
        )
        mapped_df = scale(joined_df, col("_weight"), values).withColumn(
            dimension, col("_to")
        )
        df = mapped_df.select(*map(named, df.columns))
    return df


def apply_mapping_chains(
    df: DataFrame,
    mappings: Mapping[str, Chain],
    values: Sequence[str] = ("value",),
    salted: bool = False,
) -> DataFrame:
    """Map several dimensions without aggregating. Weights are multiplied across dimensions."""
    for dimension, chain in mappings.items():
        df = apply_mapping_chain(df, dimension, chain, values, salted)
    return df


def map_to_project(
    df: DataFrame,
    mappings: Mapping[str, Chain],
    keys: Sequence[str],
    values: Sequence[str] = ("value",),
    tallies: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Map several dimensions of a large fact table and sum by `keys`.

    The `tallies` columns are also summed over the mapped rows, but unweighted. Passing the `order`
    of a downstream sort may avoid its shuffle.
    """
    source_keys = list(dict.fromkeys([*keys, *mappings]))
    sum_columns = [*values, *tallies]
    # Pre-aggregation is only worth its shuffle if it packs hourly rows or eliminates columns.
    is_reducible = "ts" in keys or not set(df.columns) <= {*source_keys, *sum_columns}
    if not (is_reducible and any(mappings.values())):
        return sum_by(
            apply_mapping_chains(df, mappings, values, salted=True), keys, sum_columns
        )

    def relabel(reduced_df: DataFrame) -> DataFrame:
        return apply_mapping_chains(
            reduced_df.withColumn(WEIGHT, lit(1.0)), mappings, [WEIGHT]
        )

    return sum_relabelled(df, source_keys, relabel, keys, values, tallies, order)


def require_covered(df: DataFrame, dimension: str, edges: DataFrame) -> DataFrame:
    """Return the same rows with a check that fails the job on ids neither mapped nor excluded."""
    covered_ids_df = (
        edges.select("from_id", "from_id").toDF(dimension, "_covered").distinct()
    )
    message = format_string(
        f"the mapping of {dimension} does not cover the id %s", dimension
    )
    joined_df = join_salted(df, covered_ids_df, [dimension], "left")
    # Embed the check in the id column so that later filters on it cannot be pushed below the check.
    validated_id = coalesce("_covered", raise_error(message))
    return joined_df.withColumn(dimension, validated_id).select(*map(named, df.columns))


def map_dimension(
    df: DataFrame,
    dimension: str,
    edges: DataFrame,
    mapping_type: MappingType = MappingType.MANY_TO_ONE_AGGREGATION,
    values: Sequence[str] = ("value",),
    strict: bool = False,
) -> DataFrame:
    """Map one dimension of a cube, treating every column except `values` as a key.

    Mapping types that cannot merge records skip the aggregation shuffle; the others sum rows with
    the same mapped keys. With `strict`, an unmapped id raises instead of being silently dropped.
    """
    if strict:
        df = require_covered(df, dimension, edges)
    if not mapping_type.merges:
        return apply_mapping_chain(df, dimension, [edges], values, salted=True)
    keys = [name for name in df.columns if name not in values]
    return map_to_project(df, {dimension: [edges]}, keys, values)


def map_single_record(
    df: DataFrame,
    dimension: str,
    record_id: str,
    chain: Chain,
    values: Sequence[str] = ("value",),
) -> DataFrame:
    """Add a dimension omitted from storage by mapping its only record.

    Joining on a constant would cause a nested loop join, so the record's distinct targets are
    resolved first. Output keys stay unique, so a cube needs no re-aggregation.
    """
    edges = compose_mappings(chain).filter(col("from_id") == record_id)
    targets_df = edges.select("to_id", "from_fraction").toDF(dimension, WEIGHT)
    return scale(expand_over(df, targets_df), col(WEIGHT), values).drop(WEIGHT)


def _paths(chain: Chain) -> DataFrame:
    return apply_mapping_chain(
        valid_edges(chain[0]), "to_id", chain[1:], ["from_fraction"]
    )


def compose_mappings(chain: Chain) -> DataFrame:
    """Compose a chain into one equivalent mapping, with the number of `paths` per edge."""
    paths = _paths(chain)
    return paths.groupBy("from_id", "to_id").agg(
        F.sum("from_fraction").alias("from_fraction"), count("*").alias("paths")
    )


def reachable_pairs(chain: Chain) -> DataFrame:
    """Return the distinct (`from_id`, `to_id`) pairs connected by a chain, without weights."""
    return _paths(chain).select("from_id", "to_id").distinct()


def reversed_mapping(chain: Chain) -> DataFrame:
    """Return unweighted edges from each final target of a chain back to its source records."""
    return reachable_pairs(chain).toDF("to_id", "from_id")


def restrict_targets(chain: Chain, targets: Ids) -> list[DataFrame]:
    """Filter a chain's final targets to the listed ids or to the records of one dimension.

    Use this to map a dataset to a specific base dimension when a project has several of the same
    type, such as energy, capacity and profile metrics.
    """
    *prefix, last = chain
    if isinstance(targets, DataFrame):
        return [
            *prefix,
            last.join(targets.select(col("id").alias("to_id")), "to_id", "semi"),
        ]
    return [*prefix, last.filter(col("to_id").isin(list(targets)))]


def mapping_preimage(chain: Chain, targets: Ids) -> DataFrame:
    """Return each distinct source `id` that maps to any of `targets`, regardless of weight."""
    return (
        _paths(restrict_targets(chain, targets))
        .select(col("from_id").alias("id"))
        .distinct()
    )


def map_replicate(df: DataFrame, parent: str, child: str, chain: Chain) -> DataFrame:
    """Replicate each row for every record that maps to its `parent`, adding that id as `child`.

    This applies a mapping in reverse, for values such as rates that are neither split nor summed.
    Weights are ignored, and multiple paths between the same records produce a single copy.
    """
    children_df = stage(reachable_pairs(chain).toDF(child, parent))
    return join_salted(repartition_for_explode(children_df), stage(df), [parent])


def map_disaggregate(totals: DataFrame, parent: str, weights: DataFrame) -> DataFrame:
    """Allocate each `value` to the children of its `parent` in proportion to their weights.

    `weights` has one row per child, with its parent and `weight`. Only children with a positive
    weight get a `share`, and a parent with none produces no rows. Weights are summed with a groupBy
    rather than a window, so a parent with many children is not processed by a single task.
    """
    children_df = stage(weights.filter(col(parent).isNotNull() & (col("weight") > 0)))
    parents_df = children_df.groupBy(parent).agg(
        F.sum("weight").alias("_parent_weight")
    )
    joined_df = join_salted(
        repartition_for_explode(children_df),
        stage(totals.join(parents_df, parent)),
        [parent],
    )
    shares_df = joined_df.withColumn("share", col("weight") / col("_parent_weight"))
    return scale(shares_df, col("share")).drop("weight", "_parent_weight")
