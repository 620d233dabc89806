"""Validate mappings against the rules for their type and audit their effect on dataset totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from loadcube.functions.columns import labels_where, explode_labelled_columns
from loadcube.functions.numeric import or_zero
from loadcube.model import MappingType
from loadcube.operators.frames import union_all
from loadcube.operators.mapping import edge_weight

WEIGHT_TOLERANCE = 1e-6


def _differs_from_one(weight: Column) -> Column:
    return F.abs(weight - 1) > WEIGHT_TOLERANCE


def _find_violations(
    df: DataFrame, id_cols: list[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Group by mapping and `id_cols`; return a row per group and aggregate rule that is true."""
    grouped_df = df.groupBy("mapping", *id_cols).agg(
        labels_where(rules).alias("problems")
    )
    return grouped_df.select("mapping", explode("problems").alias("problem"), *id_cols)


def check_mapping(edges_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each `problem` per `mapping`, with the affected `from_id`, `to_id` or both.

    `edges_df` has `mapping`, `mapping_type`, `from_dimension` and `to_dimension` columns, and
    `records_df` has a `dimension` column. A null type defaults to many-to-one aggregation.

    * Any type: 'duplicate_edge', 'unknown_source', 'unknown_target', and 'uncovered_source' for a
      record that is neither mapped nor excluded.
    * 'source_repeated' and 'target_repeated' where the type's cardinality is violated.
    * 'weight_not_one' where the type has no multipliers.
    * 'target_sum' where an assignment's weights for a target do not sum to 1.
    """
    known_ids_df = records_df.select("dimension", "id").distinct()
    joined_df = edges_df
    for side in ("from", "to"):
        lookup_df = known_ids_df.toDF(f"{side}_dimension", f"{side}_id").withColumn(
            f"{side}_known", lit(True)
        )
        joined_df = joined_df.join(
            lookup_df, [f"{side}_dimension", f"{side}_id"], "left"
        )

    mapping_type = coalesce(
        "mapping_type", lit(MappingType.MANY_TO_ONE_AGGREGATION.value)
    )
    is_aggregation = mapping_type == MappingType.MANY_TO_ONE_AGGREGATION.value
    is_assignment = mapping_type == MappingType.MANY_TO_ONE_ASSIGNMENT.value
    is_unweighted = is_aggregation | (mapping_type == MappingType.ONE_TO_ONE.value)
    is_single_target = is_aggregation | mapping_type.startswith("one_to_one")
    is_single_source = mapping_type.startswith("one_to_")
    has_target = isnotnull("to_id")
    weight = edge_weight(edges_df)

    edge_rules = {
        "duplicate_edge": count("*") > 1,
        "weight_not_one": bool_or(
            has_target & is_unweighted & _differs_from_one(weight)
        ),
    }
    source_rules = {
        "unknown_source": bool_or(isnull("from_known")),
        "source_repeated": bool_or(has_target & is_single_target)
        & (F.min("to_id") != F.max("to_id")),
    }
    target_rules = {
        "unknown_target": bool_or(isnull("to_known")),
        "target_repeated": bool_or(is_single_source)
        & (F.min("from_id") != F.max("from_id")),
        "target_sum": bool_or(is_assignment) & _differs_from_one(F.sum(weight)),
    }
    sources_df = known_ids_df.toDF("from_dimension", "from_id")
    expected_df = (
        edges_df.select("mapping", "from_dimension")
        .distinct()
        .join(sources_df, "from_dimension")
    )
    uncovered_df = expected_df.join(edges_df, ["mapping", "from_id"], "anti")
    return union_all(
        [
            _find_violations(edges_df, ["from_id", "to_id"], edge_rules),
            _find_violations(joined_df, ["from_id"], source_rules),
            _find_violations(joined_df.filter(has_target), ["to_id"], target_rules),
            _find_violations(
                uncovered_df, ["from_id"], {"uncovered_source": lit(True)}
            ),
        ]
    )


def audit_mapping_totals(
    facts_df: DataFrame,
    edges_df: DataFrame,
    columns: Mapping[str, str],
    keys: list[str],
) -> DataFrame:
    """Report how much of `value` each mapping maps, explicitly excludes or silently drops.

    `columns` gives the fact column of each audited `mapping` in `edges_df`. Per mapping, `keys` and
    `outcome` ('mapped', 'excluded' or 'uncovered'), the result has the `row_count` and the `input`
    and `output` totals. The fact table is scanned once for all mappings.
    """
    totals_df = facts_df.groupBy(*dict.fromkeys([*keys, *columns.values()])).agg(
        count("*").alias("rows"), F.sum("value").alias("value")
    )
    source_ids = explode_labelled_columns(
        {name: col(column) for name, column in columns.items()}, "mapping", "from_id"
    )
    source_weights_df = edges_df.groupBy("mapping", "from_id").agg(
        F.sum(when(isnotnull("to_id"), edge_weight(edges_df))).alias("weight"),
        when(count("to_id") > 0, "mapped").otherwise("excluded").alias("outcome"),
    )
    unpivoted_df = totals_df.select(*keys, "rows", "value", source_ids)
    joined_df = unpivoted_df.join(source_weights_df, ["mapping", "from_id"], "left")
    outcome = coalesce("outcome", lit("uncovered")).alias("outcome")
    return joined_df.groupBy("mapping", *keys, outcome).agg(
        F.sum("rows").alias("row_count"),
        or_zero(F.sum("value")).alias("input"),
        or_zero(F.sum(col("value") * col("weight"))).alias("output"),
    )
