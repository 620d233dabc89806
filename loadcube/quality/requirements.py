"""Checks that a mapped dataset supplies the dimension records a project requires.

Weights and values are ignored, and extra records are allowed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from loadcube.model import Chain, Ids, Requirement
from loadcube.operators.frames import (
    constant_frame,
    expand_over,
    repartition_for_explode,
    union_all,
)
from loadcube.operators.mapping import apply_mapping_chain, apply_mapping_chains
from loadcube.operators.records import distinct_ids, record_ids
from loadcube.workspace import stage


def _build_id_frame(reference_df: DataFrame, ids: Ids, column: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return record_ids(ids, column)
    rows = [{column: record_id} for record_id in dict.fromkeys(ids)]
    return constant_frame(reference_df.sparkSession, rows, f"{column} string")


def check_required_single(
    facts_df: DataFrame, requirements: Mapping[str, Requirement]
) -> DataFrame:
    """Return each required (`dimension`, `id`) pair that no fact row maps to."""
    fact_ids_df = stage(
        distinct_ids(facts_df, sorted({req.column for req in requirements.values()}))
    )
    required_dfs, supplied_dfs = [], []
    for name, requirement in requirements.items():
        dimension_col = lit(name).alias("dimension")
        source_ids_df = fact_ids_df.filter(col("dimension") == requirement.column)
        supplied_dfs.append(
            apply_mapping_chain(
                source_ids_df, "id", requirement.chain, values=()
            ).select(dimension_col, "id")
        )
        required_dfs.append(
            _build_id_frame(facts_df, requirement.ids, "id").select(dimension_col, "id")
        )
    id_dfs = [
        union_all(required_dfs),
        union_all(supplied_dfs).withColumn("supplied", lit(True)),
    ]
    counts_df = (
        union_all(id_dfs)
        .groupBy("dimension", "id")
        .agg(count("supplied").alias("supplied"))
    )
    return counts_df.filter(col("supplied") == 0).drop("supplied")


def check_required_multi(
    facts_df: DataFrame,
    mappings: Mapping[str, Chain],
    requirements: Sequence[Mapping[str, Ids]],
) -> DataFrame:
    """Return the required combinations that are missing from the mapped facts.

    Each requirement expands to the Cartesian product of its ids. All must list the same dimensions,
    largest first. `has_data` indicates whether the first dimension's record has any data, which
    distinguishes a partial gap from a record that was omitted entirely.
    """
    first_dim, *other_dims = requirements[0]
    required_dfs = []
    for requirement in requirements:
        required_df = repartition_for_explode(
            _build_id_frame(facts_df, requirement[first_dim], first_dim)
        )
        for name in other_dims:
            required_df = expand_over(
                required_df, _build_id_frame(facts_df, requirement[name], name)
            )
        required_dfs.append(required_df)
    supplied_df = stage(
        apply_mapping_chains(facts_df, mappings, values=())
        .select(first_dim, *other_dims)
        .distinct()
    )
    missing_df = (
        union_all(required_dfs)
        .distinct()
        .join(supplied_df, [first_dim, *other_dims], "anti")
    )
    has_data_df = supplied_df.select(first_dim, lit(True).alias("has_data")).distinct()
    return missing_df.join(has_data_df, first_dim, "left").fillna({"has_data": False})
