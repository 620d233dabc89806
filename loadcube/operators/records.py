"""Operators for dimension records: attributes, names, subsets and composite ids."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode_outer,
    get,
    lit,
    size,
    split,
    when,
)

from loadcube.functions.columns import labels_where, named, explode_labelled_columns
from loadcube.operators.frames import expand_over, repartition_for_explode, sum_by

# Cell value that marks membership in a subset matrix.
MEMBER_MARK = "x"
# Delimiter between the components of a composite id.
COMPOSITE_SEPARATOR = "+"


def record_ids(records: DataFrame, column: str) -> DataFrame:
    """Return a dimension's distinct record ids, aliased to the given fact column name."""
    return records.select(col("id").alias(column)).distinct()


def distinct_ids(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct `id` and its `row_count` per column (`dimension`) in a single scan."""
    counts_df = df.groupBy(*columns).agg(count("*").alias("row_count"))
    ids = explode_labelled_columns(
        {name: col(name) for name in columns}, "dimension", "id"
    )
    return sum_by(
        counts_df.select(ids, "row_count"), ["dimension", "id"], ["row_count"]
    )


def attach_attributes(
    df: DataFrame, dimension: str, records: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Left join dimension attributes onto each row. Unmatched rows get null attributes."""
    attributes_df = records.select(col("id").alias("_record"), *attributes).distinct()
    return df.join(attributes_df, col(dimension) == col("_record"), "left").drop(
        "_record"
    )


def attribute_mapping(records: DataFrame, attribute: str) -> DataFrame:
    """Build mapping edges from each record to one of its attribute values, such as its state."""
    return records.select(
        col("id").alias("from_id"), col(attribute).alias("to_id")
    ).distinct()


def replace_ids_with_names(
    df: DataFrame, records: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace ids in the given columns with display names, leaving unmatched ids unchanged.

    Names are not unique, so this is for presentation only and never re-aggregates.
    """
    for column, dimension_df in records.items():
        names_df = dimension_df.select("id", col("name").alias("_name"))
        df = attach_attributes(df, column, names_df, ["_name"])
        df = df.withColumn(column, coalesce("_name", column)).drop("_name")
    return df


def subset_to_mapping(
    matrix: DataFrame, selectors: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Convert a membership matrix with one column per selector into record-to-selector edges.

    A record in no selector gets one edge with a null target. `memberships` counts the selectors
    that contain the record. `keys` disambiguate records if the matrix spans several dimensions.
    """
    matched_selectors = labels_where(
        {name: named(name) == MEMBER_MARK for name in selectors}
    )
    members_df = matrix.select(
        *keys, "id", *map(named, dict.fromkeys(selectors))
    ).distinct()
    return members_df.select(
        *keys,
        col("id").alias("from_id"),
        explode_outer(matched_selectors).alias("to_id"),
        size(matched_selectors).alias("memberships"),
    )


def subset_members(matrix: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Return the records that belong to at least one of the selectors."""
    return matrix.filter(lit(MEMBER_MARK).isin([named(name) for name in selectors]))


def dimension_product(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return the Cartesian product of the dimensions' ids. Pass the largest dimension first."""
    largest_df, *other_dfs = [
        record_ids(records, name) for name, records in dimensions.items()
    ]
    return reduce(expand_over, other_dfs, repartition_for_explode(largest_df))


def cross_dimensions(
    components: Mapping[str, DataFrame], separator: str = COMPOSITE_SEPARATOR
) -> DataFrame:
    """Cross join the components into a composite dimension, concatenating their ids as `id`."""
    return dimension_product(components).select(
        concat_ws(separator, *components).alias("id"), "*"
    )


def split_composite_id(
    df: DataFrame,
    dimension: str,
    components: Sequence[str],
    separator: str = COMPOSITE_SEPARATOR,
) -> DataFrame:
    """Add a column for each component of a composite id.

    An id with the wrong number of parts cannot be parsed, so all of its components are null.
    """
    parts = split(dimension, re.escape(separator))
    is_valid = size(parts) == len(components)
    return df.withColumns(
        {
            name: when(is_valid, get(parts, index))
            for index, name in enumerate(components)
        }
    )
