"""Checks of a dataset's present, expected and declared-missing dimension combinations.

A pattern is a combination in which null is a wildcard. All checks operate on distinct
combinations; the hourly values are scanned once to find the series that contain data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import combinations as subsets_of
from itertools import compress
from math import prod

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from loadcube.functions.columns import all_of, labels_where, named
from loadcube.model import Dataset
from loadcube.operators.frames import expand_over, repartition_for_explode, union_all
from loadcube.operators.joins import join_salted
from loadcube.operators.records import dimension_product, record_ids
from loadcube.workspace import run_concurrently, stage


def get_present_associations(dataset: Dataset) -> DataFrame:
    """Return the distinct combinations of stored dimensions and `metric` with a non-null value."""
    keys = [*dataset.data_dimensions, *([] if dataset.lookup is None else ["id"])]
    if dataset.pivoted:
        present_metrics = labels_where(
            {name: count(named(name)) > 0 for name in dataset.metrics}
        )
        series_df = dataset.data.groupBy(*keys).agg(present_metrics.alias("metric"))
        present_df = series_df.withColumn("metric", explode("metric"))
    else:
        present_df = dataset.data.filter(isnotnull("value")).select(*keys).distinct()
    if dataset.lookup is None:
        return present_df
    lookup_df = dataset.lookup.select("id", *dataset.lookup_dimensions)
    return lookup_df.join(stage(present_df), "id").drop("id").distinct()


def expected_associations(
    dimensions: Mapping[str, DataFrame], valid: Sequence[DataFrame] = ()
) -> DataFrame:
    """Expand tables of valid partial combinations over the dimensions they omit.

    `dimensions` maps each dimension to its records, largest first. A combination must match
    every table in `valid`.
    """
    constrained = {name for df in valid for name in df.columns}
    unconstrained_dfs = [
        record_ids(df, name)
        for name, df in dimensions.items()
        if name not in constrained
    ]
    dimension_order = list(dimensions)
    expected_df, *other_dfs = sorted(
        [*(df.dropna().distinct() for df in valid), *unconstrained_dfs],
        key=lambda df: min(map(dimension_order.index, df.columns)),
    )
    expected_df = repartition_for_explode(expected_df)
    for other_df in other_dfs:
        join_keys = [name for name in other_df.columns if name in expected_df.columns]
        expected_df = (
            expected_df.join(other_df, join_keys)
            if join_keys
            else expand_over(expected_df, other_df)
        )
    return expected_df.select(*dimensions)


def count_declarations(
    combinations_df: DataFrame, patterns_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Add `declarations`: the number of distinct patterns that match each combination.

    Wildcard matching is a non-equi join, so Spark would test every pattern against every row.
    Instead, patterns with the same non-null column mask are matched in one equi-join. There are
    at most 2 ** len(dimensions) such masks.
    """
    masks = (
        patterns_df.select(*[isnotnull(name) for name in dimensions])
        .distinct()
        .collect()
    )
    counts_df = combinations_df.withColumn("declarations", lit(0).cast("long"))
    for mask in sorted(masks):
        if join_keys := list(compress(dimensions, mask)):
            has_mask = all_of(
                isnotnull(name) == (name in join_keys) for name in dimensions
            )
            matches_df = (
                patterns_df.filter(has_mask)
                .select(*join_keys, lit(1).alias("_hit"))
                .distinct()
            )
            counts_df = counts_df.join(matches_df, join_keys, "left")
        else:
            counts_df = counts_df.withColumn("_hit", lit(1))
        total = col("declarations") + zeroifnull("_hit")
        counts_df = counts_df.withColumn("declarations", total).drop("_hit")
    return counts_df.select(*combinations_df.columns, "declarations")


def missing_associations(
    present_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return every combination of dimension records that is absent from `present_df`."""
    return dimension_product(dimensions).join(present_df, list(dimensions), "anti")


def _compare_combinations(present_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return the distinct combinations from both inputs with `present` and `expected` flags."""
    tagged_dfs = [
        present_df.select(*expected_df.columns, lit(True).alias("present")),
        expected_df.withColumn("present", lit(False)),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(*expected_df.columns)
        .agg(
            bool_or("present").alias("present"),
            bool_or(~col("present")).alias("expected"),
        )
    )


def check_associations(
    present_df: DataFrame, expected_df: DataFrame, declared_missing_df: DataFrame
) -> DataFrame:
    """Compare present combinations with expected ones, accounting for those declared missing.

    Each violation gets the first applicable `problem`: 'unexpected', 'declared_but_present' or
    'missing'.
    """
    comparison_df = count_declarations(
        _compare_combinations(present_df, expected_df),
        declared_missing_df,
        expected_df.columns,
    )
    is_present = col("present")
    is_declared = col("declarations") > 0
    problem = (
        when(~col("expected"), "unexpected")
        .when(is_present & is_declared, "declared_but_present")
        .when(~is_present & ~is_declared, "missing")
    )
    return comparison_df.select(*expected_df.columns, problem.alias("problem")).dropna(
        subset=["problem"]
    )


def compact_missing_associations(
    present_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the minimal patterns that together match exactly the missing combinations.

    A pattern is missing if it matches no present combination, and minimal if no more general
    pattern is also missing. Results may overlap. Each includes its number of `fixed_columns`
    and of `covered` combinations.

    The full Cartesian product is never built. As in Apriori frequent itemset mining, a pattern is
    a candidate only if all of its one-column generalizations are present.
    """
    spark = present_df.sparkSession
    names = list(dimensions)
    id_dfs = {name: record_ids(df, name) for name, df in dimensions.items()}
    for name in names:
        present_df = present_df.join(id_dfs[name], name, "semi")
    count_actions = {name: df.count for name, df in id_dfs.items()}
    sizes = run_concurrently(
        spark, {**count_actions, "": partial(stage, present_df.select(*names))}
    )
    present_df = sizes.pop("")

    def select_present(columns: Sequence[str]) -> DataFrame:
        return present_df.select(*columns).distinct()

    def find_minimal_patterns(fixed_cols: Sequence[str]) -> DataFrame:
        if len(fixed_cols) == 1:
            candidates_df = id_dfs[fixed_cols[0]]
        elif len(fixed_cols) == 2:
            candidates_df = expand_over(
                repartition_for_explode(select_present(fixed_cols[:1])),
                select_present(fixed_cols[1:]),
            )
        else:
            first, *middle, last = map(
                list, subsets_of(fixed_cols, len(fixed_cols) - 1)
            )
            candidates_df = join_salted(
                repartition_for_explode(select_present(first)),
                select_present(last),
                fixed_cols[1:-1],
            )
            for columns in middle:
                candidates_df = candidates_df.join(
                    select_present(columns), columns, "semi"
                )
        covered_count = prod(
            size for name, size in sizes.items() if name not in fixed_cols
        )
        stats = {
            "fixed_columns": lit(len(fixed_cols)),
            "covered": lit(covered_count).cast("long"),
        }
        missing_df = candidates_df.join(
            select_present(fixed_cols), list(fixed_cols), "anti"
        )
        return stage(missing_df.withColumns(stats).filter(col("covered") > 0))

    column_subsets = [
        cols for size in range(len(names)) for cols in subsets_of(names, size + 1)
    ]
    pattern_dfs = run_concurrently(
        spark,
        {str(cols): partial(find_minimal_patterns, cols) for cols in column_subsets},
    )
    return union_all(pattern_dfs.values()).select(*names, "fixed_columns", "covered")
