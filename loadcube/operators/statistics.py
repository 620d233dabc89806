"""Exact and approximate summary statistics of stored values.

A cell is one stored value, which may be null. `compute_partial_statistics` aggregates cells into
partial statistics, which can be relabelled, scaled and merged any number of times before calling
`finalize_statistics`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    try_divide,
    when,
)

from loadcube.functions.columns import labels_where, named, tuple_hash
from loadcube.functions.numeric import is_finite
from loadcube.model import Dataset
from loadcube.operators.frames import scale, union_labelled
from loadcube.operators.layout import unpivot_metrics
from loadcube.workspace import stage

# 2**14 HyperLogLog registers give distinct counts a relative standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Quantiles are exact up to this many values. Above it, rank error is under 0.15% (99% confidence).
QUANTILE_SKETCH_SIZE = 2048


def compute_partial_statistics(dataset: Dataset, keys: Sequence[str] = ()) -> DataFrame:
    """Compute partial statistics by `metric` and `keys`. A group may span several rows.

    Each series is aggregated before the lookup join, then counted once per lookup row. The lookup
    is only joined if it contains one of the keys, and its scaling factor is not applied.
    """

    def build_partial_agg(name: str) -> Column:
        column = named(name)
        return struct(
            F.sum(column).alias("value_sum"),
            F.max(column).alias("value_max"),
            count(column).alias("value_count"),
            count("*").alias("cell_count"),
        ).alias(name)

    lookup_keys = [key for key in keys if key in dataset.lookup_dimensions]
    data_keys = [key for key in keys if key not in lookup_keys] + (
        ["id"] if lookup_keys else []
    )
    if "metric" in dataset.data_dimensions:
        data_keys.append("metric")
    partials_df = dataset.data.groupBy(*data_keys).agg(
        *map(build_partial_agg, dataset.values)
    )
    if dataset.pivoted:
        partials_df = unpivot_metrics(partials_df, data_keys, dataset.metrics)
    if lookup_keys:
        partials_df = stage(partials_df).join(
            dataset.lookup.select("id", *lookup_keys), "id"
        )
    return partials_df.select(*keys, "metric", "value.*").filter(col("cell_count") > 0)


def scale_statistics(partials_df: DataFrame, factor: float) -> DataFrame:
    """Scale partial statistics by a positive unit conversion factor."""
    if factor <= 0:
        raise ValueError("only a positive factor keeps the greatest cell the greatest")
    return scale(partials_df, factor, ["value_sum", "value_max"])


def finalize_statistics(partials_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial statistics into one row per combination of `keys`."""
    return partials_df.groupBy(*keys).agg(
        F.sum("value_sum").alias("value_sum"),
        F.max("value_max").alias("value_max"),
        try_divide(F.sum("value_sum"), F.sum("value_count")).alias("value_mean"),
        F.sum("cell_count").alias("cell_count"),
        F.sum(col("cell_count") - col("value_count")).alias("null_cells"),
    )


def summary_stats(datasets: Mapping[str, Dataset], by: Sequence[str] = ()) -> DataFrame:
    """Compute statistics grouped by `dataset`, the `by` dimensions and `metric`, in stored units.

    `dataset_cells` is the total cell count across all metrics.
    """
    partials = {
        name: compute_partial_statistics(dataset, by)
        for name, dataset in datasets.items()
    }
    stats_df = finalize_statistics(
        union_labelled(partials, "dataset"), ["dataset", *by, "metric"]
    )
    dataset_window = Window.partitionBy("dataset", *by)
    return stats_df.withColumn(
        "dataset_cells", F.sum("cell_count").over(dataset_window)
    )


def summary_rollup(
    partials: Mapping[str, DataFrame], groups: Mapping[str, Sequence[str]], fuel: Column
) -> DataFrame:
    """Roll up each dataset's partial statistics by `geography` into statistics with subtotals.

    Each cell contributes to its geography and 'overall'; to its dataset, that dataset's `groups`
    and 'total'; and to its metric and `fuel`. Datasets share no metrics, so 'total' is reported
    only by fuel. A subtotal's maximum is its largest single cell, not a coincident peak.
    """
    dataset = col("dataset")
    group_labels = labels_where(
        {name: dataset.isin(list(members)) for name, members in groups.items()}
    )
    rollup_levels = {
        "geography": array("geography", lit("overall")),
        "dataset": concat(array(dataset, lit("total")), group_labels),
        "metric": when(dataset == "total", array(fuel)).otherwise(
            array("metric", fuel)
        ),
    }
    rollup_df = union_labelled(partials, "dataset")
    for name, labels in rollup_levels.items():
        rollup_df = rollup_df.withColumn(name, explode(labels))
    return finalize_statistics(rollup_df, list(rollup_levels)).drop("null_cells")


def approx_percentiles(
    df: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate each group's percentiles as `p<percent>`, along with its exact count and maximum.

    Only finite values are included. Each percentile is an observed value taken from a KLL sketch.
    Sketches are merged across tasks, so memory use barely grows with group size.
    """
    sketch = kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE)
    probabilities = lit([percent / 100 for percent in percentiles])
    stats_df = (
        df.filter(is_finite(col("value")))
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            F.max("value").alias("value_max"),
            kll_sketch_get_quantile_double(sketch, probabilities).alias("_estimates"),
        )
    )
    estimates = {
        f"p{percent}": col("_estimates")[i] for i, percent in enumerate(percentiles)
    }
    return stats_df.withColumns(estimates).drop("_estimates")


def approx_distinct_profile(
    df: DataFrame, dimension: str, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the exact `row_count` and approximate distinct counts, per record and overall.

    `column_sets` maps each output name to the columns whose distinct tuples are counted. `scope`
    is the dimension name or 'overall'. The overall row merges the per-record sketches, so the
    facts are scanned once.
    """
    # Hash in a generator to get codegen; as sketch arguments, the hashes would be interpreted.
    hashes = struct(
        *[tuple_hash(columns).alias(name) for name, columns in column_sets.items()]
    )
    sketches_df = (
        df.select(dimension, inline(array(hashes)))
        .groupBy(dimension)
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(name, DISTINCT_SKETCH_BITS).alias(name)
                for name in column_sets
            ],
        )
    )
    rollup_df = sketches_df.rollup(dimension).agg(
        when(grouping(dimension) == 1, "overall").otherwise(dimension).alias("scope"),
        F.sum("row_count").alias("row_count"),
        *[hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in column_sets],
    )
    return rollup_df.select("scope", dimension, "row_count", *column_sets)
