"""Aggregate cubes to fewer or coarser dimensions, and union them."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit

from loadcube.model import Chain
from loadcube.operators.frames import sum_by, union_labelled
from loadcube.operators.mapping import map_to_project
from loadcube.operators.records import subset_to_mapping

AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max, "mean": avg, "count": count}


def aggregate_dimensions(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Aggregate `value` by `keys`. `aggregations` maps output columns to function names."""
    unknown = sorted(set(aggregations.values()) - set(AGGREGATES))
    if unknown:
        raise ValueError(
            f"unknown aggregate functions {unknown}; choose from {list(AGGREGATES)}"
        )
    agg_exprs = [
        AGGREGATES[function]("value").alias(name)
        for name, function in aggregations.items()
    ]
    return df.groupBy(*keys).agg(*agg_exprs)


def aggregate_supplemental(
    df: DataFrame,
    mappings: Mapping[str, Chain],
    keys: Sequence[str],
    function: str = "sum",
) -> DataFrame:
    """Aggregate a cube by supplemental dimensions, such as states or five-year periods.

    Weighted contributions are always summed per target cell first, so other aggregate functions
    operate on cell totals rather than on individual contributions.
    """
    if function == "sum":
        return map_to_project(df, mappings, keys)
    if mappings:
        df = map_to_project(
            df, mappings, [name for name in df.columns if name != "value"]
        )
    return aggregate_dimensions(df, keys, {"value": function})


def aggregate_subset(
    df: DataFrame,
    dimension: str,
    subset_matrix: DataFrame,
    selectors: Sequence[str],
    keys: Sequence[str],
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Sum `value` by `selector`, the member records' `attributes` and `keys`.

    A row contributes its full value to every selector containing its record, so selector sums may
    not add up to the total. Rows are pre-aggregated per record before the join fans them out.
    """
    edges_df = subset_to_mapping(subset_matrix, selectors, attributes).dropna(
        subset=["to_id"]
    )
    members_df = edges_df.withColumnsRenamed(
        {"from_id": dimension, "to_id": "selector"}
    )
    joined_df = sum_by(df, [dimension, *keys]).join(members_df, dimension)
    return sum_by(joined_df, ["selector", *attributes, *keys])


def collapse_dimension(
    df: DataFrame, keys: Sequence[str], labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Sum over all dimensions except `keys`, keeping those in `labels` as constant columns."""
    label_cols = [
        lit(label).alias(dimension) for dimension, label in (labels or {}).items()
    ]
    return sum_by(df, keys).select(*keys, *label_cols, "value")


def union_datasets(
    datasets: Mapping[str, DataFrame], excluded: Collection[str] = ()
) -> DataFrame:
    """Union datasets and add a `dataset_id` column, without aggregating or deduplicating rows."""
    included = {name: df for name, df in datasets.items() if name not in excluded}
    return union_labelled(included, "dataset_id")
