"""Table reshaping: column projection, pivoting and unpivoting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from loadcube.functions.columns import named, explode_labelled_columns


def project_columns(
    df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select `columns` in order, applying any `renames`."""
    renames = renames or {}
    return df.select(*[named(name).alias(renames.get(name, name)) for name in columns])


def select_metric_columns(columns: Sequence[str], records: DataFrame) -> list[str]:
    """Return the value columns of a pivoted table whose names are ids in `records`.

    Filtering after an unpivot makes Spark read every value column. Selecting the columns first
    enables column pruning.
    """
    matched_rows = (
        records.filter(col("id").isin(list(columns))).select("id").distinct().collect()
    )
    matched_ids = {row.id for row in matched_rows}
    return [name for name in columns if name in matched_ids]


def add_trivial_dimensions(df: DataFrame, ids: Mapping[str, str]) -> DataFrame:
    """Add literal columns for single-record dimensions, which are omitted from storage."""
    return df.withColumns(
        {dimension: lit(record_id) for dimension, record_id in ids.items()}
    )


def unpivot_metrics(
    wide_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    value: str = "value",
) -> DataFrame:
    """Unpivot the value columns into rows, with the column name as `metric`. Nulls are kept."""
    if not columns:
        null_metric = lit(None).cast("string")
        null_value = lit(None).cast("double")
        return wide_df.select(
            *keys, null_metric.alias("metric"), null_value.alias(value)
        ).limit(0)
    metric_columns = {name: named(name) for name in columns}
    return wide_df.select(
        *keys, explode_labelled_columns(metric_columns, "metric", value)
    )


def pivot_dimension(
    df: DataFrame,
    keys: Sequence[str],
    dimension: str,
    ids: Sequence[str],
    value: str = "value",
    prefix: str = "",
) -> DataFrame:
    """Group by `keys` and pivot `dimension` into one sum column per id in `ids`.

    Rows with other ids are excluded from the sums, but their keys still appear. Conditional
    aggregation needs one shuffle, whereas `GroupedData.pivot` needs two.
    """
    sum_exprs = [
        F.sum(when(col(dimension) == record_id, col(value))).alias(prefix + record_id)
        for record_id in dict.fromkeys(ids)
    ]
    return df.groupBy(*keys).agg(*sum_exprs)
