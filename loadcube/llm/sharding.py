"""Shard documents along a Hilbert curve over multiple metadata columns.

Rows with similar values in all columns are clustered in the same shard. Each shard covers a narrow
range of every column, so a filter on any of them can skip most files using Parquet statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, get, lit, struct, when

from loadcube.functions.columns import named
from loadcube.llm.documents import KEY, key_columns
from loadcube.operators.ordering import number_rows, aggregate_preceding_rows
from loadcube.workspace import run_concurrently, stage


def hilbert_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    num_shards: int,
    columns: Sequence[str | Column] = ("*",),
    bits: int = 8,
) -> DataFrame:
    """Assign each row a `curve_index`, a `shard` and a `slot` (0-based position in the shard).

    Each dimension, of any sortable type, is bucketed by exact quantiles into up to 2^`bits`
    buckets, with nulls in the first. Rows are sorted by curve index, id and text, then split into
    shards whose sizes differ by at most one. A skewed bucket therefore spans several shards, and
    duplicate rows get consecutive slots. With fewer rows than shards, some shards are empty.

    Only `columns` are carried through the sort. The three new columns replace any of the same name.
    """
    if num_shards < 1 or not 0 < bits <= 12 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "need a shard, 1 to 12 bits per dimension, and 1 to 63 bits in all"
        )
    dimension_cols = [named(dim) if isinstance(dim, str) else dim for dim in dimensions]
    axes = {f"axis_{i}": column for i, column in enumerate(dimension_cols)}
    metadata_df = stage(
        docs.select([column.alias(axis) for axis, column in axes.items()])
    )
    row_count = max(metadata_df.count(), 1)
    quantisers = {
        axis: partial(
            _quantise,
            column,
            metadata_df.select(col(axis).alias("value")),
            row_count,
            bits,
        )
        for axis, column in axes.items()
    }
    bucket_cols = run_concurrently(docs.sparkSession, quantisers).values()

    @arrow_udf("long")
    def curve_index(*coordinates: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in coordinates], bits))

    row_struct = struct(*columns).alias("row")
    indexed_df = docs.select(
        curve_index(*bucket_cols).alias("curve_index"), *key_columns(), row_struct
    )
    numbered_df = number_rows(indexed_df, ["curve_index", *KEY])
    shard_expr = f"(position - 1) * {num_shards} div {row_count}"
    slot_expr = f"position - 1 - (({shard_expr}) * {row_count} + {num_shards - 1}) div {num_shards}"
    new_cols = {
        "curve_index": "curve_index",
        "shard": f"int({shard_expr})",
        "slot": slot_expr,
    }
    passthrough_cols = [
        name
        for name in indexed_df.schema["row"].dataType.names
        if name.lower() not in new_cols
    ]
    return numbered_df.select(
        *[col("row")[name].alias(name) for name in passthrough_cols],
        *[F.expr(expr).alias(name) for name, expr in new_cols.items()],
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `hilbert_shards` output to a new path, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index (Skilling, "Programming the Hilbert Curve", 2004)."""
    axes = np.array(coordinates, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = (axis >> level) & 1 == 1
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _quantise(value: Column, values: DataFrame, total: int, bits: int) -> Column:
    """Return the quantile bucket of `value`, based on its mid-rank among `values`."""
    counts_df = values.groupBy("value").count()
    ranked_df = aggregate_preceding_rows(
        counts_df, [], ["value"], F.sum, "count", "below"
    )
    bucket = F.expr(f"(2 * coalesce(below, 0) + count) * {1 << bits} div {2 * total}")
    bounds_df = (
        ranked_df.dropna(subset="value")
        .groupBy(bucket.alias("cell"))
        .agg(F.min("value"))
    )
    bucket_bounds = sorted(bounds_df.collect())
    if not bucket_bounds:
        return lit(0)
    bucket_ids, lower_bounds = (lit(list(column)) for column in zip(*bucket_bounds))

    def binary_search_step(index: Column, step: Column) -> Column:
        return when(get(lower_bounds, index + step) <= value, index + step).otherwise(
            index
        )

    steps = lit([1 << level for level in reversed(range(bits))])
    return when(value.isNull(), 0).otherwise(
        get(bucket_ids, aggregate(steps, lit(0), binary_search_step))
    )
