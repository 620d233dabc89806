"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from loadcube.functions.columns import named
from loadcube.operators.joins import join_salted, estimated_size_bytes
from loadcube.workspace import stage, get_parallelism

# Maximum number of rows to collect to the driver and inline as literals in a query plan.
MAX_INLINE_ROWS = 1000
# Target stored size of each block of records that a task cross joins with a row.
BLOCK_BYTES = 64 << 10


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, prepending a column that holds the name of each row's source."""
    return union_all(df.select(lit(name).alias(label), "*") for name, df in dfs.items())


def sum_by(
    df: DataFrame, keys: Sequence[str], values: Sequence[str] = ("value",)
) -> DataFrame:
    """Group by `keys` and sum each value column. Empty input yields no rows, even without keys."""
    sum_exprs = [F.sum(named(name)).alias(name) for name in values]
    if not keys:
        return (
            df.agg(count("*").alias("_rows"), *sum_exprs)
            .filter("_rows > 0")
            .drop("_rows")
        )
    return (
        df.groupBy(*keys).agg(*sum_exprs) if sum_exprs else df.select(*keys).distinct()
    )


def scale(
    df: DataFrame, factor: Column | float, values: Sequence[str] = ("value",)
) -> DataFrame:
    """Multiply the value columns by a factor."""
    return df.withColumns({name: named(name) * factor for name in values})


def assert_rows(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Add a lazy assertion that fails the job if a row it reads does not satisfy `condition`.

    The check is implemented as a filter so that column pruning cannot remove it.
    """
    return df.filter(when(condition, True).otherwise(raise_error(message)))


def repeated(df: DataFrame, keys: Sequence[str], threshold: int = 1) -> DataFrame:
    """Return the combinations of `keys` that occur more than `threshold` times."""
    return df.groupBy(*keys).count().filter(col("count") > threshold).select(*keys)


def keep_max_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `order` values.

    Uses an aggregate rather than a ranking window so that duplicates are dropped before the shuffle.
    """
    return _deduplicate_by(df, keys, order, F.max)


def keep_min_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the lowest `order` values."""
    return _deduplicate_by(df, keys, order, F.min)


def _deduplicate_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [named(name) for name in df.columns if name not in (*keys, *order)]
    agg_expr = agg_func(struct(*order, *other_cols)).alias("_picked")
    return df.groupBy(*keys).agg(agg_expr).select(*keys, "_picked.*")


def _inline_json(rows: Iterable[str], schema: StructType) -> Column:
    return inline(from_json(lit(f"[{','.join(rows)}]"), ArrayType(schema)))


def inline_rows(rows: Iterable[Mapping[str, object]], schema: str) -> Column:
    """Return a generator column that emits a few literal rows, such as job parameters."""
    return _inline_json(map(json.dumps, rows), StructType.fromDDL(schema))


def constant_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike `createDataFrame`, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(inline_rows(rows, schema))


def collect_if_small(df: DataFrame) -> list | None:
    """Collect a single-column DataFrame to a list; return None if it exceeds `MAX_INLINE_ROWS`."""
    rows = df.limit(MAX_INLINE_ROWS + 1).collect()
    return [row[0] for row in rows] if len(rows) <= MAX_INLINE_ROWS else None


def repartition_for_explode(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repartition across the cluster, by `keys` if given, ahead of a high fan-out operation.

    Adaptive query execution sizes tasks by input size, so it would otherwise run a small input
    with a huge output as a single task.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def expand_over(df: DataFrame, records: DataFrame) -> DataFrame:
    """Cross join `df` with `records`.

    This adds a dimension to a cube. The records are hash-partitioned into blocks (usually just one,
    which is broadcast), and each row is joined to every block.
    """
    records = stage(records)
    num_blocks = estimated_size_bytes(records) // BLOCK_BYTES + 1
    blocks_df = records.withColumn(
        "_block", pmod(F.hash(*records.columns), lit(num_blocks))
    )
    replicated_df = df.withColumn(
        "_block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return join_salted(replicated_df, blocks_df, ["_block"]).drop("_block")
