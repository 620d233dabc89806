"""Join helpers for null-safe and skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from loadcube.functions.columns import all_of, named
from loadcube.workspace import get_parallelism

MAX_HOT_KEYS = 500
# Salt buckets are this many times smaller than a task's input, so they spread evenly across tasks.
PIECES_PER_TASK = 8
# Approximate maximum rows per task from a table with unique keys in a shuffle join.
KEYS_PER_TASK = 500_000
EXACT_TYPES = (
    "string",
    "binary",
    "int",
    "bigint",
    "date",
    "timestamp",
    "timestamp_ntz",
)


def join_nulls_equal(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the key columns from `left`."""
    renamed_df = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = all_of(col(key).eqNullSafe(col(f"_right_{key}")) for key in keys)
    return left.join(renamed_df, condition, how).drop(
        *[f"_right_{key}" for key in keys]
    )


def estimated_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. For a join, this is the product of its input sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's size is known and within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_size_bytes(df) <= threshold


def join_salted(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_equal: bool = False,
    first_match: bool = False,
    unique_keys: bool = False,
) -> DataFrame:
    """Run a skew-aware inner, left, semi or anti join on fact rows that cannot be pre-aggregated.

    If `lookup_df` cannot be broadcast, one pass over `fact_df` detects hot keys. Each is salted in
    proportion to its share of the rows, and the matching lookup rows are replicated to every salt
    bucket. Adaptive query execution alone would miss much of this skew: it measures compressed
    bytes, and duplicate rows compress to almost nothing.

    With `first_match`, `lookup_df` is deduplicated on the join keys without an extra shuffle.

    Set `unique_keys` only if the join keys are unique in `lookup_df`. This uses a shuffle hash join
    with a partition count scaled to the lookup row count. Each task holds one lookup partition in
    memory and streams the fact rows without buffering or sorting them.
    """
    if unique_keys and nulls_equal:
        raise ValueError("unique_keys cannot be combined with nulls_equal")
    join = join_nulls_equal if nulls_equal else type(fact_df).join

    def deduplicate_if_needed(df: DataFrame, *salt_cols: str) -> DataFrame:
        return df.dropDuplicates([*keys, *salt_cols]) if first_match else df

    if fits_broadcast(lookup_df):
        return join(
            fact_df, broadcast(deduplicate_if_needed(lookup_df)), list(keys), how
        )
    num_partitions = get_parallelism(fact_df.sparkSession)
    if unique_keys:
        num_partitions = max(
            num_partitions, math.ceil(lookup_df.count() / KEYS_PER_TASK)
        )

    def prepare_lookup(df: DataFrame, *salt_cols: str) -> DataFrame:
        if unique_keys:
            return df.repartition(num_partitions, *keys, *salt_cols).hint(
                "shuffle_hash"
            )
        return deduplicate_if_needed(df, *salt_cols)

    # Equal keys produce the same hash only if they have the same type on both sides.
    key_hash = xxhash64(
        *[col(name).try_cast(fact_df.schema[name].dataType) for name in keys]
    )
    hot_keys = (
        {}
        if fact_df.isStreaming
        else _hot_key_salt_counts(fact_df, key_hash, num_partitions)
    )
    if not hot_keys:
        return join(fact_df, prepare_lookup(lookup_df), list(keys), how)
    salt_counts = expr(
        f"map({', '.join(f'{hashed}L, {count}' for hashed, count in hot_keys.items())})"
    )
    num_salts = when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
    # A recomputed partition contains the same rows, so the salt is deterministic across retries.
    # Floating-point columns are excluded because recomputed sums may differ in the last digit.
    hash_cols = [named(name) for name, dtype in fact_df.dtypes if dtype in EXACT_TYPES]
    salted_df = fact_df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *hash_cols), num_salts)
    )
    if not nulls_equal:
        salted_df = salted_df.repartition(num_partitions, *keys, "_salt")
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join(
        salted_df, prepare_lookup(replicated_df, "_salt"), [*keys, "_salt"], how
    ).drop("_salt")


def _hot_key_salt_counts(
    fact_df: DataFrame, key: Column, num_partitions: int
) -> dict[int, int]:
    top_keys = expr(f"approx_top_k(key, {MAX_HOT_KEYS}, {2 * MAX_HOT_KEYS})")
    total_rows, key_counts = (
        fact_df.select(key.alias("key")).agg(F.count("*"), top_keys).first()
    )
    bucket_size = max(total_rows // (PIECES_PER_TASK * num_partitions), 1)
    return {
        hashed: count // bucket_size
        for hashed, count in key_counts
        if count >= 2 * bucket_size
    }
