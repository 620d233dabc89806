"""Stratified sampling of whole units, such as all rows of a modelled group of homes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
)

from loadcube.functions.columns import tuple_hash
from loadcube.functions.numeric import or_zero
from loadcube.operators.frames import sum_by
from loadcube.operators.joins import join_nulls_equal, join_salted
from loadcube.workspace import stage

# Hash buckets per stratum. Ranking within buckets avoids sorting a large stratum in one task.
BANDS = 1024


def sample_stratified_units(
    df: DataFrame, strata: Sequence[str], unit_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(population / one_in) distinct units per stratum, including null strata.

    Units are ordered by a seeded hash, so selection is uniform and unaffected by row order or task
    retries. Each sampled unit includes its stratum's `population` and sample size (`drawn`).
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    unit_hash = tuple_hash([*strata, unit_col], seed)
    distinct_df = df.select(*strata, unit_col).distinct()
    units = stage(distinct_df.withColumn("band", pmod(unit_hash, lit(BANDS))))

    stratum_window = Window.partitionBy(*strata)
    bucket_size = col("count")
    population = F.sum("count").over(stratum_window)
    sample_size = ceil(population / one_in)
    bucket_offset = (
        F.sum(bucket_size).over(stratum_window.orderBy("band")) - bucket_size
    )
    quotas = (
        units.groupBy(*strata, "band")
        .count()
        .select(
            *strata,
            "band",
            population.alias("population"),
            sample_size.alias("drawn"),
            (sample_size - bucket_offset).alias("quota"),
        )
    )
    candidates = join_nulls_equal(
        units, quotas.filter(col("quota") > 0), [*strata, "band"]
    )
    rank = row_number().over(
        Window.partitionBy(*strata, "band").orderBy(unit_hash, unit_col)
    )
    sampled_df = candidates.withColumn("rank", rank).filter(col("rank") <= col("quota"))
    return sampled_df.select(*strata, unit_col, "population", "drawn")


def sample_dataset(
    df: DataFrame, strata: Sequence[str], unit_col: str, one_in: int, seed: int
) -> DataFrame:
    """Return all rows of the sampled units with their stratum's sampling `weight`."""
    units = sample_stratified_units(df, strata, unit_col, one_in, seed)
    weighted_df = stage(units.withColumn("weight", col("population") / col("drawn")))
    return join_salted(df, weighted_df, [*strata, unit_col], nulls_equal=True)


def estimate_totals(
    sample: DataFrame, strata: Sequence[str], unit_col: str
) -> DataFrame:
    """Return each stratum's sampling design, sorted sampled `units` and `estimate` of its total."""
    design_cols = [*strata, "population", "drawn", "weight"]
    return (
        sum_by(sample, [*design_cols, unit_col])
        .groupBy(*design_cols)
        .agg(
            sort_array(collect_list(unit_col)).alias("units"),
            (col("weight") * or_zero(F.sum("value"))).alias("estimate"),
        )
    )
