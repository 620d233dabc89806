"""Operators for the two-table layout: series keyed by `id` and a lookup of each id's dimensions.

The lookup is smaller than the series by a factor of the number of time steps, so filters and
mappings are applied to the lookup and the series are joined once, as late as possible.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from loadcube.functions.columns import tuple_hash
from loadcube.functions.parsing import year_number
from loadcube.model import Chain
from loadcube.operators.frames import repeated, scale, sum_by
from loadcube.operators.joins import fits_broadcast, join_salted
from loadcube.operators.layout import pivot_dimension
from loadcube.operators.mapping import apply_mapping_chains
from loadcube.operators.summation import WEIGHT, sum_relabelled
from loadcube.workspace import stage

FACTOR = "scaling_factor"

# If a series fans out to more groups than this, the series are pre-aggregated before the join.
MAX_UNSUMMED_FAN_OUT = 8


def scaling_factor(lookup: DataFrame) -> Column:
    """Return each lookup row's scaling factor, defaulting to 1 if null or missing."""
    return coalesce(FACTOR, lit(1.0)) if FACTOR in lookup.columns else lit(1.0)


def join_lookup(
    series: DataFrame, lookup: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Join the series to the lookup on `id`, then drop `id`. Unmatched series are discarded.

    With `keep_empty`, each unmatched lookup row is kept once, with null series columns. This right
    outer join is implemented as an inner join plus an anti-join, because Spark can neither
    broadcast the preserved side of an outer join nor split a hot key on the other side.
    """
    joined_df = join_salted(series, lookup, ["id"])
    if keep_empty:
        unmatched_df = join_salted(lookup, _ids_of(series), ["id"], "anti")
        joined_df = joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    return joined_df.drop("id")


def restrict_lookup(lookup: DataFrame, records: Mapping[str, DataFrame]) -> DataFrame:
    """Filter the lookup to rows that match a record in every given dimension."""
    for dimension, dimension_df in records.items():
        ids_df = dimension_df.select(col("id").alias(dimension))
        lookup = join_salted(lookup, ids_df, [dimension], "semi").select(
            *lookup.columns
        )
    return lookup


def restrict_series(series: DataFrame, lookup: DataFrame) -> DataFrame:
    """Filter the series to ids in the lookup. Repeated lookup ids do not duplicate rows."""
    return join_salted(series, _ids_of(lookup), ["id"], "semi")


def lookup_with_series(lookup: DataFrame, series: DataFrame) -> DataFrame:
    """Filter the lookup to rows whose id has at least one series row."""
    return join_salted(lookup, _ids_of(series), ["id"], "semi")


def _ids_of(df: DataFrame) -> DataFrame:
    """Return distinct ids, because Spark cannot split a hot key on the filtering side of a join."""
    return stage(df.select("id").distinct())


def map_lookup(lookup: DataFrame, mappings: Mapping[str, Chain]) -> DataFrame:
    """Map the lookup's dimensions, summing duplicate rows' factors and applying edge weights."""
    weighted_df = lookup.withColumn(FACTOR, scaling_factor(lookup))
    aggregated_df = sum_by(weighted_df, weighted_df.drop(FACTOR).columns, [FACTOR])
    return apply_mapping_chains(aggregated_df, mappings, [FACTOR], salted=True)


def apply_scaling_factor(
    series: DataFrame, lookup: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Multiply each series by its lookup scaling factors and sum by `keys`.

    The keys may come from either table. Factors are summed per group first, so a profile shared
    by a million lookup rows is read once per group rather than once per row. The series are also
    pre-aggregated, unless the result is hourly and the join is cheap.
    """
    series_keys = ["id", *[key for key in keys if key not in lookup.columns]]
    factors = series_factors(lookup, [key for key in keys if key not in series_keys])
    is_hourly = "ts" in keys or "local_time" in keys
    if series_keys == ["id"]:
        series = stage(sum_by(series, series_keys, values))
    elif not (is_hourly and _cheap_to_join(factors)):
        return sum_relabelled(
            series, series_keys, lambda df: df.join(factors, "id"), keys, values
        )
    return sum_by(scale(series.join(factors, "id"), col(WEIGHT), values), keys, values)


def _cheap_to_join(factors: DataFrame) -> bool:
    """Return whether `factors` can be broadcast and the join fan-out is within the limit."""
    return (
        fits_broadcast(factors)
        and repeated(factors, ["id"], MAX_UNSUMMED_FAN_OUT).isEmpty()
    )


def series_factors(lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the lookup's scaling factors into a `WEIGHT` per series `id` and `keys`."""
    weighted_df = lookup.filter(isnotnull("id")).withColumn(
        WEIGHT, scaling_factor(lookup)
    )
    return stage(sum_by(weighted_df, ["id", *keys], [WEIGHT]))


def capacity_from_lookup(lookup: DataFrame) -> DataFrame:
    """Convert the scaling factors of normalized profiles into a standalone annual dataset."""
    annual_df = lookup.drop("id").withColumn(
        "time_year", year_number(col("model_year"))
    )
    return annual_df.withColumn("value", col(FACTOR)).drop(FACTOR)


def split_series(
    stacked_df: DataFrame,
    dimensions: Sequence[str],
    time_columns: Sequence[str],
    metrics: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split a stacked table into pivoted series and a lookup with one row per dimension tuple.

    Series ids are hashes of the dimension ids, so assigning them needs no join and is
    deterministic across task retries. On a hash collision, the next seed is tried.
    """
    tuples_df = stage(stacked_df.select(*dimensions).distinct())
    for seed in itertools.count():
        series_id = tuple_hash(dimensions, seed).alias("id")
        lookup = tuples_df.select(series_id, *dimensions)
        if repeated(lookup, ["id"]).isEmpty():
            break
    keyed_df = stacked_df.select(series_id, *time_columns, "metric", "value")
    return pivot_dimension(keyed_df, ["id", *time_columns], "metric", metrics), lookup
