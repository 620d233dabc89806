"""Map rates by replicating them where records split and averaging them where records merge."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, try_divide

from loadcube.model import Chain
from loadcube.operators.mapping import apply_mapping_chains, reachable_pairs

COUNT = "rate_count"


def replicate_rates(df: DataFrame, mappings: Mapping[str, Chain]) -> DataFrame:
    """Replicate each row once per reachable target, ignoring weights and path counts."""
    chains = {
        dimension: [reachable_pairs(chain)]
        for dimension, chain in mappings.items()
        if chain
    }
    return apply_mapping_chains(df, chains, values=())


def average_rates(
    df: DataFrame, mappings: Mapping[str, Chain], keys: Sequence[str]
) -> DataFrame:
    """Compute the mean `value` and non-null count of the replicated rates, grouped by `keys`.

    Previously averaged rows are weighted by `rate_count`, so averaging in stages gives the same
    result. The mean is clamped to the range of its inputs to guard against rounding error.
    """
    count = col(COUNT) if COUNT in df.columns else isnotnull("value").cast("long")
    mean = try_divide(F.sum(col("value") * count), F.sum(count))
    clamped_mean = least(greatest(mean, F.min("value")), F.max("value"))
    grouped = replicate_rates(df, mappings).groupBy(*keys)
    return grouped.agg(clamped_mean.alias("value"), F.sum(count).alias(COUNT))
