"""Compare scenarios, datasets and benchmarks, using unions instead of joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_divide, when

from loadcube.functions.numeric import or_zero, ratio_if_positive
from loadcube.operators.aggregation import union_datasets
from loadcube.operators.layout import pivot_dimension


def compare_dataset_totals(
    datasets: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Sum values for every combination of `keys` in any dataset, with one column per dataset."""
    union_df = union_datasets(
        {name: df.select(*keys, "value") for name, df in datasets.items()}
    )
    return pivot_dimension(union_df, keys, "dataset_id", list(datasets))


def net_balance(
    demand: Mapping[str, DataFrame],
    supply: Mapping[str, DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Return each dataset's total (0 if missing) and `net`, total demand minus total supply."""
    totals_df = compare_dataset_totals({**demand, **supply}, keys)
    net = sum(map(or_zero, demand)) - sum(map(or_zero, supply))
    columns = [or_zero(name).alias(name) for name in (*demand, *supply)]
    return totals_df.select(*keys, *columns, net.alias("net"))


def compare_scenarios(
    loads: DataFrame, keys: Sequence[str], base: str, other: str
) -> DataFrame:
    """Return total and peak hourly load for two scenarios, with the ratios of `other` to `base`.

    Peaks are computed independently per scenario. A scenario with no rows has a total and peak
    of 0.
    """

    def scenario_load(scenario: str) -> Column:
        return when(col("scenario") == scenario, col("value"))

    summary_df = (
        loads.filter(col("scenario").isin(base, other))
        .groupBy(*keys)
        .agg(
            or_zero(F.sum(scenario_load(base))).alias("base_total"),
            or_zero(F.sum(scenario_load(other))).alias("other_total"),
            or_zero(F.max(scenario_load(base))).alias("base_peak"),
            or_zero(F.max(scenario_load(other))).alias("other_peak"),
        )
    )
    return summary_df.withColumns(
        {
            "energy_ratio": ratio_if_positive(col("other_total"), col("base_total")),
            "peak_ratio": ratio_if_positive(col("other_peak"), col("base_peak")),
        }
    )


def compare_to_benchmark(
    modelled: DataFrame, benchmark: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `modelled` and `benchmark` totals and their `ratio` where either total is non-null."""
    totals_df = compare_dataset_totals(
        {"modelled": modelled, "benchmark": benchmark}, keys
    )
    non_null_df = totals_df.filter(coalesce("modelled", "benchmark").isNotNull())
    return non_null_df.withColumn("ratio", try_divide("modelled", "benchmark"))
