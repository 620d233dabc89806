"""Interpolation, growth rates and trend projections across model years."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    expm1,
    lead,
    ln,
    regr_slope,
    sequence,
    when,
)

from loadcube.functions.numeric import growth_rate, or_zero
from loadcube.operators.frames import constant_frame, inline_rows, scale, sum_by
from loadcube.operators.time_resolution import join_time_invariant


def interpolation_weights(
    spark: SparkSession, source_years: Sequence[int], target_years: Sequence[int]
) -> DataFrame:
    """Build mapping edges that linearly interpolate each target year from adjacent source years.

    Target years outside the source range are not extrapolated and get no edges.
    """
    known_years = sorted(set(source_years))
    edges = []
    for year in sorted(set(target_years)):
        upper_index = bisect_right(known_years, year)
        if year in known_years:
            weights = {year: 1.0}
        elif 0 < upper_index < len(known_years):
            lower = known_years[upper_index - 1]
            upper = known_years[upper_index]
            upper_weight = (year - lower) / (upper - lower)
            weights = {lower: 1 - upper_weight, upper: upper_weight}
        else:
            continue
        edges += [
            {"from_id": str(source), "to_id": str(year), "from_fraction": weight}
            for source, weight in weights.items()
        ]
    return constant_frame(
        spark, edges, "from_id string, to_id string, from_fraction double"
    )


def _yearly_totals(annual_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    non_null_df = annual_df.filter(
        col("time_year").isNotNull() & col("value").isNotNull()
    )
    return sum_by(non_null_df, [*keys, "time_year"])


def interpolate_years(annual_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Linearly interpolate `value` for every `time_year` within each series' known range.

    Known years may differ between series. Each row includes its bounding `lower_year` and
    `upper_year`, plus `upper_weight`. A known year keeps its value and is used as both bounds.
    """
    year_window = Window.partitionBy(*keys).orderBy("time_year")
    intervals_df = _yearly_totals(annual_df, keys).select(
        *keys,
        col("time_year").alias("lower_year"),
        col("value").alias("_lower"),
        lead("time_year").over(year_window).alias("_next_year"),
        lead("value").over(year_window).alias("_upper"),
    )
    year = col("time_year")
    lower_year = col("lower_year")
    next_year = col("_next_year")
    years = explode(sequence(lower_year, coalesce(next_year - 1, lower_year)))
    is_known_year = year == lower_year
    weight = when(is_known_year, 0.0).otherwise(
        (year - lower_year) / (next_year - lower_year)
    )
    interpolated_value = (1 - weight) * col("_lower") + weight * col("_upper")
    return intervals_df.withColumn("time_year", years).select(
        *keys,
        year,
        lower_year,
        when(is_known_year, lower_year).otherwise(next_year).alias("upper_year"),
        weight.alias("upper_weight"),
        when(is_known_year, col("_lower")).otherwise(interpolated_value).alias("value"),
    )


def derive_growth_rates(
    annual_df: DataFrame, keys: Sequence[str], first_year: int, last_year: int
) -> DataFrame:
    """Compute each series' `first_value`, `last_value` and compound annual growth `rate`."""
    if last_year <= first_year:
        raise ValueError(
            f"the last year, {last_year}, must come after the first, {first_year}"
        )
    year, value = col("time_year"), col("value")
    endpoints_df = annual_df.groupBy(*keys).agg(
        F.sum(when(year == first_year, value)).alias("first_value"),
        F.sum(when(year == last_year, value)).alias("last_value"),
    )
    rate = growth_rate(col("first_value"), col("last_value"), last_year - first_year)
    return endpoints_df.withColumn("rate", rate)


def project_growth(
    base: DataFrame,
    rates: DataFrame,
    keys: Sequence[str],
    base_year: int,
    years: Sequence[int],
) -> DataFrame:
    """Project the base year's `value` to each `model_year` by compounding its annual `rate`.

    A series with no matching rate keeps its base value.
    """
    target_years = inline_rows(
        [
            {"model_year": f"{year:04}", "_elapsed": year - base_year}
            for year in sorted(set(years))
        ],
        "model_year string, _elapsed int",
    )
    joined_df = join_time_invariant(
        base.drop("model_year"), rates.select(*keys, "rate"), keys
    )
    growth_factor = F.pow(1 + or_zero("rate"), col("_elapsed"))
    return scale(joined_df.select("*", target_years), growth_factor).drop(
        "rate", "_elapsed"
    )


def fit_growth_trends(
    annual_df: DataFrame, keys: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Fit a log-linear trend to each series by least squares.

    `points` counts the years with a positive total; series with fewer than two are dropped. The
    result includes the annual `rate` and a fitted `value_<year>` column for each of `years`.
    """
    positive_totals_df = _yearly_totals(annual_df, keys).filter(col("value") > 0)
    regression_df = positive_totals_df.groupBy(*keys).agg(
        count("*").alias("points"),
        regr_slope(ln("value"), "time_year").alias("_slope"),
        avg("time_year").alias("_mid_year"),
        avg(ln("value")).alias("_mid_level"),
    )
    slope = col("_slope")
    mean_year = col("_mid_year")
    mean_log = col("_mid_level")
    trend = [
        exp(mean_log + slope * (year - mean_year)).alias(f"value_{year}")
        for year in years
    ]
    fitted_df = regression_df.filter(col("points") >= 2)
    return fitted_df.select(*keys, "points", expm1(slope).alias("rate"), *trend)
