"""K-means clustering of daily load profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
    zip_with,
)

from loadcube.functions import clock
from loadcube.functions.numeric import round_for_comparison, is_finite
from loadcube.timeaxis import HOUR, to_micros
from loadcube.workspace import stage

HOURS_OF_DAY = range(24)


def _array_sum(array_col: Column | str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def compute_daily_profiles(df: DataFrame, unit_col: str, used: Column) -> DataFrame:
    """Compute each unit's `shape`: 24 hourly means, normalized to sum to 1.

    Only finite values in rows matching `used` are averaged. Hours are measured from the unit's
    earliest row, regardless of `used`, which aligns units in different time zones on local time.
    Units with a missing hour or a non-positive sum are dropped. `peak_hour` is the earliest hour
    with the largest share.
    """
    value = when(used & is_finite(col("value")), col("value"))
    time_of_day = pmod(unix_micros("ts"), lit(to_micros(24 * HOUR))).alias(
        "time_of_day"
    )
    totals_df = df.groupBy(unit_col, time_of_day).agg(
        unix_micros(F.min("ts")).alias("earliest"),
        F.sum(value).alias("total"),
        count(value).alias("readings"),
    )
    elapsed = col("earliest") - F.min("earliest").over(Window.partitionBy(unit_col))
    by_hour = totals_df.withColumn("hour", clock.whole(elapsed, HOUR) % 24).groupBy(
        unit_col, "hour"
    )
    hourly_df = by_hour.agg(try_divide(F.sum("total"), F.sum("readings")).alias("mean"))
    ordered_means = sort_array(collect_list(struct("hour", "mean")))["mean"]
    means_df = (
        hourly_df.groupBy(unit_col)
        .agg(ordered_means.alias("means"))
        .filter(size("means") == 24)
    )
    valid_df = means_df.withColumn("total", _array_sum("means")).filter(
        col("total") > 0
    )
    shares = transform("means", lambda mean: mean / col("total"))

    rounded_shares = transform("shape", lambda share: round_for_comparison(share, 9))
    peak_hour = (array_position(rounded_shares, array_max(rounded_shares)) - 1).cast(
        "int"
    )
    return valid_df.select(unit_col, shares.alias("shape")).withColumn(
        "peak_hour", peak_hour
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Group load profiles into at most `clusters` clusters.

    Returns two DataFrames: the profiles with their `cluster` and squared `distance` to its
    centroid, and the clusters with their `members` count and `mean_shape`.
    """
    assigned_df = stage(_assign_clusters(stage(profiles), clusters, seed))
    mean_shape = array(*[expr(f"avg(shape[{hour}])") for hour in HOURS_OF_DAY])
    agg_exprs = [count("*").alias("members"), mean_shape.alias("mean_shape")]
    centroids = stage(assigned_df.groupBy("cluster").agg(*agg_exprs))
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = _array_sum(squared_diffs).alias("distance")
    return (
        assigned_df.join(centroids, "cluster").select(*assigned_df.columns, distance),
        centroids,
    )


def _assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    # Spark's k-means fails with fewer than two distinct points.
    if profiles.select("shape").distinct().limit(2).count() < 2:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("shape"))
    model = KMeans(predictionCol="cluster", k=clusters, seed=seed, maxIter=100).fit(
        features_df
    )
    return model.transform(features_df).drop("features")
