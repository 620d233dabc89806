"""Predict a series' dimension record, such as its building type, from its load shape."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    hypot,
    isnull,
    lit,
    sin,
    sqrt,
    try_divide,
    when,
)

from loadcube.functions import clock
from loadcube.functions.columns import named
from loadcube.functions.numeric import is_finite, or_zero
from loadcube.operators.lookup import restrict_lookup
from loadcube.workspace import stage

# Frequencies, in cycles per day, whose amplitude and phase describe a daily load profile.
HARMONICS = (1, 2, 3)
FIRST_WEEKEND_HOUR = 5 * 24


def series_labels(lookup: DataFrame, dimension: str, records: DataFrame) -> DataFrame:
    """Return a `label` for each series `id` that the lookup maps to exactly one known record."""
    has_single_label = F.min(dimension) == F.max(dimension)
    valid_df = restrict_lookup(lookup, {dimension: records})
    return (
        valid_df.groupBy("id")
        .agg(when(has_single_label, F.min(dimension)).alias("label"))
        .dropna()
    )


def shape_features(series: DataFrame, metrics: Sequence[str], zone: str) -> DataFrame:
    """Compute each metric's mean level, weekend ratio and daily harmonics per series `id`.

    Features are based on averages, so they are robust to gaps and duplicate rows and need only one
    pass for any series length. A square-root transform dampens spikes. Features that cannot be
    computed default to 0.
    """
    sqrt_cols = {
        f"root_{index}": when(is_finite(named(name)), sqrt(F.abs(named(name))))
        for index, name in enumerate(metrics)
    }
    harmonic_cols = {}
    for cycles in HARMONICS:
        angle = col("hour") * (2 * math.pi * cycles / 24)
        harmonic_cols |= {f"cos_{cycles}": cos(angle), f"sin_{cycles}": sin(angle)}
    df = series.withColumn("hour", clock.hour_of_week("ts", zone)).withColumns(
        sqrt_cols | harmonic_cols
    )
    features = [
        feature for name in sqrt_cols for feature in _build_feature_columns(col(name))
    ]
    return df.groupBy("id").agg(
        *[
            or_zero(feature).alias(f"feature_{index}")
            for index, feature in enumerate(features)
        ]
    )


def _build_feature_columns(sqrt_value: Column) -> list[Column]:
    mean = avg(sqrt_value)

    def relative_covariance(harmonic_col: str) -> Column:
        return try_divide(avg(sqrt_value * col(harmonic_col)), mean) - avg(harmonic_col)

    weekend_mean = avg(when(col("hour") >= FIRST_WEEKEND_HOUR, sqrt_value))
    features = [mean, try_divide(weekend_mean, mean)]
    for cycles in HARMONICS:
        cosine = relative_covariance(f"cos_{cycles}")
        sine = relative_covariance(f"sin_{cycles}")
        features += [cosine, sine, hypot(cosine, sine)]
    return features


def infer_labels(
    features: DataFrame, labels: DataFrame, held_out: Column, seed: int
) -> DataFrame:
    """Train a random forest and return the `label`, `role` and `predicted` label for each `id`.

    The role is 'unlabelled' if there is no label, 'test' if `held_out` is true, and 'train'
    otherwise. Only 'train' rows are used for fitting; if there are none, predictions are null.
    """
    role = when(isnull("label"), "unlabelled").when(held_out, "test").otherwise("train")
    examples = stage(features.join(labels, "id", "left").withColumn("role", role))
    train_df = examples.filter(col("role") == "train")
    if train_df.isEmpty():
        return examples.select(
            "id", "label", "role", lit(None).cast("string").alias("predicted")
        )

    feature_cols = [name for name in features.columns if name != "id"]
    indexer = StringIndexer(
        inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        RandomForestClassifier(labelCol="class", numTrees=60, maxDepth=7, seed=seed),
        IndexToString(
            inputCol="prediction", outputCol="predicted", labels=indexer_model.labels
        ),
    ]
    model = Pipeline(stages=stages).fit(indexer_model.transform(train_df))
    return model.transform(examples).select("id", "label", "role", "predicted")
