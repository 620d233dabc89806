"""Unit conversion based on the `unit` attribute of metric records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadcube.functions.units import ENERGY, UnitTable, conversion_factor
from loadcube.model import Chain


def convert_units(
    df: DataFrame,
    records: DataFrame,
    target_unit: str,
    units: UnitTable = ENERGY,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add each metric's `unit`, and its value in `target_unit` as `converted`.

    If the unit is missing or incompatible (e.g. power vs. energy), `convertible` is false and
    `converted` is null. `keys` are extra join keys for facts and records that span dimensions.
    """
    metric_units = records.select(*keys, col("id").alias("metric"), "unit").distinct()
    factor = conversion_factor(col("unit"), target_unit, units)
    return df.join(metric_units, [*keys, "metric"], "left").withColumns(
        {"converted": col("value") * factor, "convertible": factor.isNotNull()}
    )


def build_unit_mapping(
    records: DataFrame, target_unit: str, units: UnitTable = ENERGY
) -> DataFrame:
    """Map each metric to itself, weighted by its conversion factor to `target_unit`.

    A metric whose unit is not in `units` has no mapping edge, so its rows are dropped.
    """
    factor = conversion_factor(col("unit"), target_unit, units)
    metric_units = (
        records.filter(col("unit").isin(*units)).select("id", "unit").distinct()
    )
    return metric_units.select("id", "id", factor).toDF(
        "from_id", "to_id", "from_fraction"
    )


def with_unit_conversion(
    chain: Chain,
    source_records: DataFrame,
    target_records: DataFrame,
    units: UnitTable = ENERGY,
) -> list[DataFrame]:
    """Extend a metric mapping chain to convert from the source units to the target units.

    Values pass through the chain in a common unit, so metrics with different units can be combined.
    """
    common_unit = next(iter(units))
    target_to_common = build_unit_mapping(target_records, common_unit, units)
    common_to_target = target_to_common.withColumn(
        "from_fraction", 1 / col("from_fraction")
    )
    return [
        build_unit_mapping(source_records, common_unit, units),
        *chain,
        common_to_target,
    ]
