"""Compute monthly and annual energy without expanding the data to hourly rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, isnotnull, lit, posexplode, when

from loadcube.functions import clock
from loadcube.functions.numeric import or_zero, ratio_if_positive
from loadcube.operators.frames import sum_by
from loadcube.operators.lookup import FACTOR, apply_scaling_factor
from loadcube.operators.time_alignment import wrap_time
from loadcube.timeaxis import IntervalLabel, TimeGrid


def monthly_yield(
    profiles: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    value_col: str,
    year: int,
    zone: str,
) -> DataFrame:
    """Compute `capacity`, `energy` and `capacity_factor` by lookup `keys` and `month`.

    Profiles contain energy per unit of capacity and are wrapped into `year`. Lookup rows with no
    capacity or no profile values are excluded. Each profile is pre-aggregated to 12 monthly totals
    before the lookup join.
    """
    hourly_df = wrap_time(
        profiles.filter(isnotnull(value_col)), TimeGrid.of_year(year, zone)
    )
    with_month_df = hourly_df.withColumn("month", F.month(clock.local_date("ts", zone)))
    monthly_sums = {
        f"month_{month}": or_zero(F.sum(when(col("month") == month, col(value_col))))
        for month in range(1, 13)
    }
    yields_df = with_month_df.groupBy("id").agg(
        lit(1.0).alias("capacity"),
        *[total.alias(name) for name, total in monthly_sums.items()],
    )
    capacity_df = lookup.filter(isnotnull(FACTOR))
    totals_df = apply_scaling_factor(
        yields_df, capacity_df, keys, ["capacity", *monthly_sums]
    )

    month = col("index") + 1
    max_energy = col("capacity") * 24 * clock.days_in_month(year, month)
    return totals_df.select(
        "*", posexplode(array(*monthly_sums)).alias("index", "energy")
    ).select(
        *keys,
        month.alias("month"),
        "capacity",
        "energy",
        ratio_if_positive(col("energy"), max_energy).alias("capacity_factor"),
    )


def annualize_weeks(
    weeks: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    label: IntervalLabel,
    year: int,
) -> DataFrame:
    """Compute annual totals of `value_cols` and their combined `peak` from representative weeks.

    Each slot is weighted by how often its weekday occurs in its month. Invalid slots are dropped,
    nulls are treated as 0, and missing hours are not filled.
    """
    valid_df = weeks.withColumn("slot", clock.week_slot(label)).filter(
        isnotnull("slot")
    )
    slot_totals = sum_by(valid_df, [*keys, "month", "slot"], value_cols)
    weight = clock.weekdays_in_month(year, col("month"), floor(col("slot") / 24))
    return slot_totals.groupBy(*keys).agg(
        *[F.sum(or_zero(name) * weight).alias(name) for name in value_cols],
        F.max(sum(map(or_zero, value_cols))).alias("peak"),
    )
