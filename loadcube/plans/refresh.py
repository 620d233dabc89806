"""Incrementally refresh a stored cube after changes to its source series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loadcube.operators.frames import union_all
from loadcube.operators.joins import join_nulls_equal, join_salted
from loadcube.operators.summation import sum_with_updates
from loadcube.workspace import stage


def refresh_cells(
    stored: DataFrame,
    series: DataFrame,
    changes: DataFrame,
    factors: DataFrame,
    dimensions: Sequence[str],
) -> DataFrame:
    """Return the cells of a cube, refreshed with upserts to its source series.

    Args:
        stored: The existing cube: `dimensions`, `ts` and `value`.
        series: The source rows of the cube: `id`, `ts` and `value`.
        changes: Staged upserts, one per `id` and `ts`. Each replaces all existing rows for its key.
        factors: The weights that map series to the dimensions, from `series_factors`.

    Each cell gets its `previous` value and a `status`: 'added', 'revised' or 'kept'. Only the
    affected cells are recomputed, using only the series that contribute to them. Unlike applying
    deltas, this accumulates no rounding error and returns null where no value remains.
    """
    cell_keys = [*dimensions, "ts"]
    affected_cells = stage(
        join_salted(changes, factors, ["id"]).select(*cell_keys).distinct()
    )
    recomputed = sum_with_updates(affected_cells, series, changes, factors, dimensions)

    previous = stored.select(*cell_keys, col("value").alias("previous"))
    unchanged = join_nulls_equal(previous, affected_cells, cell_keys, "anti")
    revised = join_nulls_equal(previous, affected_cells, cell_keys, "semi")
    refreshed = join_nulls_equal(
        recomputed, revised.withColumn("status", lit("revised")), cell_keys, "left"
    )
    parts = [
        unchanged.withColumns({"value": col("previous"), "status": lit("kept")}),
        refreshed.fillna({"status": "added"}),
    ]
    return union_all(parts).select(*cell_keys, "value", "previous", "status")
