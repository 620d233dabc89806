"""Iterative proportional fitting of modelled values to benchmark shares along two dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loadcube.operators.frames import sum_by
from loadcube.operators.joins import join_salted
from loadcube.workspace import stage

ITERATIONS_PER_STAGE = 4


def calibrate(
    modelled: DataFrame, benchmark: DataFrame, margins: tuple[str, str], iterations: int
) -> DataFrame:
    """Add a `calibrated` column that rescales `value` toward the benchmark's marginal shares.

    Only rows with a positive value and a positive benchmark for their cell are kept. The benchmark
    is scaled to the total of those rows, so calibration preserves that total. Each iteration fits
    the first margin's targets, then the second's.

    All rows in a cell share one factor, so fitting runs on cell totals and the rows are scaled
    only once. Each window partition holds one cell per distinct value of the other margin.
    """
    positive_df = stage(modelled.filter(col("value") > 0))
    targets = sum_by(benchmark, margins).withColumnRenamed("value", "target")
    joined_df = sum_by(positive_df, margins).join(
        targets.filter(col("target") > 0), list(margins)
    )
    cells = stage(joined_df.withColumn("factor", lit(1.0)))
    (benchmark_scale,) = cells.agg(F.sum("value") / F.sum("target")).first()
    for iteration in range(1, iterations + 1):
        for margin_window in map(Window.partitionBy, margins):
            fitted_total = F.sum(col("value") * col("factor")).over(margin_window)
            correction = (
                F.sum("target").over(margin_window) * benchmark_scale / fitted_total
            )
            cells = cells.withColumn("factor", col("factor") * correction)
        if iteration % ITERATIONS_PER_STAGE == 0:
            cells = stage(cells)
    calibrated = (col("value") * col("factor")).alias("calibrated")
    with_factors_df = join_salted(
        positive_df, cells.select(*margins, "factor"), margins
    )
    return with_factors_df.select(*modelled.columns, calibrated)
