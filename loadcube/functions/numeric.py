"""Numeric helpers that handle nulls, zeros and floating-point summation error."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from loadcube.functions.columns import named


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def or_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0.0))


def row_total(col_names: Sequence[str]) -> Column:
    """Sum across columns. Like SQL's SUM, skip nulls and return null if all values are null."""
    columns = [named(name) for name in col_names]
    return when(coalesce(*columns).isNotNull(), sum(map(or_zero, columns)))


def ratio_if_positive(dividend: Column, divisor: Column) -> Column:
    """Return `dividend / divisor` if the divisor is positive, otherwise null."""
    return when(divisor > 0, try_divide(dividend, divisor))


def round_for_comparison(number: Column, decimals: int = 6) -> Column:
    """Round a value so that floating-point summation order does not affect comparisons."""
    return F.round(number, decimals)


def growth_rate(start: Column, end: Column, years: int) -> Column:
    """Return the compound annual growth rate: 0 if both values are 0, null if undefined."""
    ratio = try_divide(end, start)
    return when((start == 0) & (end == 0), 0.0).when(
        ratio >= 0, F.pow(ratio, 1 / years) - 1
    )
