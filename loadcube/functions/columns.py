"""General helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)


def named(name: str) -> Column:
    """Reference a column by quoted name. Pivoted names are record ids and may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def tuple_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of `columns`, adding null flags because Spark's hashes skip nulls."""
    return xxhash64(lit(seed), *columns, *[isnull(name) for name in columns])


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving input order."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return array_compact(array(*labels).cast("array<string>"))


def explode_labelled_columns(
    cols_by_label: Mapping[str, Column], label_col: str, value_col: str
) -> Column:
    """Build a generator expression that unpivots columns into (label, value) rows.

    Unlike `DataFrame.unpivot`, a generator preserves its input's partitioning, so regrouping by
    the same keys avoids a second shuffle.
    """
    structs = [
        struct(lit(name).alias(label_col), col.alias(value_col))
        for name, col in cols_by_label.items()
    ]
    return inline(array(*structs))
