"""Versioned tables, stored in directories named `v000001`, `v000002` and so on.

A version is committed once Spark writes its success marker. Versions are never modified or deleted,
so a failed job leaves the previous version readable, and a rerun uses the next version number.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loadcube import filesystem
from loadcube.sources.readers import scan_parquet
from loadcube.sources.writers import write_parquet


def _list_versions(spark: SparkSession, root: str) -> list[int]:
    names = filesystem.list_names(spark, root)
    return sorted(int(name[1:]) for name in names if re.fullmatch(r"v[0-9]{6,}", name))


def _folder(root: str, version: int) -> str:
    return f"{root}/v{version:06d}"


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """Read the latest committed version of a table, or return None if there is none."""
    for version in reversed(_list_versions(spark, root)):
        if filesystem.has_success_marker(spark, _folder(root, version)):
            return scan_parquet(spark, _folder(root, version))
    return None


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write `df` as the table's next version and return it. Concurrent writers are unsupported."""
    return write_parquet(
        df, _folder(root, max(_list_versions(df.sparkSession, root), default=0) + 1)
    )


def materialize(
    spark: SparkSession,
    store_dir: str,
    name: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
) -> DataFrame:
    """Return the table `name` from `store_dir` and register it as a temp view of the same name.

    The table is built only if it has no committed version or `refresh` signals changed inputs.
    """
    root = f"{store_dir}/{name}"
    table = None if refresh else read_latest(spark, root)
    if table is None:
        table = write_version(build(), root)
    table.createOrReplaceTempView(name)
    return table
