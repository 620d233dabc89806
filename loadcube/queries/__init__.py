"""Predefined queries for the load project, with one subpackage per topic.

Each query takes a Spark session and the project's data directory. Queries that write also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Queries expressible in
SQL have a DuckDB equivalent in an adjacent `<query>.sql` file, and the tests compare the results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for info in pkgutil.walk_packages(__path__, f"{__name__}."):
        module = importlib.import_module(info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_query_signature
                and function.__module__ == info.name
                and not name.startswith("_")
            ):
                queries[name] = function
    return queries


def get_equivalent_sql(query: Query) -> str | None:
    """Return a query's DuckDB equivalent, or None. The SQL reads views named after the tables."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
