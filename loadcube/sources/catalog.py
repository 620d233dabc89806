"""Catalogs for looking up a project's dimension records and mappings by dimension name.

The mapping from `county` to `state` is named `county_to_state`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from loadcube.functions.units import METERED_ENERGY, UnitTable
from loadcube.model import MappingType
from loadcube.operators.frames import constant_frame
from loadcube.operators.units import with_unit_conversion
from loadcube.sources.metadata import load_dimension_files, load_mapping_files
from loadcube.workspace import stage

MAPPING_NAME_SEPARATOR = "_to_"
# Dimension attributes used by the built-in operators.
DEFAULT_ATTRIBUTES = ("state", "time_zone", "fuel_id", "unit")


class Catalog(ABC):
    """Storage-agnostic interface for looking up dimension records and mappings by name."""

    @abstractmethod
    def stored_records(self) -> DataFrame:
        """Return all dimension records, with a `dimension` column."""

    @abstractmethod
    def stored_edges(self) -> DataFrame:
        """Return all edges with their `mapping`, `mapping_type` and source/target dimensions."""

    def records(self, dimension: str) -> DataFrame:
        """Return the records of one dimension."""
        return self.stored_records().filter(col("dimension") == dimension)

    def edges(self, source: str, target: str) -> DataFrame:
        """Return the mapping edges from the `source` dimension to the `target` dimension."""
        mapping = self.stored_edges().filter(
            col("mapping") == source + MAPPING_NAME_SEPARATOR + target
        )
        return mapping.select("from_id", "to_id", "from_fraction")

    def chain(self, *dimensions: str) -> list[DataFrame]:
        """Return the mapping for each consecutive pair of dimensions."""
        return [self.edges(source, target) for source, target in pairwise(dimensions)]

    def metric_chain(
        self, source: str, target: str, units: UnitTable = METERED_ENERGY
    ) -> list[DataFrame]:
        """Return the mapping chain between two metric dimensions, including unit conversion."""
        metric_records = self.records(source), self.records(target)
        return with_unit_conversion(self.chain(source, target), *metric_records, units)


class FileCatalog(Catalog):
    """Catalog backed by two directories of CSV files named after their dimension or mapping.

    `mapping_types` declares the type of each mapping that is not a many-to-one aggregation. The
    files are read once, at initialization.
    """

    def __init__(
        self,
        spark: SparkSession,
        dimensions_dir: str,
        mappings_dir: str,
        mapping_types: Mapping[str, MappingType] | None = None,
        attributes: Sequence[str] = DEFAULT_ATTRIBUTES,
    ) -> None:
        self._records = stage(load_dimension_files(spark, dimensions_dir, attributes))
        type_rows = [
            {"mapping": name, "mapping_type": kind}
            for name, kind in (mapping_types or {}).items()
        ]
        types_df = constant_frame(
            spark, type_rows, "mapping string, mapping_type string"
        )
        dimension_columns = {
            "from_dimension": substring_index("mapping", MAPPING_NAME_SEPARATOR, 1),
            "to_dimension": substring_index("mapping", MAPPING_NAME_SEPARATOR, -1),
        }
        edges = load_mapping_files(spark, mappings_dir).withColumns(dimension_columns)
        self._edges = stage(edges.join(types_df, "mapping", "left"))

    def stored_records(self) -> DataFrame:
        return self._records

    def stored_edges(self) -> DataFrame:
        return self._edges
