"""Project tables, each stored as a `<name>.parquet` file or directory under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadcube.functions.parsing import year_number
from loadcube.operators.frames import union_all
from loadcube.operators.records import attach_attributes, attribute_mapping
from loadcube.sources.catalog import Catalog
from loadcube.sources.readers import scan_parquet

SCHEMAS = {
    "home_loads": """
        sample_id bigint, geography string, subsector string, scenario string, metric string,
        ts timestamp_ltz, value double""",
    "load_series": """
        id bigint, ts timestamp_ltz, bld_cooling double, bld_fans double, bld_heating double""",
    "load_lookup": "id bigint, geography string, sector string, subsector string",
    "load_uploads": """
        file_name string, line_no bigint, received_at timestamp_ltz, id bigint, ts_text string,
        year int, month int, day int, hour int,
        bld_cooling string, bld_fans string, bld_heating string""",
    "declared_gaps": "geography string, sector string, subsector string, metric string",
    "solar_profiles": "id bigint, ts timestamp_ltz, electricity_pv double",
    "solar_lookup": """
        id bigint, geography string, model_year string, sector string, subsector string,
        scaling_factor double""",
    "charging_weeks": """
        geography string, subsector string, model_year string, month int, day_of_week int, hour int,
        ev_home double, ev_work double, ev_fast double""",
    "tracts": "id string, name string, county string",
    "outlooks": """
        dataset string, geography string, subsector string, time_year int,
        el_chill double, el_vent double, el_warm double, el_misc double, gas_warm double""",
    "dimension_records": """
        dimension string, id string, dimension_type string, name string, state string,
        time_zone string, division string, region string, sector string, fuel_id string,
        unit string, in_com string, in_res string, in_trans string, in_ind string""",
    "mapping_edges": """
        mapping string, mapping_type string, from_dimension string, to_dimension string,
        from_id string, to_id string, from_fraction double""",
}
# Separate full-year runs of the building and home models use the same schemas.
SCHEMAS |= {
    "year_series": SCHEMAS["load_series"],
    "year_lookup": SCHEMAS["load_lookup"],
    "year_homes": SCHEMAS["home_loads"],
}

# The columns of the subset matrix in `dimension_records`.
SELECTORS = ("in_com", "in_res", "in_trans", "in_ind")


class ProjectTables(Catalog):
    """Catalog that lazily loads tables from a directory and looks up records and mappings.

    Tracts far outnumber other records, so they are stored in a separate table, which also holds
    the tract-to-county mapping.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._spark = spark
        self._folder = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = f"{self._folder}/{name}.parquet"
            self._opened[name] = scan_parquet(self._spark, path, SCHEMAS[name])
        return self._opened[name]

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its on-disk schema, which may differ from the declared schema."""
        return scan_parquet(self._spark, f"{self._folder}/{name}.parquet")

    def model_years(self) -> list[int]:
        """Return the sorted, distinct years parsed from four-digit model-year record ids."""
        years_df = (
            self.records("model_year")
            .select(year_number(col("id")))
            .dropna()
            .distinct()
        )
        return sorted(year for (year,) in years_df.collect())

    def stored_records(self) -> DataFrame:
        return self["dimension_records"]

    def stored_edges(self) -> DataFrame:
        return self["mapping_edges"]

    def records(self, dimension: str) -> DataFrame:
        return self["tracts"] if dimension == "tract" else super().records(dimension)

    def edges(self, source: str, target: str) -> DataFrame:
        if (source, target) == ("tract", "county"):
            return self["tracts"].select("id", "county").toDF("from_id", "to_id")
        return super().edges(source, target)

    def tract_to_state(self) -> list[DataFrame]:
        """Return the unweighted mapping chain from each tract to its county's `state` attribute."""
        return [
            self.edges("tract", "county"),
            attribute_mapping(self.records("county"), "state"),
        ]

    def attach_state(self, df: DataFrame) -> DataFrame:
        """Add the `county` and `state` of each row's tract, or null where they are unknown."""
        with_county_df = attach_attributes(df, "geography", self["tracts"], ["county"])
        return attach_attributes(
            with_county_df, "county", self.records("county"), ["state"]
        )

    def all_records(self) -> DataFrame:
        """Return the records of every `dimension`, including tracts."""
        tracts_df = self["tracts"].select(lit("tract").alias("dimension"), "id", "name")
        return union_all([self["dimension_records"], tracts_df])

    def all_edges(self) -> DataFrame:
        """Return the edges of every mapping, including tract-to-county."""
        dimension_cols = {"from_dimension": lit("tract"), "to_dimension": lit("county")}
        return union_all(
            [
                self["mapping_edges"],
                self.edges("tract", "county").withColumns(dimension_cols),
            ]
        )
