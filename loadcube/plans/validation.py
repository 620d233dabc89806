"""Data quality checks that a two-table dataset should pass before it is queried."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from loadcube.functions.columns import any_of
from loadcube.operators.frames import constant_frame, repeated, sum_by, union_labelled
from loadcube.operators.records import attach_attributes
from loadcube.quality.associations import count_declarations, expected_associations
from loadcube.quality.coverage import compute_time_coverage
from loadcube.quality.schema import report_column_problems, conform_to_schema
from loadcube.sources.readers import Schema
from loadcube.sources.writers import write_parquet
from loadcube.timeaxis import TimeGrid
from loadcube.workspace import stage


@dataclass(frozen=True)
class Expectations:
    """The declared schemas and constraints that a dataset is validated against.

    Attributes:
        series_schema: The columns and types of the series table.
        lookup_schema: The columns and types of the lookup table.
        grid: The timestamps that every series must contain exactly once.
        records: The records of each dimension in the lookup, largest dimension first.
        valid_pairs: The valid combinations of `sector` and `subsector`.
        declared_gaps: Patterns matching the combinations that are known to be missing.
    """

    series_schema: Schema
    lookup_schema: Schema
    grid: TimeGrid
    records: Mapping[str, DataFrame]
    valid_pairs: DataFrame
    declared_gaps: DataFrame


def validate_dataset(
    series: DataFrame,
    lookup: DataFrame,
    expected: Expectations,
    path: str,
    overwrite: bool = False,
) -> DataFrame:
    """Run every check, and return each `check_name` with its `violations` and whether it `passed`.

    The failing ids and tuples are written to `path`, partitioned by check. A failure does not stop
    the other checks: schema mismatches are written under 'bad_column', and the remaining checks
    run on the tables conformed to their schemas. The series are read once.
    """
    tables = {
        "series": (series, expected.series_schema),
        "lookup": (lookup, expected.lookup_schema),
    }
    violations = _find_violations(
        *(conform_to_schema(*table) for table in tables.values()), expected
    )
    labelled = union_labelled(
        {**violations, "bad_column": report_column_problems(tables)}, "check_name"
    )
    written = write_parquet(labelled, path, overwrite, partition_by=["check_name"])
    checks = [{"check_name": name} for name in violations]
    return summarize_checks(written.withColumn("violations", lit(1)), checks)


def summarize_checks(
    violations: DataFrame, checks: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Return the total `violations` and a `passed` flag for each check that was run."""
    keys = list(checks[0])
    checks_df = constant_frame(
        violations.sparkSession, checks, ", ".join(f"{key} string" for key in keys)
    )
    summary = checks_df.join(
        sum_by(violations, keys, ["violations"]), keys, "left"
    ).fillna(0)
    return summary.withColumn("passed", col("violations") == 0)


def _find_violations(
    series: DataFrame, lookup: DataFrame, expected: Expectations
) -> dict[str, DataFrame]:
    dimensions = list(expected.records)
    coverage = stage(
        compute_time_coverage(series, ["id"], expected.grid).select("id", "complete")
    )
    lookup_ids = lookup.select("id").dropna().distinct()
    valid_pairs = expected.valid_pairs.select("sector", "subsector").dropna()
    known_subsector_rows = lookup.join(valid_pairs, "subsector", "semi")
    present = lookup.select(*dimensions).distinct()
    missing = expected_associations(expected.records, [valid_pairs]).join(
        present, dimensions, "anti"
    )
    gaps = count_declarations(missing, expected.declared_gaps, dimensions)
    return {
        "null_id": lookup.filter(isnull("id")),
        "id_without_series": lookup_ids.join(coverage, "id", "anti"),
        "series_without_lookup": coverage.join(lookup_ids, "id", "anti").select("id"),
        "unknown_record": find_rows_with_unknown_ids(lookup, expected.records),
        "repeated_tuple": repeated(lookup, dimensions),
        "unexpected_pair": known_subsector_rows.join(
            valid_pairs, ["sector", "subsector"], "anti"
        ),
        "undeclared_gap": gaps.filter(col("declarations") == 0).select(*dimensions),
        "bad_time": coverage.filter(~col("complete")).select("id"),
    }


def find_rows_with_unknown_ids(
    lookup: DataFrame, records: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the rows whose id in any given dimension is null or missing from its records."""
    flagged = lookup
    for dimension, dimension_records in records.items():
        known_ids = dimension_records.select(
            "id", lit(True).alias(f"known_{dimension}")
        )
        flagged = attach_attributes(
            flagged, dimension, known_ids, [f"known_{dimension}"]
        )
    has_unknown_id = any_of(isnull(f"known_{dimension}") for dimension in records)
    return flagged.filter(has_unknown_id).select(*lookup.columns)
