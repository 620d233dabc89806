"""Referential integrity checks: fact ids against dimension records, series ids against lookups.

Each check unions its inputs and aggregates counts per id, so a single group-by replaces joins
in both directions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from loadcube.functions.columns import explode_labelled_columns
from loadcube.operators.frames import constant_frame, sum_by, union_all
from loadcube.operators.layout import project_columns
from loadcube.operators.records import distinct_ids


def _count_id_usage(facts_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return the `row_count` per `dimension` and `id`, given each dimension's fact column."""
    renames = {column: dimension for dimension, column in columns.items()}
    return distinct_ids(
        project_columns(facts_df, list(renames), renames), list(columns)
    )


def _reconcile_usage_with_records(
    usage_dfs: Sequence[DataFrame], records_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Count each id's fact rows (`row_count`) and records (`copies`), using null for none."""
    record_ids_df = records_df.filter(col("dimension").isin(list(dimensions))).select(
        "dimension",
        "id",
        lit(None).cast("long").alias("row_count"),
        lit(1).alias("copies"),
    )
    return sum_by(
        union_all([record_ids_df, *usage_dfs]),
        ["dimension", "id"],
        ["row_count", "copies"],
    )


def check_dimension_records(
    fact_tables: Sequence[tuple[DataFrame, Mapping[str, str]]], records_df: DataFrame
) -> DataFrame:
    """Find each 'unknown_id', 'null_id', 'unused_record' and 'duplicate_record'.

    Each fact table is paired with a mapping from checked dimension to column. `records_df` has a
    `dimension` column. `row_count` counts fact rows, or copies of a duplicate record.
    """
    dimensions = [dimension for _, columns in fact_tables for dimension in columns]
    counts_df = _reconcile_usage_with_records(
        [_count_id_usage(df, columns) for df, columns in fact_tables],
        records_df,
        dimensions,
    )
    row_count = col("row_count")
    record_count = col("copies")
    problem_counts = {
        "unknown_id": when(isnotnull("id") & record_count.isNull(), row_count),
        "null_id": when(isnull("id"), row_count),
        "unused_record": when(row_count.isNull(), lit(0).cast("long")),
        "duplicate_record": when(record_count > 1, record_count),
    }
    problems_df = counts_df.select(
        "dimension",
        "id",
        explode_labelled_columns(problem_counts, "problem", "row_count"),
    )
    return problems_df.dropna(subset=["row_count"]).select(
        "dimension", "problem", "id", "row_count"
    )


def check_trivial_dimensions(
    facts_df: DataFrame,
    trivial_dimensions: Mapping[str, str | None],
    records_df: DataFrame,
) -> DataFrame:
    """Find trivial dimensions that do not have exactly one record or have unmatched fact rows.

    `trivial_dimensions` maps each dimension to its fact column, or None. `stored_ids` counts the
    distinct ids in that column, and `foreign_rows` the rows with a null or unknown id.
    """
    columns = {
        dimension: column for dimension, column in trivial_dimensions.items() if column
    }
    counts_df = _reconcile_usage_with_records(
        [_count_id_usage(facts_df, columns)] if columns else [],
        records_df,
        list(trivial_dimensions),
    )
    dimensions_df = constant_frame(
        facts_df.sparkSession,
        [{"dimension": name} for name in trivial_dimensions],
        "dimension string",
    )
    unmatched_count = when(isnull("copies"), col("row_count"))
    summary_df = (
        union_all([counts_df, dimensions_df])
        .groupBy("dimension")
        .agg(
            count("copies").alias("record_count"),
            count_if(isnotnull("id") & isnotnull("row_count")).alias("stored_ids"),
            coalesce(F.sum(unmatched_count), lit(0)).alias("foreign_rows"),
        )
    )
    return summary_df.filter((col("record_count") != 1) | (col("foreign_rows") > 0))


def check_lookup_ids(
    series_df: DataFrame, lookup_df: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Find mismatches between a dataset's series and lookup tables, with the affected `row_count`.

    By `id`: 'series_without_lookup' and 'lookup_without_series'. By tuple of `dimensions`:
    'null_id' and 'repeated_tuple'. Multiple tuples may share an id.
    """
    tagged_dfs = [
        series_df.select("id", lit(1).alias("in_series")),
        lookup_df.select("id", lit(1).alias("in_lookup")).dropna(),
    ]
    id_counts_df = sum_by(union_all(tagged_dfs), ["id"], ["in_series", "in_lookup"])
    id_rules = {
        "series_without_lookup": when(isnull("in_lookup"), col("in_series")),
        "lookup_without_series": when(isnull("in_series"), col("in_lookup")),
    }
    tuple_counts_df = lookup_df.groupBy(*dimensions).agg(
        count("*").alias("rows"), count_if(isnull("id")).alias("without_id")
    )
    tuple_rules = {
        "null_id": when(col("without_id") > 0, col("without_id")),
        "repeated_tuple": when(col("rows") > 1, col("rows")),
    }
    problems_df = union_all(
        [
            id_counts_df.select(
                "id", explode_labelled_columns(id_rules, "problem", "row_count")
            ),
            tuple_counts_df.select(
                *dimensions,
                explode_labelled_columns(tuple_rules, "problem", "row_count"),
            ),
        ]
    )
    return problems_df.dropna(subset=["row_count"]).select(
        "problem", "id", *dimensions, "row_count"
    )
