"""Row filters. These never modify or duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadcube.functions.clock import timestamp_literal
from loadcube.functions.columns import named
from loadcube.model import Chain, Ids, Selection
from loadcube.operators.frames import collect_if_small
from loadcube.operators.joins import join_salted
from loadcube.operators.mapping import mapping_preimage
from loadcube.operators.records import record_ids, subset_members
from loadcube.workspace import stage


def filter_time_range(
    df: DataFrame, time_zone: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Keep rows with `ts` between `start` and `end` inclusive, interpreted in `time_zone`."""
    if start is not None:
        df = df.filter(col("ts") >= timestamp_literal(start, time_zone))
    if end is not None:
        df = df.filter(col("ts") <= timestamp_literal(end, time_zone))
    return df


def filter_record_ids(df: DataFrame, column: str, ids: Ids) -> DataFrame:
    """Filter facts, records or edges by a list of ids or by a DataFrame's `id` column.

    Small id sets are pushed down to the scan for partition pruning and row group skipping. Large
    id DataFrames are applied with a semi-join.
    """
    id_list = collect_if_small(ids.select("id")) if isinstance(ids, DataFrame) else ids
    if id_list is None:
        ids_df = stage(record_ids(ids, column))
        return join_salted(df, ids_df, [column], "semi").select(*map(named, df.columns))
    return df.filter(col(column).isin(list(dict.fromkeys(id_list))))


def filter_dimensions(df: DataFrame, selection: Selection) -> DataFrame:
    """Keep rows that match one of the selected ids for every dimension in `selection`."""
    for dimension, ids in selection.items():
        df = filter_record_ids(df, dimension, ids)
    return df


def filter_by_supplemental(
    df: DataFrame, dimension: str, chain: Chain, target_ids: Ids
) -> DataFrame:
    """Keep rows that `chain` maps to any of `target_ids`, such as the geographies in two states."""
    return filter_record_ids(
        df, dimension, mapping_preimage(chain, target_ids) if chain else target_ids
    )


def filter_by_subset(
    df: DataFrame,
    dimension: str,
    subset_matrix: DataFrame,
    selectors: Sequence[str],
    chain: Chain = (),
) -> DataFrame:
    """Keep rows whose record belongs to any of `selectors`, directly or via a mapping chain."""
    return filter_by_supplemental(
        df, dimension, chain, subset_members(subset_matrix, selectors)
    )
