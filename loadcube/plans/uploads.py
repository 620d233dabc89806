"""Validate uploaded lines and upsert them into stored hourly series.

A line has `file_name`, `line_no`, `received_at`, a series `id`, a timestamp as either `ts_text` or
`year`, `month`, `day` and `hour`, and one string column per metric. Lines with the same file name
and line number are duplicates from a retried transfer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from loadcube.functions.clock import grid_slot
from loadcube.functions.columns import any_of, named
from loadcube.functions.parsing import (
    is_blank,
    parse_number,
    parse_timestamps,
    timestamp_from_parts,
)
from loadcube.operators.frames import keep_max_by, union_all
from loadcube.operators.joins import join_salted
from loadcube.sources.datasets import TIME_PARTS
from loadcube.sources.versions import write_version
from loadcube.sources.writers import write_tables
from loadcube.timeaxis import TimeGrid
from loadcube.workspace import cached, run_concurrently, stage

LINE_KEY = ("file_name", "line_no")
HOUR_KEY = ("id", "ts")
# Deduplication order: for each series and hour, keep the line that sorts last by these columns.
PRECEDENCE = ("received_at", *LINE_KEY)


def validate_lines(
    lines: DataFrame, metrics: Sequence[str], grid: TimeGrid
) -> DataFrame:
    """Add a validation `status` and a `typed` struct with the parsed timestamp and metrics.

    The status is the first match among 'no_id', 'bad_time', 'off_grid', 'bad_value' and 'ok'.
    Timestamps are parsed in the grid's time zone. An invalid `ts_text` never falls back to the
    date and hour columns.
    """
    ts_text = col("ts_text")
    ts_from_parts = timestamp_from_parts(*map(col, TIME_PARTS), grid.zone)
    ts = when(ts_text.isNull(), ts_from_parts).otherwise(
        parse_timestamps(ts_text, grid.zone)
    )
    parsed_metrics = [parse_number(named(name)).alias(name) for name in metrics]
    typed = col("typed")
    status = (
        when(isnull("id"), "no_id")
        .when(typed["ts"].isNull(), "bad_time")
        .when(grid_slot(typed["ts"], grid).isNull(), "off_grid")
        .when(
            any_of(typed[name].isNull() & ~is_blank(named(name)) for name in metrics),
            "bad_value",
        )
        .otherwise("ok")
    )
    parsed = lines.withColumn("typed", struct(ts.alias("ts"), *parsed_metrics))
    return parsed.withColumn("status", status)


def get_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the valid lines with their parsed values."""
    return validated.filter(col("status") == "ok").select(*PRECEDENCE, "id", "typed.*")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the distinct invalid lines with their raw values and status."""
    return validated.filter(col("status") != "ok").drop("typed").distinct()


def get_latest_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the latest valid line for each series and hour."""
    return keep_max_by(get_valid_lines(validated), HOUR_KEY, PRECEDENCE)


def ingest_uploads(
    lines: DataFrame,
    metrics: Sequence[str],
    grid: TimeGrid,
    output_dir: str,
    overwrite: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write and return the typed table `accepted.parquet` and `quarantine.parquet`."""
    validated = stage(validate_lines(lines.distinct(), metrics, grid))
    tables = {
        f"{output_dir}/accepted.parquet": get_valid_lines(validated),
        f"{output_dir}/quarantine.parquet": get_rejected_lines(validated),
    }
    accepted, rejected = write_tables(tables, overwrite).values()
    return accepted, rejected


def merge_series(series: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes by `id` and `ts`, replacing all rows of a matched key with its one change.

    `origin` is 'kept', 'updated' or 'inserted'. Unlike a full outer join, these joins avoid
    shuffling the series when the changes are small enough to broadcast. Either way, a task holds
    only changed hours, so its memory use does not depend on how many hours are stored.
    """
    join_keys = list(HOUR_KEY)
    unmatched = join_salted(series, changes, join_keys, "anti", unique_keys=True)
    unchanged = unmatched.withColumn("origin", lit("kept"))
    matched_keys = join_salted(
        series.select(*join_keys), changes, join_keys, "semi", unique_keys=True
    )
    updated_keys = matched_keys.distinct().withColumn("origin", lit("updated"))
    upserts = changes.join(updated_keys, join_keys, "left").fillna(
        {"origin": "inserted"}
    )
    return union_all([unchanged, upserts])


def upsert_series(
    series: DataFrame,
    lines: DataFrame,
    metrics: Sequence[str],
    grid: TimeGrid,
    base_path: str,
) -> DataFrame:
    """Merge uploads into series, and write the result as the next version of `base_path/series`.

    Invalid lines are written as the next version of `base_path/quarantine`. Reapplying the same
    uploads to the result changes no values, so an interrupted run is safe to retry.
    """
    columns = [*HOUR_KEY, *map(named, metrics)]
    with cached(validate_lines(lines, metrics, grid)) as validated:
        jobs = {
            "changes": lambda: stage(
                get_latest_valid_lines(validated).select(*columns)
            ),
            "quarantine": lambda: write_version(
                get_rejected_lines(validated), f"{base_path}/quarantine"
            ),
        }
        changes = run_concurrently(series.sparkSession, jobs)["changes"]
    return write_version(
        merge_series(series.select(*columns), changes), f"{base_path}/series"
    )
