"""Validation of all datasets submitted to a project, for any layout and time axis."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    isnull,
    lit,
    nullifzero,
    unix_micros,
    when,
)

from loadcube.functions import clock
from loadcube.functions.columns import all_of
from loadcube.model import Project, Submission
from loadcube.operators.frames import union_labelled
from loadcube.operators.records import attach_attributes
from loadcube.plans.validation import summarize_checks, find_rows_with_unknown_ids
from loadcube.quality import coverage
from loadcube.quality.associations import count_declarations, missing_associations
from loadcube.quality.requirements import check_required_single
from loadcube.quality.schema import report_column_problems, conform_to_schema
from loadcube.sources.writers import write_parquet
from loadcube.timeaxis import Annual, RepresentativeWeek, TimeGrid, TimeInvariant
from loadcube.workspace import run_concurrently, stage


def validate_project(project: Project, path: str, overwrite: bool = False) -> DataFrame:
    """Return the `violations` count and `passed` flag for each `dataset` and `check_name`.

    * unknown_record: rows with an id that is null or matches no dimension record.
    * missing_association: combinations of records without rows, unless declared as gaps.
    * bad_time: series whose rows do not match their time axis one-to-one.
    * missing_<dimension>: required project records that no row maps to.

    A failed check does not stop the others. The violating ids and combinations are written to
    `path`, partitioned by dataset and check. Schema mismatches are included as 'bad_column'.
    """
    actions = {
        name: partial(_run_checks, submit)
        for name, submit in project.submissions.items()
    }
    results = run_concurrently(SparkSession.active(), actions)
    violations = union_labelled(
        {name: df for name, (_, df) in results.items()}, "dataset"
    )
    written = write_parquet(
        violations, path, overwrite, partition_by=["dataset", "check_name"]
    )
    executed_checks = [
        {"dataset": name, "check_name": check}
        for name, (checks, _) in results.items()
        for check in checks
    ]
    return summarize_checks(written, executed_checks)


def _run_checks(submit: Callable[[], Submission]) -> tuple[list[str], DataFrame]:
    """Run a dataset's checks. Return their names and the failing rows with `violations` counts."""
    submission = submit()
    dataset = submission.dataset
    requirements = submission.required
    tables = {"data": (dataset.data, submission.data_schema)}
    if dataset.lookup is not None:
        tables["lookup"] = (dataset.lookup, submission.lookup_schema)
    data = conform_to_schema(*tables["data"])
    dimension_rows = conform_to_schema(*tables.get("lookup", tables["data"]))

    group_cols = dict.fromkeys(
        [*submission.records, *(req.column for req in requirements.values())]
    )
    combinations = stage(
        dimension_rows.groupBy(*group_cols).agg(count("*").alias("violations"))
    )
    slot_index_and_count = _get_slot_index_and_count(submission, data.columns)
    violations_by_check = {
        "unknown_record": find_rows_with_unknown_ids(combinations, submission.records),
        "missing_association": _find_undeclared_gaps(combinations, submission),
        "bad_time": coverage.find_incomplete_series(
            data, submission.series_keys, *slot_index_and_count
        ),
    }
    for name, requirement in requirements.items():
        missing_records = check_required_single(combinations, {name: requirement})
        violations_by_check[f"missing_{name}"] = missing_records.select(
            col("id").alias("record")
        )
    violations = union_labelled(
        {**violations_by_check, "bad_column": report_column_problems(tables)},
        "check_name",
    )
    return list(violations_by_check), stage(violations.fillna({"violations": 1}))


def _find_undeclared_gaps(combinations: DataFrame, submission: Submission) -> DataFrame:
    missing, declared_gaps = (
        missing_associations(combinations, submission.records),
        submission.declared_gaps,
    )
    if declared_gaps is None:
        return missing
    for attribute, dimension in submission.implied.items():
        missing = attach_attributes(
            missing, dimension, submission.records[dimension], [attribute]
        )
    shared_cols = [name for name in declared_gaps.columns if name in missing.columns]
    applicable_gaps = declared_gaps.filter(
        all_of(
            isnull(name) for name in declared_gaps.columns if name not in shared_cols
        )
    )
    declaration_counts = count_declarations(missing, applicable_gaps, shared_cols)
    return declaration_counts.filter("declarations = 0").select(*submission.records)


def _get_slot_index_and_count(
    submission: Submission, columns: list[str]
) -> tuple[Column, int]:
    """Return each row's slot index on the time axis (null if it has none) and the slot count."""
    match time_axis := submission.dataset.time:
        case TimeGrid() if submission.any_start:
            elapsed_micros = unix_micros("ts") - time_axis.first_micros
            is_aligned = elapsed_micros % time_axis.step_micros == 0
            return (
                when(is_aligned, clock.whole(elapsed_micros, time_axis.step)),
                time_axis.size,
            )
        case TimeGrid():
            return clock.grid_slot(col("ts"), time_axis), time_axis.size
        case RepresentativeWeek():
            return coverage.representative_slot(), coverage.REPRESENTATIVE_SLOTS
        case Annual() if submission.years:
            year_position = array_position(
                lit(list(submission.years)), col("time_year")
            )
            return nullifzero(year_position), len(submission.years)
        case TimeInvariant():
            time_cols = {*TimeGrid.columns, *Annual.columns} & set(columns)
            return when(all_of(map(isnull, time_cols)), 0), 1
    raise ValueError(
        f"a submission on {time_axis} has to declare its years, or a grid of its hours"
    )
