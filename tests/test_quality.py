"""Tests that data quality checks pass on valid data and detect injected errors."""

import random
from itertools import product

import pytest

from loadcube.model import Dataset, MappingType
from loadcube.operators.time_alignment import build_time_grid
from loadcube.plans.validation import Expectations, validate_dataset
from loadcube.quality import associations, coverage, mappings, schema
from loadcube.timeaxis import TimeGrid, TimeInvariant
from tests.helpers import sort_expected_rows, rows

COMBINATIONS_SCHEMA = "geography string, sector string, subsector string, metric string"
TWO_HOUR_GRID = TimeGrid("2012-01-01 00:00", "2012-01-01 01:00", "UTC")


def make_dimension_records(frame, **dimension_ids):
    return {
        name: frame("id string", *zip(values)) for name, values in dimension_ids.items()
    }


def test_compact_patterns_cover_all_missing_associations(frame):
    counties = [f"0{n}" for n in range(8)]
    subsectors = [f"t{n}" for n in range(14)]
    pairs = [("res" if name == "t13" else "com", name) for name in subsectors]
    gaps = [(f"0{n}", None, f"t{n % 2}", None) for n in range(6)]
    series = [
        (c, *pair)
        for c, pair in product(counties, pairs)
        if (c, None, pair[1], None) not in gaps
    ]
    present_df = frame(
        COMBINATIONS_SCHEMA, *[(*row, metric) for row in series for metric in "ab"]
    )
    records = make_dimension_records(
        frame,
        geography=counties,
        sector=["com", "res"],
        subsector=subsectors,
        metric="ab",
    )

    assert len(series) == 106
    missing_df = associations.missing_associations(present_df, records)
    assert missing_df.count() == 236
    patterns_df = associations.compact_missing_associations(present_df, records)
    assert patterns_df.count() == 20

    all_combinations_df = associations.expected_associations(records)
    valid_df = associations.expected_associations(
        records, [frame("sector string, subsector string", *pairs)]
    )
    assert (
        rows(
            associations.check_associations(
                present_df, all_combinations_df, patterns_df
            )
        )
        == []
    )
    assert (
        rows(
            associations.check_associations(
                present_df, valid_df, frame(COMBINATIONS_SCHEMA, *gaps)
            )
        )
        == []
    )


def test_minimal_patterns_match_brute_force_search(frame):
    ids = {"geography": "abcde", "sector": "xy", "subsector": "123", "metric": "m"}
    combinations = list(product(*ids.values()))
    present = [
        *random.Random(3).sample(combinations, 7),
        ("stray", "x", "1", "m"),
        (None, "y", "3", "m"),
    ]

    def matches(pattern, row):
        return all(
            pattern_value in (None, value) for pattern_value, value in zip(pattern, row)
        )

    candidates = product(*[[None, *values] for values in ids.values()])
    unmatched = [
        p
        for p in candidates
        if not any(matches(p, row) for row in present if row in combinations)
    ]
    expected = [
        (*p, 4 - p.count(None), sum(matches(p, row) for row in combinations))
        for p in unmatched
        if not any(other != p and matches(other, p) for other in unmatched)
    ]
    result_df = associations.compact_missing_associations(
        frame(COMBINATIONS_SCHEMA, *present), make_dimension_records(frame, **ids)
    )
    assert rows(result_df) == sort_expected_rows(expected)


def test_valid_combination_tables_are_joined_on_common_columns(frame):
    records = make_dimension_records(
        frame, geography="ab", sector="xy", subsector="12", metric="m"
    )
    valid_dfs = [
        frame("sector string, subsector string", ("x", "1"), ("y", "2")),
        frame("geography string, sector string", ("a", "x"), ("a", "x"), ("b", None)),
    ]
    assert rows(associations.expected_associations(records, valid_dfs)) == [
        ("a", "x", "1", "m")
    ]


def test_all_null_pattern_matches_every_combination(frame):
    combinations_df = frame("a string, b string", ("1", "1"), ("2", "1"))
    patterns_df = frame(
        "a string, b string", (None, None), (None, None), ("1", None), ("1", "2")
    )
    counts_df = associations.count_declarations(
        combinations_df, patterns_df, ["a", "b"]
    )
    assert rows(counts_df) == [("1", "1", 2), ("2", "1", 1)]


def test_present_associations_include_zeros_and_exclude_nulls(frame):
    stacked_df = frame(
        "geography string, metric string, value double",
        ("a", "m", 0.0),
        ("b", "m", None),
    )
    assert rows(
        associations.get_present_associations(Dataset(stacked_df, TimeInvariant()))
    ) == [("a", "m")]


def test_time_gaps_are_measured_across_blocks_and_at_grid_boundaries(spark, frame):
    grid = TimeGrid("2012-01-01 00:00", "2012-01-05 03:00", "UTC")
    timestamps = [ts for (ts,) in rows(build_time_grid(spark, [grid]))]
    series = {
        "whole": timestamps,
        "holed": timestamps[:20] + timestamps[75:] + timestamps[3:5] * 2,
        "late": [*timestamps[2:97], "2012-01-01 00:30", "2013-01-01 00:00"],
    }
    series_df = frame(
        "id string, ts timestamp",
        *[(name, ts) for name in series for ts in series[name]],
    )
    assert rows(coverage.check_time_coverage(series_df, ["id"], grid)) == [
        ("holed", 55, 2, 0, timestamps[20], 55),
        ("late", 5, 0, 2, timestamps[0], 3),
    ]


def test_mapping_constraints_depend_on_mapping_type(frame):
    edges = [("a", "x", 0.5), ("a", "y", 1.0), ("b", "x", 1.0)]
    edges_df = frame(
        "mapping string, mapping_type string, from_dimension string, to_dimension string, "
        "from_id string, to_id string, from_fraction double",
        *[
            (kind.name, kind.value, "own", "base", *edge)
            for kind in MappingType
            for edge in edges
        ],
    )
    records_df = frame(
        "dimension string, id string", *product(["own"], "ab"), *product(["base"], "xy")
    )
    violations = rows(mappings.check_mapping(edges_df, records_df))
    problems = {
        kind.name: {row[1] for row in violations if row[0] == kind.name}
        for kind in MappingType
    }
    assert problems == {
        "ONE_TO_ONE": {"source_repeated", "target_repeated", "weight_not_one"},
        "ONE_TO_ONE_MULTIPLIERS": {"source_repeated", "target_repeated"},
        "ONE_TO_MANY_MULTIPLIERS": {"target_repeated"},
        "MANY_TO_ONE_AGGREGATION": {"source_repeated", "weight_not_one"},
        "MANY_TO_ONE_ASSIGNMENT": {"target_sum"},
        "MANY_TO_MANY_MULTIPLIERS": set(),
    }


def test_values_are_validated_against_declared_types(frame):
    data = [
        ("f", 1, " 7 ", 1),
        ("f", 2, "7.5", 2**40),
        ("f", 2, "7.5", 2**40),
        ("f", 3, "", None),
    ]
    lines_df = frame("file_name string, line_no long, text string, wide long", *data)
    assert rows(schema.check_schema(lines_df, "text int, wide int")) == [
        ("f", "text", "bad_values", 1, 2, "7.5"),
        ("f", "wide", "bad_values", 1, 2, str(2**40)),
    ]


@pytest.fixture
def expectations(frame):
    return Expectations(
        series_schema="id long, ts timestamp, v double",
        lookup_schema="id long, geography string, sector string, subsector string",
        grid=TWO_HOUR_GRID,
        records=make_dimension_records(
            frame, geography="ab", sector="x", subsector="1"
        ),
        valid_pairs=frame("sector string, subsector string", ("x", "1")),
        declared_gaps=frame(COMBINATIONS_SCHEMA, ("b", None, None, None)),
    )


def test_valid_dataset_passes_all_checks(frame, expectations, tmp_path):
    series_df = frame(
        expectations.series_schema,
        (1, TWO_HOUR_GRID.start, 1.0),
        (1, TWO_HOUR_GRID.end, None),
    )
    lookup_df = frame(expectations.lookup_schema, (1, "a", "x", "1"))
    report_df = validate_dataset(
        series_df, lookup_df, expectations, str(tmp_path / "offenders")
    )
    assert rows(report_df, "violations", "passed") == [(0, True)] * 8


def test_schema_mismatch_does_not_block_other_checks(
    spark, frame, expectations, tmp_path
):
    series_df = frame("id int, ts timestamp", (1, TWO_HOUR_GRID.start))
    lookup_df = frame(expectations.lookup_schema, (1, "a", "x", "1"))
    report_df = validate_dataset(
        series_df, lookup_df, expectations, str(tmp_path / "offenders")
    )
    assert report_df.count() == 8 and rows(report_df.filter("NOT passed")) == [
        ("bad_time", 1, False)
    ]
    violations_df = spark.read.parquet(str(tmp_path / "offenders"))
    assert rows(violations_df, "check_name", "column_name", "problem", "id") == [
        ("bad_column", "id", "wrong_type", None),
        ("bad_column", "v", "missing_column", None),
        ("bad_time", None, None, 1),
    ]
