"""Tests for queries, validation and refreshes on projects mixing time axes, metric bases and rates."""

import re
from dataclasses import replace

import pytest
from pyspark.errors import SparkRuntimeException

from loadcube.model import Dataset, Project, Requirement, Submission
from loadcube.operators.lookup import series_factors
from loadcube.plans.admission import validate_project
from loadcube.plans.query import (
    Aggregation,
    ResultSettings,
    dataset_query,
    query_project,
)
from loadcube.plans.refresh import refresh_cells
from loadcube.project.definition import load_project
from loadcube.project.tables import ProjectTables
from loadcube.queries.project.jobs import derive_mapped_charging
from loadcube.queries.project.unmodelled import derive_unmodelled_load
from loadcube.queries.storage.jobs import refresh_mapped_dataset
from loadcube.timeaxis import Annual, TimeGrid, TimeInvariant
from tests.helpers import sort_expected_rows, get_physical_plan, rows, collect_in_order

EDGES_SCHEMA = "from_id string, to_id string, from_fraction double"
TWO_HOUR_GRID = TimeGrid("2012-06-01 00:00", "2012-06-01 01:00", "UTC")
ANNUAL_SCHEMA = "geography string, subsector string, time_year int, value double"
COMPLETE_ROWS = [
    (geo, subsector, year, 1.0)
    for geo in "ab"
    for subsector in "xy"
    for year in (2020, 2025)
]


def make_result_settings(*keys, function="sum", **views):
    return ResultSettings([Aggregation(keys, views, function)])


@pytest.fixture(scope="module")
def outlook(frame):
    df = frame("time_year int, value double", (2030, 8784.0), (2040, 17568.0))
    return Dataset(df, Annual(), trivial={"model_year": "span", "sector": "com"})


@pytest.mark.parametrize(("additive", "share"), [(True, 1), (False, 8784)])
def test_wrapping_fills_grid_separately_for_each_year(outlook, additive, share):
    hourly_df = dataset_query(
        replace(outlook, time=Annual(additive)), {}, TWO_HOUR_GRID, wrap=True
    )
    assert (
        rows(hourly_df, "model_year", "value")
        == [("2030", share)] * 2 + [("2040", 2 * share)] * 2
    )


@pytest.mark.parametrize("keys", [["sector", "ts"], ["sector"]])
def test_time_outside_grid_raises_even_when_aggregating_over_time(frame, outlook, keys):
    out_of_range_df = frame(
        "sector string, ts timestamp, value double", ("com", "2012-06-01 02:00", 1.0)
    )
    for dataset in (outlook, Dataset(out_of_range_df, TWO_HOUR_GRID)):
        with pytest.raises(SparkRuntimeException, match="wrapping is not allowed"):
            dataset_query(
                dataset, {}, TWO_HOUR_GRID, result=make_result_settings(*keys)
            ).collect()


@pytest.mark.parametrize("name", ["solar_profiles", "solar_capacities"])
def test_solar_query_raises_when_project_disables_wrapping(spark, tiny_dir, name):
    project = load_project(ProjectTables(spark, tiny_dir), wrap=False)
    with pytest.raises(Exception, match="wrapping is not allowed"):
        query_project(project, [name], result=make_result_settings("metric")).collect()


def test_rejects_summing_across_metric_bases(spark, tiny_dir):
    project = load_project(ProjectTables(spark, tiny_dir))
    with pytest.raises(ValueError, match="must stay apart"):
        query_project(
            project,
            ["solar_profiles", "solar_capacities"],
            result=make_result_settings("geography"),
        )
    names = ["buildings", "solar_profiles"]
    filters = {"scenario": ["baseline"]}
    assert (
        query_project(
            project, names, filters, make_result_settings("dataset_id")
        ).count()
        == 2
    )


def test_rates_are_replicated_and_averaged_but_not_summed(frame):
    data = [("a", 0.02), ("b", 0.02), ("c", 0.05), ("d", None)]
    rates = Dataset(
        frame("geography string, value double", *data), TimeInvariant(), rates=True
    )
    edges = [
        ("a", "x", 0.3),
        ("a", "x", 0.3),
        ("b", "x", 5.0),
        ("c", "y", 0.5),
        ("c", "z", 0.5),
    ]
    mappings = {
        "geography": [frame(EDGES_SCHEMA, *edges, ("d", "z", 1.0), ("d", "w", 1.0))]
    }
    expected = [("w", None, 0), ("x", 0.02, 2), ("y", 0.05, 1), ("z", 0.05, 1)]
    assert rows(dataset_query(rates, mappings)) == expected
    assert rows(
        dataset_query(rates, mappings, TWO_HOUR_GRID).drop("ts")
    ) == sort_expected_rows(2 * expected)

    region_mapping = [frame(EDGES_SCHEMA, ("x", "n", 2.0), ("y", "n", 2.0))]
    mean_settings = make_result_settings(
        "geography", function="mean", geography=region_mapping
    )
    assert rows(dataset_query(rates, mappings, result=mean_settings)) == [
        ("n", 0.03, 3)
    ]
    with pytest.raises(ValueError, match="cannot be summed"):
        dataset_query(rates, mappings, result=make_result_settings("geography"))


def test_each_injected_error_triggers_corresponding_check(spark, frame, tmp_path):
    records = {
        "geography": frame("id string", *"ab"),
        "subsector": frame("id string", *"xy"),
    }

    def make_submission_factory(data=COMPLETE_ROWS, schema=ANNUAL_SCHEMA, **kwargs):
        dataset = Dataset(frame(schema, *data), Annual())
        years = range(2020, 2026, 5)
        return lambda: Submission(
            dataset, ANNUAL_SCHEMA, records, list(records), years=years, **kwargs
        )

    gaps_df = frame(
        "geography string, subsector string, metric string", (None, "x", None)
    )
    submissions = {
        "valid": make_submission_factory(),
        "stranger": make_submission_factory(
            [*COMPLETE_ROWS, ("A", "x", 2020, 1.0), ("A", "x", 2025, 1.0)]
        ),
        "hole": make_submission_factory(
            COMPLETE_ROWS[2:], declared_gaps=gaps_df.fillna({"metric": "one"})
        ),
        "declared": make_submission_factory(COMPLETE_ROWS[2:], declared_gaps=gaps_df),
        "absent year": make_submission_factory(COMPLETE_ROWS[1:]),
        "repeated year": make_submission_factory(
            [*COMPLETE_ROWS[1:], COMPLETE_ROWS[1]]
        ),
        "narrow": make_submission_factory(
            required={"state": Requirement("geography", ["a", "c"])}
        ),
        "floats": make_submission_factory(
            schema=ANNUAL_SCHEMA.replace("double", "float")
        ),
    }
    report_df = validate_project(
        Project(TWO_HOUR_GRID, {}, submissions), str(tmp_path / "offenders")
    )
    assert report_df.count() == 3 * len(submissions) + 1
    assert rows(report_df.filter("not passed").drop("passed")) == [
        ("absent year", "bad_time", 1),
        ("hole", "missing_association", 1),
        ("narrow", "missing_state", 1),
        ("repeated year", "bad_time", 1),
        ("stranger", "unknown_record", 2),
    ]
    written_df = spark.read.parquet(str(tmp_path / "offenders"))
    violations_df = written_df.filter("dataset in ('floats', 'hole')")
    assert rows(violations_df, "column_name", "geography") == [
        (None, "a"),
        ("value", None),
    ]


def test_refresh_recomputes_only_affected_cells(frame):
    start = TWO_HOUR_GRID.start
    end = TWO_HOUR_GRID.end
    schema = "id long, ts timestamp, value double"
    series_df = frame(
        schema, (1, start, 1e18), (1, start, 5.0), (2, start, 1.0), (3, start, 7.0)
    )
    changes_df = frame(schema, (1, start, 2.0), (1, end, None))
    lookup_df = frame(
        "id long, geography string", (1, "a"), (1, "a"), (2, "a"), (3, "b")
    )
    # The stored value for b deliberately differs from its series to verify it is not recomputed.
    cells = [("a", start, 2e18), ("b", start, 70.0)]
    stored_df = frame("geography string, ts timestamp, value double", *cells)
    factors = series_factors(lookup_df, ["geography"])
    assert rows(
        refresh_cells(stored_df, series_df, changes_df, factors, ["geography"])
    ) == [
        ("a", start, 5.0, 2e18, "revised"),
        ("a", end, None, None, "added"),
        ("b", start, 70.0, 70.0, "kept"),
    ]


def test_refresh_resumes_from_last_committed_version(spark, tiny_dir, tmp_path):
    key_cols = ["county", "subsector", "ts"]
    initial_rows = rows(
        refresh_mapped_dataset(spark, tiny_dir, str(tmp_path)), *key_cols, "mwh"
    )
    (tmp_path / "county_electricity" / "v000003" / "_temporary").mkdir(parents=True)
    refreshed_df = refresh_mapped_dataset(spark, tiny_dir, str(tmp_path))
    assert (
        rows(refreshed_df, *key_cols, "previous_mwh")
        == rows(refreshed_df, *key_cols, "mwh")
        == initial_rows
    )


@pytest.mark.parametrize("derive", [derive_mapped_charging, derive_unmodelled_load])
def test_derived_dataset_dimensions_match_ids_in_data(
    spark, awkward_dir, tmp_path, derive
):
    derived_df = derive(spark, awkward_dir, str(tmp_path)).withColumnRenamed(
        "county", "geography"
    )
    (output_dir,) = tmp_path.iterdir()
    dimensions_df = spark.read.parquet(str(output_dir / "dimensions.parquet"))
    for (name,) in rows(dimensions_df.select("dimension").distinct()):
        used_ids_df = derived_df.select(name).distinct()
        assert rows(dimensions_df.filter(f"dimension = '{name}'"), "id") == rows(
            used_ids_df
        )


def test_sorting_by_series_shuffles_packed_rows_only(frame):
    data = [(geo, f"2012-06-01 0{hour}:00", 1.0) for geo in "cab" for hour in (1, 0)]
    dataset = Dataset(
        frame("geography string, ts timestamp, value double", *data), TWO_HOUR_GRID
    )
    mappings = {
        "geography": [frame(EDGES_SCHEMA, *[(geo, geo.upper(), 2.0) for geo in "abc"])]
    }
    result_df = dataset_query(
        dataset, mappings, result=ResultSettings(sort_columns=["geography", "ts"])
    )
    (range_partitioning,) = re.findall(
        r"rangepartitioning\(.*", get_physical_plan(result_df)
    )
    assert "ts#" not in range_partitioning
    assert collect_in_order(result_df) == sorted(
        (geo.upper(), ts, 2.0) for geo, ts, _ in data
    )
