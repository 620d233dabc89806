"""Tests for harmonization of each time axis type and for project and dataset query settings."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from loadcube.model import Dataset, Source
from loadcube.operators.mapping import mapping_preimage
from loadcube.operators.records import subset_members
from loadcube.operators.units import with_unit_conversion
from loadcube.plans.harmonize import harmonize, restrict_source
from loadcube.plans.query import (
    Aggregation,
    ResultSettings,
    dataset_query,
    project_query,
)
from loadcube.project import sources
from loadcube.project.tables import ProjectTables
from loadcube.queries.mapping.jobs import map_solar_profiles
from loadcube.timeaxis import (
    Annual,
    IntervalLabel,
    LocalClock,
    RepresentativeWeek,
    TimeGrid,
    TimeInvariant,
)
from tests.helpers import get_physical_plan, rows, collect_in_order

EDGES_SCHEMA = "from_id string, to_id string, from_fraction double"
PERIOD_BEGINNING_GRID = TimeGrid("2012-01-02 00:00", "2012-01-02 01:00", "Etc/GMT+5")
PERIOD_ENDING_GRID = TimeGrid(
    "2012-01-02 01:00", "2012-01-02 02:00", "Etc/GMT+5", IntervalLabel.ENDING
)


@pytest.fixture
def offices(frame):
    """Return a source with 2 MWh of office cooling in the hour ending 01:00, model year 2012."""
    dataset = Dataset(
        frame("id long, ts timestamp, cool double", (1, "2012-01-02 06:00", 2.0)),
        PERIOD_ENDING_GRID,
        frame(
            "id long, geography string, subsector string", (1, "06073", "own_office")
        ),
        metrics=["cool"],
        trivial={"model_year": "2012"},
    )
    metric_chain = with_unit_conversion(
        [frame(EDGES_SCHEMA, ("cool", "cooling", None))],
        frame("id string, unit string", ("cool", "MWh")),
        frame("id string, unit string", ("cooling", "kWh")),
    )
    mappings = {
        "subsector": [frame(EDGES_SCHEMA, ("own_office", "office", 1.2))],
        "metric": metric_chain,
        "model_year": [
            frame(EDGES_SCHEMA, ("2012", "2010", 0.9), ("2012", "2020", 1.0))
        ],
    }
    return Source(dataset, mappings)


def test_project_query_matches_hand_computed_values(frame, offices):
    base = project_query({"offices": lambda: offices}, PERIOD_BEGINNING_GRID)
    assert rows(base) == [
        ("06073", "office", "cooling", "2010", "2012-01-02 05:00", 2160.0),
        ("06073", "office", "cooling", "2020", "2012-01-02 05:00", 2400.0),
    ]
    to_midpoint_year = {
        "model_year": [
            frame(EDGES_SCHEMA, ("2010", "2015", 0.5), ("2020", "2015", 0.5))
        ]
    }
    settings = ResultSettings([Aggregation(["model_year"], to_midpoint_year)])
    interpolated = project_query(
        {"offices": lambda: offices}, PERIOD_BEGINNING_GRID, result=settings
    )
    assert rows(interpolated) == [("2015", 2280.0)]


def test_harmonize_applies_mappings_for_dropped_dimensions(offices):
    assert rows(harmonize(offices, PERIOD_BEGINNING_GRID, ["geography"])) == [
        ("06073", 2160.0 + 2400.0)
    ]


@pytest.mark.parametrize(
    "filters, expected",
    [
        (
            {"model_year": ["2020"], "subsector": ["office"], "metric": ["cooling"]},
            [(2400.0,)],
        ),
        ({"model_year": ["2050"]}, []),
        ({"metric": ["cool"]}, []),
        ({"geography": ["6073"]}, []),
    ],
)
def test_input_filters_match_on_project_ids(offices, filters, expected):
    assert (
        rows(
            project_query(
                {"offices": lambda: offices}, PERIOD_BEGINNING_GRID, filters=filters
            ),
            "value",
        )
        == expected
    )


def test_input_filters_accept_subsets_and_supplemental_records(frame, offices):
    subset_matrix = frame(
        "id string, recent string", ("2010", ""), ("2020", "x"), ("2020", "x")
    )
    to_state = [frame(EDGES_SCHEMA, ("06073", "CA", 0.5), ("06073", "CA", 0.5))]
    filters = {
        "model_year": subset_members(subset_matrix, ["recent"]),
        "geography": mapping_preimage(to_state, ["CA"]),
    }
    result = project_query(
        {"offices": lambda: offices}, PERIOD_BEGINNING_GRID, filters=filters
    )
    assert rows(result, "model_year", "value") == [("2020", 2400.0)]


def test_metric_filter_prunes_pivoted_columns(spark, tiny_dir):
    source = restrict_source(
        sources.buildings(ProjectTables(spark, tiny_dir)), {"metric": ["heat_gas"]}
    )
    plan = get_physical_plan(harmonize(source))
    assert "ReadSchema: struct<id:bigint,ts:timestamp,bld_heating:double>" in plan


def test_project_query_separates_datasets_and_never_opens_excluded_ones(offices):
    loaders = {
        "a": lambda: offices,
        "b": lambda: offices,
        "c": lambda: pytest.fail("opened"),
    }
    combined = project_query(
        loaders, PERIOD_BEGINNING_GRID, excluded=["c"], filters={"model_year": ["2020"]}
    )
    assert rows(combined, "dataset_id", "value") == [("a", 2400.0), ("b", 2400.0)]


def test_max_aggregation_applies_after_mapping_and_summing(frame):
    data = [
        ("a", "2012-01-02 05:00", 4.0),
        ("b", "2012-01-02 05:00", 4.0),
        ("a", "2012-01-02 06:00", 5.0),
    ]
    dataset = Dataset(
        frame("geography string, ts timestamp, value double", *data),
        PERIOD_BEGINNING_GRID,
    )
    to_state = {
        "geography": [
            frame(EDGES_SCHEMA, ("a", "s", 1.0), ("b", "s", 0.5), ("b", "t", 0.5))
        ]
    }
    settings = ResultSettings(
        [Aggregation(["geography"], to_state, "max")],
        names={
            "geography": frame("id string, name string", ("s", "zed"), ("s", "zed"))
        },
        replace_ids=True,
        sort_columns=["geography"],
    )
    assert collect_in_order(dataset_query(dataset, {}, result=settings)) == [
        ("t", 2.0),
        ("zed", 6.0),
    ]


@pytest.mark.parametrize(
    "time, columns, labels, expected",
    [
        (TimeInvariant(), "", (), [8784.0, 8784.0]),
        (Annual(), "time_year int,", (2012,), [1.0, 1.0]),
        (Annual(additive=False), "time_year int,", (2012,), [8784.0, 8784.0]),
        (
            LocalClock(IntervalLabel.ENDING),
            "local_time timestamp_ntz,",
            ("2012-01-02 00:00",),
            [8784.0],
        ),
        (
            RepresentativeWeek(),
            "month int, day_of_week int, hour int,",
            (1, 6, 23),
            [8784.0],
        ),
    ],
)
def test_harmonize_aligns_every_time_axis_to_grid(
    frame, time, columns, labels, expected
):
    df = frame(f"geography string, {columns} value double", ("a", *labels, 8784.0))
    zones = frame("id string, time_zone string", ("a", "America/Chicago"))
    hourly = harmonize(
        Source(Dataset(df, time), zones=zones), PERIOD_ENDING_GRID, ["ts"]
    )
    assert rows(hourly) == list(zip(["2012-01-02 06:00", "2012-01-02 07:00"], expected))


def test_timestamps_outside_grid_raise_unless_wrap_is_enabled(spark, frame, tiny_dir):
    dataset = Dataset(
        frame("ts timestamp, value double", ("2012-01-02 07:00", 1.0)),
        PERIOD_BEGINNING_GRID,
    )
    assert rows(dataset_query(dataset, {}, PERIOD_BEGINNING_GRID, wrap=True)) == [
        ("2012-01-02 05:00", 1.0)
    ]
    with pytest.raises(PySparkException, match="wrapping is not allowed"):
        dataset_query(dataset, {}, PERIOD_BEGINNING_GRID).collect()
    with pytest.raises(PySparkException, match="wrapping is not allowed"):
        map_solar_profiles(spark, tiny_dir, wrap=False).collect()


def test_invalid_queries_are_rejected_before_execution(offices):
    with pytest.raises(ValueError, match="lacks"):
        replace(offices, mappings={"scenario": []})
    with pytest.raises(ValueError, match="cannot keep"):
        harmonize(offices, keep=["scenario"])
    with pytest.raises(ValueError, match="cannot select"):
        restrict_source(offices, {"scenario": ["baseline"]})
    with pytest.raises(ValueError, match="no source"):
        project_query(
            {"offices": lambda: offices}, PERIOD_BEGINNING_GRID, excluded=["offices"]
        )
    with pytest.raises(ValueError, match="numbered"):
        ResultSettings(numbered=True)
