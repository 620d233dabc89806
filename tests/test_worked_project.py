"""Query tests on a small synthetic project with hand-calculated expected values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from loadcube.functions.units import BTU_PER_KWH
from loadcube.project.tables import SCHEMAS
from loadcube.queries import discover_queries
from tests.awkward import write_changed_tables
from tests.helpers import sort_expected_rows, rows

# UTC timestamps for Monday 00:00, 00:30 and 01:00 in both the project and county c1 time zones.
MIDNIGHT = "2012-10-29 05:00"
HALF_PAST = "2012-10-29 05:30"
ONE = "2012-10-29 06:00"

SEED_DATA_SQL = """
INSERT INTO tracts VALUES ('t1', 'One', 'c1'), ('t2', 'Two', 'c1');
INSERT INTO dimension_records (dimension, id, state, time_zone, division) VALUES
    ('county', 'c1', 'S', 'America/Chicago', NULL), ('county', 'c2', 'S', 'UTC', NULL),
    ('state', 'S', NULL, NULL, 'D');
INSERT INTO dimension_records (dimension, id, fuel_id, unit, in_com, in_res) VALUES
    ('end_use', 'plugs', 'electricity', 'kWh', 'x', 'x'),
    ('end_use', 'gas', 'natural_gas', 'kWh', NULL, 'x'),
    ('end_use', 'air', 'electricity', 'kWh', NULL, 'x'),
    ('home_metric', 'el_plug', 'electricity', 'kWh', NULL, NULL),
    ('home_metric', 'gas_heat', 'natural_gas', 'kWh', NULL, NULL),
    ('building_metric', 'bld_cooling', 'electricity', 'MWh', NULL, NULL),
    ('building_metric', 'bld_fans', 'electricity', 'MWh', NULL, NULL),
    ('building_metric', 'bld_heating', 'natural_gas', 'MWh', NULL, NULL),
    ('ev_metric', 'ev_home', 'electricity', 'kWh', NULL, NULL),
    ('ev_metric', 'ev_work', 'electricity', 'kWh', NULL, NULL),
    ('subsector', 'store', NULL, NULL, 'x', NULL);
INSERT INTO dimension_records (dimension, id) VALUES
    ('model_year', '2030'), ('model_year', '2040'), ('model_year', '2060'),
    ('scenario', 'base'), ('scenario', 'pumps'), ('weather_year', '2012'),
    ('home_county', 'H1'), ('home_county', 'H2'), ('home_type', 'villa'), ('home_type', 'villa'),
    ('home_scenario', 'as_built'), ('home_scenario', 'heat_pumps'), ('home_sector', 'res'),
    ('home_year', '2018'), ('building_type', 'shop'), ('building_sector', 'com'),
    ('building_year', '2012'), ('building_scenario', 'baseline'), ('solar_year', '2030'),
    ('ev_bin', 'bin');
INSERT INTO mapping_edges (mapping, from_id, to_id, from_fraction) VALUES
    ('county_to_state', 'c1', 'S', 1), ('state_to_division', 'S', 'D', 1),
    ('home_county_to_county', 'H1', 'c1', 1), ('home_county_to_county', 'H2', NULL, 1),
    ('home_type_to_subsector', 'villa', 'house', 1),
    ('home_metric_to_end_use', 'el_plug', 'plugs', 1),
    ('home_metric_to_end_use', 'gas_heat', 'gas', 0.5),
    ('home_scenario_to_scenario', 'as_built', 'base', 1),
    ('home_scenario_to_scenario', 'heat_pumps', 'pumps', 1),
    ('building_type_to_subsector', 'shop', 'store', 1),
    ('building_metric_to_end_use', 'bld_cooling', 'air', 1),
    ('building_metric_to_end_use', 'bld_fans', 'air', 1),
    ('building_metric_to_end_use', 'bld_heating', 'gas', 1),
    ('building_year_to_model_year', '2012', '2030', 1),
    ('building_year_to_model_year', '2012', '2060', 2),
    ('subsector_to_outlook_type', 'store', 'retail', 1),
    ('subsector_to_outlook_type', 'house', 'dwellings', 1),
    ('end_use_to_outlook_metric', 'air', 'el_chill', 1),
    ('end_use_to_outlook_metric', 'plugs', 'el_misc', 1),
    ('ev_bin_to_subsector', 'bin', 'car', 1),
    ('ev_metric_to_end_use', 'ev_home', 'plugs', 1),
    ('ev_metric_to_end_use', 'ev_work', 'plugs', 1),
    ('panel_to_subsector', 'p', 'rooftop', 1),
    ('solar_year_to_model_year', '2030', '2030', 1),
    ('solar_year_to_model_year', '2040', '2040', 1);

INSERT INTO home_loads VALUES
    (1, 'H1', 'villa', 'as_built', 'el_plug', '2012-10-29 05:00:00+00', 2),
    (1, 'H1', 'villa', 'as_built', 'el_plug', '2012-10-29 06:00:00+00', 6),
    (1, 'H1', 'villa', 'as_built', 'gas_heat', '2012-10-29 05:00:00+00', 10),
    (1, 'H1', 'villa', 'heat_pumps', 'el_plug', '2012-10-29 05:00:00+00', 12),
    (2, 'H2', 'villa', 'as_built', 'el_plug', '2012-10-29 05:00:00+00', 1),
    (3, NULL, 'hut', 'as_built', 'el_plug', '2012-10-29 05:00:00+00', NULL);
INSERT INTO load_series VALUES
    (1, '2012-10-29 06:00:00+00', 0.001, 0.002, 0.004),
    (1, '2012-10-29 06:30:00+00', 0.001, NULL, NULL),
    (9, '2012-10-29 06:00:00+00', 0.5, 0.5, NULL);
INSERT INTO load_lookup VALUES
    (1, 't1', 'com', 'shop'), (1, 't2', 'com', 'shop'), (2, 't2', 'com', 'shop'),
    (NULL, 't1', 'com', 'barn');
INSERT INTO year_lookup VALUES (5, 't1', 'com', 'shop'), (5, 't2', 'com', 'shop');
INSERT INTO year_series VALUES
    (5, '2012-07-01 21:00:00+00', 0.002, 0.001, 9), (5, '2012-07-01 21:30:00+00', NULL, 0.001, 9),
    (5, '2012-02-01 05:00:00+00', 0.001, NULL, 9), (5, '2012-01-01 05:00:00+00', 0.001, NULL, 9),
    (5, '2012-03-05 12:00:00+00', NULL, NULL, 9);
INSERT INTO year_homes VALUES
    (1, 'H1', 'villa', 'as_built', 'el_cool', '2012-07-01 20:00:00+00', 1),
    (1, 'H1', 'villa', 'as_built', 'el_cool', '2012-07-02 20:00:00+00', 9),
    (1, 'H1', 'villa', 'as_built', 'gas_heat', '2012-02-01 04:00:00+00', 30),
    (1, 'H1', 'villa', 'heat_pumps', 'el_heat', '2012-02-01 04:00:00+00', 10);
INSERT INTO solar_profiles VALUES
    (1, '2012-10-29 05:00:00+00', 0.5), (1, '2012-01-01 00:00:00+00', 0.25);
INSERT INTO solar_lookup VALUES (1, 't1', '2030', 'res', 'p', 2), (1, 't1', '2040', 'res', 'p', 4);
INSERT INTO charging_weeks VALUES
    ('c1', 'bin', '2030', 2, 2, 1, 1, 2, NULL), ('c1', 'bin', '2040', 2, 3, 0, 11, NULL, NULL),
    ('c3', 'bin', '2030', 1, 0, 24, 0, NULL, NULL), ('c3', 'bin', '2050', 1, 0, 1, 10, NULL, NULL),
    ('c3', 'bin', '2050', 1, 0, 1, 10, NULL, NULL), ('c4', 'bin', '2030', 1, 0, 1, 0, NULL, NULL),
    ('c4', 'bin', '2035', 1, 0, 1, 50, NULL, NULL), ('c4', 'bin', '2040', 1, 0, 1, 0, NULL, NULL);
INSERT INTO outlooks (dataset, geography, subsector, time_year, el_chill, el_misc) VALUES
    ('annual_use', 'S', 'dwellings', 2020, 1, 3), ('annual_use', 'S', 'retail', 2018, 2e-6, NULL),
    ('annual_use', 'S', 'retail', 2030, 9, 3.41214163e-6),
    ('growth_rate', 'D', 'dwellings', NULL, NULL, 0.1);
"""


@pytest.fixture(scope="module")
def run(spark, tiny_dir, tmp_path_factory):
    delete_sql = "".join(f"DELETE FROM {table_name};" for table_name in SCHEMAS)
    data_dir = write_changed_tables(
        tiny_dir, tmp_path_factory.mktemp("worked"), delete_sql + SEED_DATA_SQL
    )
    return lambda query_name: discover_queries()[query_name](spark, data_dir)


def test_whole_project_covers_all_hours_and_preserves_source_totals(run):
    load_df = run("build_whole_project")
    grouped = load_df.groupBy("county", "model_year", "scenario")
    counts_df = grouped.agg(count("*"), count_distinct("ts"))
    years = ("2030", "2040", "2060")
    scenarios = ("base", "pumps")
    assert rows(counts_df) == [
        ("c1", year, s, 8784, 8784) for year in years for s in scenarios
    ]

    # 2012 has 53 Mondays, and its February has 5 Wednesdays.
    kwh_cols = [
        "buildings_kwh",
        "homes_kwh",
        "charging_kwh",
        "benchmark_kwh",
        "solar_kwh",
    ]
    totals_df = (
        load_df.filter("scenario = 'base'")
        .groupBy("model_year")
        .sum(*kwh_cols, "other_fuels_kwh")
    )
    assert [row[1:] for row in rows(totals_df)] == [
        pytest.approx((53 * 8, 53 * 8 * 1.1**12, 5 * 3, 1000, 1.5, 53 * 13)),
        pytest.approx((0, 53 * 8 * 1.1**22, 5 * 11, 0, 3, 53 * 5)),
        pytest.approx((53 * 16, 53 * 8 * 1.1**42, 0, 0, 0, 53 * 21)),
    ]
    hour_df = load_df.filter(
        f"ts = '{MIDNIGHT}:00Z' and model_year = '2030' and scenario = 'pumps'"
    )
    assert hour_df.first().net_kwh == pytest.approx(8 + 12 * 1.1**12 + 1000 / 53 - 1)


def test_charging_is_interpolated_between_model_years_per_county(run):
    ev_home_df = run("interpolate_charging_years").filter(
        "metric = 'ev_home' and model_year % 5 = 0"
    )
    assert rows(ev_home_df, "geography", "model_year", "value") == [
        *[("c1", "2030", 1), ("c1", "2035", 6), ("c1", "2040", 11)],
        *[("c3", str(2030 + offset), offset) for offset in range(0, 21, 5)],
        *[("c4", "2030", 0), ("c4", "2035", 50), ("c4", "2040", 0)],
    ]


def test_capacity_is_interpolated(run):
    expected = sort_expected_rows(
        (2030 + offset, 2 + offset / 5) for offset in range(11)
    )
    assert rows(run("interpolate_model_years"), "time_year", "value") == expected


def test_net_load(run):
    expected = [(MIDNIGHT, 6, 2, 2, 6), (HALF_PAST, 2, 0, 0, 2), (ONE, 0, 6, 0, 6)]
    assert rows(run("net_load")) == [("c1", *row) for row in expected]


def test_heat_pumps_shift_annual_peak_to_winter(run):
    # The January and December peaks fall in the last hour of the month in the project time zone.
    # The December reading wraps around from before the start of the year.
    january = "2012-02-01 04:00"
    july = "2012-07-01 20:00"
    december = "2013-01-01 04:00"
    assert rows(run("seasonal_peaks")) == [
        ("S", "base", 1, 1, 2, january, 2, 2, 0, False),
        ("S", "base", 7, 2, 18, july, 9, 8, 1, True),
        ("S", "base", 12, 1, 2, december, 2, 2, 0, False),
        ("S", "pumps", 1, 1, 12, january, 12, 2, 10, True),
        ("S", "pumps", 7, 1, 8, july, 8, 8, 0, False),
        ("S", "pumps", 12, 1, 2, december, 2, 2, 0, False),
    ]


def test_load_duration_curve(run):
    assert rows(run("load_duration_curve")) == [
        ("c1", "as_built", MIDNIGHT, 2, 2, 1.0, 1.0),
        ("c1", "as_built", ONE, 6, 1, 0.5, 0.75),
        ("c1", "heat_pumps", MIDNIGHT, 12, 1, 1.0, 1.0),
    ]


def test_local_daily_load(run):
    daily_stats = [("as_built", 2, 8, 6, 8 / 12, 4), ("heat_pumps", 1, 12, 12, 1, None)]
    expected = sort_expected_rows(
        ("c1", scenario, "2012-10-29", *stats) for scenario, *stats in daily_stats
    )
    assert rows(run("local_daily_load")) == expected


def test_compare_scenarios(run):
    assert rows(run("compare_scenarios")) == [
        ("S", "electricity", 8, 12, 6, 12, 1.5, 2),
        ("S", "natural_gas", 10, 0, 10, 0, 0, 0),
    ]


def test_outlook_comparison_annualizes_weekly_load(run):
    modelled_tbtu = 8 * 8760 / 168 * BTU_PER_KWH / 1e12
    (row,) = run("compare_to_outlook").collect()
    assert row[:3] == ("S", "retail", "el_chill")
    assert row[3:] == pytest.approx((modelled_tbtu, 2e-6, modelled_tbtu / 2e-6))


def test_solar_yield_wraps_into_december(run):
    monthly_df = run("solar_monthly_yield").filter("model_year = '2030'")
    kwh = {10: 1.0, 12: 0.5}
    expected = sort_expected_rows(
        (month, 2, kwh.get(month, 0), kwh.get(month, 0) / (2 * 744))
        for month in range(1, 13)
    )
    assert rows(monthly_df, "month", "kw", "kwh", "capacity_factor") == expected


def test_annual_charging_energy_is_weighted_by_day_of_week_counts(run):
    energy_df = run("annual_charging_energy").filter("geography = 'c1'")
    assert rows(energy_df) == [
        ("c1", "2030", 5, 10, 0, 3),
        ("c1", "2040", 55, 0, 0, 11),
    ]


def test_annual_total_is_disaggregated_by_weekly_profile(run):
    counts_df = run("shape_annual_totals").groupBy("state", F.round("value", 9)).count()
    assert rows(counts_df) == sort_expected_rows(
        [("S", 0, 8784 - 104), ("S", 1 / 52, 52), ("S", 3 / 52, 52)]
    )


def test_rollup_subtotals_include_all_cells(run):
    subtotals_df = run("summary_rollup").filter(
        "geography = 'c1' and metric = 'electricity'"
    )
    assert rows(subtotals_df, "dataset", "value_sum", "value_max", "cell_count") == [
        ("buildings", 8, 2, 8),
        ("buildings_homes", 28, 12, 11),
        ("charging", 14, 11, 6),
        ("homes", 20, 12, 3),
        ("total", 42, 12, 17),
    ]


def test_summary_stats_ignore_nulls(run):
    homes_df = run("summary_stats").filter("dataset = 'home_loads'").drop("dataset")
    assert rows(homes_df) == [
        ("el_plug", 21, 12, 5.25, 5, 1, 6),
        ("gas_heat", 10, 10, 10, 1, 0, 6),
    ]


def test_row_is_aggregated_into_every_matching_selector(run):
    hour_df = run("aggregate_subset").filter(
        f"scenario = 'as_built' and ts = '{MIDNIGHT}:00Z'"
    )
    assert rows(hour_df, "selector", "fuel_id", "mwh") == [
        ("in_com", "electricity", 0.003),
        ("in_res", "electricity", 0.003),
        ("in_res", "natural_gas", 0.005),
    ]


def test_collapse_dimension_preserves_unmatched_geographies(run):
    collapsed_df = run("collapse_dimension").filter("subsector = 'all_subsectors'")
    as_built_df = collapsed_df.filter("scenario = 'as_built'")
    expected = [
        (None, MIDNIGHT, None),
        ("H1", MIDNIGHT, 12),
        ("H1", ONE, 6),
        ("H2", MIDNIGHT, 1),
    ]
    assert rows(as_built_df, "geography", "ts", "value") == expected


def test_mapping_audit_distinguishes_excluded_from_unmapped_energy(run):
    audit_df = run("audit_mapping_totals").filter(
        "scenario = 'as_built' and mapping not like '%type%'"
    )
    assert rows(audit_df.drop("scenario")) == [
        ("home_county_to_county", "excluded", 1, 1, 0),
        ("home_county_to_county", "mapped", 3, 18, 18),
        ("home_county_to_county", "uncovered", 1, 0, 0),
        ("home_metric_to_end_use", "mapped", 5, 19, 14),
    ]


def test_hourly_reporting_includes_hours_without_data(run):
    first_row, *remaining_rows = rows(run("hourly_reporting"))
    assert (
        first_row == (ONE, 2, 1)
        and [row[1:] for row in remaining_rows] == [(0, 0)] * 167
    )


def test_required_records(run):
    assert rows(run("check_required_single")) == [
        ("homes", "county", "c2"),
        ("homes", "end_use", "air"),
        ("solar", "county", "c2"),
        ("solar", "model_year", "2060"),
        ("solar", "sector", "com"),
    ]
    assert rows(run("check_required_multi")) == [
        ("c1", "res", "flats", True),
        ("c2", "com", "store", False),
        ("c2", "res", "flats", False),
    ]


def test_lookup_ids(run):
    violations_df = run("check_lookup_ids")
    assert rows(
        violations_df, "dataset", "problem", "id", "geography", "subsector", "row_count"
    ) == [
        ("buildings", "lookup_without_series", 2, None, None, 1),
        ("buildings", "null_id", None, "t1", "barn", 1),
        ("buildings", "repeated_tuple", None, "t2", "shop", 2),
        ("buildings", "series_without_lookup", 9, None, None, 1),
    ]


def test_trivial_dimensions(run):
    assert rows(run("check_trivial_dimensions")) == [
        ("homes", "home_scenario", 2, 2, 0),
        ("solar", "solar_scenario", 0, 0, 0),
        ("solar", "solar_year", 1, 2, 1),
    ]


def test_dimension_records(run):
    assert rows(run("check_dimension_records")) == [
        ("building_type", "unknown_id", "barn", 1),
        ("county", "unknown_id", "c3", 3),
        ("county", "unknown_id", "c4", 3),
        ("county", "unused_record", "c2", 0),
        ("home_county", "null_id", None, 1),
        ("home_type", "duplicate_record", "villa", 2),
        ("home_type", "unknown_id", "hut", 1),
    ]


def test_representative_weeks(run):
    violations_df = run("check_representative_weeks").filter("geography = 'c3'")
    expected = [("2030", 2016, 0, 1, 0), ("2050", 2015, 1, 0, 0)]
    assert rows(violations_df) == [("c3", "bin", *row) for row in expected]
