"""End-to-end tests of a small project, from input files to results, without built-in queries.

Eight counties by fourteen building types, minus six declared gaps, give 106 series of 168 hours.
"""

import csv
import json
from datetime import UTC, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from loadcube.model import DIMENSIONS, MappingType, Source
from loadcube.operators.growth import interpolation_weights
from loadcube.plans.query import Aggregation, ResultSettings, project_query
from loadcube.plans.validation import Expectations, validate_dataset
from loadcube.quality.mappings import check_mapping
from loadcube.sources.catalog import FileCatalog
from loadcube.sources.datasets import load_dataset, open_dataset, read_spec
from loadcube.sources.metadata import scan_associations
from loadcube.timeaxis import TimeGrid
from tests.helpers import rows

COUNTIES = [f"0600{n}" for n in range(8)]
TYPES = {f"type{n}": "res" if n == 13 else "com" for n in range(14)}
MISSING_COMBINATIONS = [(county, "own_type0") for county in COUNTIES[:6]]
YEAR_FACTORS = {2010: 0.5, 2020: 1.0, 2030: 1.5, 2040: 2.0, 2050: 2.5}
WEEK_GRID = TimeGrid("2012-01-01 00:00", "2012-01-07 23:00", "Etc/GMT+5")
DATASET_CONFIG = {
    "data": {
        "path": "series.csv",
        "format": "csv",
        "schema": "id bigint, timestamp timestamp, cool double, fans double",
        "renames": {"timestamp": "ts"},
    },
    "lookup": {
        "path": "lookup.json",
        "format": "json",
        "schema": "id bigint, geography string, sector string, subsector string",
    },
    "metrics": ["cool", "fans"],
    "trivial": {"model_year": "2012", "weather_year": "2012", "scenario": "baseline"},
    "time": {
        "kind": "datetime",
        "start": "2012-01-01 01:00",
        "end": "2012-01-08 00:00",
        "zone": "Etc/GMT+5",
        "label": "period_ending",
    },
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    lookup = [
        {
            "id": n,
            "geography": county,
            "sector": TYPES[name],
            "subsector": f"own_{name}",
        }
        for n, (county, name) in enumerate(product(COUNTIES, TYPES))
        if (county, f"own_{name}") not in MISSING_COMBINATIONS
    ]
    period_ends = [
        datetime(2012, 1, 1, 6, tzinfo=UTC) + timedelta(hours=n) for n in range(168)
    ]

    def build_dimension_table(ids):
        return "id,name", [(record_id, f"The {record_id}") for record_id in ids]

    tables = {
        "series": (
            "id,timestamp,cool,fans",
            product([row["id"] for row in lookup], period_ends, [2], [1]),
        ),
        "dimensions/county": build_dimension_table(COUNTIES),
        "dimensions/sector": build_dimension_table(["com", "res"]),
        "dimensions/subsector": build_dimension_table(TYPES),
        "dimensions/own_type": build_dimension_table(f"own_{name}" for name in TYPES),
        "dimensions/model_year": build_dimension_table(YEAR_FACTORS),
        "dimensions/own_year": build_dimension_table([2012]),
        "dimensions/end_use": (
            "id,name,unit",
            [("cooling", "C", "kWh"), ("air", "A", "MWh")],
        ),
        "dimensions/own_use": (
            "id,name,unit",
            [("cool", "C", "MWh"), ("fans", "F", "MWh")],
        ),
        "mappings/own_use_to_end_use": (
            "from_id,to_id",
            [("cool", "cooling"), ("fans", "air")],
        ),
        "mappings/own_type_to_subsector": (
            "from_id,from_fraction,to_id",
            [(f"own_{name}", 1.25, name) for name in TYPES],
        ),
        "mappings/own_year_to_model_year": (
            "from_id,to_id,from_fraction",
            [(2012, *edge) for edge in YEAR_FACTORS.items()],
        ),
        "expected/pairs": (
            "subsector,sector",
            [(f"own_{name}", TYPES[name]) for name in TYPES],
        ),
        "missing/gaps": ("geography,subsector", MISSING_COMBINATIONS),
    }
    root = tmp_path_factory.mktemp("delivery")
    for name, (header, data) in tables.items():
        path = root / f"{name}.csv"
        path.parent.mkdir(exist_ok=True)
        with path.open("w", newline="") as file:
            csv.writer(file).writerows([header.split(","), *data])
    (root / "lookup.json").write_text("\n".join(map(json.dumps, lookup)))
    (root / "dataset.json").write_text(json.dumps(DATASET_CONFIG))
    return root


@pytest.fixture(scope="module")
def spec(spark, folder):
    return read_spec(spark, f"{folder}/dataset.json")


@pytest.fixture(scope="module")
def catalog(spark, folder):
    mapping_types = {
        "own_type_to_subsector": MappingType.ONE_TO_ONE_MULTIPLIERS,
        "own_year_to_model_year": MappingType.ONE_TO_MANY_MULTIPLIERS,
    }
    return FileCatalog(
        spark, f"{folder}/dimensions", f"{folder}/mappings", mapping_types
    )


@pytest.fixture(scope="module")
def members(spark, spec, catalog):
    mappings = {
        "subsector": catalog.chain("own_type", "subsector"),
        "metric": catalog.metric_chain("own_use", "end_use"),
        "model_year": catalog.chain("own_year", "model_year"),
    }
    return {"buildings": lambda: Source(open_dataset(spark, spec), mappings)}


def test_dataset_and_mappings_pass_validation(spark, folder, spec, catalog, tmp_path):
    dataset = open_dataset(spark, spec)
    columns = ["geography", "sector", "subsector"]
    expectations = Expectations(
        series_schema=dataset.data.schema,
        lookup_schema=spec.lookup.schema,
        grid=spec.time,
        records=dict(
            zip(columns, map(catalog.records, ["county", "sector", "own_type"]))
        ),
        valid_pairs=scan_associations(spark, [f"{folder}/expected"], columns),
        declared_gaps=scan_associations(spark, [f"{folder}/missing"], columns),
    )
    report = validate_dataset(
        dataset.data, dataset.lookup, expectations, str(tmp_path / "offenders")
    )
    assert rows(report, "passed") == [(True,)] * 8
    assert rows(check_mapping(catalog.stored_edges(), catalog.stored_records())) == []


def test_load_dataset_returns_one_row_per_value(spark, spec):
    assert load_dataset(spark, spec).count() == 35_616


def test_project_query_maps_dataset_to_project_dimensions(members):
    cube = project_query(members, WEEK_GRID)
    assert cube.columns == [*DIMENSIONS, "ts", "value"]
    summary = cube.agg(F.count("*"), F.min("ts"), F.max("ts"))
    assert rows(summary) == [(178_080, "2012-01-01 05:00", "2012-01-08 04:00")]


def test_project_query_interpolates_model_years_in_five_year_steps(spark, members):
    years = range(2010, 2051, 5)
    mappings = {"model_year": [interpolation_weights(spark, list(YEAR_FACTORS), years)]}
    settings = ResultSettings([Aggregation([*DIMENSIONS, "ts"], mappings)])
    cube = project_query(members, WEEK_GRID, result=settings)
    value_counts = rows(cube.groupBy("metric", "model_year", "value").count())
    assert sum(count for *_, count in value_counts) == 320_544
    assert value_counts == [
        (metric, str(year), base_value * 1.25 * (year - 2000) / 20, 106 * 168)
        for metric, base_value in [("air", 1), ("cooling", 2000)]
        for year in years
    ]
