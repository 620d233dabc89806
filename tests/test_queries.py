"""Test the built-in queries on the sample tables with edge-case rows added."""

import json
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from loadcube.queries import discover_queries, get_equivalent_sql
from tests.comparison import assert_same_rows, run_sql
from tests.helpers import FREE_STYLE

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}
# Tested in other modules using brute-force references, round trips or held-out series.
QUERIES_WITHOUT_SQL = {
    "approx_dimension_profile",
    "approx_load_percentiles",
    "build_whole_project",
    "cluster_load_shapes",
    "infer_building_type",
    "sample_dataset",
    "to_two_table",
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir):
    """Yield a future per selected query. They run concurrently because planning dominates runtime."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_result_equals_that_of_the_sql
    ]

    def run_query(name):
        return QUERIES_WITH_SQL[name](spark, awkward_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(run_query, name)
        for name in selected_names or QUERIES_WITH_SQL
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_equals_that_of_the_sql(name, results, awkward_dir):
    expected = run_sql(get_equivalent_sql(QUERIES_WITH_SQL[name]), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected)


def test_physical_plans_have_no_unscalable_operators(results, event_log):
    for future in results.values():
        future.result()
    (log_path,) = [
        path for path in event_log.iterdir() if not path.name.startswith(".")
    ]
    with log_path.open(encoding="utf-8") as events:
        start_events = [
            line
            for line in events
            if "SQLExecutionStart" in line[:90] and line[-1] == "\n"
        ]
    assert len(start_events) >= len(results)
    unpartitioned_window = r"windowspecdefinition\((specified|\S+ (ASC|DESC))"
    for event in map(json.loads, start_events):
        physical_plan = event["physicalPlanDescription"]
        assert not re.search(
            "CartesianProduct|NestedLoopJoin", physical_plan
        ), physical_plan
        if event["description"] != FREE_STYLE:
            assert not re.search(
                f"EvalPython|{unpartitioned_window}", physical_plan
            ), physical_plan
