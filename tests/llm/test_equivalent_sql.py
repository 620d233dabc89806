"""Compare reports that are fully expressible in SQL with their equivalent DuckDB queries."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadcube.llm.queries import jobs
from loadcube.queries import get_equivalent_sql
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_text

REPORTS = [
    jobs.benchmark_contamination,
    jobs.near_duplicate_classes,
    jobs.repeated_byte_removal,
    jobs.repeated_word_removal,
]


@pytest.fixture(scope="module")
def awkward_corpus(docs, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_items = {
        "item_id": [9, 10, 10, None, 11, 12],
        "text": [
            generate_text(1, 20),
            generate_text(1, 30),
            generate_text(1, 30),
            generate_text(2, 13),
            "Two, words!",
            None,
        ],
    }
    pq.write_table(docs.toArrow(), data_dir / "documents.parquet")
    pq.write_table(pa.table(benchmark_items), data_dir / "benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_corpus"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_equivalent_sql(spark, request, report, tables):
    data_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        expected = pa.table(connection.sql(get_equivalent_sql(report)))
    assert_same_rows(report(spark, data_dir), expected)
