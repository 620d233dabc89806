"""Data skew tests: duplicates of one row can fill a third of a table without overloading a task."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from loadcube.llm import documents
from loadcube.llm.decontamination import drop_contaminated
from loadcube.llm.documents import distinct_texts, explode_copies
from loadcube.llm.mixing import mix_sources
from loadcube.llm.near_duplicates import JaccardJoin
from loadcube.llm.repeated_bytes import remove_repeated_bytes
from loadcube.workspace import stage, get_parallelism
from tests.helpers import sort_expected_rows, rows
from tests.llm import corpus
from tests.llm.corpus import apply_random_edits, generate_text

DUPLICATED_TEXT = generate_text(1, 100)
UNIQUE_TEXTS = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(10, 610)]
TEXTS = [
    *[(7, DUPLICATED_TEXT)] * 300,
    (8, apply_random_edits(DUPLICATED_TEXT, 1, 0)),
    *[(None, None)] * 3,
    *UNIQUE_TEXTS,
]


@pytest.fixture(scope="module")
def crowded(frame):
    return stage(frame("doc_id long, text string", *TEXTS).repartition(4))


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, without_broadcasts):
    monkeypatch.setattr(documents, "MAX_BROADCAST_ROWS", 0)


def test_duplicate_rows_are_merged_and_counted(crowded):
    deduped_df = distinct_texts(crowded)
    assert rows(deduped_df.filter("copies > 1"), "doc_id", "copies") == [
        (None, 3),
        (7, 300),
    ]
    assert deduped_df.count() == len(set(TEXTS))


def test_explode_copies_balances_rows_across_partitions(spark, frame):
    exploded_df = explode_copies(
        frame("id long, text_hash long, copies long", (1, 1, 100_001), (2, 2, 1))
    )
    assert rows(exploded_df, "id", "copy") == [
        *((1, copy_index) for copy_index in range(100_001)),
        (2, 0),
    ]
    (max_partition_rows,) = (
        exploded_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_partition_rows <= 2 * 100_001 / get_parallelism(spark)


def test_removes_repeated_bytes_from_every_duplicate(crowded):
    actual = rows(remove_repeated_bytes(crowded), "doc_id", "n_bytes", "n_removed")
    assert actual == sort_expected_rows(
        row[:3] for row in corpus.without_repeated_bytes(TEXTS)
    )


def test_jaccard_join_clusters_all_duplicates_and_keeps_one(crowded):
    join = JaccardJoin(crowded)
    assert rows(join.classes()) == sort_expected_rows(
        corpus.find_connected_components(TEXTS, 5, Fraction(4, 5))
    )
    assert rows(join.survivors()) == sort_expected_rows(
        [(7, DUPLICATED_TEXT), *[(None, None)] * 3, *UNIQUE_TEXTS]
    )
    assert rows(join.link_counts().filter("n_links > 0")) == [
        *[(7, 300)] * 300,
        (8, 300),
    ]


def test_drops_all_contaminated_duplicates(frame, crowded):
    decontaminated_df = drop_contaminated(
        crowded, frame("item_id long, text string", (1, DUPLICATED_TEXT))
    )
    assert rows(decontaminated_df) == sort_expected_rows(
        [*[(None, None)] * 3, *UNIQUE_TEXTS]
    )


def test_single_source_mix_samples_each_duplicate_once(crowded):
    usage_df = mix_sources(crowded.withColumn("source", lit("web")), {"web": 1}).usage()
    expected = sort_expected_rows(
        (doc_id, len(corpus.split_on_whitespace(text))) for doc_id, text in TEXTS
    )
    assert rows(usage_df, "doc_id", "taken") == expected
