"""Tests for block-level source mixing and Hilbert curve sharding."""

from collections import Counter, defaultdict

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, lit

from loadcube.llm.mixing import capped_targets, mix_sources
from loadcube.llm.queries.jobs import stepped_weights
from loadcube.llm.sharding import hilbert_shards, write_shards
from tests.helpers import sort_expected_rows, rows
from tests.llm.corpus import make_edge_case_documents, split_on_whitespace


def test_capped_source_shortfall_is_redistributed():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, "e": 5}
    weights = {"a": 2, "b": 1, "c": 2, "d": 3}
    expected = {"a": 30, "b": 300, "c": 670, "d": 0, "e": 0}
    assert capped_targets(sizes, weights, 1000, max_epochs=3) == pytest.approx(expected)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, stepped_weights, block_words=32, shard_blocks=100)


def test_each_source_meets_target_within_half_a_block(mix):
    usage_df = mix.usage()
    expected_sizes = sort_expected_rows(
        (doc_id, len(split_on_whitespace(text)))
        for doc_id, text, *_ in make_edge_case_documents()
    )
    assert rows(usage_df, "doc_id", "size") == expected_sizes
    assert usage_df.filter("taken > 3 * size").isEmpty()
    source_totals = rows(
        usage_df.groupBy("source", "source_size", "target").sum("size", "taken")
    )
    for _, source_size, target, total_words, sampled_words in source_totals:
        assert total_words == source_size and abs(sampled_words - target) <= 16
    assert sum(row[2] for row in source_totals) == pytest.approx(
        sum(row[1] for row in source_totals)
    )


def test_word_counts_match_across_blocks_documents_and_usage(mix, docs):
    blocks = rows(mix.blocks(), "shard", "slot", "source", "text")
    assert [block[:2] for block in blocks] == [
        divmod(n, 100) for n in range(len(blocks))
    ]
    assert sum(len(split_on_whitespace(text)) != 32 for *_, text in blocks) <= 4 * 3
    block_word_counts = Counter(
        (source, word)
        for *_, source, text in blocks
        for word in split_on_whitespace(text)
    )
    sampled_docs = rows(mix.documents(), "source", "text")
    assert block_word_counts == Counter(
        (source, word)
        for source, text in sampled_docs
        for word in split_on_whitespace(text)
    )
    assert block_word_counts.total() == mix.usage().agg(F.sum("taken")).first()[0]
    assert mix.documents().columns == docs.columns


def test_size_proportional_weights_reproduce_corpus(docs):
    source_sizes = defaultdict(int)
    for _, text, _, source, _ in make_edge_case_documents():
        source_sizes[source] += len(split_on_whitespace(text))
    mixed_df = (
        mix_sources(docs, source_sizes, share=2).documents().select(docs.columns[:5])
    )
    assert rows(mixed_df) == sort_expected_rows(
        2 * [row for row in make_edge_case_documents() if split_on_whitespace(row[1])]
    )


def test_mix_depends_on_seed_but_not_partitioning(mix, docs):
    def collect_usage(input_df, seed):
        seeded_mix = mix_sources(
            input_df, stepped_weights, block_words=32, shard_blocks=100, seed=seed
        )
        return rows(seeded_mix.usage())

    assert (
        collect_usage(docs.repartition(7), 0)
        == rows(mix.usage())
        != collect_usage(docs, 1)
    )


@pytest.mark.parametrize("shards", [1, 24, 500])
def test_shards_are_balanced_hilbert_ranges_with_contiguous_slots(docs, shards):
    sharded_df = hilbert_shards(docs, ["lang", "source", "n_chars"], shards)
    assert rows(sharded_df.select(docs.columns[:5])) == sort_expected_rows(
        make_edge_case_documents()
    )
    assignments = rows(sharded_df, "shard", "slot", "curve_index")
    row_counts = Counter(shard for shard, _, _ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    ]
    assert [index for *_, index in assignments] == sorted(
        index for *_, index in assignments
    )
    shard_sizes = [row_counts[shard] for shard in range(shards)]
    assert (
        sum(shard_sizes) == len(assignments)
        and max(shard_sizes) - min(shard_sizes) <= 1
    )


def test_sharding_is_independent_of_input_partitioning(docs):
    original, repartitioned = (
        rows(
            hilbert_shards(df, ["source", lit(None).cast("int")], 5, ["doc_id", "text"])
        )
        for df in (docs, docs.repartition(5))
    )
    assert original == repartitioned


def test_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    skewed_col = F.pow(lit(1.3), col("id") % 64).alias("x")
    string_col = format_string("%02d", expr("id div 64")).alias("y")
    grid_df = (
        spark.range(4096).select("*", skewed_col, string_col).toDF("doc_id", "x", "y")
    )
    grid_df = grid_df.withColumn("text", lit(""))
    write_shards(hilbert_shards(grid_df, ["x", "y"], 64), str(tmp_path / "shards"))
    files = list(ds.dataset(tmp_path / "shards").get_fragments())
    for predicate in (ds.field("x") == 1.0, ds.field("y") == "40"):
        scanned_shards = {
            file.path.split("/")[-2]
            for file in files
            if file.split_by_row_group(predicate)
        }
        assert len(scanned_shards) == 8


def test_empty_input_returns_empty_results(no_docs):
    mix = mix_sources(no_docs, stepped_weights)
    for result in (
        mix.usage(),
        mix.documents(),
        hilbert_shards(no_docs, ["source"], 3),
    ):
        assert rows(result) == []
