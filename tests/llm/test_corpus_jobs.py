"""End-to-end tests for the corpus report jobs and pipeline."""

import shutil
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loadcube.llm.mixing import mix_sources
from loadcube.llm.queries import jobs
from loadcube.workspace import stage
from tests.helpers import sort_expected_rows, rows
from tests.llm import corpus


def stored(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="module")
def sample(tiny_dir):
    return stored(tiny_dir, "documents", "doc_id", "text")


def test_quality_verdicts(spark, tiny_dir, sample):
    quality_df = jobs.quality_verdicts(spark, tiny_dir)
    expected = sort_expected_rows(
        (doc_id, *corpus.compute_base_statistics(text)) for doc_id, text in sample
    )
    assert rows(quality_df.drop("kept", "rule")) == expected
    assert quality_df.filter("base_failed and kept").isEmpty()


def test_shard_assignment(spark, tiny_dir, sample):
    expected = sort_expected_rows(
        (doc_id, len(text.encode()) + 8, "rows") for doc_id, text in sample
    )
    assert (
        rows(jobs.shard_assignment(spark, tiny_dir), "doc_id", "size", "law")
        == expected
    )


def test_license_findings(spark, small_dir):
    texts = stored(small_dir, "documents", "doc_id", "text")
    expected = sort_expected_rows(
        (doc_id, *corpus.find_license_mentions(text)) for doc_id, text in texts
    )
    assert (
        rows(jobs.license_findings(spark, small_dir).drop("labels", "score"))
        == expected
    )


def test_repeated_byte_removal(spark, tiny_dir, sample):
    expected = [
        (*row, corpus.digest(deduped_text))
        for *row, deduped_text in corpus.without_repeated_bytes(sample)
    ]
    assert rows(jobs.repeated_byte_removal(spark, tiny_dir)) == sort_expected_rows(
        expected
    )


def test_repeated_word_removal(spark, tiny_dir, sample):
    expected = [
        (*row, corpus.digest(deduped_text))
        for *row, deduped_text in corpus.without_repeated_words(sample)
    ]
    assert rows(jobs.repeated_word_removal(spark, tiny_dir)) == sort_expected_rows(
        expected
    )


def test_benchmark_contamination(spark, tiny_dir, sample):
    contamination = corpus.compute_contamination(
        sample, stored(tiny_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (*row, len(ids), corpus.digest(",".join(ids)), contaminated)
        for *row, ids, contaminated in contamination
    ]
    assert rows(jobs.benchmark_contamination(spark, tiny_dir)) == sort_expected_rows(
        expected
    )


def test_near_duplicate_classes(spark, small_dir):
    texts = stored(small_dir, "documents", "doc_id", "text")
    expected = corpus.find_connected_components(texts, 3, Fraction(9, 10))
    assert rows(jobs.near_duplicate_classes(spark, small_dir)) == sort_expected_rows(
        expected
    )


def test_each_pipeline_stage_produces_expected_output(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    results = []
    for _, transform in corpus_pipeline.STAGES:
        results.append(
            stage(transform(spark, results[-1] if results else docs, tiny_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, deduped, decontaminated, mixed, sharded = (
        rows(result, "doc_id", "text") for result in results
    )

    assert filtered and not any(
        corpus.compute_base_statistics(text)[-1] for _, text in filtered
    )
    components = corpus.find_connected_components(filtered, 5, Fraction(4, 5))
    assert deduped == [
        row
        for row, (doc_id, _, component_id) in zip(filtered, components)
        if doc_id == component_id
    ]
    contamination = corpus.compute_contamination(
        deduped, stored(tiny_dir, "benchmark", "item_id", "text")
    )
    assert decontaminated == [
        row for row, stats in zip(deduped, contamination) if not stats[-1]
    ]
    word_counts = [
        sum(len(corpus.split_on_whitespace(text)) for _, text in stage_rows)
        for stage_rows in (decontaminated, mixed)
    ]
    assert dict(mixed).keys() < dict(decontaminated).keys() and word_counts[
        1
    ] == pytest.approx(word_counts[0], rel=0.02)
    assert sharded == mixed


@pytest.mark.parametrize("table", ["docs", "no_docs"])
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, tiny_dir, tmp_path, request, table
):
    input_df = request.getfixturevalue(table)
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(f"{tiny_dir}/benchmark.parquet", tmp_path)
    pq.write_table(
        pq.read_table(f"{tiny_dir}/labels.parquet")[:0], tmp_path / "labels.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert set(result.columns) == {*input_df.columns, "curve_index"}
    assert result.isEmpty() == input_df.isEmpty()


def test_jobs_scale_to_500k_word_documents(spark, frame, tmp_path):
    benchmark_text = corpus.generate_text(1, 20)
    long_text = corpus.generate_text(2, 500_000)
    texts = [
        long_text,
        f"{long_text} MIT License",
        f"{benchmark_text} CC BY " * 20_000,
        "z" * 3_000_000,
    ]
    tables = {
        "documents": frame(
            corpus.DOCUMENT_SCHEMA,
            *[(doc_id, text, "en", "s", 1) for doc_id, text in enumerate(texts)],
        ),
        "benchmark": frame("item_id long, text string", (1, benchmark_text)),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    def collect_column(job, column_name):
        return [
            value for _, value in rows(job(spark, str(tmp_path)), "doc_id", column_name)
        ]

    assert collect_column(jobs.benchmark_contamination, "n_hit") == [0, 0, 400_000, 0]
    assert collect_column(jobs.license_findings, "n_base") == [0, 1, 20_000, 0]
    assert collect_column(jobs.near_duplicate_classes, "component_id") == [0, 0, 2, 3]
    assert collect_column(jobs.repeated_word_removal, "n_removed") == [0, 500_000, 0, 0]
    expected_removed_bytes = [
        len(long_text),
        len(long_text),
        len(texts[2]),
        len(texts[3]),
    ]
    assert (
        collect_column(jobs.repeated_byte_removal, "n_removed")
        == expected_removed_bytes
    )
    assert collect_column(jobs.word_piece_counts, "n_words") == [
        500_000,
        500_002,
        440_000,
        1,
    ]
    assert (
        mix_sources(tables["documents"], {"s": 1}).blocks().toArrow().num_rows == 11_251
    )
