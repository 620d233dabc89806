"""Test substring deduplication and near-duplicate detection against brute-force references."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from loadcube.llm.near_duplicates import JaccardJoin, Similarity
from loadcube.llm.repeated_bytes import remove_repeated_bytes
from loadcube.llm.repeated_words import remove_repeated_words
from loadcube.llm.spill import Spill
from tests.helpers import sort_expected_rows, rows
from tests.llm import corpus
from tests.llm.corpus import make_edge_case_texts, apply_random_edits, generate_text


@pytest.mark.parametrize(
    ("width", "max_anchor_count"), [(200, 10**6), (200, 8), (31, 1024), (1, 1024)]
)
def test_repeated_byte_removal_matches_brute_force(docs, width, max_anchor_count):
    result = remove_repeated_bytes(docs, width, max_anchor_count=max_anchor_count)
    actual = rows(result, "doc_id", "n_bytes", "n_removed", F.size("spans"), "kept")
    assert actual == sort_expected_rows(
        corpus.without_repeated_bytes(make_edge_case_texts(), width)
    )


def test_duplicate_span_requires_full_window_in_one_document(texts):
    shared_text = generate_text(1, 100)[:200]
    input_df = texts(
        f"<{shared_text}>",
        f"[{shared_text}]",
        shared_text[:199],
        shared_text[:100],
        shared_text[100:],
    )
    result = remove_repeated_bytes(input_df, spill=Spill(None, batch=16))
    expected_spans = [[{"start": 1, "end": 201}]] * 2 + [[]] * 3
    assert [spans for _, spans in rows(result, "doc_id", "spans")] == expected_spans


@pytest.mark.parametrize(
    ("width", "max_anchor_count"), [(13, 10**6), (13, 8), (1, 1024)]
)
def test_repeated_word_removal_matches_brute_force(docs, width, max_anchor_count):
    result = remove_repeated_words(docs, width, max_anchor_count=max_anchor_count)
    actual = rows(result, "doc_id", "n_words", "n_removed", "kept")
    normalized = sort_expected_rows(
        (*counts, " ".join(corpus.split_on_whitespace(text)))
        for *counts, text in actual
    )
    assert normalized == sort_expected_rows(
        corpus.without_repeated_words(make_edge_case_texts(), width)
    )


def test_repeated_word_removal_preserves_first_document_and_surrounding_whitespace(
    texts,
):
    passage = generate_text(1, 13)
    result = remove_repeated_words(
        texts(f"{passage} {passage}", f"title\n\n{passage}\tend\n")
    )
    assert rows(result, "doc_id", "kept") == [
        (0, f"{passage} {passage}"),
        (1, "title\n\n\tend\n"),
    ]


def test_repeated_word_removal_matches_brute_force_without_broadcasts(
    docs, without_broadcasts
):
    expected = sort_expected_rows(
        row[:3] for row in corpus.without_repeated_words(make_edge_case_texts())
    )
    assert (
        rows(remove_repeated_words(docs), "doc_id", "n_words", "n_removed") == expected
    )


@pytest.mark.parametrize(
    ("width", "threshold", "block_bytes"),
    [(3, "0.9", 1 << 20), (5, "0.8", 3000), (1, "0.5", 3000)],
)
def test_connected_components_match_brute_force(docs, width, threshold, block_bytes):
    join = JaccardJoin(docs, Similarity(width, float(threshold)), block_bytes)
    expected = corpus.find_connected_components(
        make_edge_case_texts(), width, Fraction(threshold)
    )
    assert rows(join.classes()) == sort_expected_rows(expected)


def test_pairs_and_membership_cover_all_similar_pairs(texts, without_broadcasts):
    near_duplicates = [
        apply_random_edits(generate_text(1, 200), seed % 7, seed) for seed in range(60)
    ]
    join = JaccardJoin(texts(*near_duplicates), Similarity(3, 0.9), block_bytes=5000)
    exact_duplicates = [(doc_id, 0) for doc_id in range(7, 60, 7)]
    assert rows(join.membership()) == exact_duplicates
    representatives = [
        row
        for row in enumerate(near_duplicates)
        if row[0] not in dict(exact_duplicates)
    ]
    expected = corpus.find_similar_pairs(representatives, 3, Fraction(9, 10))
    assert rows(join.pairs()) == sort_expected_rows(
        (b, a, similarity) for a, b, similarity in expected
    )
    all_pairs = corpus.find_similar_pairs(
        list(enumerate(near_duplicates)), 3, Fraction(9, 10)
    )
    degrees = Counter(doc_id for *doc_ids, _ in all_pairs for doc_id in doc_ids)
    assert rows(join.link_counts()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(60)
    ]


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (1, "0.8")])
def test_regrouping_variable_length_near_duplicates_preserves_all_pairs(
    texts, width, threshold
):
    words = generate_text(1, 120).split()
    near_duplicates = [
        apply_random_edits(
            " ".join(words[seed % 11 : 120 - seed % 13]), seed % 6, seed % 17
        )
        + f" {generate_text(seed % 3, seed % 7)} own{seed}"
        for seed in range(300)
    ]
    join = JaccardJoin(
        texts(*near_duplicates), Similarity(width, float(threshold)), block_bytes=20_000
    )
    expected_pairs = corpus.find_similar_pairs(
        list(enumerate(near_duplicates)), width, Fraction(threshold)
    )
    assert rows(join.pairs()) == sort_expected_rows(
        (b, a, similarity) for a, b, similarity in expected_pairs
    )
    expected_components = corpus.find_connected_components(
        list(enumerate(near_duplicates)), width, Fraction(threshold)
    )
    assert rows(join.classes()) == expected_components


def test_transitive_matches_at_threshold_form_one_component(texts):
    words = [f"w{i}" for i in range(60)]
    chain = [" ".join(words[start : start + 19]) for start in range(40)]
    below_threshold_text = " ".join(words[41:60])
    components_df = JaccardJoin(
        texts(*chain[::-1], below_threshold_text), Similarity(1, 0.9)
    ).classes()
    assert rows(components_df, "doc_id", "component_id") == [
        *((n, 0) for n in range(40)),
        (40, 40),
    ]


def test_deduplication_keeps_one_row_per_component_and_all_columns(docs):
    deduped_df = JaccardJoin(docs).survivors()
    components = corpus.find_connected_components(
        make_edge_case_texts(), 5, Fraction(4, 5)
    )
    assignments = list(zip(make_edge_case_texts(), components))
    representatives = {
        row
        for row, (doc_id, size, component_id) in assignments
        if size and doc_id == component_id
    }
    empty_docs = [row for row, (_, size, _) in assignments if not size]
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == sort_expected_rows(
        [*representatives, *empty_docs]
    )


def test_empty_input_returns_empty_results(no_docs):
    join = JaccardJoin(no_docs)
    for result in (
        remove_repeated_bytes(no_docs),
        remove_repeated_words(no_docs),
        join.classes(),
    ):
        assert rows(result) == []
