"""Test task-local data structures against naive reference implementations on synthetic data."""

import os
import tracemalloc
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcube.llm.arrays import lengths_to_offsets, mix64, split_words
from loadcube.llm.divide_skip import InvertedIndex, merge_skip
from loadcube.llm.fm_index import FMIndex
from loadcube.llm.induced_sorting import PADDING, Text, sort_suffixes
from loadcube.llm.mixing import permute, shard_sample_counts
from loadcube.llm.sharding import hilbert_index
from loadcube.llm.shingles import part_signatures
from loadcube.llm.spill import Spill, SpillQueue

hypothesis_settings = settings(max_examples=150, deadline=None, database=None)
runs = st.tuples(
    st.lists(st.integers(1, 4), min_size=1, max_size=6), st.integers(1, 25)
)
repetitive_sequences = st.lists(runs, max_size=8).map(
    lambda run_specs: [s for pattern, n in run_specs for s in pattern * n]
)
ranked_texts = st.lists(
    st.tuples(repetitive_sequences, st.integers(0, 3)), min_size=1, max_size=4
)
flagged_sets = st.lists(
    st.tuples(st.sets(st.integers(0, 12)), st.booleans()), max_size=10
)


def make_padded_text(symbols, max_lcp, spill):
    padded = np.append(symbols, np.zeros(PADDING)).astype(np.uint16)
    return Text(padded, int(padded.max()) + 1, max_lcp, spill)


def flatten_with_offsets(sequences, dtype=np.int64):
    flat = np.array([value for sequence in sequences for value in sequence], dtype)
    return flat, lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences], np.int64)
    )


@hypothesis_settings
@given(st.lists(st.text(" \t\n\r\x0b\x0c\x1c\x00\xa0abé", max_size=20), max_size=6))
def test_words_split_on_ascii_whitespace_and_document_boundaries(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    tokens = words.vocabulary.take(words.ids).to_pylist()
    bounds = zip(words.offsets, words.offsets[1:])
    assert [tokens[start:end] for start, end in bounds] == [
        text.encode().split() for text in texts
    ]


@hypothesis_settings
@given(
    repetitive_sequences | st.lists(st.integers(1, 40), max_size=200),
    st.sampled_from([2, 5, 16, 1000]),
    st.sampled_from([1, 7, 300]),
)
def test_induced_sorting_builds_suffix_and_lcp_arrays(symbols, batch_size, max_lcp):
    batches = list(
        sort_suffixes(make_padded_text(symbols, max_lcp, Spill(None, batch_size)))
    )
    expected_suffixes = sorted(
        range(len(symbols)), key=lambda i: symbols[i:], reverse=True
    )
    assert [
        position for positions, _ in batches for position in positions
    ] == expected_suffixes
    expected_lcp = [
        min(max_lcp, len(os.path.commonprefix([symbols[a:], symbols[b:]])))
        for a, b in zip([len(symbols), *expected_suffixes], expected_suffixes)
    ]
    assert [length for _, lengths in batches for length in lengths] == expected_lcp


def test_suffix_sort_uses_less_memory_than_input_and_removes_spill_files(tmp_path):
    repeated_block = np.random.default_rng(1).integers(1, 30, 600_000)
    symbols = np.concatenate([repeated_block, np.full(200_000, 7), repeated_block])
    text = make_padded_text(symbols, 200, Spill(str(tmp_path), batch=2048))
    tracemalloc.start()
    max_lcp_count = sum(np.count_nonzero(lcp == 200) for _, lcp in sort_suffixes(text))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert max_lcp_count == pytest.approx(600_000 + 200_000 - 400, abs=5)
    assert peak_bytes < text.symbols.nbytes
    assert not list(tmp_path.iterdir())


def test_queue_preserves_fifo_order_after_spilling_to_disk(tmp_path):
    with Spill(str(tmp_path)).file() as file:
        queue = SpillQueue(file, np.array([0, 1, 2]), batch=2)
        for i in range(100):
            queue.push(np.array([[0, i, 0], [1, i, 0]]))
        assert file.tell() > 0
        popped = []
        while queue.holds(1):
            popped += queue.pop(1).tolist()
    assert popped == [[1, i, 0] for i in range(100)]


@hypothesis_settings
@given(ranked_texts, st.integers(1, 9))
def test_matching_statistics_only_consider_lower_ranked_texts(
    texts_with_ranks, max_length
):
    index_args = *flatten_with_offsets(
        [text for text, _ in texts_with_ranks]
    ), np.array([rank for _, rank in texts_with_ranks])
    expected = [
        max(
            length
            for length in range(min(max_length, len(text) - start) + 1)
            if not length
            or any(
                r < rank and bytes(text[start : start + length]) in bytes(t)
                for t, r in texts_with_ranks
            )
        )
        for text, rank in texts_with_ranks
        for start in range(len(text))
    ]
    assert (
        FMIndex(*index_args).matching_statistics(*index_args, max_length).tolist()
        == expected
    )


@hypothesis_settings
@given(st.lists(st.sets(st.integers(0, 15), min_size=1), max_size=8), st.integers(1, 6))
def test_merge_skip_matches_naive_counts(posting_lists, min_count):
    postings, offsets = flatten_with_offsets(
        [sorted(values) for values in posting_lists]
    )
    actual = merge_skip(postings.tolist(), list(zip(offsets, offsets[1:])), min_count)
    assert list(actual) == sorted(
        item for item in Counter(postings).items() if item[1] >= min_count
    )


@hypothesis_settings
@given(flagged_sets, st.integers(1, 8))
def test_divide_skip_finds_all_earlier_indexed_sets_meeting_min_overlap(
    rows, min_overlap
):
    sets = [values for values, _ in rows]
    is_indexed = np.array([flag for _, flag in rows], bool)
    index = InvertedIndex(*flatten_with_offsets(sets), is_indexed)
    for query_id, query_set in enumerate(sets):
        overlaps = [
            (set_id, len(query_set & sets[set_id]))
            for set_id in range(query_id)
            if is_indexed[set_id]
        ]
        expected = [pair for pair in overlaps if pair[1] >= min_overlap]
        assert list(index.search(query_id, min_overlap, lambda _: True)) == expected


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (5, 8, 9, 10)]
)
def test_similar_sets_share_one_of_their_rarest_signatures(threshold):
    rng = np.random.default_rng(2)
    for size in [*range(1, 60), 130, 195, 290]:
        base_hashes = mix64(rng.integers(0, 2**63, size).astype(np.uint64))
        sets = [
            set(base_hashes[rng.random(size) < (1 + threshold) / 2].tolist())
            for _ in range(12)
        ]
        signatures = part_signatures(*flatten_with_offsets(sets, np.uint64), threshold)
        _, inverse, counts = np.unique(
            signatures.keys, return_inverse=True, return_counts=True
        )
        selected = signatures.rarest(counts[inverse])
        keys = [
            set(signatures.keys[selected][signatures.sets[selected] == n])
            for n in range(12)
        ]
        for a, b in combinations(range(12), 2):
            if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                assert keys[a] & keys[b]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_a_valid_permutation(size):
    first, second = (
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second


def test_shard_sampling_is_random_and_meets_source_quotas():
    quotas = np.array([6000, 3000, 0, 1050])
    cumulative_counts = 0
    first_source_counts = []
    for shard in range(101):
        offsets, counts = shard_sample_counts(quotas, shard, 100, seed=3)
        assert (offsets == cumulative_counts).all() and counts.sum() == (
            100 if shard < 100 else 50
        )
        cumulative_counts += counts
        first_source_counts.append(counts[0])
    assert (cumulative_counts == quotas).all()
    assert np.std(first_source_counts[:100]) == pytest.approx(
        (100 * 0.6 * 0.4) ** 0.5, rel=0.6
    )
