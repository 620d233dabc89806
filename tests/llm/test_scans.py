"""Tests for license scanning, benchmark decontamination and token counting."""

import os
import random

import pytest
from pyspark.sql.functions import inline
from tokenizers.models import WordPiece

from loadcube.llm import documents
from loadcube.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from loadcube.llm.license_templates import LICENSE_NOTICES, Template
from loadcube.llm.licenses import scan_licenses
from loadcube.llm.token_counts import LongestMatchAutomaton, Vocabulary, count_tokens
from tests.helpers import sort_expected_rows, get_physical_plan, rows
from tests.llm import corpus
from tests.llm.corpus import make_edge_case_texts, generate_text

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [
    (2, generate_text(1, 70)[:150]),
    (10, generate_text(1, 70)[:150].upper().replace(" ", ", ")),
    (10, generate_text(1, 70)[:150].upper().replace(" ", ", ")),
    (3, " ".join(generate_text(3, 30_000).split()[-14:])),
    (4, "Two: words!"),
    (5, "one"),
    (6, "spam eggs " * 20),
    (7, "ÄB äb"),
    (None, generate_text(6, 13)),
    (8, None),
    (9, "..."),
    (11, generate_text(100, 12) + " other"),
]


def spans(scanned_df):
    return rows(
        scanned_df.select("doc_id", inline("spans")), "doc_id", "start", "end", "score"
    )


def test_finds_exact_phrases_at_any_offset(docs):
    phrases = ["w0 w1 w0 w1 w1", "spam eggs spam", "One", "äB \N{KELVIN SIGN}"]
    scanned_df = scan_licenses(docs, [Template(phrase, phrase) for phrase in phrases])
    expected_spans = [
        (doc_id, start, start + len(ngram), 1.0)
        for doc_id, text in make_edge_case_texts()
        for phrase in map(corpus.plain, phrases)
        for start, ngram in enumerate(
            corpus.get_ngrams(corpus.plain(text), len(phrase))
        )
        if list(ngram) == phrase
    ]
    assert spans(scanned_df) == sort_expected_rows(expected_spans)
    expected_counts = sort_expected_rows(
        (doc_id, len(corpus.plain(text))) for doc_id, text in make_edge_case_texts()
    )
    assert rows(scanned_df, "doc_id", "n_words") == expected_counts


def test_alignment_merges_nearby_diagonals_and_penalizes_edits(texts):
    words = [f"t{i}" for i in range(20)]
    variants = [
        ["x", "y", *words, "z"],
        [*words[:10], "inserted", "twice", *words[10:]],
        ["x", *words[:7], *words[8:]],
        [*words[:5], "changed", *words[6:], *"a b c d e f g".split(), *words],
        words[10:] + words[:10],
        words[:12],
    ]
    scanned_df = scan_licenses(
        texts(*map(" ".join, variants)), [Template("t", " ".join(words), 0.8)]
    )
    assert spans(scanned_df) == [
        (0, 2, 22, 1.0),
        (1, 0, 22, 0.9),
        (2, 1, 20, 0.95),
        (3, 0, 20, 0.95),
        (3, 27, 47, 1.0),
    ]


def test_detects_every_license_notice(texts):
    scanned_df = scan_licenses(
        texts(*[f"// {notice.text.upper()}" for notice in LICENSE_NOTICES])
    )
    for (_, labels), notice in zip(
        rows(scanned_df, "doc_id", "spans.label"), LICENSE_NOTICES
    ):
        assert notice.label in labels


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_contamination_matches_brute_force(
    frame, docs, monkeypatch, without_broadcasts, broadcast_rows
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_ROWS", broadcast_rows)
    contamination_df = find_contamination(
        docs, frame(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)
    ).drop("spans")
    assert rows(contamination_df) == sort_expected_rows(
        corpus.compute_contamination(make_edge_case_texts(), BENCHMARK_ITEMS)
    )


def test_only_contaminated_rows_are_dropped(frame, docs):
    decontaminated_df = drop_contaminated(
        docs, frame(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)
    )
    rows_with_stats = zip(
        make_edge_case_texts(),
        corpus.compute_contamination(make_edge_case_texts(), BENCHMARK_ITEMS),
    )
    assert decontaminated_df.columns == docs.columns
    assert rows(decontaminated_df, "doc_id", "text") == sort_expected_rows(
        row for row, stats in rows_with_stats if not stats[-1]
    )


def test_flags_contamination_at_five_percent_overlap(frame, texts):
    input_df = texts(
        *[
            f"{generate_text(1, 13)} {generate_text(2, n_filler_words)}"
            for n_filler_words in (247, 248)
        ]
    )
    contamination_df = find_contamination(
        input_df, frame(BENCHMARK_SCHEMA, (1, generate_text(1, 13)))
    )
    assert rows(contamination_df, "doc_id", "n_hit", "contaminated") == [
        (0, 13, True),
        (1, 13, False),
    ]


def test_lower_containment_threshold_tolerates_one_substitution(frame, texts):
    benchmark_text = "a b c d e f g h i j k l m"
    input_df = texts(
        benchmark_text.replace("g", "x"),
        benchmark_text.replace("d", "x").replace("j", "x"),
    )
    relaxed_rule = ContaminationRule(containment=0.7)
    contamination_df = find_contamination(
        input_df, frame(BENCHMARK_SCHEMA, (1, benchmark_text)), relaxed_rule
    )
    assert rows(contamination_df, "doc_id", "n_hit") == [(0, 13), (1, 0)]


def test_scans_avoid_python_udfs_and_handle_empty_tables(frame, docs, no_docs):
    contamination_df = find_contamination(docs, frame(BENCHMARK_SCHEMA))
    assert rows(contamination_df.select("n_hit", "contaminated").distinct()) == [
        (0, False)
    ]
    for result in (contamination_df, scan_licenses(docs)):
        assert not any(
            operator in get_physical_plan(result)
            for operator in ("Python", "Arrow", "Cartesian")
        )
    assert rows(scan_licenses(no_docs)) == []
    assert (
        rows(find_contamination(no_docs, frame(BENCHMARK_SCHEMA, *BENCHMARK_ITEMS)))
        == []
    )
    assert rows(count_tokens(no_docs, Vocabulary.from_word_pieces(["a"]))) == []


def count_greedy_subwords(word, vocabulary):
    count = 0
    while word:
        pieces = vocabulary.continuing if count else vocabulary.initial
        longest_match = max(
            (piece for piece in pieces if word.startswith(piece)), key=len, default=""
        )
        if not longest_match:
            return 0
        word, count = word[len(longest_match) :], count + 1
    return count


def test_automaton_counts_match_greedy_tokenization():
    rng = random.Random(0)

    def generate_strings(count, max_length):
        return {
            "".join(rng.choices("ab#", k=rng.randint(1, max_length)))
            for _ in range(count)
        }

    for _ in range(200):
        vocabulary = Vocabulary(
            frozenset(generate_strings(12, 5)), frozenset(generate_strings(16, 4))
        )
        automaton = LongestMatchAutomaton(vocabulary)
        for word in generate_strings(50, 14):
            assert automaton.count(word) == count_greedy_subwords(word, vocabulary)


def test_token_counts_match_wordpiece_tokenizer(docs):
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    pieces = [
        "\n",
        *vocabulary.initial,
        *(f" {piece}" for piece in vocabulary.continuing),
    ]
    piece_to_id = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    model = WordPiece(
        piece_to_id,
        unk_token="\n",
        continuing_subword_prefix=" ",
        max_input_chars_per_word=1000,
    )
    expected = []
    for doc_id, text in make_edge_case_texts():
        token_ids = [
            token.id
            for word in corpus.split_on_whitespace(text)
            for token in model.tokenize(word)
        ]
        expected.append(
            (
                doc_id,
                len(corpus.split_on_whitespace(text)),
                len(token_ids),
                token_ids.count(0),
            )
        )
    assert rows(count_tokens(docs, vocabulary)) == sort_expected_rows(expected)


def test_loads_vocabulary_from_text_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able\n##\n")
    assert Vocabulary.load(str(tmp_path / "vocab.txt")) == Vocabulary({"un"}, {"able"})
