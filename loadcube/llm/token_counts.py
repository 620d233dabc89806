"""Linear-time token counting with greedy WordPiece matching.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021). Failure links store only
the number of tokens they pop, so the tokens themselves are never materialised.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from loadcube.llm.arrays import byte_slices, lengths_to_offsets, split_words
from loadcube.llm.documents import text_or_empty

# The automaton is shipped to every task and has at most one state per vocabulary character.
MAX_VOCABULARY_CHARS = 10_000_000
COUNTS = ("n_words", "n_tokens", "n_unknown")
WORD_START, IN_WORD, DEAD = 0, 1, -1


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]

    @classmethod
    def from_word_pieces(cls, pieces: Iterable[str], marker: str = "##") -> Vocabulary:
        """Build a vocabulary, treating pieces prefixed with `marker` as continuations."""
        prefixed, unprefixed = _split_by_marker(pieces, marker)
        return cls(initial=unprefixed, continuing=prefixed)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a SentencePiece `.model`, a WordPiece `.json`, or a file with one piece per line."""
        if path.endswith(".model"):
            model = SentencePieceProcessor(model_file=path)
            normal_pieces = [
                model.id_to_piece(piece_id)
                for piece_id in range(len(model))
                if not (
                    model.is_control(piece_id)
                    or model.is_unknown(piece_id)
                    or model.is_byte(piece_id)
                )
            ]
            return cls(*_split_by_marker(normal_pieces, "\N{LOWER ONE EIGHTH BLOCK}"))
        content = Path(path).read_text(encoding="utf-8")
        if not path.endswith(".json"):
            return cls.from_word_pieces(content.split("\n"))
        model = json.loads(content)["model"]
        if model.get("type") != "WordPiece":
            raise ValueError(f"{path} does not hold a WordPiece vocabulary")
        return cls.from_word_pieces(model["vocab"], model["continuing_subword_prefix"])


def _split_by_marker(
    pieces: Iterable[str], marker: str
) -> tuple[frozenset[str], frozenset[str]]:
    pieces = frozenset(pieces)
    prefixed = {piece for piece in pieces if piece.startswith(marker)}
    return frozenset(piece.removeprefix(marker) for piece in prefixed) - {
        ""
    }, pieces - prefixed - {""}


class LongestMatchAutomaton:
    """A vocabulary trie with failure links.

    When a state has no transition for a character, greedy matching counts `popped[state]` tokens
    from the consumed input and resumes at `failure[state]`, the state for the remaining suffix.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.edges: dict[tuple[int, str], int] = {}
        depths, terminal_states = {}, set()
        for root, pieces in (
            (WORD_START, vocabulary.initial),
            (IN_WORD, vocabulary.continuing),
        ):
            for piece in sorted(pieces):
                state = root
                for depth, character in enumerate(piece):
                    state = self.edges.setdefault(
                        (state, character), len(self.edges) + 2
                    )
                    depths[state] = depth
                terminal_states.add(state)

        self.failure = [DEAD] * (len(self.edges) + 2)
        self.popped = [0] * (len(self.edges) + 2)
        for (parent, character), state in sorted(
            self.edges.items(), key=lambda e: depths[e[1]]
        ):
            if state in terminal_states:
                self.failure[state], self.popped[state] = IN_WORD, 1
                continue
            fallback = self.failure[parent]
            popped = self.popped[parent]
            while fallback != DEAD and (fallback, character) not in self.edges:
                fallback, popped = (
                    self.failure[fallback],
                    popped + self.popped[fallback],
                )
            if fallback != DEAD:
                self.failure[state], self.popped[state] = (
                    self.edges[fallback, character],
                    popped,
                )

    def count(self, word: str) -> int:
        """Return the number of tokens in a word, or 0 if greedy matching fails."""
        transition = self.edges.get
        failure = self.failure
        popped = self.popped
        state, num_tokens = WORD_START, 0
        for character in word:
            while (next_state := transition((state, character))) is None:
                state, num_tokens = failure[state], num_tokens + popped[state]
                if state == DEAD:
                    return 0
            state = next_state
        while state not in (IN_WORD, DEAD):
            state, num_tokens = failure[state], num_tokens + popped[state]
        return num_tokens if state == IN_WORD else 0


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` per row, in one shuffle-free scan.

    Words are split on ASCII whitespace and have no length limit. An unmatched word counts as one
    unknown token. Null or empty text yields zero counts, and duplicate rows are preserved.
    """
    if (
        sum(map(len, [*vocabulary.initial, *vocabulary.continuing]))
        > MAX_VOCABULARY_CHARS
    ):
        raise ValueError(
            f"a vocabulary may have at most {MAX_VOCABULARY_CHARS} characters"
        )
    automaton = LongestMatchAutomaton(vocabulary)

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _count_batch_tokens(texts[chunk], automaton)
                for chunk in byte_slices(texts)
            ]
        )

    return docs.select("doc_id", count(text_or_empty()).alias("counts")).select(
        "doc_id", "counts.*"
    )


def _count_batch_tokens(texts: pa.Array, automaton: LongestMatchAutomaton) -> pa.Array:
    """Count tokens for a batch of texts, running the automaton once per distinct word."""
    words = split_words(texts)
    distinct_words = (
        word.decode(errors="replace") for word in words.vocabulary.to_pylist()
    )
    token_counts = np.fromiter(map(automaton.count, distinct_words), np.int64)[
        words.ids
    ]
    num_known, num_unknown = (
        np.diff(lengths_to_offsets(x)[words.offsets])
        for x in (token_counts, token_counts == 0)
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), num_known + num_unknown, num_unknown], COUNTS
    )
