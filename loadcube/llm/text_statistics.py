"""Exact text statistics and the ratio features used to learn quality rules."""

from __future__ import annotations

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, greatest, lit

from loadcube.llm.arrays import (
    Tokens,
    binary_array,
    byte_slices,
    count_per_segment,
    dense_ranks,
    flatten_to_bytes,
    lengths_to_parent_indices,
    split_words,
    window_starts,
)

# Characters matched by each count.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_punctuation": punctuation,
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
    *CHARACTER_CLASSES,
)
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "punctuation_per_word": ("n_punctuation", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def text_counts(text: Column) -> Column:
    """Compute a struct with the `COUNTS` fields for a non-null text column.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Blank lines are
    ignored, and `n_dup_lines` counts lines that duplicate an earlier one. `n_repeat_words` counts
    words covered by a trigram that occurs more than once in the text.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_text_counts(texts[chunk]) for chunk in byte_slices(texts)]
        )

    return count(text)


def ratios() -> dict[str, Column]:
    """Build the `RATIOS` expressions from the count columns. A zero denominator yields 0."""
    return {
        name: col(num) / greatest(col(denom), lit(1))
        for name, (num, denom) in RATIOS.items()
    }


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    words = split_words(texts)
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.offsets]
    )
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": word_bytes - count_per_segment(data & 0xC0 == 0x80, offsets),
        **_count_lines(words, offsets),
        **_count_repeats(words),
    }
    raw_bytes = data.tobytes()
    for name, characters in CHARACTER_CLASSES.items():
        table = bytes(chr(value) in characters for value in range(256))
        counts[name] = count_per_segment(
            np.frombuffer(raw_bytes.translate(table), bool), offsets
        )
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _count_lines(words: Tokens, offsets: np.ndarray) -> dict[str, np.ndarray]:
    is_newline = words.data == ord("\n")
    newlines = np.flatnonzero(is_newline)
    line_offsets = np.union1d(offsets, newlines + 1)
    lines = binary_array(
        words.data[~is_newline], line_offsets - np.searchsorted(newlines, line_offsets)
    )
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    line_ids = lines.dictionary_encode().indices.to_numpy()[has_word]
    text_ids = np.searchsorted(offsets, line_offsets[:-1][has_word], "right") - 1
    deduped_text_ids = np.unique(text_ids * len(line_offsets) + line_ids) // len(
        line_offsets
    )
    num_lines, num_distinct = (
        np.bincount(x, minlength=len(offsets) - 1) for x in (text_ids, deduped_text_ids)
    )
    return {"n_lines": num_lines, "n_dup_lines": num_lines - num_distinct}


def _count_repeats(words: Tokens) -> dict[str, np.ndarray]:
    vocab_size = len(words.vocabulary)
    text_word_ids = dense_ranks(
        lengths_to_parent_indices(np.diff(words.offsets)) * vocab_size + words.ids
    )
    representatives = np.zeros(len(text_word_ids), np.int64)
    representatives[text_word_ids] = np.arange(len(text_word_ids))

    starts, _ = window_starts(words.offsets, 3)
    ngram_ids = text_word_ids[starts]
    for step in (1, 2):
        ngram_ids = dense_ranks(ngram_ids * vocab_size + words.ids[starts + step])
        is_duplicate = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_ids = ngram_ids[is_duplicate]
    in_repeated_trigram = np.zeros(len(text_word_ids), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True
    is_representative = representatives[text_word_ids] == np.arange(len(text_word_ids))
    return {
        "n_distinct_words": count_per_segment(is_representative, words.offsets),
        "n_repeat_words": count_per_segment(in_repeated_trigram, words.offsets),
    }
