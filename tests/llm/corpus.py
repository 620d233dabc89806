"""Synthetic test documents and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "text_hash",
    "row",
    "words",
    "size",
    "kept",
    "count",
    "shard",
    "slot",
    "_part",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Build (ID, text) rows with duplicate texts and rows, shared passages, nulls and Unicode."""
    shared_passage = generate_text(1, 70)
    common_text = generate_text(2, 150)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "One",
        "two words",
        "ÄB äb \N{KELVIN SIGN} k\x00z a\x1cb a\xa0b 日本語 😀 #*$%&|<>\n\nline\nline\n \n \nline\r",
        "é" * 150,
        "x" * 201,
        "y" * 200,
        "spam eggs " * 300,
        generate_text(3, 30_000),
        apply_random_edits(generate_text(3, 30_000), 40, 3),
        common_text.upper(),
        common_text.replace(" ", "\n "),
        f"{generate_text(4, 60)} {generate_text(5, 20)} {generate_text(4, 60)}",
        *[common_text] * 12,
        *[apply_random_edits(common_text, seed % 5, seed) for seed in range(40)],
        *[
            f"{generate_text(seed, seed)} {shared_passage} {generate_text(-seed - 500, 30)}"
            for seed in range(10, 30)
        ],
        *[generate_text(seed, 80) for seed in range(100, 130)],
        *[generate_text(seed, 200, vocabulary=2) for seed in range(5)],
    ]
    ids = random.Random(0).sample(range(-50, 500), len(texts))
    duplicate_rows = [(600, generate_text(6, 90))] * 2 + [(601, None)] * 2
    id_edge_cases = [
        (None, generate_text(7, 90)),
        (None, generate_text(101, 80)),
        (602, generate_text(8, 60)),
        (602, shared_passage),
    ]
    return [*zip(ids, texts), *duplicate_rows, *id_edge_cases]


def make_edge_case_documents() -> list[tuple]:
    """Build documents from `make_edge_case_texts`, skewed so that about half share one source."""
    sources = ["hot", "a", "hot", None, "hot", "é"]
    languages = ["en", "de", None, "en", "fr"]
    return [
        (
            doc_id,
            text,
            languages[(doc_id or 0) % 5],
            sources[(doc_id or 0) % 6],
            length(text),
        )
        for doc_id, text in make_edge_case_texts()
    ]


def length(text: str | None) -> int | None:
    return None if text is None else len(text)


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def plain(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def get_ngrams(tokens, n: int) -> list:
    tokens = tokens if isinstance(tokens, bytes) else tuple(tokens)
    return [tokens[start : start + n] for start in range(len(tokens) - n + 1)]


def covered(tokens, n: int, is_match) -> list[bool]:
    mask = [False] * len(tokens)
    for start, ngram in enumerate(get_ngrams(tokens, n)):
        if is_match(ngram):
            mask[start : start + n] = [True] * n
    return mask


def compute_base_statistics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(get_ngrams(words, 3))
    num_repeated_words = sum(covered(words, 3, lambda ngram: counts[ngram] > 1))
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    is_low_quality = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        is_low_quality,
    )


def without_repeated_bytes(texts: list[tuple], n: int = 200) -> list[tuple]:
    """Return (ID, byte count, removed byte count, removed span count, remaining bytes) per text."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    counts = Counter(ngram for _, data in encoded for ngram in get_ngrams(data, n))
    result = []
    for doc_id, data in encoded:
        mask = covered(data, n, lambda ngram: counts[ngram] > 1)
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                sum(mask),
                sum(is_duplicate for is_duplicate, _ in groupby(mask)),
                remaining_bytes,
            )
        )
    return result


def without_repeated_words(texts: list[tuple], n: int = 13) -> list[tuple]:
    """Return (ID, word count, removed word count, remaining text) per text."""
    seen, result = set(), []
    for _, group in groupby(
        sorted(texts, key=lambda row: rank(row[0])), key=lambda row: row[0]
    ):
        tokenized = [(doc_id, split_on_whitespace(text)) for doc_id, text in group]
        for doc_id, words in tokenized:
            mask = covered(words, n, seen.__contains__)
            remaining_text = " ".join(
                word for word, is_duplicate in zip(words, mask) if not is_duplicate
            )
            result.append((doc_id, len(words), sum(mask), remaining_text))
        seen.update(ngram for _, words in tokenized for ngram in get_ngrams(words, n))
    return result


def compute_contamination(
    texts: list[tuple], benchmark_items: list[tuple]
) -> list[tuple]:
    """Return (ID, word count, matched word count, sorted item IDs, contamination flag) per text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in get_ngrams(plain(text), max(1, min(13, len(plain(text))))):
            item_ids_by_ngram[ngram].add(item_id)
    result = []
    for doc_id, text in texts:
        words, matched_positions, matched_item_ids = plain(text), set(), set()
        for n in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(get_ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        sorted_item_ids = sorted(str(item_id) for item_id in matched_item_ids - {None})
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted_item_ids,
                is_contaminated,
            )
        )
    return result


def get_shingles(text: str | None, shingle_size: int) -> frozenset:
    words = split_on_whitespace(lowercase_ascii(text))
    return frozenset(get_ngrams(words, max(1, min(shingle_size, len(words)))))


def find_similar_pairs(
    texts: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    """Return (ID, ID, Jaccard similarity) for every pair of texts that meets `threshold`."""
    shingle_sets = [
        (doc_id, get_shingles(text, shingle_size)) for doc_id, text in texts
    ]
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if min(len(x), len(y)) >= threshold * max(len(x), len(y), 1)
        and len(x & y) >= threshold * len(x | y)
    ]


def find_connected_components(
    texts: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    """Return (ID, shingle count, minimum ID in its connected component) per text."""
    component_ids = {doc_id: doc_id for doc_id, _ in texts}
    pairs = find_similar_pairs(texts, shingle_size, threshold)
    while unmerged_pairs := [
        (a, b) for a, b, _ in pairs if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b], key=rank
            )
    return [
        (doc_id, len(get_shingles(text, shingle_size)), component_ids[doc_id])
        for doc_id, text in texts
    ]


def find_license_mentions(text: str | None) -> tuple:
    """Return (word count, match count, first offset, last offset, labels) for four license names."""
    license_labels = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    matches = [
        (start, label)
        for name, label in license_labels.items()
        for start, ngram in enumerate(get_ngrams(plain(text), len(name.split())))
        if " ".join(ngram) == name
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    first = min(starts, default=None)
    last = max(starts, default=None)
    return len(plain(text)), len(matches), first, last, ",".join(labels)
