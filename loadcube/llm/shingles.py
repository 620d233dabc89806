"""Word shingle sets and partition signatures for exact set-similarity joins.

If two sets differ in at most h shingles and are hash-partitioned into more than h parts, at least
one part is identical (Arasu et al., "Efficient Exact Set-Similarity Joins", 2006). A signature
hashes a part with all its shingles, so unlike a single shingle it rarely matches by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadcube.llm.arrays import (
    changes,
    count_per_segment,
    ngram_hashes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    split_words,
    stable_argsort,
)

# Maximum set size in each size class. A pair is partitioned according to the larger set's class.
SIZE_CLASSES = np.unique(np.ceil(1.5 ** np.arange(64)).astype(np.int64))
LEVELS = 64


def shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the offset of each set.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, or none
    if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = (
        words.vocabulary_hashes()[words.ids]
    )
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mix64(
        ngram_hashes(padded_hashes, width)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
    )

    dedup_keys = shingles + lengths_to_parent_indices(shingle_counts).astype(np.uint64)
    order = np.argsort(dedup_keys)
    is_distinct = np.zeros(len(order), bool)
    is_distinct[order] = changes(dedup_keys[order])
    return shingles[is_distinct], lengths_to_offsets(
        count_per_segment(is_distinct, lengths_to_offsets(shingle_counts))
    )


def set_hashes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-independent hash of each shingle set."""
    return np.diff(lengths_to_offsets(shingles.view(np.int64))[offsets])


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets, grouped by (set, size class), with group ids in `cuts`.

    A similar set misses at most `spare` of a group's signatures, so `spare + 1` guarantee a match.
    Extra signatures are generated so that the most frequent ones can be skipped.
    """

    keys: np.ndarray
    sets: np.ndarray
    cuts: np.ndarray
    spare: np.ndarray

    def rarest(self, set_counts: np.ndarray) -> np.ndarray:
        """Return the indices of each group's `spare + 1` rarest signatures, by set count."""
        order = stable_argsort(self.cuts * LEVELS + np.frexp(set_counts)[1])
        group_starts = np.searchsorted(self.cuts, np.arange(len(self.spare)))
        return order[concat_ranges(group_starts, self.spare + 1)]


def part_signatures(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Signatures:
    """Build signatures such that non-empty sets with Jaccard similarity >= `threshold` match."""
    p, q = threshold.as_integer_ratio()
    sizes = np.diff(offsets)
    min_class, max_class = (
        np.searchsorted(SIZE_CLASSES, size) for size in (sizes, sizes * q // p)
    )
    class_counts = np.where(sizes > 0, max_class - min_class + 1, 0)
    set_ids = lengths_to_parent_indices(class_counts)
    size_class = concat_ranges(min_class, class_counts)
    size = sizes[set_ids]
    max_size = SIZE_CLASSES[size_class]
    max_distance = (size + np.minimum(max_size, size * q // p)) * (q - p) // (q + p)
    class_max_distance = 2 * max_size * (q - p) // (q + p)
    extra_parts = class_max_distance // 4 + 4
    num_parts = class_max_distance + extra_parts

    part_offsets = lengths_to_offsets(num_parts)
    members = shingles[concat_ranges(offsets[set_ids], size)]
    high_bits = (members >> np.uint64(33)).astype(np.int64)
    part_ids = np.repeat(part_offsets[:-1], size) + (
        high_bits * np.repeat(num_parts, size) >> 31
    )
    part_hashes = mix64(
        concat_ranges((size_class + 1) << 40, num_parts).astype(np.uint64)
    )
    np.add.at(part_hashes, part_ids, members)
    size_sort_key = np.maximum(
        LEVELS - 1 - np.bincount(part_ids, minlength=len(part_hashes)), 0
    )
    largest_first = stable_argsort(
        lengths_to_parent_indices(num_parts) * LEVELS + size_sort_key
    )
    group_ids = lengths_to_parent_indices(max_distance + extra_parts)
    selected = largest_first[
        concat_ranges(part_offsets[:-1], max_distance + extra_parts)
    ]
    return Signatures(
        part_hashes[selected], set_ids[group_ids], group_ids, max_distance
    )
