"""A compressed index for finding the substrings each text shares with lower-ranked texts.

Implements the FM-index of Ferragina and Manzini (2000). The Burrows-Wheeler transform and the rank
of each suffix's text are stored in wavelet trees, laid out by level as in Claude and Navarro
(2012). Neither the texts nor the suffix array are retained. Every operation is vectorized over a
batch of searches.
"""

from __future__ import annotations

import numpy as np

from loadcube.llm.arrays import (
    changes,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    stable_argsort,
)

# Query texts are split into blocks of this many symbols, which are searched as one batch.
RANK_BLOCK_BITS = 64


class BitVector:
    """A bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self.words = np.packbits(padded, bitorder="little").view(np.int64)
        self.ones_before = lengths_to_offsets(
            np.bitwise_count(self.words.view(np.uint64))
        ).astype(np.int32)
        self.zeros = len(bits) - int(self.ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_bits = self.words.take(word_idx) & ~(-1 << (positions & 63))
        return self.ones_before.take(word_idx) + np.bitwise_count(
            low_bits.view(np.uint64)
        )


class WaveletTree:
    """An integer sequence stored as one bit vector per bit level, most significant first."""

    def __init__(self, values: np.ndarray):
        self.levels = {}
        for level in reversed(range(int(values.max(initial=0)).bit_length())):
            bits = (values >> level) & 1 == 1
            self.levels[level] = BitVector(bits)
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's occurrence count before its position, plus its leaf's offset."""
        for level, bits in self.levels.items():
            ones = bits.rank(positions)
            positions = np.where(
                values & (1 << level) != 0, bits.zeros + ones, positions - ones
            )
        return positions

    def minimum(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty range `[bounds[0], bounds[1])`."""
        minima = np.zeros(bounds.shape[1], np.int64)
        for bits in self.levels.values():
            ones = bits.rank(bounds)
            zeros = bounds - ones
            only_ones = zeros[0] == zeros[1]
            minima = 2 * minima + only_ones
            bounds = np.where(only_ones, bits.zeros + ones, zeros)
        return minima


class FMIndex:
    """An index of texts of non-negative symbols. Text `i` starts at `offsets[i]` and has a rank."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, ranks: np.ndarray):
        delimited = np.insert(symbols + 1, offsets[1:], 0)
        suffixes = _suffix_array(delimited)
        self.size = len(delimited)
        self.transform = WaveletTree(delimited[suffixes - 1])
        self.ranks = WaveletTree(
            np.repeat(ranks.astype(np.int32), np.diff(offsets) + 1)[suffixes]
        )
        bucket_starts = lengths_to_offsets(np.bincount(delimited))[:-1]
        leaf_starts = self.transform.descend(
            np.arange(len(bucket_starts)), np.zeros_like(bucket_starts)
        )
        self.shifts = bucket_starts - leaf_starts

    def extend(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning the suffix ranges after prepending `symbols`."""
        return self.shifts[symbols + 1] + self.transform.descend(symbols + 1, bounds)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, cap: int
    ) -> np.ndarray:
        """Return the length of the longest match in a lower-ranked text from each query position.

        Lengths are limited to `cap`, and the symbols must be in the index's alphabet. Each match is
        extended leftward until it fails, then the search restarts from an earlier end position.
        """
        n_blocks = -(-np.diff(offsets) // RANK_BLOCK_BITS)
        text_ids = lengths_to_parent_indices(n_blocks)
        block_start, rank = (
            offsets[text_ids] + RANK_BLOCK_BITS * concat_ranges(0, n_blocks),
            ranks[text_ids],
        )
        start = end = np.minimum(
            block_start + RANK_BLOCK_BITS + cap - 1, offsets[text_ids + 1]
        )
        full_range = np.array([[0], [self.size]])
        bounds = full_range.repeat(len(text_ids), axis=1)
        lengths = np.zeros(len(symbols), np.int64)
        while len(start):
            start = start - 1
            bounds = self.extend(symbols[start], bounds)
            matched = (bounds[0] < bounds[1]) & (self.ranks.minimum(bounds) < rank)
            np.maximum.at(lengths, start[matched], (end - start)[matched])
            end = np.where(matched, end, np.minimum(end - 1, start + cap))
            start, bounds = np.where(matched, start, end), np.where(
                matched, bounds, full_range
            )
            active = start > block_start
            start, end, block_start, rank = (
                arr[active] for arr in (start, end, block_start, rank)
            )
            bounds = bounds.compress(active, axis=1)
        return np.minimum(lengths, cap)


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, skipping suffixes whose rank is already final."""
    suffixes = stable_argsort(symbols)
    rank = np.zeros(len(symbols) + 1, np.int64)
    active = np.arange(len(symbols))
    is_group_start = changes(symbols[suffixes])
    depth = 1
    while len(active):
        rank[suffixes[active]] = (
            np.maximum.accumulate(np.where(is_group_start, active, 0)) + 1
        )
        active = active[~(is_group_start & np.append(is_group_start[1:], True))]
        tied = suffixes[active]
        keys = rank[tied] * len(rank) + rank.take(tied + depth, mode="clip")
        order = np.argsort(keys)
        suffixes[active], is_group_start, depth = (
            tied[order],
            changes(keys[order]),
            2 * depth,
        )
    return suffixes
