"""T-occurrence search: find the sets that appear in at least T of a query's inverted lists.

Implements MergeSkip and DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches" (2008).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from loadcube.llm.arrays import (
    dense_ranks,
    lengths_to_offsets,
    lengths_to_parent_indices,
    stable_argsort,
)

# Cost of probing a list relative to merging it. Determines how many lists are treated as long.
PROBE_COST = 0.0085


class InvertedIndex:
    """An inverted index of concatenated sets. Any set can query the `indexed` sets before it."""

    def __init__(self, elements: np.ndarray, offsets: np.ndarray, indexed: np.ndarray):
        set_ids = lengths_to_parent_indices(np.diff(offsets))
        self._lists = dense_ranks(elements)
        order = stable_argsort(self._lists)
        has_posting = indexed[set_ids[order]]
        posting_idx = order[has_posting]
        self._offsets = offsets
        self._postings = memoryview(set_ids[posting_idx])
        self._sorted_pairs = (
            self._lists[posting_idx] * len(offsets) + set_ids[posting_idx]
        )
        self._starts = lengths_to_offsets(
            np.bincount(self._lists[posting_idx], minlength=len(elements))
        )
        self._stops = np.empty(len(elements), np.int64)
        self._stops[order] = np.cumsum(has_posting) - has_posting

    def search(
        self, query_id: int, min_overlap: int, predicate: Callable[[int], bool]
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for earlier sets that pass `predicate` and reach `min_overlap`.

        The longest lists are excluded from the merge. A match must still appear in enough short
        lists that merging them yields few candidates, which are then looked up in the long lists.
        """
        query_slice = slice(*self._offsets[query_id : query_id + 2])
        list_ids = self._lists[query_slice]
        stops = self._stops[query_slice]
        starts = self._starts[list_ids]
        lengths = stops - starts
        if (n_nonempty := np.count_nonzero(lengths)) < min_overlap:
            return
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        longest_first = np.argsort(-lengths)
        short_idx = longest_first[n_long:n_nonempty]
        long_ids = np.sort(list_ids[longest_first[:n_long]])
        cursors = zip(starts[short_idx].tolist(), stops[short_idx].tolist())
        for candidate, count in merge_skip(
            self._postings, list(cursors), min_overlap - n_long
        ):
            if predicate(candidate):
                pairs = long_ids * len(self._offsets) + candidate
                positions = np.searchsorted(self._sorted_pairs, pairs)
                count += np.count_nonzero(
                    self._sorted_pairs.take(positions, mode="clip") == pairs
                )
                if count >= min_overlap:
                    yield candidate, count


def merge_skip(
    postings: Sequence[int], ranges: Sequence[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for values in at least `min_count` of the given `postings` ranges.

    Each range must be sorted and non-empty. If the smallest value misses the threshold, so does
    every value below the `min_count`-th smallest head, so the preceding lists skip to that head by
    binary search.
    """
    heap = [(postings[start], start, stop) for start, stop in ranges]
    heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            target = value + 1
        else:
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, start, stop in popped:
            if (start := bisect_left(postings, target, start, stop)) < stop:
                heappush(heap, (postings[start], start, stop))
