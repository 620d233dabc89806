"""Suffix array and LCP (longest common prefix) array construction by external induced sorting.

This follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013). A suffix is L-type if it is greater than the next, and S-type otherwise. LMS suffixes
(S-type suffixes preceded by an L-type one) are sorted by naming the LMS substrings and recursing
on the reduced text. One scan then induces the order of the L-type suffixes, and a mirrored scan
that of the S-type ones. Each scan keeps pending (symbol, position, LCP) tuples in a priority queue.

Data that grows with the text is spilled to disk, and every step processes one batch at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loadcube.llm.arrays import (
    changes,
    dense_ranks,
    lengths_to_parent_indices,
    concat_ranges,
    stable_argsort,
)
from loadcube.llm.spill import Spill, SpillQueue

# Number of zeros appended to a text. The first is the end sentinel, and the last (index -1) acts
# as the sentinel before the start.
PADDING = 64

Batches = Iterator[tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class Text:
    """A zero-padded sequence of symbols in [1, `alphabet`). LCP values are capped at `cap`."""

    symbols: np.ndarray
    alphabet: int
    cap: int
    spill: Spill

    def __len__(self) -> int:
        return len(self.symbols) - PADDING

    @property
    def position_type(self) -> type:
        return np.int32 if len(self.symbols) < 2**31 else np.int64

    @property
    def prefix_type(self) -> np.dtype:
        return np.min_scalar_type(self.cap + 1)

    def mirrored(self) -> Text:
        """Return a copy of the text with the alphabet order inverted."""
        chunks = (
            self.alphabet - self.symbols[batch]
            for batch in self.spill.batches(len(self))
        )
        symbols = self.spill.gather(chunks, self.symbols.dtype, PADDING)
        return Text(symbols, self.alphabet, self.cap, self.spill)

    def common_prefix(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each pair of distinct suffixes by direct comparison, up to `limit`."""
        lcp = np.zeros(len(a), np.int64)
        limit = np.broadcast_to(limit, len(a))
        active, step = np.flatnonzero(limit > 0), 8
        while len(active):
            windows = sliding_window_view(self.symbols, step)
            matched = lcp[active]
            mismatches = windows[a[active] + matched] != windows[b[active] + matched]
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lcp[active] = matched = matched + np.where(all_equal, step, first_mismatch)
            active = active[all_equal & (matched < limit[active])]
            step = min(4 * step, PADDING)
        return np.minimum(lcp, limit)


def sort_suffixes(text: Text) -> Batches:
    """Yield batches of (positions, LCP with the previous suffix) in descending suffix order."""
    if len(text):
        sorter = _InducedSorter(text)
        seeds, seed_lcp = _sort_lms_suffixes(text, sorter)
        yield from (batch[:2] for batch in sorter.induce(seeds, seed_lcp))


def _find_lms_positions(text: Text) -> Iterator[np.ndarray]:
    """Yield the LMS positions in batches. The last position is the end sentinel."""
    run_starts = np.zeros(0, np.int64)
    is_ascent = np.zeros(0, bool)
    for batch in text.spill.batches(len(text)):
        current = text.symbols[batch]
        following = text.symbols[batch.start + 1 : batch.stop + 1]
        run_ends = np.flatnonzero(current != following)
        run_starts = np.append(run_starts[-1:], run_ends + batch.start + 1)
        is_ascent = np.append(is_ascent[-1:], (current < following)[run_ends])
        yield run_starts[:-1][~is_ascent[:-1] & is_ascent[1:]]
    yield np.array([len(text)])


def _sort_lms_suffixes(
    text: Text, sorter: _InducedSorter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LMS suffixes in ascending order and the LCP of each with the previous one."""
    lms_positions = text.spill.gather(_find_lms_positions(text), text.position_type)
    reduced_text = _name_lms_substrings(text, sorter, lms_positions)
    seeds = text.spill.zeros(len(lms_positions), text.position_type)
    lcp = text.spill.zeros(len(lms_positions) + 1, text.prefix_type)
    seeds[0], stop, previous = len(text), len(lms_positions), len(text)
    for index, reduced_lcp in _sort_distinct(reduced_text) or sort_suffixes(
        reduced_text
    ):
        positions = lms_positions[index].astype(np.int64)
        matched = np.minimum(lms_positions[index + reduced_lcp] - positions, text.cap)
        neighbours = np.append(previous, positions[:-1])
        extra = text.common_prefix(
            positions + matched, neighbours + matched, text.cap - matched
        )
        start = stop - len(positions)
        seeds[start:stop], lcp[start + 1 : stop + 1] = (
            positions[::-1],
            (matched + extra)[::-1],
        )
        stop, previous = start, positions[-1]
    return seeds, lcp[:-1]


def _sort_distinct(text: Text) -> Batches | None:
    """Recursion base case: sort like `sort_suffixes` if all symbols are unique, else return None."""
    if text.alphabet <= len(text):
        return None
    order = text.spill.zeros(len(text), np.int64)
    for batch in text.spill.batches(len(text)):
        order[len(text) - text.symbols[batch]] = np.arange(batch.start, batch.stop)
    return (
        (order[batch], np.zeros_like(order[batch]))
        for batch in text.spill.batches(len(text))
    )


def _name_lms_substrings(
    text: Text, sorter: _InducedSorter, lms_positions: np.ndarray
) -> Text:
    """Build the reduced text, in which each LMS substring is replaced by its rank."""
    spill, symbols = text.spill, text.symbols
    # LMS positions are never adjacent, so position // 2 is a unique key.
    lms_lookup = spill.zeros(len(text) // 2 + 1, text.position_type)
    for batch in spill.batches(len(lms_positions)):
        lms_lookup[lms_positions[batch] >> 1] = np.arange(batch.start, batch.stop)

    names = spill.zeros(len(lms_positions) - 1 + PADDING, text.position_type)
    seeds = spill.gather(sorter.by_first_symbol(lms_positions), text.position_type)
    num_names, previous, previous_length = 0, 0, 0
    for positions, _, is_s_type in sorter.induce(seeds, None):
        positions = positions[is_s_type]
        positions = positions[symbols[positions - 1] > symbols[positions]]
        if not len(positions):
            continue
        lms_indices = lms_lookup[positions >> 1]
        lengths = lms_positions[lms_indices + 1] - positions + 1
        limits = np.where(
            lengths == np.append(previous_length, lengths[:-1]), lengths, 0
        )
        lcp = text.common_prefix(positions, np.append(previous, positions[:-1]), limits)
        names[lms_indices] = ranks = num_names + np.cumsum(lcp < lengths)
        num_names = int(ranks[-1])
        previous = positions[-1]
        previous_length = lengths[-1]
    return Text(names, num_names + 1, text.cap, spill).mirrored()


class _InducedSorter:
    """Runs the L-type and S-type induction scans over a text.

    A bucket covers either one symbol, or several whose total count is below the batch size.
    """

    def __init__(self, text: Text):
        self.text, self.mirror = text, text.mirrored()
        spill = text.spill
        counts = text.spill.zeros(text.alphabet, np.int64)
        for batch in spill.batches(len(text)):
            np.add.at(counts, text.symbols[batch], 1)
        bounds = [np.array([0, 1, text.alphabet])]
        total = 0
        for batch in spill.batches(text.alphabet):
            ends = total + np.cumsum(counts[batch])
            crosses_batch = ends // spill.batch > (ends - counts[batch]) // spill.batch
            boundary_symbols = batch.start + np.flatnonzero(crosses_batch)
            bounds = [*bounds, boundary_symbols, boundary_symbols + 1]
            total = ends[-1]
        self.bounds = np.unique(np.concatenate(bounds))

    def by_first_symbol(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the positions in batches, sorted by their first symbol only."""
        spill = self.text.spill
        with spill.file() as file:
            queue = SpillQueue(file, self.bounds, spill.batch)
            for batch in spill.batches(len(positions)):
                ordered = positions[batch][
                    stable_argsort(self.text.symbols[positions[batch]])
                ]
                queue.push(_tuples(self.text.symbols[ordered], ordered, 0))
            for bucket in range(len(self.bounds)):
                while len(rows := queue.pop(bucket)):
                    yield rows[stable_argsort(rows[:, 0]), 1]

    def induce(self, seeds: np.ndarray, seed_lcp: np.ndarray | None) -> Batches:
        """Induce all suffixes from sorted LMS seeds, in descending order with an S-type mask."""
        text, count = self.text, 0
        l_positions = text.spill.zeros(len(text), text.position_type)
        lcp = text.spill.zeros(len(text) + 1, text.prefix_type)
        for positions, lengths, is_induced in _induce_suffixes(
            text, self.bounds, seeds, seed_lcp
        ):
            batch = slice(count, count := count + np.count_nonzero(is_induced))
            l_positions[batch], lcp[batch] = positions[is_induced], lengths[is_induced]
        bounds = np.append(0, text.alphabet + 1 - self.bounds[:0:-1])
        reversed_lcp = None if seed_lcp is None else lcp[count:0:-1]
        return _induce_suffixes(
            self.mirror, bounds, l_positions[:count][::-1], reversed_lcp
        )


def _tuples(
    symbols: np.ndarray, positions: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    rows = np.empty((len(symbols), 3), np.int64)
    rows[:, 0], rows[:, 1], rows[:, 2] = symbols, positions, lcp
    return rows


def _induce_suffixes(
    text: Text, bounds: np.ndarray, seeds: np.ndarray, seed_lcp: np.ndarray | None
) -> Batches:
    """Merge sorted S-type suffixes with the L-type suffixes they induce.

    Yields positions in ascending suffix order, their LCP values (valid only if `seed_lcp` is given)
    and a mask of the induced ones. Scanning suffix i enqueues suffix i - 1 if that is L-type.
    """
    lcp_inducer = None if seed_lcp is None else _LcpInducer(text)
    cursor, batch_size = 0, text.spill.batch
    with text.spill.file() as file:
        queue = SpillQueue(file, bounds, batch_size)
        for bucket, (low, high) in enumerate(pairwise(bounds.tolist())):
            end = bisect_left(seeds, high, cursor, key=text.symbols.__getitem__)
            while queue.holds(bucket) or cursor < end:
                popped = queue.pop(bucket)
                # In a single-symbol bucket, defer the seeds until all L-type suffixes are scanned.
                stop = (
                    cursor
                    if len(popped) and high == low + 1
                    else min(end, cursor + batch_size)
                )
                batch, cursor = slice(cursor, stop), stop
                batch_lcp = 0 if lcp_inducer is None else seed_lcp[batch]
                seed_rows = _tuples(text.symbols[seeds[batch]], seeds[batch], batch_lcp)
                step = _InductionStep(
                    text, popped, seed_rows, low if queue.holds(bucket) else high
                )

                prev_symbols = text.symbols.take(step.positions - 1)
                inducers = np.flatnonzero(prev_symbols + step.induced > step.symbols)
                inducers = inducers.take(stable_argsort(prev_symbols.take(inducers)))
                symbols = prev_symbols.take(inducers)
                lcp = (
                    0
                    if lcp_inducer is None
                    else lcp_inducer.advance(step, inducers, symbols)
                )
                rows = _tuples(symbols, step.positions.take(inducers) - 1, lcp)
                queue.push(rows.compress(step.open.take(inducers), axis=0))
                yield step.positions, step.common, step.induced


class _InductionStep:
    """The next batch of suffixes in a scan, in sorted order.

    Contains the tuples popped from the queue, the seeds, and the chains of suffixes they induce
    with symbols below `limit`, which would otherwise go through the queue one suffix at a time.
    `open` marks the suffixes whose predecessor is not part of this step.
    """

    def __init__(
        self, text: Text, popped: np.ndarray, seed_rows: np.ndarray, limit: int
    ):
        roots = np.concatenate([popped, seed_rows])
        lengths = _chain_lengths(text, roots, len(popped), limit)
        links, is_end = _order_chains(text, roots[:, 1], len(popped), lengths)
        rows = np.concatenate(
            [popped, _tuples(text.symbols[links], links, -1), seed_rows]
        )
        is_open = np.concatenate(
            [lengths[: len(popped)] == 0, is_end, lengths[len(popped) :] == 0]
        )
        order = np.arange(len(rows))
        if (rows[1:, 0] < rows[:-1, 0]).any():
            order = stable_argsort(rows[:, 0])
            rows = rows.take(order, axis=0)
            is_open = is_open.take(order)
        self.symbols, self.positions, self.common = rows.T
        self.open = is_open
        self.induced = order < len(rows) - len(seed_rows)


def _chain_lengths(
    text: Text, roots: np.ndarray, num_l_type: int, limit: int
) -> np.ndarray:
    """Count the consecutive suffixes that each root induces with symbols below `limit`.

    The first `num_l_type` roots are L-type. Long runs of one symbol are all truncated at the same
    depth, which preserves their order.
    """
    prev_symbols = text.symbols.take(roots[:, 1] - 1)
    lengths = np.zeros(len(roots), np.int64)
    active = np.flatnonzero((prev_symbols >= roots[:, 0]) & (prev_symbols < limit))
    active = active[(active < num_l_type) | (prev_symbols[active] > roots[active, 0])]
    lengths[active], total, step = 1, len(active), 1
    while len(active) and total <= text.spill.batch:
        positions = (roots[active, 1] - lengths[active])[:, None] - np.arange(step + 1)
        symbols = text.symbols[np.maximum(positions, -1)]
        extends_chain = (symbols[:, 1:] >= symbols[:, :-1]) & (symbols[:, 1:] < limit)
        num_added = np.logical_and.accumulate(extends_chain, axis=1).sum(axis=1)
        lengths[active] += num_added
        active = active[num_added == step]
        total = total + num_added.sum()
        step = 2 * step
    return lengths


def _order_chains(
    text: Text, roots: np.ndarray, num_l_type: int, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chain positions in suffix order and a mask of those that end their chain.

    For a given first symbol, chain suffixes sort between the L-type roots and the seeds, in the
    order of the suffixes that induced them. That order is resolved by pointer doubling.
    """
    chained = np.flatnonzero(lengths)
    root = chained[lengths_to_parent_indices(lengths[chained] + 1)]
    depth = concat_ranges(0, lengths[chained] + 1)
    positions = roots[root] - depth
    is_link = depth > 0
    tiebreaker = np.where(is_link, num_l_type, root + (root >= num_l_type))
    ranks = dense_ranks(
        text.symbols[positions].astype(np.int64) * (len(roots) + 1) + tiebreaker
    )
    jump = np.arange(len(ranks)) - is_link
    while ranks.max(initial=-1) + 1 < len(ranks):
        ranks = dense_ranks(ranks * len(ranks) + ranks[jump])
        jump = jump[jump]
    order = np.flatnonzero(is_link)[np.argsort(ranks[is_link])]
    return positions[order], (depth == lengths[root])[order]


class _LcpInducer:
    """Induces LCP values during a scan.

    The LCP of two suffixes enqueued consecutively under the same symbol is 1 (for that symbol)
    plus the minimum LCP scanned between the two suffixes that induced them.
    """

    def __init__(self, text: Text):
        self.text = text
        self.passed = 0
        self.previous = len(text)
        self.last_inducer = text.spill.zeros(text.alphabet, text.position_type)
        self.last_with_length = np.zeros(text.cap + 1, np.int64)

    def advance(
        self, step: _InductionStep, inducers: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Fill in a step's LCPs and return those of the suffixes it induces, ordered by symbol."""
        lcp = self._complete(step)
        is_first = changes(symbols)
        range_starts = np.where(
            is_first, 0, np.append(0, inducers[:-1] + 1)[: len(is_first)]
        )
        min_lcp = _range_minima(lcp, range_starts, inducers)
        last_at_most = np.maximum.accumulate(self.last_with_length)
        prior_min = np.searchsorted(
            last_at_most, self.last_inducer[symbols[is_first]], "right"
        )
        min_lcp[is_first] = np.minimum(min_lcp[is_first], prior_min)

        is_last = np.roll(is_first, -1)
        self.last_inducer[symbols[is_last]] = self.passed + inducers[is_last]
        self.last_with_length[lcp] = np.arange(self.passed, self.passed + len(lcp))
        self.passed, self.previous = self.passed + len(lcp), step.positions[-1]
        return np.minimum(min_lcp + 1, self.text.cap)

    def _complete(self, step: _InductionStep) -> np.ndarray:
        """Compute missing LCP values (in chains and at the first seed) by direct comparison."""
        is_missing = (step.common < 0) | (changes(step.induced) & ~step.induced)
        is_new_symbol = changes(step.symbols)
        is_missing[0], is_new_symbol[0] = True, self.passed == 0
        step.common[is_new_symbol] = 0
        rows = np.flatnonzero(is_missing & ~is_new_symbol)
        neighbours = np.where(rows > 0, step.positions[rows - 1], self.previous)
        step.common[rows] = self.text.common_prefix(
            step.positions[rows], neighbours, self.text.cap
        )
        return step.common.astype(self.text.prefix_type)


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of `values` in each inclusive range, using a sparse table."""
    levels = (np.frexp((last - first + 1).astype(np.float32))[1] - 1).astype(np.int64)
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    offsets = levels * len(values)
    return np.minimum(
        table.take(offsets + first), table.take(offsets + last + 1 - (1 << levels))
    )
