"""Vectorized executor-side helpers for batches of texts stored as a flat array with offsets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Tokens:
    """The concatenated tokens of a batch of texts. Text `i` starts at token `offsets[i]`.

    `ids` index into `vocabulary`. For word tokens, `starts` and `ends` are byte offsets in `data`.
    """

    data: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        hashes = [
            xxh3_64_intdigest(token, seed) for token in self.vocabulary.to_pylist()
        ]
        return np.array(hashes, np.uint64)

    def byte_ranges(
        self, first: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in `data` of non-empty token ranges."""
        return (
            (first, stop)
            if self.starts is None
            else (self.starts[first], self.ends[stop - 1])
        )

    def excerpts(self, first: np.ndarray, stop: np.ndarray) -> pa.Array:
        """Return the original bytes of non-empty token ranges."""
        data = self.data.tobytes()
        bounds = np.column_stack(self.byte_ranges(first, stop))
        return pa.array(
            [data[start:end] for start, end in bounds.tolist()], pa.binary()
        )


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets, including the end."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice a batch into about `target_bytes` of whole texts each, as Spark only caps row count."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [*np.flatnonzero(changes(starts // target_bytes)).tolist(), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def split_bytes(texts: pa.Array | pa.ChunkedArray) -> Tokens:
    """Tokenize texts into single bytes."""
    data, offsets = flatten_to_bytes(texts)
    return Tokens(
        data, data, offsets, pa.array([bytes([value]) for value in range(256)])
    )


def split_words(texts: pa.Array | pa.ChunkedArray) -> Tokens:
    """Tokenize texts on ASCII whitespace. Words share an id if and only if they are equal."""
    data, offsets = flatten_to_bytes(texts)
    in_word = (data > 32) | (data < 9) | ((data > 13) & (data < 32))
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    encoded = binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    word_offsets = np.searchsorted(starts, offsets)
    return Tokens(
        data, encoded.indices.to_numpy(), word_offsets, encoded.dictionary, starts, ends
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `lengths[i]` consecutive integers starting at `starts[i]`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and text index of each `width`-token window that fits within one text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), lengths_to_parent_indices(counts)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` between consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort small non-negative keys with one fast sort of packed (key, index) values."""
    shift = len(keys).bit_length()
    packed = (keys.astype(np.int64) << shift) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << shift) - 1)


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(changes(keys[order])) - 1
    return ranks


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` consecutive token hashes, in log(size) passes."""
    width = 1
    while width < size:
        step = min(width, size - width)
        combined = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(29)
        combined += hashes[step:]
        hashes, width = combined, width + step
    return hashes


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
