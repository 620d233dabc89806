"""Suffix-array deduplication: remove long byte strings that occur more than once in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loadcube import filesystem
from loadcube.llm.arrays import (
    byte_slices,
    flatten_to_bytes,
    lengths_to_offsets,
    split_bytes,
)
from loadcube.llm.induced_sorting import PADDING, Text, sort_suffixes
from loadcube.llm.passages import WindowConfig, remove_passages, spans_of_windows
from loadcube.llm.spill import Spill
from loadcube.workspace import get_shared_folder

SEPARATOR, FIRST_BYTE, ALPHABET = 1, 2, 258
DIRECTORY_SCHEMA = pa.schema(
    {"digest": pa.binary(), "id": pa.int64(), "length": pa.int64()}
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 4 << 20,
    spill: Spill | None = None,
    max_anchor_count: int = 1024,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs elsewhere, in any document.

    Returns each row's `doc_id`, `n_bytes`, `n_removed`, the removed `spans` and the `kept` bytes,
    which may split a UTF-8 character. All occurrences are removed, so duplicate rows lose their
    entire text unless it is shorter than `min_bytes`. Null text is treated as empty.

    Suffixes are sorted on disk, so a shard can be much larger than task memory. Spill files go to
    the shared folder by default, if it is mounted on the executors. With HDFS or an object store
    the data stays in memory, unless `spill` specifies a directory.
    """
    spill = spill or Spill(_mounted_shared_folder(docs.sparkSession))

    def search_shard(regions: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_repeats(regions, min_bytes, spill)

    window_config = WindowConfig(
        split=split_bytes,
        width=min_bytes,
        anchor_width=max(1, min_bytes * 2 // 5),
        is_repeat=lambda count, min_id, doc_id: count > 1,
        max_anchor_count=max_anchor_count,
    )
    trimmed = remove_passages(docs, window_config, search_shard, shard_bytes)
    return trimmed.withColumnRenamed("n_tokens", "n_bytes")


def find_repeats(
    regions: Iterator[pa.RecordBatch], width: int, spill: Spill
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, where adjacent sorted suffixes share a `width`-byte prefix."""
    with spill.file() as metadata_file:
        with pa.ipc.new_stream(metadata_file, DIRECTORY_SCHEMA) as writer:
            symbols = spill.gather(
                _encode_regions(regions, writer, spill.batch), np.uint16, PADDING
            )
        is_repeat, previous = spill.zeros(len(symbols), bool), 0
        for positions, lcp in sort_suffixes(Text(symbols, ALPHABET, width, spill)):
            pairs, positions = np.flatnonzero(lcp >= width), np.append(
                previous, positions
            )
            is_repeat[positions[pairs]] = is_repeat[positions[pairs + 1]] = True
            previous = positions[-1]

        metadata_file.seek(0)
        for metadata in pa.ipc.open_stream(metadata_file):
            offsets = lengths_to_offsets(metadata["length"].to_numpy() + 1)
            starts, is_repeat = (
                np.flatnonzero(is_repeat[: offsets[-1]]),
                is_repeat[offsets[-1] :],
            )
            in_bounds = (
                starts + width < offsets[np.searchsorted(offsets, starts, "right")]
            )
            yield from spans_of_windows(
                metadata, offsets, starts[in_bounds], width
            ).to_batches()


def _encode_regions(
    regions: Iterator[pa.RecordBatch],
    writer: pa.RecordBatchStreamWriter,
    batch_size: int,
) -> Iterator[np.ndarray]:
    """Encode regions as separator-terminated symbols, writing their keys and lengths to `writer`."""
    for rows in (
        batch[row_slice]
        for batch in regions
        for row_slice in byte_slices(batch["text"], 4 * batch_size)
    ):
        data, offsets = flatten_to_bytes(rows["text"])
        writer.write(
            pa.record_batch(
                [rows["digest"], rows["id"], np.diff(offsets)], DIRECTORY_SCHEMA
            )
        )
        yield np.insert(data.astype(np.uint16) + FIRST_BYTE, offsets[1:], SEPARATOR)


def _mounted_shared_folder(spark: SparkSession) -> str | None:
    location = urlparse(filesystem.uri(spark, get_shared_folder(spark)))
    return unquote(location.path) if location.scheme == "file" else None
