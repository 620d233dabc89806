"""Substring deduplication: remove word sequences that already occur in an earlier document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadcube.llm.arrays import dense_ranks, split_words
from loadcube.llm.fm_index import FMIndex
from loadcube.llm.passages import WindowConfig, remove_passages, spans_of_windows


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    shard_bytes: int = 4 << 20,
    max_anchor_count: int = 1024,
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, `n_words`, `n_removed`, the removed `spans` as word offsets, and
    the `kept` text, which preserves the whitespace around removed spans. Words are split on ASCII
    whitespace and compared without normalization. Duplicates within a document, or between rows
    with the same id, are retained. Null text is treated as empty.
    """

    def search_shard(regions: pa.Table) -> pa.Table:
        words = split_words(regions["text"])
        texts = words.ids, words.offsets, dense_ranks(regions["id"].to_numpy())
        match_lengths = FMIndex(*texts).matching_statistics(*texts, cap=min_words)
        starts = np.flatnonzero(match_lengths >= min_words)
        return spans_of_windows(regions, words.offsets, starts, min_words)

    window_config = WindowConfig(
        split=split_words,
        width=min_words,
        anchor_width=(min_words + 1) // 2,
        is_repeat=lambda count, min_id, doc_id: min_id < doc_id,
        max_anchor_count=max_anchor_count,
    )
    trimmed = remove_passages(docs, window_config, search_shard, shard_bytes)
    decoded = trimmed.withColumn("kept", col("kept").cast("string"))
    return decoded.withColumnRenamed("n_tokens", "n_words")
