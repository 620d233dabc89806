"""Corpus-wide key counts, joined back to texts that each produce hundreds of keys.

One row per key would need two shuffles and cause skew on hot keys. Instead, texts are partitioned
into chunks, and each chunk emits one row per bucket with arrays of its distinct keys. A key is
thus shuffled once per chunk regardless of frequency, and only keys shared across chunks are sent
back.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from loadcube.llm.arrays import changes, list_array, mix64, stable_argsort
from loadcube.workspace import get_parallelism

CHUNKS_PER_BUCKET = 4
# Per-row overhead on top of the text size, so that chunks of very short texts also stay small.
ROW_BYTES = 64
ENTRY_COLUMNS = ("keys", "counts", "marks")
PACKET_SCHEMA = (
    "chunk long, bucket long, keys array<long>, counts array<long>, marks array<long>"
)


@dataclass(frozen=True)
class ChunkKeys:
    """A chunk's 64-bit keys, each with a count and a mark, and a callback that builds its output.

    `conclude` receives each key's corpus-wide total count and minimum mark. `routes` is an optional
    second hash that selects the bucket; if set, keys from different chunks are merged only when
    both key and bucket match.
    """

    keys: np.ndarray
    counts: np.ndarray
    marks: np.ndarray
    conclude: Callable[[np.ndarray, np.ndarray], pa.Table]
    routes: np.ndarray | None = None


def aggregate_key_counts(
    texts: DataFrame,
    extract_keys: Callable[[pa.Table], ChunkKeys],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Aggregate key counts across the corpus and return every chunk's `conclude` output.

    `texts` must have a `text` column plus other columns that identify each row.
    """
    n_chunks = estimate_num_partitions(
        texts, octet_length("text") + ROW_BYTES, chunk_bytes
    )
    n_buckets = math.ceil(n_chunks / CHUNKS_PER_BUCKET)
    texts_by_chunk = group_by_modulo(
        texts, "chunk", xxhash64(*texts.drop("text").columns), n_chunks
    )

    def pre_aggregate(rows: pa.Table) -> pa.Table:
        chunk_keys = extract_keys(rows)
        agg = _KeyCounts(
            chunk_keys.keys.view(np.int64), chunk_keys.counts, chunk_keys.marks
        )
        routes = (chunk_keys.keys if chunk_keys.routes is None else chunk_keys.routes)[
            agg.examples
        ]
        bucket_ids = (mix64(routes) % np.uint64(n_buckets)).astype(np.int64)
        chunk_ids = np.full(len(bucket_ids), rows["chunk"][0].as_py())
        return _pack(bucket_ids, chunk_ids, bucket_ids, agg.keys, agg.counts, agg.marks)

    def merge_partials(packets: pa.Table) -> pa.Table:
        keys, counts, marks = _unpack(packets)
        agg = _KeyCounts(keys, counts, marks)
        is_shared = agg.counts[agg.places] > counts
        lengths = pc.list_value_length(packets["keys"]).to_numpy()
        chunk_ids = np.repeat(packets["chunk"].to_numpy(), lengths)[is_shared]
        idx = agg.places[is_shared]
        bucket_ids = np.full(len(chunk_ids), packets["bucket"][0].as_py())
        return _pack(
            chunk_ids,
            chunk_ids,
            bucket_ids,
            keys[is_shared],
            agg.counts[idx],
            agg.marks[idx],
        )

    def finalize_chunk(rows: pa.Table, totals: pa.Table) -> pa.Table:
        chunk_keys = extract_keys(rows)
        agg = _KeyCounts(
            chunk_keys.keys.view(np.int64), chunk_keys.counts, chunk_keys.marks
        )
        keys, counts, marks = _unpack(totals)
        idx = np.searchsorted(agg.keys, keys)
        agg.counts[idx], agg.marks[idx] = counts, marks
        return chunk_keys.conclude(agg.counts[agg.places], agg.marks[agg.places])

    partials = texts_by_chunk.applyInArrow(pre_aggregate, PACKET_SCHEMA)
    totals = group_by_modulo(partials, "bucket", col("bucket"), n_buckets).applyInArrow(
        merge_partials, PACKET_SCHEMA
    )
    totals_by_chunk = group_by_modulo(totals, "chunk", col("chunk"), n_chunks)
    return texts_by_chunk.cogroup(totals_by_chunk).applyInArrow(finalize_chunk, schema)


def group_by_modulo(
    df: DataFrame, group_col: str, key: Column, n_groups: int
) -> GroupedData:
    """Group rows by `key` modulo `n_groups`, stored in the column `group_col`.

    Groups are assigned to tasks round-robin. Hash partitioning would skew the load heavily.
    """
    keyed_df = df.withColumn(group_col, pmod(key, lit(n_groups)).cast("int"))
    return keyed_df.repartitionById(
        min(n_groups, get_parallelism(df.sparkSession)), group_col
    ).groupBy(group_col)


def estimate_num_partitions(df: DataFrame, row_size: Column, target_size: int) -> int:
    """Estimate how many partitions of about `target_size` are needed, at least one per core."""
    (total,) = df.agg(F.sum(row_size)).first()
    return max(
        math.ceil((total or 0) / target_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


class _KeyCounts:
    """Sorted distinct keys with their summed counts and minimum marks.

    `examples` holds one input index per key, and `places` maps each input to its key's index.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, marks: np.ndarray):
        order = np.argsort(keys)
        is_group_start = changes(keys[order])
        group_starts = np.flatnonzero(is_group_start)
        self.examples = order[group_starts]
        self.keys = keys[self.examples]
        self.counts = np.add.reduceat(counts[order], group_starts)
        self.marks = np.minimum.reduceat(marks[order], group_starts)
        self.places = np.empty(len(keys), np.int64)
        self.places[order] = np.cumsum(is_group_start) - 1


def _pack(
    dest_ids: np.ndarray,
    chunk_ids: np.ndarray,
    bucket_ids: np.ndarray,
    *entries: np.ndarray,
) -> pa.Table:
    order = stable_argsort(dest_ids)
    group_starts = np.flatnonzero(changes(dest_ids[order]))
    lists = [
        list_array(column[order], np.append(group_starts, len(order)))
        for column in entries
    ]
    columns = [chunk_ids[order[group_starts]], bucket_ids[order[group_starts]], *lists]
    return pa.table(columns, names=["chunk", "bucket", *ENTRY_COLUMNS])


def _unpack(packets: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(packets[name]).to_numpy() for name in ENTRY_COLUMNS]
