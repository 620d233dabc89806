"""Removing repeated passages with one index per shard, yet exactly across the whole corpus.

A window's anchor is the least hash among its shorter grams (Schleimer et al., "Winnowing", 2003),
so equal windows have equal anchors. A census finds the anchors that occur twice, and gives each a
home: the first stretch of text that has it. Texts are cut into regions of windows with one home,
and all regions of a home meet in one shard, whose index decides which windows repeat.

Equal regions are indexed once. An anchor that occurs too often for one shard has no home, and
its windows are settled by a second census, of their own fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from loadcube.llm.arrays import (
    Tokens,
    binary_array,
    byte_slices,
    changes,
    ngram_hashes,
    list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    window_starts,
)
from loadcube.llm.census import (
    ChunkKeys,
    group_by_modulo,
    estimate_num_partitions,
    aggregate_key_counts,
)
from loadcube.llm.documents import KEY, distinct_texts, keyed_texts
from loadcube.operators.joins import join_salted
from loadcube.workspace import stage

CHUNK_BYTES = 4 << 20
HOT_ANCHOR_CHUNK_BYTES = 256 << 10
HOME_TOKENS = 2048
# Anchors are found block by block, so that the work stays in the processor's cache.
BLOCK_TOKENS = 1 << 15

REGION_SCHEMA = "id long, text_hash long, copies long, origin long, length long, home long, text binary"
SPAN_SCHEMA = "digest binary, id long, start long, end long"
TRIMMED_SCHEMA = "doc_id long, n_tokens long, spans array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class WindowConfig:
    """Windows of `width` tokens, with anchors of `anchor_width`.

    `is_repeat` says from a window's number of copies, the least id that has it and the own id
    whether it goes. It is applied to both arrays and columns.
    """

    split: Callable[[pa.Array], Tokens]
    width: int
    anchor_width: int
    is_repeat: Callable[[Any, Any, Any], Any]
    max_anchor_count: int


def remove_passages(
    docs: DataFrame, windows: WindowConfig, search: Callable[..., Any], shard_bytes: int
) -> DataFrame:
    """Each row's `doc_id`, `n_tokens`, `n_removed`, maximal removed `spans` and `kept` bytes.

    `search` is an Arrow function from a shard's regions, with `digest`, least `id` and `text`, to
    the `SPANS` of their repeats.
    """
    texts = distinct_texts(docs).drop("doc_id")
    cut = aggregate_key_counts(
        texts, partial(_anchor_keys, windows), REGION_SCHEMA, CHUNK_BYTES
    )
    regions = stage(cut.withColumn("digest", unhex(sha2("text", 256))))
    merged = regions.groupBy("digest", "home", "text")
    distinct = stage(
        merged.agg(F.min("id").alias("id"), F.sum("copies").alias("copies"))
    )

    homed = distinct.filter("home is not null")
    crowded = distinct.filter("home is null")
    parts = estimate_num_partitions(homed, length("text"), shard_bytes)
    shards = group_by_modulo(homed.drop("copies"), "shard", xxhash64("home"), parts)
    counted = aggregate_key_counts(
        crowded, partial(_window_keys, windows), SPAN_SCHEMA, HOT_ANCHOR_CHUNK_BYTES
    )
    found = stage(shards.applyInArrow(search, SPAN_SCHEMA).union(counted))

    places = regions.drop("text", "home", "copies")
    in_first_copies = places.join(found, ["digest", "id"])
    copied = distinct.filter("copies > 1").select(
        "digest", "copies", col("id").alias("least")
    )
    repeat = windows.is_repeat(col("copies"), col("least"), col("id"))
    whole = join_salted(places, copied, ["digest"]).filter(repeat)
    spans = in_first_copies.select(*KEY, "origin", "start", "end").union(
        whole.select(*KEY, "origin", lit(0), "length")
    )
    span = struct(*[(col("origin") + col(end)).alias(end) for end in ("start", "end")])
    per_text = spans.groupBy(*KEY).agg(sort_array(collect_set(span)).alias("spans"))
    every_row = join_salted(keyed_texts(docs), per_text, KEY, "left")
    marked = every_row.select(col("doc_id").cast("long"), "text", "spans")
    removed = expr("aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)")
    return marked.mapInArrow(
        partial(_remove_spans, windows), TRIMMED_SCHEMA
    ).withColumn("n_removed", removed)


def spans_of_windows(
    regions: pa.Table | pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.Table:
    """The `SPANS` that windows cover, given in order as positions in the regions laid in a row."""
    region = np.searchsorted(offsets, starts, "right") - 1
    region, starts, ends = _merge_spans(region, starts, starts + width)
    names = {name: regions[name].take(region) for name in ("digest", "id")}
    return pa.table(
        {**names, "start": starts - offsets[region], "end": ends - offsets[region]}
    )


def _merge_spans(
    text: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join sorted spans that overlap or touch within a text."""
    new = changes(text)
    new[1:] |= starts[1:] > np.maximum.accumulate(ends)[:-1]
    firsts = np.flatnonzero(new)
    return text[firsts], starts[firsts], np.maximum.reduceat(ends, firsts)


def _anchor_runs(tokens: Tokens, windows: WindowConfig) -> tuple[np.ndarray, ...]:
    """The runs of windows that share one occurrence of an anchor: text, first, stop and anchor."""
    hashes = tokens.vocabulary_hashes()
    reach = windows.width - windows.anchor_width + 1
    stops = np.maximum(tokens.offsets[1:] - windows.width + 1, tokens.offsets[:-1])
    begins = np.zeros(len(tokens.ids) + 1, bool)
    begins[tokens.offsets] = begins[stops] = True
    anchors = [np.zeros(0, np.uint64)]
    for block in range(0, len(tokens.ids) - windows.width + 1, BLOCK_TOKENS):
        overlap = min(block, 1)
        ids = tokens.ids[block - overlap : block + BLOCK_TOKENS + windows.width - 1]
        least = grams = ngram_hashes(hashes.take(ids), windows.anchor_width)
        covered = 1
        while covered < reach:
            step = min(covered, reach - covered)
            least = np.minimum(least[:-step], least[step:])
            covered = covered + step
        moved = (changes(least) | (least == grams[reach - 1 :]))[overlap:]
        begins[block : block + len(moved)] |= moved
        anchors.append(least[overlap:][begins[block : block + len(moved)]])
    anchors = np.concatenate(anchors)
    bounds = np.flatnonzero(begins)
    first = bounds[: len(anchors)]
    stop = bounds[1 : len(anchors) + 1]
    text = np.searchsorted(tokens.offsets, first, "right") - 1
    within = first < stops[text]
    return text[within], first[within], stop[within], anchors[within]


def _anchor_keys(windows: WindowConfig, rows: pa.Table) -> ChunkKeys:
    """Count a chunk's anchors, and cut out the `REGIONS` of those that occur again."""
    tokens = windows.split(rows["text"])
    text, first, stop, anchors = _anchor_runs(tokens, windows)
    stretch = (rows["id"].to_numpy()[text] << 16) + (
        first - tokens.offsets[text]
    ) // HOME_TOKENS
    copies = rows["copies"].to_numpy()[text]

    def cut_regions(counts: np.ndarray, homes: np.ndarray) -> pa.Table:
        shared = counts > 1
        crowded = counts > windows.max_anchor_count
        heads = np.flatnonzero(
            changes(text, shared, crowded, np.where(crowded, 0, homes))
        )
        ends = np.maximum.reduceat(stop, heads)[shared[heads]] + windows.width - 1
        heads = heads[shared[heads]]
        region = {
            "copies": copies[heads],
            "origin": first[heads] - tokens.offsets[text[heads]],
            "length": ends - first[heads],
            "home": pa.array(homes[heads], mask=crowded[heads]),
            "text": tokens.excerpts(first[heads], ends),
        }
        return pa.table({name: rows[name].take(text[heads]) for name in KEY} | region)

    return ChunkKeys(anchors, copies, stretch, cut_regions)


def _window_keys(windows: WindowConfig, regions: pa.Table) -> ChunkKeys:
    """Count every window of some regions, and give the `SPANS` of the repeats."""
    tokens = windows.split(regions["text"])
    starts, region = window_starts(tokens.offsets, windows.width)
    ids, copies = (regions[name].to_numpy()[region] for name in ("id", "copies"))
    keys, routes = (
        ngram_hashes(tokens.vocabulary_hashes(seed)[tokens.ids], windows.width)[starts]
        for seed in (1, 2)
    )

    def repeats(counts: np.ndarray, least: np.ndarray) -> pa.Table:
        again = starts[windows.is_repeat(counts, least, ids)]
        return spans_of_windows(regions, tokens.offsets, again, windows.width)

    return ChunkKeys(keys, copies, ids, repeats, routes)


def _remove_spans(
    windows: WindowConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each text's spans and cut them out."""
    for rows in (
        batch[part] for batch in batches for part in byte_slices(batch["text"])
    ):
        tokens = windows.split(rows["text"])
        text = lengths_to_parent_indices(
            pc.list_value_length(rows["spans"]).fill_null(0).to_numpy()
        )
        listed = rows["spans"].flatten()
        bounds = (
            tokens.offsets[text] + listed.field(end).to_numpy()
            for end in ("start", "end")
        )
        text, starts, ends = _merge_spans(text, *bounds)
        local = [starts - tokens.offsets[text], ends - tokens.offsets[text]]
        first_spans = np.searchsorted(text, np.arange(len(rows) + 1))
        spans = list_array(
            pa.StructArray.from_arrays(local, ["start", "end"]), first_spans
        )

        starts, ends = tokens.byte_ranges(starts, ends)
        runs = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(tokens.data)
        )
        kept = tokens.data[np.repeat(np.arange(len(runs)) % 2 == 0, runs)]
        before = lengths_to_offsets(pc.binary_length(rows["text"]).to_numpy())
        after = binary_array(
            kept, before - lengths_to_offsets(ends - starts)[first_spans]
        )
        columns = [
            rows["doc_id"],
            np.diff(tokens.offsets),
            spans,
            after.cast(pa.binary()),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_tokens", "spans", "kept"])
