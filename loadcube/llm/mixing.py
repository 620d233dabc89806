"""Weighted mixing of data sources in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples its block
count per source, and a keyed permutation maps a source's n-th sample to a block index. Shards
assign their slots independently, and text is only shuffled when an output needs it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline_outer,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loadcube.functions.columns import tuple_hash
from loadcube.llm.arrays import lengths_to_parent_indices, concat_ranges, mix64
from loadcube.llm.documents import (
    KEY,
    explode_copies,
    key_columns,
    spaced_words,
    text_or_empty,
)
from loadcube.operators.frames import constant_frame
from loadcube.operators.joins import join_nulls_equal, join_salted
from loadcube.operators.ordering import aggregate_preceding_rows
from loadcube.workspace import stage

# Weights are passed as a parameter, so the sources are collected to the driver and broadcast.
MAX_SOURCES = 100_000
COPY_KEY = [*KEY, "copy"]

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class SourcePlan:
    """A source's sampling plan: its word count, target word count and blocks to sample."""

    number: int
    source: str | None
    source_size: int
    target: float
    draws: int


@dataclass(frozen=True)
class Mix:
    """A planned data mix.

    `layout` has one row per distinct document. `segments` has one row per document span in a
    sampled block, with its `shard`, `slot`, `epoch`, `place` (offset in the block), `start` and
    `length`.
    """

    docs: DataFrame
    layout: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken`, `source`."""
        sampled = self.segments.groupBy(*COPY_KEY).agg(F.sum("length").alias("taken"))
        joined = (
            explode_copies(self.layout)
            .join(sampled, COPY_KEY, "left")
            .fillna({"taken": 0})
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each document's row once per epoch in which it is sampled.

        Fully sampled text is unchanged. Partially sampled text has one line per sampled block.
        """
        doc_epochs = self.segments.groupBy(*COPY_KEY, "epoch").agg(
            sort_array(collect_list(struct("start", "length"))).alias("runs"),
            (F.sum("length") == F.max("size")).alias("whole"),
        )
        sampled = self._with_rows(stage(doc_epochs))
        tokenized = sampled.withColumn(
            "words", when(~col("whole"), spaced_words(col("row.text")))
        )
        lines = transform("runs", lambda span: _excerpt(span["start"], span["length"]))
        text = when(isnull("words"), col("row.text")).otherwise(array_join(lines, "\n"))
        return tokenized.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def blocks(self) -> DataFrame:
        """Return the training blocks: `shard`, `slot`, `source`, `doc_ids` and `text`."""
        spans = collect_list(struct("shard", "slot", "place", "start", "length")).alias(
            "runs"
        )
        sampled = self._with_rows(stage(self.segments.groupBy(*COPY_KEY).agg(spans)))
        words = spaced_words(col("row.text")).alias("words")
        tokenized = sampled.select("row.doc_id", "row.source", "runs", words)
        text = _excerpt(col("start"), col("length"))
        excerpts = tokenized.select("*", inline_outer("runs")).withColumn("text", text)
        segments = sort_array(collect_list(struct("place", "doc_id", "text")))
        return excerpts.groupBy("shard", "slot", "source").agg(
            segments["doc_id"].alias("doc_ids"),
            array_join(segments["text"], " ").alias("text"),
        )

    def _with_rows(self, segments: DataFrame) -> DataFrame:
        """Join document segments to their input `row`, matching duplicate rows only once."""
        rows = self.docs.select(*_key_columns(), struct("*").alias("row"))
        return join_salted(segments, rows, KEY, first_match=True)


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 128,
    shard_blocks: int = 16_384,
    seed: int = 0,
) -> Mix:
    """Plan a mix of `share` times the corpus word count, sampling each `source` by weight.

    `weights` may be a function of the sorted sources. Null is a separate source that sorts last,
    and sources without a weight are excluded. Each source is capped at `max_epochs` epochs, and any
    shortfall is redistributed to the others. The resulting targets are met to within half a block.

    A source's last block may be partial. Texts without words are never sampled, and long texts span
    multiple blocks. Rows with the same id, text and source are treated as copies of one of them.
    The mix is deterministic for a given seed, regardless of input partitioning.
    """
    size = F.size(spaced_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = docs.select(*_key_columns(), "doc_id", _source(), size)
    copy_counts = doc_sizes.groupBy(doc_sizes.columns).agg(count("*").alias("copies"))
    distinct_docs = stage(copy_counts.withColumn("words", col("size") * col("copies")))

    sizes = _source_sizes(distinct_docs)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = capped_targets(sizes, weights, share * sum(sizes.values()), max_epochs)
    plans = [
        SourcePlan(
            source_id,
            name,
            size,
            targets[name],
            _num_blocks_to_sample(size, targets[name], block_words),
        )
        for source_id, (name, size) in enumerate(sizes.items())
    ]
    schema = "number long, source string, source_size long, target double"
    sources = broadcast(constant_frame(docs.sparkSession, map(asdict, plans), schema))

    shuffled = distinct_docs.withColumn("turn", xxhash64(lit(seed), *KEY))
    offsets = aggregate_preceding_rows(
        shuffled, ["source"], ["turn", *KEY], F.sum, "words", "offset"
    )
    layout = stage(join_nulls_equal(offsets.fillna({"offset": 0}), sources, ["source"]))
    slots = _assign_slots(docs.sparkSession, plans, block_words, shard_blocks, seed)
    # Force a sort-merge join: both sides come from generators, whose output size Spark
    # underestimates, so it might otherwise broadcast one.
    segments = _pack_into_blocks(layout, block_words).join(
        slots.hint("merge"), ["number", "block"]
    )
    return Mix(docs, layout, stage(segments))


def capped_targets(
    sizes: Mapping[str | None, int], weights: Weights, budget: float, max_epochs: int
) -> dict[str | None, float]:
    """Allocate `budget` by weight, redistributing any excess over `max_epochs` * source size."""
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = math.fsum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        fair_share = budget * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(fair_share, max_epochs * sizes[source]))
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of `range(size)`.

    Uses a Feistel network over the next even power of two, cycle walking out-of-range values.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(6):
            key = mix64(key + np.uint64(1))
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def shard_sample_counts(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source sample counts for all preceding shards and for this shard.

    The shard range is bisected repeatedly. The left half's counts are a multinomial sample,
    resampled where it exceeds a quota, and the right half gets the remainder. This meets the quotas
    exactly, and each shard only computes the splits on its own bisection path.
    """
    offsets = np.zeros_like(quotas)
    low = 0
    high = math.ceil(quotas.sum() / shard_blocks)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = np.zeros_like(quotas)
        while shortfall := (middle - low) * shard_blocks - left_counts.sum():
            remaining = quotas - left_counts
            left_counts += np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            quotas, high = left_counts, middle
        else:
            offsets = offsets + left_counts
            quotas = quotas - left_counts
            low = middle
    return offsets, quotas


def _key_columns() -> list[Column]:
    """Return `KEY` columns that also distinguish rows differing only in source."""
    id_key, _ = key_columns()
    return [id_key, tuple_hash(["text", "source"]).alias("text_hash")]


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _excerpt(start: Column, length: Column) -> Column:
    return array_join(F.slice("words", start.cast("int") + 1, length.cast("int")), " ")


def _source_sizes(distinct_docs: DataFrame) -> dict[str | None, int]:
    totals = distinct_docs.groupBy("source").agg(F.sum("words"))
    rows = totals.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix may have at most {MAX_SOURCES} sources")
    return dict(rows)


def _num_blocks_to_sample(size: int, target: float, block_words: int) -> int:
    """Return the block count closest to `target` words, with each epoch's partial block last."""
    if not size:
        return 0
    epochs, remaining_words = divmod(target, size)
    blocks, remainder = divmod(remaining_words, block_words)
    next_block_size = min(block_words, size - blocks * block_words)
    return int(
        epochs * math.ceil(size / block_words)
        + blocks
        + (2 * remainder >= next_block_size)
    )


def _pack_into_blocks(layout: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one segment per block that it overlaps."""
    doc_offset = col("offset") + col("copy") * col("size")
    copies = explode_copies(layout.filter("size > 0")).withColumn("begin", doc_offset)
    block_ids = expr(
        f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})"
    )
    block_start = col("block") * block_words - col("begin")
    start = greatest(block_start, lit(0))
    return copies.withColumn("block", explode(block_ids)).select(
        *COPY_KEY,
        "size",
        "number",
        "block",
        (start - block_start).alias("place"),
        start.alias("start"),
        (least(block_start + block_words, col("size")) - start).alias("length"),
    )


def _assign_slots(
    spark: SparkSession,
    plans: Sequence[SourcePlan],
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign a source `number`, `epoch` and `block` to every `slot` of every `shard`."""
    quotas = np.array([plan.draws for plan in plans], np.int64)
    sizes = np.array([plan.source_size for plan in plans], np.int64)
    source_keys = np.random.default_rng(seed).integers(0, 2**64, len(plans), np.uint64)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = shard_sample_counts(quotas, shard, shard_blocks, seed)
            source_id = lengths_to_parent_indices(counts)
            epoch, block = np.divmod(
                concat_ranges(offsets, counts), -(-sizes[source_id] // block_words)
            )
            keys = mix64(source_keys[source_id] + epoch.astype(np.uint64))
            num_full_blocks = sizes[source_id] // block_words
            is_full = block < num_full_blocks
            block[is_full] = permute(
                block[is_full], num_full_blocks[is_full], keys[is_full]
            )
            slot = np.random.default_rng([seed, shard]).permutation(len(block))
            columns = {
                "slot": slot,
                "number": source_id,
                "epoch": epoch,
                "block": block,
            }
            yield pa.record_batch({"shard": np.full(len(block), shard), **columns})

    shards = spark.range(math.ceil(quotas.sum() / shard_blocks))
    return shards.mapInArrow(
        generate_slots, "shard long, slot long, number long, epoch long, block long"
    )
