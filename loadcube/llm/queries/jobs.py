"""Jobs that apply each corpus operator to a full table and return per-document metrics."""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from loadcube.llm.decontamination import find_contamination
from loadcube.llm.documents import read_table, spaced_words, text_or_empty
from loadcube.llm.license_templates import LICENSE_NAMES
from loadcube.llm.licenses import scan_licenses
from loadcube.llm.mixing import mix_sources
from loadcube.llm.near_duplicates import JaccardJoin, Similarity
from loadcube.llm.quality import evaluate_quality, learn_quality_rules
from loadcube.llm.repeated_bytes import remove_repeated_bytes
from loadcube.llm.repeated_words import remove_repeated_words
from loadcube.llm.sharding import hilbert_shards
from loadcube.llm.token_counts import Vocabulary, count_tokens

SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
ID_BYTES = 8
DEFAULT_VOCABULARY = "piece_bpe_32k.model"


def stepped_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Assign the repeating weights 1, 2, 3 to the sources in order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix with stepped weights."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), stepped_weights
    ).usage()


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of equal row count, clustered by language, source and length."""
    size = (octet_length(text_or_empty()).cast("long") + ID_BYTES).alias("size")
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents")
    return hilbert_shards(
        docs, SHARD_DIMENSIONS, SHARDS, ["doc_id", size, checksum]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions, detected labels and best match score."""

    def format_labels(spans_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{spans_col}.label")), ",")

    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    name_spans = F.filter("spans", lambda span: span["template"] < len(LICENSE_NAMES))
    return scanned.withColumn("names", name_spans).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        array_min("names.start").cast("long").alias("first_word"),
        array_max("names.start").cast("long").alias("last_word"),
        format_labels("names").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; return counts and a hash of the remaining bytes."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return counts and a hash of the remaining words."""
    digest = sha2(array_join(spaced_words(col("kept")), " "), 256).alias("kept_sha256")
    trimmed = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return trimmed.select("doc_id", "n_words", "n_removed", digest)


def word_piece_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count words and greedy word pieces per document. The default vocabulary is in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return count_tokens(read_table(spark, data_dir, "documents"), Vocabulary.load(path))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at 90% Jaccard similarity on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, Similarity(shingle_words=3, threshold=0.9)).classes()
