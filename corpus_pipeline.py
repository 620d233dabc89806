"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the previous stage's output and the corpus table directory.
Every stage except the last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from loadcube.llm.decontamination import drop_contaminated
from loadcube.llm.documents import read_table
from loadcube.llm.mixing import mix_sources
from loadcube.llm.near_duplicates import JaccardJoin
from loadcube.llm.quality import drop_low_quality, learn_quality_rules
from loadcube.llm.queries.jobs import SHARD_DIMENSIONS, SHARDS, stepped_weights
from loadcube.llm.sharding import hilbert_shards
from loadcube.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents failing base checks (e.g. null/empty text) or rules learned from `labels`."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster, plus all documents with no words."""
    return JaccardJoin(docs).survivors()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with `benchmark`, keeping those with no words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's target share of the word count.

    Null counts as its own source. Documents with no words are dropped, and `n_chars` is
    recomputed from the output text.
    """
    mixed_df = mix_sources(docs, stepped_weights).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` to all rows, including duplicates. Nulls sort first."""
    return hilbert_shards(docs, SHARD_DIMENSIONS, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
