"""Quality filtering: fixed base checks, then a decision list learned from labelled documents.

Applying the rules takes a single scan and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline_outer,
    isnull,
    struct,
    xxhash64,
)

from loadcube.llm.decision_list import DecisionList, learn_decision_list
from loadcube.llm.documents import text_or_empty
from loadcube.llm.text_statistics import COUNTS, RATIOS, ratios, text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
FEATURES = ["n_words", *RATIOS]


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Learn rules that reject documents similar to those with a `quality` label of 0.

    Up to `max_examples` labelled documents, sampled by id hash, are collected for training. Null
    labels and ids are ignored, and conflicting labels resolve to the minimum. Documents that fail
    the base checks are excluded. No rules are learned if there are no low-quality examples.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.min("quality") == 0).alias("bad")
    )
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features = _compute_quality_features(
        labelled, xxhash64("doc_id", "text").alias("draw"), col("bad")
    )
    sample_pdf = features.orderBy("draw").limit(max_examples).toArrow().to_pandas()
    examples = sample_pdf[~sample_pdf["base_failed"]]
    return learn_decision_list(examples[FEATURES], examples["bad"].to_numpy(bool))


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's `doc_id`, counts, `base_failed`, first rejecting `rule` and `kept` flag.

    A text fails the base checks if it has fewer than 50 words (including null or empty text) or
    more than half its words are in repeated phrases. Duplicate rows get the same result.
    """
    evaluated = _apply_quality_rules(docs, rules, col("doc_id"))
    return evaluated.select("doc_id", *COUNTS, "base_failed", "rule", "kept")


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return (
        _apply_quality_rules(docs, rules, struct("*").alias("row"))
        .where("kept")
        .select("row.*")
    )


def _compute_quality_features(docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
    # Expand the counts with a generator so they are computed once, however many filters use them.
    with_counts = docs.select(
        *passthrough_cols, text_counts(text_or_empty()).alias("counts")
    )
    flattened = with_counts.select("*", inline_outer(array("counts"))).drop("counts")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return flattened.withColumns({**ratios(), "base_failed": base_failed})


def _apply_quality_rules(
    docs: DataFrame, rules: DecisionList, passthrough_col: Column
) -> DataFrame:
    matched = _compute_quality_features(docs, passthrough_col).withColumn(
        "rule", rules.first_match()
    )
    return matched.withColumn("kept", ~col("base_failed") & isnull("rule"))
