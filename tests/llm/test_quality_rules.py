"""Tests for text quality statistics and decision list learning."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, expr

from loadcube.llm.decision_list import Condition, DecisionList, learn_decision_list
from loadcube.llm.documents import read_table
from loadcube.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules
from tests.helpers import sort_expected_rows, get_physical_plan, rows
from tests.llm.corpus import (
    make_edge_case_texts,
    compute_base_statistics,
    generate_text,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id long, quality int"
HIGH_CAPITAL_SHARE_RULES = DecisionList(((Condition("capital_share", True, 0.1),),))


def test_statistics_match_brute_force(docs):
    expected = sort_expected_rows(
        (doc_id, *compute_base_statistics(text))
        for doc_id, text in make_edge_case_texts()
    )
    assert (
        rows(evaluate_quality(docs, DecisionList()), "doc_id", *BASE_COLUMNS)
        == expected
    )


def test_learns_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((9000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.7) & (features.b <= 0.4) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(9000) < 0.05)
    rules = learn_decision_list(features[:6000], noisy_labels[:6000])
    holdout_df = spark.createDataFrame(features[6000:].assign(truth=true_labels[6000:]))
    assert (
        holdout_df.where(rules.first_match().isNotNull() != col("truth")).count() < 45
    )
    assert len(rules.rules) <= 5


def test_reports_first_matching_rule(frame):
    rules = DecisionList(
        (
            (Condition("a", True, 5), Condition("b", False, 1)),
            (Condition("a", True, 2),),
        )
    )
    features_df = frame("a int, b int", (1, 0), (3, 0), (6, 1), (7, 2))
    expected = [(1, None), (3, "a > 2"), (6, "a > 5 and b <= 1"), (7, "a > 2")]
    assert rows(features_df, "a", rules.first_match()) == expected


def test_rules_generalize_to_holdout_labels(spark, large_dir):
    docs, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels_df.where("doc_id % 2 = 0"))
    holdout_df = evaluate_quality(docs, rules).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    pass_rates_df = (
        holdout_df.where("not base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    pass_rates = dict(rows(pass_rates_df))
    assert pass_rates[0] < 0.02 and pass_rates[1] > 0.99


def test_handles_null_and_conflicting_labels(frame, texts):
    input_df = texts(
        *[
            generate_text(n, 60).upper() if n % 2 else generate_text(n, 60)
            for n in range(20)
        ],
        None
    )
    valid_labels = [(n, 1 - n % 2) for n in range(14)]
    labels_df = frame(
        LABELS_SCHEMA, *valid_labels, (1, 1), (14, None), (None, 0), (20, 0), (99, 0)
    )
    filtered_df = drop_low_quality(input_df, learn_quality_rules(input_df, labels_df))
    assert rows(filtered_df, "doc_id") == [(n,) for n in range(0, 20, 2)]


def test_empty_training_set_produces_no_rules(frame, docs, no_docs):
    assert learn_quality_rules(docs, frame(LABELS_SCHEMA)) == DecisionList()
    assert learn_quality_rules(no_docs, frame(LABELS_SCHEMA, (1, 0))) == DecisionList()
    assert rows(evaluate_quality(no_docs, HIGH_CAPITAL_SHARE_RULES)) == []


def test_filter_preserves_columns_and_evaluates_udf_once_without_shuffle(docs):
    filtered_df = drop_low_quality(docs, HIGH_CAPITAL_SHARE_RULES)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "doc_id") == rows(
        evaluate_quality(docs, HIGH_CAPITAL_SHARE_RULES).where("kept"), "doc_id"
    )
    assert get_physical_plan(filtered_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
