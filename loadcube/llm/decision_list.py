"""Decision lists, learned by sequential covering and applied as one Spark CASE WHEN expression.

Rules are grown by information gain and pruned on a holdout set, following Cohen, "Fast Effective
Rule Induction" (1995).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from loadcube.functions.columns import all_of


@dataclass(frozen=True)
class Condition:
    """The predicate `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: Column | np.ndarray) -> Column | np.ndarray:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each a conjunction of conditions. The first matching rule flags a row."""

    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Return the first matching rule as a string, or null. Features are read from columns."""
        cases = when(lit(False), lit(""))
        for rule in self.rules:
            predicate = all_of(
                condition.holds(col(condition.feature)) for condition in rule
            )
            cases = cases.when(predicate, " and ".join(map(str, rule)))
        return cases


def learn_decision_list(
    examples: pd.DataFrame,
    labels: np.ndarray,
    min_precision: float = 0.7,
    min_support: int = 3,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules that predict the positive `labels`. Examples must be in random order.

    Each rule is grown on two thirds of the rows that no earlier rule covers, and pruned on the
    rest. Learning stops at the first rule that covers fewer than `min_support` positive rows, or
    whose precision is below `min_precision` on either all remaining rows or the holdout set.
    """
    rules = []
    while labels.any():
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        holdout = rank_in_class % 3 == 0
        unpruned_rule = _grow_rule(examples[~holdout], labels[~holdout], max_conditions)
        rule = _prune_rule(unpruned_rule, examples[holdout], labels[holdout])
        covered = _coverage_mask(rule, examples)
        meets_precision = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & holdout)
        )
        if not rule or not meets_precision or labels[covered].sum() < min_support:
            break
        rules.append(rule)
        examples, labels = examples[~covered], labels[~covered]
    return DecisionList(tuple(rules))


def _coverage_mask(rule: Sequence[Condition], examples: pd.DataFrame) -> np.ndarray:
    covered = np.ones(len(examples), bool)
    for condition in rule:
        covered &= condition.holds(examples[condition.feature].to_numpy())
    return covered


def _grow_rule(examples: pd.DataFrame, labels: np.ndarray, max_conditions: int) -> Rule:
    """Greedily add the highest-gain condition until only positive rows are covered."""
    rule = []
    while len(rule) < max_conditions and not labels.all():
        splits = [
            split
            for feature in examples.columns
            for split in _best_splits(
                feature, examples[feature].to_numpy(float), labels
            )
        ]
        if not splits:
            break
        _, condition = max(splits, key=lambda split: split[0])
        rule.append(condition)
        covered = _coverage_mask([condition], examples)
        examples, labels = examples[covered], labels[covered]
    return tuple(rule)


def _best_splits(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[tuple[float, float], Condition]]:
    """Return the best split in each direction, scored by information gain and then by margin."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    counts_by_side = {
        False: (positives_below, rows_below),
        True: (labels.sum() - positives_below, len(values) - rows_below),
    }
    splits = []
    for above, (n_positives, n_rows) in counts_by_side.items():
        gain = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / labels.mean()
        )
        if len(gain) and gain[best := gain.argmax()] > 0:
            low, high = unique_values[best : best + 2]
            score = (gain[best], (high - low) / values.std())
            splits.append((score, Condition(feature, above, float(low + high) / 2)))
    return splits


def _prune_rule(rule: Rule, examples: pd.DataFrame, labels: np.ndarray) -> Rule:
    """Return the shortest rule prefix with the best smoothed precision on the holdout set."""

    def smoothed_precision(length: int) -> float:
        covered = _coverage_mask(rule[:length], examples)
        return (labels[covered].sum() + 1) / (covered.sum() + 2)

    return rule[: max(range(1, len(rule) + 1), key=smoothed_precision, default=0)]
