"""Interpretable quality classifier based on a short list of weighted rules over text statistics.

This is a rule ensemble (Friedman and Popescu, 2008). Each decision path in a set of shallow boosted
trees is a candidate rule. Lasso selects a sparse subset, which is compiled to a Spark expression.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from halfstar.llm.lasso import fit_lasso
from halfstar.llm.sampling import MAX_TRAINING_ROWS, sample_labelled_documents
from halfstar.llm.statistics import FEATURES, text_statistics, collect_training_matrix
from halfstar.llm.trees import BoostingParams, Test, fit_forest

# Shallow trees keep the rules short, and feature subsampling makes them more diverse.
RULE_TREES = BoostingParams(n_trees=30, depth=3, feature_share=0.5)

Rule = tuple[Test, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of high quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1, given a `text_statistics` struct."""
        features = [statistics[name] for name in FEATURES]
        terms = [lit(self.intercept)]
        for rule, weight in self.weights.items():
            terms.append(when(_evaluate_rule(rule, features), weight).otherwise(0.0))
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""
        return [
            f"{weight:+.2f} if " + " and ".join(map(_format_condition, rule))
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        ]


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    penalty: float = 0.03,
    max_rows: int = MAX_TRAINING_ROWS,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> RuleEnsemble:
    """Fit on at most `max_rows` labelled documents. A higher `penalty` selects fewer rules.

    Null labels are ignored. If either class is absent, the model has no rules and a constant score.
    """
    sample = sample_labelled_documents(docs, labels, label, max_rows, key, text)
    return fit_rules(*collect_training_matrix(sample, max_rows), penalty)


def fit_rules(matrix: np.ndarray, labels: np.ndarray, penalty: float) -> RuleEnsemble:
    """Fit on a `FEATURES` matrix, scaling the penalty by sqrt(row count) to match the noise."""
    candidates = {
        _simplify_rule(path) for path in fit_forest(matrix, labels, RULE_TREES).paths()
    }
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(candidates, key=lambda rule: (len(rule), rule)):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, matrix.T)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    matched_row_indices = [
        np.flatnonzero(_evaluate_rule(rule, matrix.T)) for rule in rules
    ]
    intercept, weights = fit_lasso(
        matched_row_indices, labels, penalty * len(labels) ** 0.5
    )
    return RuleEnsemble(
        intercept, {rule: w for rule, w in zip(rules, weights.tolist()) if w}
    )


def score_quality(
    docs: DataFrame, rules: RuleEnsemble, *, text: str = "text"
) -> DataFrame:
    """Add `score`, the probability (0 to 1) that the text is high quality. Requires no shuffle.

    Null text is scored as empty text, whose statistics are all zero. Long texts are not truncated.
    Rows are scored independently, so identical texts get the same score, duplicates are preserved
    and empty input yields empty output. An existing `score` column is overwritten; all other
    columns pass through unchanged, including nulls.
    """
    stats_df = docs.withColumn("score", text_statistics(text))
    return stats_df.withColumn("score", rules.score(col("score")))


def _evaluate_rule(
    rule: Rule, features: np.ndarray | list[Column]
) -> np.ndarray | Column:
    """Return whether each row meets all conditions. Supports NumPy arrays and Spark columns."""
    condition_results = (
        (operator.gt if above else operator.le)(features[feature], threshold)
        for feature, above, threshold in rule
    )
    return reduce(operator.and_, condition_results)


def _simplify_rule(path: Iterable[Test]) -> Rule:
    """Drop conditions implied by a later one in the path and sort the rest into canonical order."""
    return tuple(sorted({(cond.feature, cond.above): cond for cond in path}.values()))


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum terms as a balanced tree to limit depth, as Spark traverses expressions recursively."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _format_condition(test: Test) -> str:
    return (
        f"{FEATURES[test.feature]} {'>' if test.above else '<='} {test.threshold:.4g}"
    )
