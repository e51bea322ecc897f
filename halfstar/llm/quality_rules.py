"""Quality filtering with two fixed rules followed by boosted trees over text statistics.

The trees have monotonic constraints on low-quality signals. More symbols or more repetition can
never raise a score, even for feature combinations that are absent from the training data.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.batches import (
    CACHED_SLICE_SIZE,
    apply_kernel,
    to_struct_array,
    sanitize_text,
    with_struct_fields,
)
from halfstar.llm.sampling import MAX_TRAINING_ROWS, sample_labelled_documents
from halfstar.llm.statistics import (
    COUNT_COLUMNS,
    FEATURES,
    measure,
    collect_training_matrix,
)
from halfstar.llm.trees import BoostingParams, Forest, fit_forest, sigmoid

MONOTONE_CONSTRAINTS = {
    "log_words": 1,
    "symbol_share": -1,
    "upper_share": -1,
    "digit_share": -1,
    "distinct_word_share": 1,
    "stutter_share": -1,
    "repeat_share": -1,
    "dup_line_share": -1,
    "ended_line_share": 1,
}

RESULT_TYPES = dict.fromkeys(COUNT_COLUMNS, "BIGINT") | {
    "base_failed": "BOOLEAN",
    "kept": "BOOLEAN",
    "score": "DOUBLE",
}


def fit_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    *,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    params: BoostingParams = BoostingParams(feature_share=0.7),
    max_rows: int = MAX_TRAINING_ROWS,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
) -> Forest:
    """Fit boosted trees on at most `max_rows` labelled documents; label 1 means high quality.

    `monotone_constraints` maps a feature to 1 if increasing it may only raise the score, or to -1
    if it may only lower it. Null labels are ignored, and rows are deduplicated. If there are no
    labels, every score is 0.5.
    """
    if unknown := set(monotone_constraints) - set(FEATURES):
        raise ValueError(f"unknown features: {sorted(unknown)}")
    sample = sample_labelled_documents(docs, labels, label, max_rows, key, text)
    constraints = [monotone_constraints.get(name, 0) for name in FEATURES]
    return fit_forest(*collect_training_matrix(sample, max_rows), params, constraints)


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `base_failed`, `kept` and the model's `score`. Does not shuffle.

    `base_failed` flags texts with too few words or too many words in repeated windows. A text is
    kept if it passes those rules and scores at least `min_score`. All thresholds are inclusive.

    Null and empty texts have no words and fail. Long texts are not truncated. Rows are evaluated
    independently, so duplicates are preserved and an empty input gives an empty result. Existing
    columns with the output names are overwritten; others pass through unchanged, including nulls.
    """

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        stats = measure(texts)
        n_words = stats["n_words"]
        n_repeated = stats["n_repeat_words"]
        failed = (n_words < min_words) | (
            100 * n_repeated > max_repeat_percent * n_words
        )
        score = sigmoid(
            forest.margins(np.column_stack([stats[name] for name in FEATURES]))
        )
        quality_fields = {
            "base_failed": failed,
            "kept": ~failed & (score >= min_score),
            "score": score,
        }
        return to_struct_array(
            {name: stats[name] for name in COUNT_COLUMNS} | quality_fields
        )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in RESULT_TYPES.items())
    result_struct = apply_kernel(
        evaluate_batch, sanitize_text(text), schema, CACHED_SLICE_SIZE
    )
    return with_struct_fields(docs, result_struct, list(RESULT_TYPES))
