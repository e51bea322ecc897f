"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Four strict patterns match definite PII. Broader patterns then generate many more candidate spans,
which may overlap. Boosted trees score each candidate on its format and context, and the margin is
calibrated to a probability for each PII kind. A candidate is accepted when the expected cost of a
false negative exceeds that of a false positive. The trees are compiled to SQL, so a scan needs no
Python UDFs or shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    make_valid_utf8,
    struct,
    transform,
)

from halfstar.llm.batches import sanitize_text
from halfstar.llm.pii_patterns import (
    FEATURES,
    CANDIDATE_PATTERNS,
    KINDS,
    STRICT_PATTERNS,
    Pattern,
)
from halfstar.llm.sampling import MAX_TRAINING_ROWS, ticket
from halfstar.llm.spans import (
    let,
    find_matches_sql,
    quoted,
    max_preceding_end_sql,
    redact_spans_sql,
)
from halfstar.llm.trees import BoostingParams, Forest, fit_forest, sigmoid

CALIBRATION_SHARE = 0.25


@dataclass(frozen=True)
class PiiModel:
    """Calibrated classifier for candidate PII spans.

    `calibration` maps each kind to the slope and intercept that convert a margin to log odds.
    """

    forest: Forest
    calibration: Mapping[str, tuple[float, float]]

    def chance_sql(self) -> str:
        """Return a SQL expression for the probability that match `m` is PII."""
        margin = self.forest.margin_sql(
            [f"x[{index}]" for index in range(len(FEATURES))]
        )
        branches = (
            f"WHEN '{kind}' THEN {slope}D * margin + {intercept}D"
            for kind, (slope, intercept) in self.calibration.items()
        )
        log_odds = f"CASE m.kind {' '.join(branches)} END"
        return let(f"1 / (1 + exp(-{log_odds}))", x=_features_sql(), margin=margin)


def fit_pii_model(
    examples_df: DataFrame,
    *,
    settings: BoostingParams = BoostingParams(n_trees=30, rate=0.4),
    max_rows: int = MAX_TRAINING_ROWS,
) -> PiiModel:
    """Fit a model on at most `max_rows` candidates from rows of `text` and ground-truth `spans`.

    Spans are structs of `kind`, `start` and `end`, as produced by `generate_synthetic_examples`.
    A quarter of the texts are held out for calibration. With no examples, every probability is 0.5.
    """
    candidates_df = examples_df.select(sanitize_text("text").alias("text"), "spans")
    candidates_df = candidates_df.withColumn(
        "m", explode(expr(_validated_matches_sql(CANDIDATE_PATTERNS, "text")))
    )
    is_exact_match = (
        "exists(spans, s -> s.kind = m.kind AND s.start = m.start AND s.end = m.end)"
    )
    # Exclude partial matches inside a labelled span. They are neither true nor false positives,
    # and would only add label noise.
    is_contained = "exists(spans, s -> s.start <= m.start AND s.end >= m.end)"
    features_df = candidates_df.where(
        f"coalesce({is_exact_match} OR NOT {is_contained}, true)"
    ).select(
        ticket("text").alias("ticket"),
        expr(f"int(coalesce({is_exact_match}, false))").alias("label"),
        expr(_features_sql()).alias("x"),
    )
    rows = features_df.orderBy(*features_df.columns).limit(max_rows).collect()
    features = np.array([row.x for row in rows]).reshape(-1, len(FEATURES))
    labels = np.array([row.label for row in rows])
    holdout_mask = np.arange(len(rows)) < CALIBRATION_SHARE * len(rows)

    forest = fit_forest(features[~holdout_mask], labels[~holdout_mask], settings)
    calibration = {}
    for kind in KINDS:
        kind_mask = holdout_mask & (
            features[:, list(FEATURES).index(f"is_{kind}")] == 1
        )
        calibration[kind] = calibrate(
            forest.margins(features[kind_mask]), labels[kind_mask]
        )
    return PiiModel(forest, calibration)


def calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling, regularised towards slope 1 and intercept 0 to stabilise small samples."""
    design = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    # Use a global upper bound on the Hessian so that every step reduces the loss.
    inv_hessian = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    coefs, delta = prior, math.inf
    while delta > 1e-5:
        step = inv_hessian @ (
            design.T @ (labels - sigmoid(design @ coefs)) - (coefs - prior)
        )
        coefs, delta = coefs + step, np.abs(step).max()
    return float(coefs[0]), float(coefs[1])


def find_pii(
    docs_df: DataFrame, model: PiiModel, *, miss_cost: float = 1.0, text: str = "text"
) -> DataFrame:
    """Detect PII and add a `spans` column, an array of `(kind, start, end, strict, chance)`.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, with
    ties broken by the order of `KINDS`. All strict matches are included, with probability 1. A
    candidate is included if its probability (`chance`) exceeds `1 / (1 + miss_cost)` and no other
    span contains it. `miss_cost` is the cost of a false negative relative to a false positive.

    Null and empty texts have no spans, and long texts are scanned in full. Duplicate rows are
    preserved, and empty input returns no rows. An existing `spans` column is replaced; all other
    columns pass through unchanged, including nulls.
    """

    def build_span_sql(is_strict: str, probability: str) -> str:
        """Build SQL for a span struct that sorts after any span containing it."""
        return (
            f"named_struct('start', m.start, 'shortness', -m.end, 'loose', NOT {is_strict}, "
            f"'doubt', 1D - {probability}, 'kind', m.kind, 'end', m.end)"
        )

    strict_sql = f"transform({_validated_matches_sql(STRICT_PATTERNS, 'body')}, m -> {build_span_sql('true', '1')})"
    candidates_sql = _validated_matches_sql(CANDIDATE_PATTERNS, "body")
    scored_sql = f"transform({candidates_sql}, m -> {build_span_sql('false', model.chance_sql())})"
    rank_sql = f"array_position(array({', '.join(map(quoted, KINDS))}), s.kind)"
    result_sql = (
        "struct(s.kind, s.start, s.end, NOT s.loose AS strict, 1 - s.doubt AS chance)"
    )
    spans_sql = let(
        f"sort_array(transform(kept, s -> struct(s.start, {rank_sql} AS rank, {result_sql} AS span))).span",
        body="spans",
        taken=f"filter({scored_sql}, s -> s.doubt < {miss_cost / (1 + miss_cost)}D)",
        ordered=f"sort_array(concat({strict_sql}, taken))",
        reach=max_preceding_end_sql("ordered"),
        kept="filter(ordered, (s, i) -> NOT s.loose OR s.end > reach[i])",
    )
    return docs_df.withColumn("spans", sanitize_text(text)).withColumn(
        "spans", expr(spans_sql)
    )


def redact_pii(
    docs_df: DataFrame, model: PiiModel, *, text: str = "text", **options
) -> DataFrame:
    """Replace each span that `find_pii` detects in the text column with `[KIND]`.

    Overlapping or tied spans are replaced together. Texts that are null, empty or have no spans are
    unchanged, and long texts are scanned in full. Duplicate rows are preserved, and empty input
    returns no rows. No columns are added or dropped, regardless of their names.
    """
    wrapped_df = docs_df.select(
        struct("*").alias("row"), make_valid_utf8(text).alias("text")
    )
    redacted = expr(let(redact_spans_sql("body", "found"), body="text", found="spans"))
    columns = (
        redacted if name == text else col("row")[name] for name in docs_df.columns
    )
    return (
        find_pii(wrapped_df, model, **options).select(*columns).toDF(*docs_df.columns)
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _validated_matches_sql(patterns: Sequence[Pattern], text: str) -> str:
    """Return a SQL expression for the validated matches of all patterns.

    Patterns that share a prefilter are skipped together when it does not match.
    """
    by_prefilter: dict[str, list[str]] = {}
    for kind, prefilter, pattern, check in patterns:
        by_prefilter.setdefault(prefilter, []).append(
            f"filter({find_matches_sql(text, pattern, kind)}, m -> {check})"
        )
    guarded_exprs = (
        f"if({text} RLIKE {quoted(prefilter)}, concat({', '.join(match_exprs)}), array())"
        for prefilter, match_exprs in by_prefilter.items()
    )
    return f"concat({', '.join(guarded_exprs)})"


def _features_sql() -> str:
    return f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
