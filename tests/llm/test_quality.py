from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import queries
from halfstar.llm.corpus import read_corpus
from halfstar.llm.lasso import fit_lasso
from halfstar.llm.quality_classifier import fit_quality_classifier, score_quality
from halfstar.llm.quality_rules import apply_quality_rules, fit_quality_trees
from halfstar.llm.sampling import sample_labelled_documents
from halfstar.llm.statistics import COUNT_COLUMNS, FEATURES, measure
from halfstar.llm.trees import BoostingParams, fit_forest, sigmoid
from tests.llm.corpora import (
    DOC_SCHEMA,
    make_quality_labelled_docs,
    make_edge_case_docs,
    make_edge_case_rows,
    write_corpus,
)
from tests.support import data_folder, create_df, get_executed_plan, rows_of

LABELLED_SCHEMA = f"{DOC_SCHEMA}, quality INT"
FRAGMENTS = [
    "a ",
    "b ",
    "a b a b a\n",
    "\n",
    "\r\n",
    "\x0b",
    "é#",
    "\xa0",
    "<long-word-of-17>",
]


def plain_counts(text: str | None) -> tuple[int, ...]:
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def features_by_brute_force(text: str | None) -> dict[str, float]:
    n_words, n_chars, n_symbols, n_dup_lines, n_repeated = plain_counts(text)
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    ratios = {
        "mean_word_length": (n_chars, n_words),
        "words_per_line": (n_words, len(lines)),
        "symbol_share": (n_symbols, n_chars),
        "upper_share": (len(re.findall(b"[A-Z]", data)), n_chars),
        "digit_share": (len(re.findall(b"[0-9]", data)), n_chars),
        "punctuation_share": (len(re.findall(b"[.,;:!?]", data)), n_chars),
        "short_word_share": (sum(len(word) < 4 for word in words), n_words),
        "distinct_word_share": (len(set(words)), n_words),
        "stutter_share": (sum(a == b for a, b in pairwise(words)), n_words),
        "repeat_share": (n_repeated, n_words),
        "dup_line_share": (n_dup_lines, len(lines)),
        "ended_line_share": (
            sum(line.strip()[-1] in b".!?\"'" for line in lines),
            len(lines),
        ),
    }
    features = {name: count / max(total, 1) for name, (count, total) in ratios.items()}
    return {"log_words": math.log1p(n_words)} | features


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        *make_quality_labelled_docs(Random(1), 300),
        (300, None, 0),
        (301, "text", None),
        (None, "text", 1),
    ]
    return create_df(spark, rows, LABELLED_SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def forest(docs):
    return fit_quality_trees(docs, docs)


@pytest.fixture(scope="module")
def rules(docs):
    return fit_quality_classifier(docs, docs)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4)
)
def test_counts_match_python_reference(texts):
    stats = measure(pa.array(texts, pa.string()))
    assert list(zip(*(stats[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "Z9.", "?' "])).map("".join), max_size=4
    )
)
def test_features_match_python_reference(texts):
    stats = measure(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        actual = {name: stats[name][row] for name in FEATURES}
        assert actual == pytest.approx(features_by_brute_force(text))


def test_predictions_match_reference_tree_traversal(spark, forest):
    rows = [
        row[:2] for row in make_quality_labelled_docs(Random(3), 60)
    ] + make_edge_case_rows()
    for row in apply_quality_rules(
        create_df(spark, rows, DOC_SCHEMA), forest
    ).collect():
        features = features_by_brute_force(row.text)
        margin = forest.base
        for node in forest.roots:
            while forest.left[node] != node:
                is_above = (
                    features[FEATURES[forest.feature[node]]] > forest.threshold[node]
                )
                node = (forest.right if is_above else forest.left)[node]
            margin += forest.value[node]
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))
        assert row.kept == (margin >= 0 and not row.base_failed)


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory, query):
    rows = make_quality_labelled_docs(Random(4), 120)
    documents = [
        (doc_id, text + " rubbish" * (1 - quality), "aa", "web", 0)
        for doc_id, text, quality in rows
    ]

    def compute_scores(flipped_fold: int | None) -> list[tuple]:
        quality_labels = [
            (n, quality ^ (zlib.crc32(b"%d" % n) % 5 == flipped_fold))
            for n, _, quality in rows
        ]
        labels = [(doc_id, quality, 1 - quality) for doc_id, quality in quality_labels]
        folder = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels
        )
        return rows_of(query(spark, folder))

    assert (
        compute_scores(flipped_fold=0)
        == compute_scores(flipped_fold=None)
        != compute_scores(flipped_fold=1)
    )


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(1)
    matrix = rng.random((2000, 3))
    target = matrix[:, 0] - matrix[:, 1] + np.sin(12 * matrix).sum(axis=1) / 2
    base_points = np.repeat(rng.random((50, 1, 3)), 40, axis=1)

    def compute_margin_diffs(directions: list[int], feature: int) -> np.ndarray:
        forest = fit_forest(
            matrix, (target > 0).astype(int), BoostingParams(n_trees=20), directions
        )
        grid = base_points.copy()
        grid[:, :, feature] = np.linspace(0, 1, 40)
        return np.diff(forest.margins(grid.reshape(-1, 3)).reshape(50, 40))

    increasing = compute_margin_diffs([1, -1, 0], 0)
    decreasing = compute_margin_diffs([1, -1, 0], 1)
    unconstrained = compute_margin_diffs([0, 0, 0], 0)
    assert increasing.min() > -1e-12 and increasing.max() > 0.1
    assert decreasing.max() < 1e-12 and decreasing.min() < -0.1
    assert unconstrained.min() < -0.1


def test_sql_margins_match_numpy_margins(spark):
    matrix = np.random.default_rng(1).normal(size=(400, 2))
    labels = (matrix[:, 0] * matrix[:, 1] > 0).astype(int)
    forest = fit_forest(matrix, labels, BoostingParams(n_trees=15))
    df = create_df(spark, matrix.tolist(), "a DOUBLE, b DOUBLE")
    margins = df.selectExpr(f"{forest.margin_sql(['a', 'b'])} AS margin").toArrow()[
        "margin"
    ]
    np.testing.assert_allclose(margins, forest.margins(matrix), atol=1e-12)
    assert np.mean((forest.margins(matrix) > 0) == labels) > 0.95


def test_lasso_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    matrix = rng.random((1000, 20)) < 0.3
    labels = (rng.random(1000) < sigmoid(matrix[:, :2] @ [3.0, -2.0])).astype(int)
    intercept, weights = fit_lasso(
        [np.flatnonzero(x) for x in matrix.T], labels, 15, 1e-12
    )
    residuals = labels - sigmoid(intercept + matrix @ weights)
    gradient = residuals @ matrix
    active = weights != 0
    assert active[:2].all() and active.sum() < 6 and abs(residuals.sum()) < 1e-2
    np.testing.assert_allclose(
        gradient[active], 15 * np.sign(weights[active]), atol=1e-2
    )
    assert np.abs(gradient[~active]).max() <= 15


def test_sample_is_bounded_and_independent_of_partitioning(docs):
    first, second = (
        rows_of(sample_labelled_documents(df, df, "quality", 50, "doc_id", "text"))
        for df in (docs, docs.repartition(5))
    )
    assert len(first) == 50 and first == second


def test_compiled_rules_are_sparse_and_match_reference_scores(spark, rules):
    rows = make_quality_labelled_docs(Random(2), 200)
    scored = score_quality(create_df(spark, rows, LABELLED_SCHEMA).coalesce(1), rules)
    features = pa.Table.from_pylist(
        [features_by_brute_force(text) for _, text, _ in rows]
    ).to_pandas()
    margins = np.full(len(rows), rules.intercept)
    for rule, weight in rules.weights.items():
        conditions = [
            (features[FEATURES[f]] > threshold) == above for f, above, threshold in rule
        ]
        margins += weight * np.all(conditions, axis=0)
    np.testing.assert_allclose(scored.toArrow()["score"], sigmoid(margins))
    assert np.mean((margins > 0) == [quality for _, _, quality in rows]) > 0.97
    assert 0 < len(rules.describe()) < 20


def test_filter_keeps_prose_with_one_udf_pass_and_no_shuffle(spark, forest):
    rows = make_quality_labelled_docs(Random(2), 200)
    filtered = apply_quality_rules(
        create_df(spark, rows, LABELLED_SCHEMA).coalesce(1), forest
    ).where("kept")
    assert [row.doc_id for row in filtered.collect()] == [
        doc_id for doc_id, _, quality in rows if quality
    ]
    assert get_executed_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered)


def test_base_rule_thresholds_are_inclusive(spark, forest):
    def make_text(n_fillers: int) -> str:
        return " ".join(["a b c d e", *map(str, range(n_fillers)), "a b c d e"])

    rows = list(
        enumerate(
            [make_text(40), make_text(39), "a b c d e f g h i j", "a b c d e f g h i"]
        )
    )
    results = apply_quality_rules(
        create_df(spark, rows, DOC_SCHEMA).coalesce(1), forest
    ).collect()
    assert [row.base_failed for row in results] == [False, True, False, True]


def test_handles_edge_case_rows(spark, forest, rules):
    docs = make_edge_case_docs(spark, *COUNT_COLUMNS, "base_failed", "kept", "score")
    classified = apply_quality_rules(docs, forest)
    scored = score_quality(docs, rules)
    assert classified.columns == scored.columns == docs.columns
    actual = classified.select(*COUNT_COLUMNS, "base_failed", "kept").collect()
    assert [row[:5] for row in actual] == [
        plain_counts(text) for _, text in make_edge_case_rows()
    ]
    assert [row[5:] for row in actual[:8]] == [(True, False)] * 4 + [(False, True)] * 4
    scores = scored.toArrow()["score"].to_pylist()
    assert len(set(scores[:3])) == len(set(scores[4:7])) == 1 and scores[7] > 0.5
    assert all(0 <= score <= 1 for score in scores)


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    single_row_df = create_df(spark, [(1, "text")], DOC_SCHEMA)
    forest = fit_quality_trees(empty_df, empty_df)
    rules = fit_quality_classifier(empty_df, empty_df)
    assert apply_quality_rules(empty_df, forest).collect() == []
    assert score_quality(empty_df, rules).collect() == []
    assert apply_quality_rules(single_row_df, forest).first().score == 0.5
    assert score_quality(single_row_df, rules).first().score == 0.5


@pytest.mark.parametrize(
    "query, verdict",
    [(queries.quality_scores, "predicted"), (queries.quality_verdicts, "kept")],
)
def test_queries_are_accurate_on_held_out_documents(spark, query, verdict):
    folder = data_folder("sf0.01")
    labels = read_corpus(spark, folder, "labels")
    rows = query(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert (
        len(rows) > 50 and np.mean([row[verdict] == row.quality for row in rows]) > 0.9
    )


def test_duplicate_labelled_rows_do_not_change_trees(spark, docs, forest):
    with_duplicates = docs.union(
        create_df(
            spark, make_quality_labelled_docs(Random(1), 1) * 400, LABELLED_SCHEMA
        )
    )
    assert (
        sample_labelled_documents(
            with_duplicates, with_duplicates, "quality", 1000, "doc_id", "text"
        ).count()
        == 701
    )
    features = [f"x{index}" for index in range(len(FEATURES))]
    assert fit_quality_trees(with_duplicates, with_duplicates).margin_sql(
        features
    ) == forest.margin_sql(features)
