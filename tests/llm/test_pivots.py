from __future__ import annotations

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import annuli, queries
from halfstar.llm.annuli import (
    NO_SCORE,
    Points,
    find_top_k_matches,
    inner_product_upper_bound,
    distance_to_annulus,
)
from halfstar.llm.pivots import PivotIndex, build_pivot_index
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_table, data_folder, create_df, rows_of, run_sql

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def matches_by_brute_force(
    rows: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    def quantize(rows: list[tuple]) -> list[tuple]:
        return [(key, [math.floor(256 * x) for x in vector]) for key, vector in rows]

    expected, points = [], quantize(rows)
    for qid, query_vector in quantize(query_rows):
        scores = [
            (-sum(map(int.__mul__, query_vector, x)), key)
            for key, x in points
            if key != qid
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        expected += [(qid, rank, key, -neg_score) for rank, (neg_score, key) in top_k]
    return sorted(expected)


def make_clustered_vectors(n_rows: int, n_clusters: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(n_clusters, 8))
    vectors = centroids[np.arange(n_rows) % n_clusters] + 0.05 * rng.normal(
        size=(n_rows, 8)
    )
    return list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )


def test_search_prunes_annuli_that_cannot_improve_top_k():
    angles = np.random.default_rng(2).uniform(0, 2 * math.pi, 20_000)
    vectors = np.floor(
        10**5 * np.column_stack([np.cos(angles), np.sin(angles)])
    ).astype(int)
    table = pa.table(
        {
            "id": np.arange(len(vectors)),
            "vector": vectors.tolist(),
            "square": (vectors**2.0).sum(axis=1),
            "distance": np.linalg.norm(vectors - vectors[0], axis=1),
        }
    )
    query_points = Points.of(table[:100])
    min_scores = np.full(100, NO_SCORE)
    with mock.patch.object(
        annuli, "inner_products", wraps=annuli.inner_products
    ) as spy:
        ids, scores = find_top_k_matches(query_points, min_scores, Points.of(table), 5)

    products = query_points.vectors @ vectors.T
    products[np.arange(100), query_points.ids] = NO_SCORE
    np.testing.assert_array_equal(ids, np.argsort(-products, kind="stable")[:, :5])
    np.testing.assert_array_equal(scores, np.take_along_axis(products, ids, axis=1))
    n_scored_pairs = sum(
        len(call.args[1]) * len(call.args[3]) for call in spy.call_args_list
    )
    assert n_scored_pairs < 0.05 * products.size


def test_upper_bound_holds_for_any_norm_and_is_tight_for_collinear_vectors():
    rng = np.random.default_rng(4)
    query, point, pivot = rng.normal(size=(3, 10_000, 2)) * 10 ** rng.random(
        (3, 10_000, 1)
    )
    query_dist, point_dist = (
        np.linalg.norm(vectors - pivot, axis=1) for vectors in (query, point)
    )
    bounds = inner_product_upper_bound(
        (query**2).sum(axis=1),
        (point**2).sum(axis=1),
        distance_to_annulus(query_dist, point_dist, point_dist),
    )
    assert (bounds >= (query * point).sum(axis=1)).all()
    assert inner_product_upper_bound(
        np.array([4.0, 4.0]), 9.0, np.array([0, 5])
    ) == pytest.approx([6, -6], abs=1e-3)


def test_search_on_clustered_data_is_exact_and_visits_few_segments(spark):
    rows = make_clustered_vectors(3000, n_clusters=30)
    df = create_df(spark, rows, VECTOR_SCHEMA)
    original_visit = PivotIndex._visit
    n_visits = []

    def count_visits(index: PivotIndex, visits, k: int):
        n_visits.append(visits.count())
        return original_visit(index, visits, k)

    index = build_pivot_index(df, rows_per_pivot=100, segment_size=40)
    with mock.patch.object(PivotIndex, "_visit", count_visits):
        result = index.search(df.where("vec_id < 60"), k=5)
    assert rows_of(result) == matches_by_brute_force(rows, rows[:60], k=5)
    assert (
        sum(n_visits)
        < 0.1 * 60 * index.points.select("pivot", "segment").distinct().count()
    )


def test_search_handles_edge_case_vectors_ties_and_many_duplicates(spark, either_join):
    rng = np.random.default_rng(3)
    rows = [(n, (rng.normal(size=4) * (1 + n % 7)).tolist()) for n in range(200)]
    rows += [(n, [9.0, 9.0, 0.0, -9.0]) for n in range(300, 400)] + [rows[0]] * 100
    rows += [
        (-1, [0.0] * 4),
        (-2, []),
        (-3, [30.0]),
        (-4, [0.0] * 5 + [1.0]),
        (-5, [-1e-9] * 4),
    ]
    rows += [(2**63 - 1, [4e6 + 0.004, 0.004]), (-(2**63), [4e6 + 0.004, 0.0])]
    invalid = [
        (None, [1.0]),
        (900, None),
        (901, [1.0, None]),
        (902, [math.nan]),
        (903, [1e30]),
    ]
    invalid += [(904, [-math.inf, 0.0])]
    query_rows = (
        rows[150:302] + rows[-7:] + [(950, [4e6 + 0.004] * 2), (951, [1.0] * 9)]
    )

    def make_input_df(rows: list[tuple]):
        return with_conflicting_columns(
            create_df(spark, rows + invalid, VECTOR_SCHEMA), "pivot", "vector", "score"
        )

    index = build_pivot_index(
        make_input_df(rows), rows_per_pivot=50, segment_size=32, max_rows=100
    )
    assert (
        index.points.groupBy("pivot", "segment").count().toPandas()["count"].max() <= 32
    )
    assert rows_of(
        index.search(make_input_df(query_rows), k=7)
    ) == matches_by_brute_force(rows, query_rows, k=7)


@pytest.mark.parametrize(("n_rows", "n_asked"), [(0, 2), (1, 1), (3, 0), (3, 3)])
def test_search_with_fewer_than_k_vectors(spark, n_rows, n_asked):
    rows = make_clustered_vectors(3, n_clusters=3)
    index = build_pivot_index(create_df(spark, rows[:n_rows], VECTOR_SCHEMA))
    result = index.search(create_df(spark, rows[:n_asked], VECTOR_SCHEMA), k=5)
    assert rows_of(result) == matches_by_brute_force(rows[:n_rows], rows[:n_asked], k=5)


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.1")
    expected = run_sql(queries.NEAREST_EMBEDDINGS_SQL, data_dir)
    assert len(expected) > 100
    assert_same_table(queries.nearest_embeddings(spark, data_dir).toArrow(), expected)
