"""Tests for the iterative models against dense linear algebra reference solutions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from halfstar.operators import blocks
from halfstar.queries.effects import joint_penalised_effects
from halfstar.sources.site import read_ratings
from tests.sites import make_edge_case_ratings, write_site
from tests.support import create_df, rows_of

# Two users repeatedly rate only their own two movies, so alternating fits would converge slowly.
DISCONNECTED_RATINGS = [
    (u, m, 5.0 - m % 2, 9) for u in (501, 502) for m in (601, 602) for _ in range(900)
]


def test_joint_effects_match_closed_form_ridge_solution(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 200)
    site = write_site(
        tmp_path, ratings=make_edge_case_ratings(600, seed=8) + DISCONNECTED_RATINGS
    )
    ratings = read_ratings(spark, site).toPandas()
    design = pd.concat(
        {
            "movie": pd.get_dummies(ratings.movie_id),
            "user": pd.get_dummies(ratings.user_id),
        },
        axis=1,
    )
    x = design.to_numpy(float)
    mu = ratings.rating.mean()
    expected_effects = np.linalg.solve(
        x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (ratings.rating - mu)
    )

    actual = (
        joint_penalised_effects(spark, site)
        .toPandas()
        .sort_values(["term", "term_key"])
    )
    assert list(zip(actual.term, actual.term_key)) == list(design.columns)
    assert list(actual.n) == list(design.sum())
    np.testing.assert_allclose(actual.mu, mu)
    np.testing.assert_allclose(
        actual.adjusted_mean, mu + expected_effects, rtol=0, atol=1e-4
    )


def test_matrix_product_replicates_only_cells_of_hot_users(spark, monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 40))
    matrix[20:] *= rng.random((280, 40)) < 0.2
    cells = [(int(u), int(m), matrix[u, m]) for u, m in zip(*matrix.nonzero())]
    cells_df = create_df(spark, cells, "user_id BIGINT, movie_id BIGINT, cell DOUBLE")
    monkeypatch.setattr(blocks, "PRODUCTS_PER_STRIPE", 200)
    user_blocks = blocks.build_user_blocks(cells_df, ["cell"], len(cells))
    actual = rows_of(user_blocks.movie_products())
    replicated_ids = b"".join(
        row.user_ids for row in user_blocks.shared_stripes().collect()
    )
    assert set(np.frombuffer(replicated_ids, np.int64)) == set(range(20))

    products = matrix.T @ matrix
    n_common = (matrix != 0).T.astype(int) @ (matrix != 0)
    expected = [
        (a, b, products[a, b], n_common[a, b]) for a, b in zip(*np.triu_indices(40, 1))
    ]
    np.testing.assert_allclose(actual, expected)
