"""Tests for the model evaluation and correction queries against pandas reference fits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from halfstar.queries import recommendations
from halfstar.sources.site import read_ratings
from tests.brute_force import build_residual_matrix
from tests.sites import DAY
from tests.support import sort_rows, rows_of

KEYS = ["movie_id", "user_id", "day"]


def effects(
    train: pd.DataFrame, holdout: pd.DataFrame, penalties: list[float]
) -> pd.DataFrame:
    """Return the mean and the effects of the leading `KEYS` for each holdout row, NaN if unseen."""
    components = pd.DataFrame({"mu": train.rating.mean()}, holdout.index)
    residuals = train.rating
    residuals = residuals - residuals.mean()
    for key, penalty in zip(KEYS, penalties):
        grouped = residuals.groupby(train[key])
        effect = grouped.sum() / (grouped.size() + penalty)
        components[key], residuals = holdout[key].map(effect), residuals - train[
            key
        ].map(effect)
    return components


def compute_residuals(
    train: pd.DataFrame, holdout: pd.DataFrame, penalties: list[float]
) -> pd.Series:
    return (
        holdout.rating - effects(train, holdout, penalties).sum(axis=1, skipna=False)
    ).dropna()


def rmse(errors: pd.Series) -> float:
    return np.sqrt((errors**2).mean())


def assert_rows(result_df, expected) -> None:
    assert expected and rows_of(result_df) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


@pytest.fixture(scope="module")
def tables(spark, odd_site):
    """Load the training, probe and audit ratings into pandas and add a nearest-day column."""
    dfs = (
        read_ratings(spark, odd_site, f"{prefix}ratings")
        for prefix in ("", "probe_", "audit_")
    )
    return [df.toPandas().eval(f"day = (ts_epoch + {DAY // 2}) // {DAY}") for df in dfs]


@pytest.fixture(scope="module")
def neighbours(tables):
    """Return up to ten `(neighbour, similarity, n_common)` per movie, by dense cosine similarity."""
    residuals = build_residual_matrix(tables[0])
    unit_vectors = residuals.fillna(0) / np.sqrt((residuals**2).sum())
    rated = residuals.notna().astype(int)
    similarities = unit_vectors.T @ unit_vectors
    n_common = rated.T @ rated
    return {
        movie: sorted(
            (
                (other, similarity, n_common[movie][other])
                for other, similarity in similarities[movie].items()
                if other != movie
                and round(similarity, 9) > 0
                and n_common[movie][other] >= 5
            ),
            key=lambda neighbour: (-round(neighbour[1], 9), neighbour[0]),
        )[:10]
        for movie in residuals.columns
    }


def test_ranking_metrics_are_averaged_over_users(spark, odd_site, tables):
    train, probe, _ = tables
    seen = train.groupby("user_id").movie_id.agg(set).to_dict()
    highly_rated = (
        probe[probe.rating >= 4].groupby("user_id").movie_id.agg(set).to_dict()
    )
    relevant_by_user = {
        user: unseen
        for user in seen
        if (unseen := highly_rated.get(user, set()) - seen[user])
    }
    by_movie = (train.rating - train.rating.mean()).groupby(train.movie_id)
    expected = []
    rankers = {"raw": by_movie.mean(), "shrunk": by_movie.sum() / (by_movie.size() + 5)}
    for name, scores in (rankers | {"popular": by_movie.size()}).items():
        ranking, metrics = (
            sorted(scores.index, key=lambda m: (-round(scores[m], 9), m)),
            [],
        )
        for user, relevant in relevant_by_user.items():
            recommended = [movie for movie in ranking if movie not in seen[user]][:10]
            hits = [
                rank
                for rank, movie in enumerate(recommended, start=1)
                if movie in relevant
            ]
            metrics.append(
                (
                    len(hits) / 10,
                    len(hits) / len(relevant),
                    1 / min(hits, default=np.inf),
                )
            )
        expected.append((name, len(relevant_by_user), *np.mean(metrics, axis=0)))
    assert_rows(recommendations.evaluate_recommendations(spark, odd_site), expected)
