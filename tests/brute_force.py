"""Reference implementations in pandas, used to verify the Spark jobs."""

from __future__ import annotations

import pandas as pd


def with_day(df: pd.DataFrame) -> pd.DataFrame:
    """Add `day`, the timestamp rounded to the nearest day since the Unix epoch."""
    return df.assign(day=(df.ts_epoch + 43_200) // 86_400)


def effects(
    train: pd.DataFrame, df: pd.DataFrame, penalties: dict[str, float]
) -> pd.DataFrame:
    """Add `mu`, sequentially fitted `b_<key>` effects and `residual`; unknown effects are NaN."""
    mu = train.rating.mean()
    residuals = train.rating - mu
    df = df.assign(mu=mu, residual=df.rating - mu)
    for key, penalty in penalties.items():
        effect = residuals.groupby(train[key]).sum() / (
            train.groupby(key).size() + penalty
        )
        residuals = residuals - train[key].map(effect)
        row_effects = df[key].map(effect)
        df = df.assign(**{f"b_{key}": row_effects}, residual=df.residual - row_effects)
    return df


def baseline(train: pd.DataFrame, df: pd.DataFrame, penalty: float = 5) -> pd.DataFrame:
    """Add `mu`, `b_movie`, `b_user` and `residual`; unknown effects are NaN."""
    df = effects(train, df, {"movie_id": penalty, "user_id": penalty})
    return df.rename(columns={"b_movie_id": "b_movie", "b_user_id": "b_user"})


def build_residual_matrix(train: pd.DataFrame) -> pd.DataFrame:
    """Return the user-by-movie matrix of mean residuals, with NaN for unrated pairs."""
    return (
        baseline(train, train)
        .groupby(["user_id", "movie_id"])
        .residual.mean()
        .unstack()
    )
