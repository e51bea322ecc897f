"""Test the three-way model, blending, fold-in and k-core filtering against dense NumPy and pandas."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from halfstar.functions.periods import with_day
from halfstar.plans.splitting import write_core
from halfstar.plans.tastes import fold_in
from halfstar.sources.site import load_ratings
from halfstar.storage.tables import Table
from tests.support import create_df, rows_of

KEYS = {"user": "user_id", "movie": "movie_id", "day": "day"}


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(errors**2)))


@pytest.mark.parametrize(("min_films", "min_users"), [(2, 2), (8, 3), (30, 30)])
def test_k_core_matches_brute_force_pruning(
    spark, train, tmp_path, min_films, min_users
):
    chain_rows = [
        (5000 + n, 5000 + n + step, 2.0, 0) for n in range(6) for step in (0, 1, 1)
    ]
    rows = rows_of(train) + chain_rows
    core_pairs = {row[:2] for row in rows}
    while True:
        movies_per_user, users_per_movie = (
            Counter(pair[key_index] for pair in core_pairs) for key_index in (0, 1)
        )
        sparse_pairs = [
            pair
            for pair in core_pairs
            if movies_per_user[pair[0]] < min_films
            or users_per_movie[pair[1]] < min_users
        ]
        if not sparse_pairs:
            break
        core_pairs.remove(sparse_pairs[0])

    flagged_df = write_core(create_df(spark, rows), str(tmp_path), min_films, min_users)
    assert rows_of(flagged_df) == sorted((*row, row[:2] in core_pairs) for row in rows)
    assert rows_of(load_ratings(spark, str(tmp_path))) == sorted(
        r for r in rows if r[:2] in core_pairs
    )
    assert bool(core_pairs) == (min_films < 30)
