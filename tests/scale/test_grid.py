from __future__ import annotations

from halfstar.models.additive import MOVIE, USER
from halfstar.models.grid import PENALTY_GRID, fit_grid
from halfstar.operators.lookup import BROADCAST_SETTING
from halfstar.session import temporary_settings
from tests.scale.ratings import measure_shuffle_and_output_bytes, make_skewed_ratings
from tests.support import NO_BROADCAST, assert_same_table


def test_high_cardinality_user_totals_are_not_written_or_shuffled(spark):
    n_users, curves = 10_000, []
    train = make_skewed_ratings(spark, 30_000, n_users)
    test = make_skewed_ratings(spark, 3000, 2 * n_users, 1)

    def tune() -> None:
        curves.append(fit_grid(train, [MOVIE, USER]).curves(test, 2, [USER]).toArrow())

    with temporary_settings(spark, NO_BROADCAST | {BROADCAST_SETTING: "100000"}):
        assert (
            measure_shuffle_and_output_bytes(spark, tune)
            < n_users * len(PENALTY_GRID) * 8 / 2
        )
    tune()
    assert_same_table(*curves)
