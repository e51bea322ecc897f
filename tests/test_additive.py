"""Tests for the additive model and its tuning, using eleven rows with known exact results."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import SparkRuntimeException

from halfstar.functions.periods import with_day
from halfstar.models.additive import DAY, MOVIE, USER, Term, fit_effects
from halfstar.models.evaluation import compare_models, validate
from halfstar.models.grid import fit_grid, mark_best
from halfstar.models.store import IncompleteModelError, load_model, save_model
from halfstar.models.summaries import get_effect_table
from tests.support import Stopped, create_df, rows_of, stop_at_commit

TERMS = [MOVIE, USER, DAY]

# The third and fourth rows are one second apart, on either side of noon.
TRAIN = [
    (1, 10, 5.0, 1231117200),
    (1, 20, 3.0, 1231120800),
    (1, 30, 4.0, 1231156800),
    (2, 10, 4.0, 1231156799),
    (2, 20, 2.0, 1231203600),
    (3, 10, 4.5, 1231207200),
    (3, 20, 1.0, 1231124400),
    (4, 40, 0.5, 1231210800),
]
TEST = [(2, 30, 3.5, 1231128000), (3, 30, 3.0, 1231214400), (4, 10, 4.0, 1231131600)]
UNSEEN_DAY_RATING = (1, 10, 4.0, 1231545600)

# Maps penalties to (effects of the last term in key order, test RMSE).
EXPECTED_RESULTS = {
    (0,): ([3 / 2, -1, 1, -5 / 2], 0.707107),
    (0, 0): ([1 / 2, -1 / 4, -1 / 2, 0], 0.433013),
    (0, 0, 0): ([-1 / 16, 1 / 16], 0.425429),
    (1,): ([9 / 8, -3 / 4, 1 / 2, -5 / 4], 0.297560),
    (1, 1): ([17 / 32, -1 / 8, -7 / 24, -5 / 8], 0.320951),
    (1, 1, 1): ([-19 / 240, -11 / 480], 0.370359),
    (1, 2, 3): ([-23 / 560, -11 / 240], 0.247866),
    (3, 3, 3): ([-2 / 105, -299 / 3360], 0.464133),
}


def create_df_with_day(spark, rows):
    return with_day(create_df(spark, rows))


def assert_expected_results(spark, model, penalties):
    expected_effects, expected_rmse = EXPECTED_RESULTS[penalties]
    assert (model.mean, model.n_rows) == (3, 8)
    assert tuple(term.penalty for term in model.terms) == penalties
    effect_rows = rows_of(get_effect_table(model, model.terms[-1].name))
    assert [row[-1] for row in effect_rows] == pytest.approx(
        expected_effects, abs=1e-12
    )
    assert validate(
        model, create_df_with_day(spark, TEST)
    ).first().rmse == pytest.approx(expected_rmse, abs=1e-6)


@pytest.fixture(scope="module")
def grid_fit(spark):
    return fit_grid(create_df_with_day(spark, TRAIN), TERMS, [1, 0, 2])


@pytest.mark.parametrize("penalties", EXPECTED_RESULTS, ids=str)
def test_effects_are_fitted_in_one_forward_pass(spark, penalties):
    model = fit_effects(
        create_df_with_day(spark, TRAIN), list(map(Term.penalised, TERMS, penalties))
    )
    assert_expected_results(spark, model, penalties)


@pytest.mark.parametrize("penalties", EXPECTED_RESULTS, ids=str)
def test_grid_fit_matches_direct_fit_on_and_off_grid(spark, grid_fit, penalties):
    assert_expected_results(spark, grid_fit.model(penalties), penalties)


def test_fits_mean_only_model_without_terms(spark):
    result = validate(
        fit_effects(create_df_with_day(spark, TRAIN), []),
        create_df_with_day(spark, TEST),
    ).first()
    assert (result.rmse, result.meets_goal) == (pytest.approx(0.645497, abs=1e-6), True)


@pytest.mark.parametrize(
    ("rule", "expected"), [("null", [None]), ("drop", []), ("zero", [5.0])]
)
def test_predict_applies_unseen_key_rule(spark, grid_fit, rule, expected):
    predictions_df = grid_fit.model([0, 0, 0]).predict(
        create_df_with_day(spark, [UNSEEN_DAY_RATING]), rule
    )
    assert [row.prediction for row in predictions_df.collect()] == expected


def test_unscored_row_makes_only_strict_rmse_null(spark, grid_fit):
    models = grid_fit.model([0, 0, 0]).nested()
    *_, user_row, day_row = rows_of(
        compare_models(models, create_df_with_day(spark, [*TEST, UNSEEN_DAY_RATING]))
    )
    assert user_row[2] == user_row[3]
    assert day_row == (4, "day", pytest.approx(0.425429, abs=1e-6), None, 3, 1)


def test_unseen_day_is_scored_in_curves_without_day_term(spark, grid_fit):
    curves_df = grid_fit.curves(
        create_df_with_day(spark, [*TEST, UNSEEN_DAY_RATING]), required=2, scored=TERMS
    )
    scored_counts = {(row.term, row.n_scored) for row in curves_df.collect()}
    assert scored_counts == {("movie", 4), ("user", 4), ("day", 3)}


def test_mark_best_skips_nulls_and_breaks_ties_by_smallest_penalty(spark):
    points = [(0.0, None), (1.0, 2.0), (2.0, 1 + 5e-13), (3.0, 1.0)]
    marked_df = mark_best(create_df(spark, points, "lam DOUBLE, rmse DOUBLE"), ["lam"])
    assert [row[2] for row in rows_of(marked_df)] == [False, False, True, False]


def test_rejects_invalid_arguments(spark, grid_fit):
    with pytest.raises(ValueError, match="negative"):
        MOVIE.penalised(-1)
    with pytest.raises(ValueError, match="grid"):
        fit_grid(create_df_with_day(spark, TRAIN), TERMS, [])
    with pytest.raises(ValueError, match="on_unseen"):
        grid_fit.model([0]).predict(create_df_with_day(spark, TEST), "guess")


@pytest.mark.parametrize("fit", [fit_effects, fit_grid])
@pytest.mark.parametrize("incomplete", [(1, 10, None, 0), (None, 10, 3.0, 0)], ids=str)
def test_rejects_nulls_in_training_data(spark, fit, incomplete):
    with pytest.raises(SparkRuntimeException, match="must not be null"):
        fit(create_df_with_day(spark, [*TRAIN, incomplete]), TERMS)


def test_interrupted_save_preserves_previous_model(spark, grid_fit, tmp_path):
    save_model(spark, grid_fit.model([1, 2, 3]), str(tmp_path))
    with stop_at_commit("_commits"), pytest.raises(Stopped):
        save_model(spark, grid_fit.model([0]), str(tmp_path))
    assert_expected_results(spark, load_model(spark, str(tmp_path)), (1, 2, 3))


def test_model_directory_is_relocatable(spark, grid_fit, tmp_path):
    save_model(spark, grid_fit.model([1, 1]), str(tmp_path / "here"))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    model = load_model(spark, str(tmp_path / "there"))
    assert all(
        "/there/" in f
        for effect in model.effects
        for f in effect.table.rows.inputFiles()
    )
    assert_expected_results(spark, model, (1, 1))


@pytest.mark.parametrize("lost", ["_commits", "b_user", "*.parquet"])
def test_load_rejects_incomplete_model(spark, grid_fit, tmp_path, lost):
    save_model(spark, grid_fit.model([1, 1]), str(tmp_path / "whole"))
    shutil.copytree(
        tmp_path / "whole", tmp_path / "part", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(IncompleteModelError):
        load_model(spark, str(tmp_path / "part"))
