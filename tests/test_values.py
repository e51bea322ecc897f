"""Test queries on data with many ties and nulls, against pandas and plain Python instead of SQL."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from halfstar.queries import (
    catalogue,
    effects,
    holdouts,
    profiles,
    recommendations,
)
from halfstar.sources.site import RATING_COLUMNS, RATING_TABLES
from tests import brute_force
from tests.sites import DAY, epoch_to_datetime, make_edge_case_tables
from tests.support import sort_rows, rows_of

TABLES = make_edge_case_tables()
COMPLETE_RATINGS = {
    name: [row for row in TABLES[name] if None not in row] for name in RATING_TABLES
}
TRAIN, PROBE, AUDIT = (
    brute_force.with_day(pd.DataFrame(rows, columns=RATING_COLUMNS))
    for rows in COMPLETE_RATINGS.values()
)
MOVIES_BY_ID = {movie_id: entry for movie_id, *entry in TABLES["movies"]}
KEYS = ["movie_id", "user_id", "day"]


@pytest.fixture
def check(spark, odd_site):
    def assert_query_result(query, expected) -> None:
        expected = [pytest.approx(tuple(row), abs=1e-9) for row in sort_rows(expected)]
        assert expected and rows_of(query(spark, odd_site)) == expected

    return assert_query_result


def fit_effects(pdf: pd.DataFrame, *penalties: float) -> pd.DataFrame:
    return brute_force.effects(TRAIN, pdf, dict(zip(KEYS, penalties)))


def rmse(errors: pd.Series) -> float:
    return (errors**2).mean() ** 0.5


def tune_penalties() -> list[float]:
    test = PROBE[fit_effects(PROBE, 0, 0).residual.notna()]
    grid = np.arange(41) / 4
    return [
        min(grid, key=lambda lam: rmse(fit_effects(test, *[lam] * n).residual))
        for n in (1, 2, 3)
    ]


def genres_of(film: int) -> list[str]:
    raw_genres = MOVIES_BY_ID.get(film, (None, None))[1] or ""
    return sorted({name.strip() for name in raw_genres.lower().split("|")} - {""})


def test_rows_not_in_training_use_null_safe_equality(check):
    expected = [row for row in TABLES["probe_ratings"] if row not in TABLES["ratings"]]
    assert (None,) * 4 not in expected and any(None in row for row in expected)
    check(holdouts.holdout_rows_not_in_training, expected)


def test_cold_start_rows_are_moved_to_training(check):
    users = set(TRAIN.user_id)
    movies = set(TRAIN.movie_id)
    expected = [(*row, "dev", False) for row in COMPLETE_RATINGS["ratings"]] + [
        (
            (*row, "validation", False)
            if row[0] in users and row[1] in movies
            else (*row, "dev", True)
        )
        for row in COMPLETE_RATINGS["audit_ratings"]
    ]
    check(holdouts.holdout_return_cold, expected)


def test_week_month_and_year_effects(check):
    is_period_start = {
        "week": lambda day: day.isoweekday() == 7,
        "month": lambda day: day.day == 1,
        "year": lambda day: day.day == day.month == 1,
    }

    def round_to_period(unit: str, seconds: int) -> date:
        days = (
            epoch_to_datetime(seconds // DAY * DAY) + timedelta(n)
            for n in range(200, -200, -1)
        )
        return min(
            filter(is_period_start[unit], days),
            key=lambda day: abs(day - epoch_to_datetime(seconds)),
        ).date()

    pdf, expected = fit_effects(TRAIN, 0, 0, 0), []
    for unit in is_period_start:
        residuals_by_period = pdf.residual.groupby(
            [round_to_period(unit, seconds) for seconds in pdf.ts_epoch]
        )
        expected += [
            (unit, period, len(group), group.mean())
            for period, group in residuals_by_period
        ]
    check(effects.week_month_year_effects, expected)


def test_weekday_and_season_effects(check):
    pdf = fit_effects(TRAIN, 0, 0)
    timestamps = [epoch_to_datetime(seconds) for seconds in pdf.ts_epoch]
    date_parts = {
        "weekday": [t.isoweekday() % 7 + 1 for t in timestamps],
        "month": [t.month for t in timestamps],
    }
    expected = [
        (unit, value, len(group), group.mean(), group.sem())
        for unit in date_parts
        for value, group in pdf.residual.groupby(date_parts[unit])
    ]
    check(effects.weekday_and_season_effects, expected)


@pytest.mark.parametrize("is_tuned", [False, True])
def test_best_and_worst_movies_break_ties_by_id(check, is_tuned):
    effects_by_movie = (
        fit_effects(TRAIN, tune_penalties()[0] * is_tuned)
        .groupby("movie_id")
        .b_movie_id
    )
    movie_rows = [
        (movie_id, MOVIES_BY_ID.get(movie_id, [None])[0], group.iloc[0], len(group))
        for movie_id, group in effects_by_movie
    ]
    expected = [
        (side, rank, *row)
        for side, sign in {"best": -1, "worst": 1}.items()
        for rank, row in enumerate(
            sorted(movie_rows, key=lambda row: sign * round(row[2], 9))[:10], 1
        )
    ]
    assert len({round(row[4], 9) for row in expected}) < 20
    queries = (
        recommendations.best_worst_films,
        recommendations.best_worst_site_films_regularised,
    )
    check(queries[is_tuned], expected)


def test_event_value_effects(check):
    valid_rows = [
        row[1:] for row in TABLES["events"] if None not in row and np.isfinite(row[-1])
    ]
    dated_rows = [
        (str(datetime.date(timestamp + timedelta(hours=12))), *rest)
        for timestamp, *rest in valid_rows
    ]
    pdf = pd.DataFrame(dated_rows, columns=["day", "user", "event_type", "rating"])
    pdf = brute_force.effects(pdf, pdf, dict.fromkeys(["event_type", "user", "day"], 5))
    expected = [
        (term, str(key), group.iloc[0], len(group))
        for term in ("event_type", "user", "day")
        for key, group in pdf.groupby(term)[f"b_{term}"]
    ]
    check(
        effects.event_value_effects,
        [*expected, ("mean", "all", pdf.rating.mean(), len(pdf))],
    )


def test_genre_effects(check):
    exploded_pdf = TRAIN.assign(genre=TRAIN.movie_id.map(genres_of)).explode("genre")
    expected = [
        (
            genre,
            group.movie_id.nunique(),
            len(group),
            group.rating.mean() - TRAIN.rating.mean(),
        )
        for genre, group in exploded_pdf.groupby("genre")
    ]
    check(catalogue.genre_effects, expected)


def test_catalogue_models(check):
    def extract_release_year(movie_id: int) -> str:
        return "".join(
            re.findall(r"\((\d{4})\) *$", MOVIES_BY_ID.get(movie_id, [None])[0] or "")
        )

    train, test = (
        pdf.assign(
            genres=pdf.movie_id.map(genres_of).map(str),
            year=pdf.movie_id.map(extract_release_year),
        )
        for pdf in (TRAIN, PROBE[fit_effects(PROBE, 0, 0).residual.notna()])
    )
    leading_terms = {"baseline": [], "genres": ["genres"], "release_year": ["year"]}
    errors = {
        method: brute_force.effects(
            train, test, dict.fromkeys([*terms, *KEYS[:2]], 5)
        ).residual
        for method, terms in leading_terms.items()
    }
    expected = [
        (n, method, rmse(errors[method]), len(test))
        for n, method in enumerate(errors, 1)
    ]
    check(catalogue.compare_catalogue_models, expected)


def test_edits_are_applied_in_timestamp_then_edit_id_order(check):
    entries = {movie_id: (*entry, None) for movie_id, entry in MOVIES_BY_ID.items()}
    edits = sorted(TABLES["movie_edits"], key=lambda edit: (edit[5], edit[0]))
    for edit_id, movie_id, *entry, removed, _ in edits:
        entries[movie_id] = None if removed else (*entry, edit_id)
    check(
        catalogue.apply_movie_edits,
        [(movie_id, *entry) for movie_id, entry in entries.items() if entry],
    )


def test_rating_quality(check):
    n_rows = len(TABLES["ratings"])
    rows = COMPLETE_RATINGS["ratings"]
    n_distinct = len(set(rows))
    n_pairs = len({row[:2] for row in rows})
    anomaly_counts = sum(row[3] <= 0 for row in rows), sum(
        row[1] not in MOVIES_BY_ID for row in rows
    )
    expected = (
        n_rows,
        n_rows - len(rows),
        len(rows) - n_distinct,
        n_distinct - n_pairs,
        *anomaly_counts,
    )
    check(profiles.rating_quality, [expected])
