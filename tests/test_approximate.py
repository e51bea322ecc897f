"""Tests that approximate queries stay within their stated error bounds of the exact results."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from halfstar.models.additive import fit_baseline
from halfstar.models.bootstrap import rmse_interval
from halfstar.operators import similar_users as matching
from halfstar.queries.profiles import approx_heavy_keys, approx_similar_users
from halfstar.session import temporary_settings
from halfstar.sources.site import read_ratings
from tests.brute_force import baseline
from tests.support import NO_BROADCAST, data_folder, create_df, rows_of


def compute_audit_residuals(spark, site):
    audit = read_ratings(spark, site, "audit_ratings").toPandas()
    return baseline(read_ratings(spark, site).toPandas(), audit).dropna()


def assert_heavy_hitters(actual, counts: Counter, n_total: int):
    assert {key for key, n in counts.items() if n >= 0.005 * n_total} <= {
        r[:2] for r in actual
    }
    for row in actual:
        assert counts[row[:2]] >= 0.004 * n_total
        assert abs(row[2] - counts[row[:2]]) <= 0.001 * n_total
        assert row[3] == n_total


def find_similar_pairs(user_movies: dict[int, set]) -> set[tuple]:
    active_users = sorted(
        user for user, movies in user_movies.items() if len(movies) >= 20
    )
    pairs = set()
    for a, b in combinations(active_users, 2):
        n_common = len(user_movies[a] & user_movies[b])
        n_union = len(user_movies[a] | user_movies[b])
        if 5 * n_common >= 3 * n_union:
            pairs.add((a, b, n_common, n_common / n_union))
    return pairs


def assert_similar_users(actual: list[tuple], user_movies: dict[int, set]):
    expected = find_similar_pairs(user_movies)
    false_negatives = expected - set(actual)
    assert expected and set(actual) <= expected and len(actual) == len(set(actual))
    assert len(false_negatives) <= math.ceil(0.1 * len(expected))
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


def test_heavy_hitters_are_within_error_bounds(spark, odd_site, train):
    rows = rows_of(train)
    counts = Counter(
        key for row in rows for key in (("user", row[0]), ("movie", row[1]))
    )
    assert_heavy_hitters(rows_of(approx_heavy_keys(spark, odd_site)), counts, len(rows))


def test_bootstrap_depends_on_seed_but_not_partitioning(train, holdout):
    model = fit_baseline(train)
    interval = tuple(rmse_interval(model, holdout).first())
    assert tuple(rmse_interval(model, holdout.repartition(5)).first()) == pytest.approx(
        interval
    )
    assert tuple(rmse_interval(model, holdout, seed=2).first()) != pytest.approx(
        interval
    )


def test_rmse_interval_is_unchanged_with_shuffle_joins(spark, train, holdout):
    model = fit_baseline(train)
    interval = tuple(rmse_interval(model, holdout).first())
    with temporary_settings(spark, NO_BROADCAST):
        assert tuple(rmse_interval(model, holdout).first()) == pytest.approx(interval)


def test_similar_users_on_sample_data(spark):
    site = data_folder("sf0.01")
    user_movies = (
        read_ratings(spark, site)
        .toPandas()
        .groupby("user_id")
        .movie_id.agg(set)
        .to_dict()
    )
    assert_similar_users(rows_of(approx_similar_users(spark, site)), user_movies)


def test_similar_users_with_duplicate_near_duplicate_and_overlapping_sets(
    spark, monkeypatch, either_join
):
    rng = random.Random(1)
    groups = [
        [set(range(25))] * 12,
        [{*range(24), 100 + i} for i in range(50)],
        [{*range(200, 212), *rng.sample(range(300, 900), 9)} for _ in range(150)],
        [set(range(1000, 1020)), set(range(1005, 1025)), set(range(1011, 1031))],
        [set(range(19))] * 2,
        [set(range(3000)), set(range(700, 3700))],
    ]
    user_movies = dict(enumerate(sum(groups, []), start=-5))
    rows = [
        (user, movie, 3.0, 0)
        for user, movies in user_movies.items()
        for movie in movies
    ]
    monkeypatch.setattr(matching, "MEMBERS_PER_SLICE", 5)
    pairs_df = matching.find_similar_users(
        create_df(spark, rows + rows[:500]), max_bucket_size=8
    )
    assert_similar_users(rows_of(pairs_df), user_movies)


def test_comparisons_scale_near_linearly_when_users_share_popular_movies(
    spark, monkeypatch
):
    """Each user has the same 20 movies plus 10 of 400 others; a match needs three of those in common."""
    n_comparisons = []
    depths = []
    original_candidates = matching._candidates
    original_split = matching._split

    def spy_on_candidates(entries_df, threshold):
        n_comparisons.append(entries_df.groupBy().sum("n_hosts").first()[0])
        return original_candidates(entries_df, threshold)

    monkeypatch.setattr(matching, "_candidates", spy_on_candidates)
    monkeypatch.setattr(
        matching,
        "_split",
        lambda *args: depths.append(args[2]) or original_split(*args),
    )
    monkeypatch.setattr(matching, "ENTRY_COST", 0)
    rng = random.Random(2)
    user_movies = {
        user: {*range(20), *rng.sample(range(100, 500), 10)} for user in range(2000)
    }
    ratings_df = create_df(
        spark,
        [(user, movie, 3.0, 0) for user in user_movies for movie in user_movies[user]],
    )
    matching.find_similar_users(ratings_df.where("user_id < 500"), max_bucket_size=8)
    assert_similar_users(
        rows_of(matching.find_similar_users(ratings_df, max_bucket_size=8)), user_movies
    )
    assert max(depths) > 1 and n_comparisons[1] < 8 * n_comparisons[0]


def test_unrelated_users_do_not_affect_similar_pairs(spark):
    """All 600 pairs are exactly at the similarity threshold, so LSH banding misses a few."""
    first_movie_expr = "id div 2 * 100 + id % 2"
    paired_df = spark.range(1200).selectExpr(
        "id", f"explode(sequence({first_movie_expr}, {first_movie_expr} + 3))"
    )
    unrelated_df = spark.range(2000, 112_000).selectExpr("id", "-id")
    without_unrelated, with_unrelated = (
        rows_of(
            matching.find_similar_users(df.toDF("user_id", "movie_id"), min_films=1)
        )
        for df in (paired_df, paired_df.union(unrelated_df))
    )
    assert 540 < len(without_unrelated) < 600 and without_unrelated == with_unrelated
