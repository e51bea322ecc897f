from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import count, input_file_name

from halfstar.functions.periods import with_periods
from halfstar.models.additive import MOVIE, USER, Term, fit_effects
from halfstar.models.grid import fit_grid
from halfstar.operators.buckets import Buckets
from halfstar.operators.lookup import BROADCAST_SETTING, Lookup
from halfstar.session import temporary_settings
from tests.scale.ratings import make_skewed_ratings, count_shuffled_rows
from tests.support import NO_BROADCAST, assert_same_table, sort_rows, rows_of

YEAR = Term("year", ("year",))
MONTH = Term("month", ("month",))

# The movie and period tables fit under this broadcast threshold, but the user tables do not.
LOW_BROADCAST_LIMIT = NO_BROADCAST | {BROADCAST_SETTING: "50000"}


def counted(rows, keys):
    return rows.groupBy(*keys).agg(count("*").alias("n"))


def test_tuning_and_final_fit_shuffle_ratings_once(spark):
    n_rows = 100_000
    train = with_periods(make_skewed_ratings(spark, n_rows, 3000))
    test = with_periods(make_skewed_ratings(spark, 3000, 6000, 1))

    def tune_and_fit() -> None:
        fit = fit_grid(train, [MOVIE, USER, YEAR])
        fit.curves(test, 2, fit.terms).collect()
        fit.model([1, 2, 3])

    with temporary_settings(spark, LOW_BROADCAST_LIMIT):
        assert count_shuffled_rows(spark, tune_and_fit) < 1.5 * n_rows


@pytest.mark.parametrize(
    "settings", [LOW_BROADCAST_LIMIT, NO_BROADCAST], ids=["users", "all"]
)
def test_bucketed_fit_matches_unbucketed_fit(spark, settings):
    train = with_periods(make_skewed_ratings(spark, 4000, 3000))
    penalties = [1, 2, 3, 4]
    with temporary_settings(spark, settings):
        fit = fit_grid(train, [MOVIE, USER, YEAR], [0, 1, 2]).extended(MONTH)
        model = fit.model(penalties)
    assert fit.buckets.counts.keys == USER.keys
    reference_model = fit_effects(
        train, list(map(Term.penalised, fit.terms, penalties))
    )
    for actual, expected in zip(model.effects, reference_model.effects, strict=True):
        assert_same_table(actual.table.rows.toArrow(), expected.table.rows.toArrow())


def test_hot_keys_are_split_across_buckets_with_correct_totals(spark):
    ids = spark.range(6400, numPartitions=32)
    skewed_df = ids.selectExpr("if(id % 2 = 0, 0, id % 1000) AS key")
    unbucketed_df = ids.selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS key"
    )
    buckets = Buckets.store(
        skewed_df, Lookup.store(counted(skewed_df, ["key"]), ["key"]), 8
    )
    assert not spark.catalog.listTables(pattern="halfstar*")
    rows_per_file = Counter(rows_of(buckets.rows.select(input_file_name())))
    assert max(rows_per_file.values()) < 0.3 * 6400
    key_counts = Counter(rows_of(skewed_df))
    for facts in (buckets.rows, unbucketed_df):
        expected = [(*key, key_counts.get(key)) for key in rows_of(facts.select("key"))]
        assert rows_of(buckets.join_totals(facts, facts, counted)) == sort_rows(
            expected
        )
