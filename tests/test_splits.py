from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import count, count_if, spark_partition_id

from halfstar.operators import copies, splits
from halfstar.operators.splits import stratified_holdout
from halfstar.plans.splitting import split_ratings
from halfstar.session import temporary_settings
from halfstar.sources.site import table_path
from tests.support import Stopped, create_df, sort_rows, rows_of, stop_at_commit


def count_holdout_per_stratum(rows: list[tuple]) -> dict[tuple, tuple[int, int]]:
    stratum_sizes = Counter(row[4:6] for row in rows)
    holdout_counts = Counter(row[4:6] for row in rows if row[6])
    return {
        stratum: (holdout_counts[stratum], n) for stratum, n in stratum_sizes.items()
    }


@pytest.fixture(scope="module")
def drawn(train):
    return rows_of(stratified_holdout(train))


def test_holdout_does_not_drop_or_duplicate_rows(train, drawn):
    assert [row[:4] for row in drawn] == rows_of(train)


def test_strata_are_bounded_by_distinct_quartiles(drawn):
    boundaries = np.unique(
        np.quantile([row[2] for row in drawn], [0, 0.25, 0.5, 0.75, 1])
    )
    assert set(count_holdout_per_stratum(drawn)) == set(pairwise(boundaries))
    for _, _, rating, _, low, high, _ in drawn:
        assert low < rating <= high or rating == low == boundaries[0]


def test_holdout_is_ten_percent_of_each_stratum_rounded_up(drawn):
    for n_holdout, n in count_holdout_per_stratum(drawn).values():
        assert n_holdout == math.ceil(n / 10)


def test_duplicate_rows_are_sampled_individually(drawn):
    ((most_common_row, n),) = Counter(row[:4] for row in drawn).most_common(1)
    assert n > len(drawn) / 4
    assert 0.07 < sum(row[6] for row in drawn if row[:4] == most_common_row) / n < 0.13


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(train, drawn):
    assert (
        rows_of(stratified_holdout(train.repartition(7).sortWithinPartitions("rating")))
        == drawn
    )
    assert rows_of(stratified_holdout(train, seed=2)) != drawn


def test_multi_pass_search_finds_same_cutoff(spark, monkeypatch):
    df = spark.range(40_000).selectExpr("id", "1 + id % 9 / 2 AS rating")
    single_pass_rows = rows_of(stratified_holdout(df).where("held_out"))
    monkeypatch.setattr(splits, "MAX_SORTED_ROWS", 0)
    assert rows_of(stratified_holdout(df).where("held_out")) == single_pass_rows


@pytest.mark.parametrize("max_sorted_rows", [10, 1000], ids=["folded", "sorted"])
def test_sample_size_is_exact_when_cutoff_splits_duplicates(
    spark, monkeypatch, max_sorted_rows
):
    monkeypatch.setattr(splits, "MAX_SORTED_ROWS", max_sorted_rows)
    monkeypatch.setattr(copies, "COPIES_PER_CHUNK", 30)
    df = create_df(spark, [(3.0, 12345)] * 100, "rating DOUBLE, ticket INT")
    assert Counter(rows_of(splits.draw(df, "ticket", "rating", share=0.07))) == {
        (3.0, 12345, 3.0, 3.0, True): 7,
        (3.0, 12345, 3.0, 3.0, False): 93,
    }


def test_stratum_boundaries_are_interpolated(spark):
    ratings = [5.0, 3.0, 4.0, 4.0, 2.0, 4.5, 1.0, 0.5]
    df = create_df(spark, [(n, n, rating, n) for n, rating in enumerate(ratings)])
    expected = dict.fromkeys(pairwise([0.5, 1.75, 3.5, 4.125, 5]), (1, 2))
    assert count_holdout_per_stratum(rows_of(stratified_holdout(df))) == expected


def test_null_target_raises_instead_of_dropping_row(spark):
    with pytest.raises(ValueError, match="without a target"):
        stratified_holdout(create_df(spark, [(1, 1, 3.0, 1), (1, 1, None, 1)]))


def test_holdout_only_hot_key_is_distributed_across_tasks(spark, no_broadcast):
    user_id_expr = "if(id % 2 = 0, -1, id) AS user_id"
    holdout_df = spark.range(64_000, numPartitions=32).selectExpr(user_id_expr)
    flagged_df = splits.mark_known(
        holdout_df, spark.range(1000).toDF("user_id"), ["user_id"]
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts_df = flagged_df.groupBy(spark_partition_id()).agg(
            count("*"), count_if("known")
        )
        _, partition_sizes, n_known = zip(*partition_counts_df.collect())
    assert (sum(partition_sizes), sum(n_known)) == (64_000, 500)
    assert max(partition_sizes) < 0.3 * 64_000


def test_interrupted_split_resumes_with_same_assignments(
    spark, odd_site, train, tmp_path
):
    args = (spark, table_path(odd_site, "ratings"), str(tmp_path))
    with stop_at_commit("/test/_commits"), pytest.raises(Stopped):
        split_ratings(*args)
    rows_by_split = {
        name: rows_of(df) for name, df in vars(split_ratings(*args)).items()
    }

    assert len(list(tmp_path.glob("train/part-*"))) == 1
    assert sort_rows(sum(rows_by_split.values(), [])) == rows_of(train)
    users, movies = (
        {row[key_index] for row in rows_by_split["train"]} for key_index in (0, 1)
    )
    assert all(row[0] in users and row[1] in movies for row in rows_by_split["test"])
    assert rows_by_split["dropped"]
    assert not any(
        row[0] in users and row[1] in movies for row in rows_by_split["dropped"]
    )
