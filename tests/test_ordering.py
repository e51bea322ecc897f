from __future__ import annotations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc

from halfstar.operators.ordering import exact_quantiles, top_with_ties, with_rank
from halfstar.operators.timeline import with_prior_totals
from tests.support import create_df, sort_rows, rows_of

QUANTILE_LEVELS = [0, 0.1, 0.25, 0.5, 0.75, 1]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_subnormal=False), min_size=1, max_size=40))
@example([3 + step * 1e-13 for step in range(30)] + [0.5, 5.0])
def test_exact_quantiles_match_numpy(spark, values):
    df = create_df(spark, [(value,) for value in [*values, None]], "value DOUBLE")
    actual = exact_quantiles(df, "value", QUANTILE_LEVELS, usual_range=(0.5, 5))
    scale = max(map(abs, values))
    assert actual == pytest.approx(
        np.quantile(values, QUANTILE_LEVELS), rel=0, abs=1e-15 * scale
    )


def test_exact_quantiles_are_empty_for_empty_input(spark):
    assert (
        exact_quantiles(
            create_df(spark, [], "value DOUBLE"), "value", QUANTILE_LEVELS, (0, 1)
        )
        == []
    )


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(600).selectExpr("id % 2 AS side", "id * 7 % 11 AS score", "id")
    ranked = with_rank(df.repartition(5), ["side"], [desc("score"), "id"]).toPandas()
    for _, group in ranked.groupby("side"):
        ordered = group.sort_values(["score", "id"], ascending=[False, True])
        assert list(ordered["rank"]) == list(range(1, 301))


def test_top_with_ties_keeps_ties_at_cutoff(spark):
    df = create_df(spark, [(n,) for n in (9, 8, 7, 6, 5, 5, 4)], "n INT")
    assert [n for (n,) in rows_of(top_with_ties(df, "n", 5))] == [5, 5, 6, 7, 8, 9]


def test_prior_totals_cover_strictly_earlier_rows_with_skewed_timestamps(spark):
    sparse_rows = [(n % 3, n % 5, n * 100_003 - 2_000_000) for n in range(200)]
    burst_rows = [(n % 2, n % 7, 500 + n % 4) for n in range(200)]
    rows = sparse_rows + sparse_rows[:20] + burst_rows

    def build_expected_row(key, value, timestamp):
        prior_rows = [row for row in rows if row[2] < timestamp]
        key_values = [row[1] for row in prior_rows if row[0] == key]
        return (
            key,
            value,
            timestamp,
            len(key_values),
            sum(key_values),
            len(prior_rows),
            sum(row[1] for row in prior_rows),
        )

    df = create_df(spark, rows, "key INT, value INT, ts_epoch BIGINT")
    expected = sort_rows(build_expected_row(*row) for row in rows)
    assert rows_of(with_prior_totals(df, "key", "value")) == expected
