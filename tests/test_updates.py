"""Test updates with duplicate, overlapping, out-of-order and interrupted feed batches."""

from __future__ import annotations

import pytest

from halfstar.models.summaries import get_effect_table
from halfstar.operators.feed import split_by_arrival_time
from halfstar.plans.updates import CurrentRatings, MovieTotals, merge_feed
from halfstar.queries.updates import (
    MERGE_RATING_FEED_SQL,
    REFRESH_EFFECTS_FROM_FEED_SQL,
)
from halfstar.sources.site import FEED_SCHEMA, read_table
from tests.sites import make_growing_feed, epoch_to_datetime, write_rows
from tests.support import (
    Stopped,
    assert_same_table,
    create_df,
    sort_rows,
    get_executed_plan,
    rows_of,
    count_rows_read,
    run_sql,
    stop_at_commit,
)


def create_events_df(spark, *events):
    """Build a feed from `(event_id, user, movie, rating, time)`; a null rating is a withdrawal."""
    return create_df(
        spark, [(*e, e[3] is None, epoch_to_datetime(0)) for e in events], FEED_SCHEMA
    )


@pytest.fixture(scope="module")
def batches(spark, odd_site):
    feed_df = read_table(spark, odd_site, "rating_feed")
    return [
        feed_df.where(predicate)
        for predicate in ("event_id >= 90", "event_id < 50", "event_id < 120")
    ]


def test_arrival_batches_contain_each_event_exactly_once(spark, odd_site):
    feed_df = read_table(spark, odd_site, "rating_feed")
    assert sort_rows(
        sum(map(rows_of, split_by_arrival_time(feed_df, 4)), [])
    ) == rows_of(feed_df)


def test_late_events_do_not_overwrite_newer_ratings_or_withdrawals(spark, tmp_path):
    history_df = create_df(
        spark, [(1, 1, 2.0, 10), (1, 1, 3.0, 10), (1, 2, 3.0, 10), (1, 3, 5.0, 10)]
    )
    newer_df = create_events_df(
        spark, (5, 1, 2, None, 30), (6, 1, 3, 1.0, 10), (7, 1, 4, 4.0, 30)
    )
    late_df = create_events_df(spark, (8, 1, 2, 5.0, 20), (9, 1, 4, 0.5, 20))
    current_df = merge_feed(history_df, [newer_df, late_df], str(tmp_path))
    assert rows_of(current_df) == [
        (1, 1, 3.0, 10, None),
        (1, 3, 1.0, 10, 6),
        (1, 4, 4.0, 30, 7),
    ]


def test_interrupted_merge_keeps_table_readable_and_completes_on_restart(
    spark, odd_site, train, batches, tmp_path
):
    rows_after_first_batch = rows_of(merge_feed(train, batches[:1], str(tmp_path)))
    with stop_at_commit("_commits"), pytest.raises(Stopped):
        merge_feed(train, batches[1:], str(tmp_path))
    assert (
        rows_of(CurrentRatings(spark, str(tmp_path)).read()) == rows_after_first_batch
    )

    current_df = merge_feed(train, batches, str(tmp_path))
    assert_same_table(current_df.toArrow(), run_sql(MERGE_RATING_FEED_SQL, odd_site))


@pytest.mark.parametrize("step", ["/ledger/", "/totals/"])
def test_totals_match_full_refit_after_interruption_at_either_step(
    spark, odd_site, train, batches, tmp_path, step
):
    totals = MovieTotals(spark, str(tmp_path))
    totals.start_from(train)
    with stop_at_commit(step), pytest.raises(Stopped):
        totals.update(batches[0])

    restarted = MovieTotals(spark, str(tmp_path))
    for batch_df in batches:
        restarted.update(batch_df)
    effects_df = get_effect_table(restarted.model(), "movie").toDF(
        "movie_id", "n_after", "b_after"
    )
    expected = run_sql(REFRESH_EFFECTS_FROM_FEED_SQL, odd_site).select(
        effects_df.columns
    )
    assert_same_table(effects_df.toArrow(), expected)


def test_read_after_merge_does_not_shuffle_history(
    train, batches, tmp_path, no_broadcast
):
    assert "Exchange" not in get_executed_plan(
        merge_feed(train, batches[:1], str(tmp_path))
    )


def test_rows_read_per_update_do_not_grow_with_ledger_size(spark, train, tmp_path):
    totals = MovieTotals(spark, str(tmp_path / "totals"))
    rows_read = []
    totals.start_from(train)
    for file_index, events in enumerate(make_growing_feed()):
        write_rows(tmp_path / f"{file_index}.parquet", FEED_SCHEMA, events)
        batch_df = spark.read.parquet(str(tmp_path / f"{file_index}.parquet"))
        rows_read.append(count_rows_read(spark, lambda: totals.update(batch_df)))
    assert 0 < rows_read[3] < 1.2 * rows_read[1]
