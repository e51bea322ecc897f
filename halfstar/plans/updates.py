"""Incrementally update stored results from batches of the rating feed."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from halfstar.models.additive import (
    DEFAULT_PENALTY,
    MOVIE,
    AdditiveModel,
    aggregate_by_key,
    model_from_totals,
)
from halfstar.models.summaries import get_effect_table
from halfstar.operators.feed import (
    VERSION_ORDER,
    filter_new_ratings,
    versions_from_feed,
    versions_from_history,
)
from halfstar.operators.lookup import Lookup
from halfstar.operators.merge import MergeTable
from halfstar.sources.site import USER_MOVIE_KEY
from halfstar.storage.files import join_path
from halfstar.storage.periods import append_by_period, read_periods
from halfstar.storage.tables import CommitLog, Table


class CurrentRatings:
    """The latest rating for each user and movie.

    Withdrawn ratings are kept as tombstones, so a late-arriving older event cannot restore a
    deleted rating.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = MergeTable(spark, path, USER_MOVIE_KEY, VERSION_ORDER)

    def start_from(self, history: DataFrame) -> None:
        """Initialise the table with the latest ratings in `history`, unless it already exists."""
        if not self.versions.table.exists():
            self.versions.merge(versions_from_history(history))

    def merge(self, events: DataFrame) -> None:
        """Apply a feed batch's upserts and deletes. Replayed and overlapping batches are safe."""
        self.versions.merge(versions_from_feed(events))

    def read(self) -> DataFrame:
        """Return `(user_id, movie_id, rating, ts_epoch, event_id)`; history rows have a null `event_id`."""
        return self.versions.read().where("NOT withdrawn").drop("withdrawn")


class MovieTotals:
    """Per-movie rating counts and sums, used to derive the global mean and the movie effects.

    Processed events are stored in `ledger`, partitioned by arrival day. Duplicates of an event share
    that day, so an update reads only its own batch's partitions. It logs those days, appends the new
    events with its update ID, then adds all events with that ID to `totals`. If it is interrupted,
    the next update gets the same ID and so recovers the interrupted update's days and events.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._history = Table(spark, join_path(path, "history"))
        self._ledger = join_path(path, "ledger")
        self._begun = CommitLog(spark, self._ledger)
        self._totals = Table(spark, join_path(path, "totals"))

    def start_from(self, history: DataFrame) -> None:
        """Save the historical totals, unless they already exist. `history` is never read again."""
        if not self._history.exists():
            self._history.replace(aggregate_by_key(history, MOVIE.keys, "rating"))

    def update(self, events: DataFrame) -> None:
        """Add the batch's new ratings, counting each event once. Withdrawals are not subtracted."""
        latest_totals = self._latest()
        last_attempt = self._begun.latest() or {}
        update_id = latest_totals.notes().get("update", 0) + 1
        day = unix_date(col("received_at").cast("date")).alias("day")
        incoming = filter_new_ratings(events).select(
            "event_id", "movie_id", "rating", day
        )
        days = {row.day for row in incoming.select("day").distinct().collect()}
        days.update(
            last_attempt["days"] if last_attempt.get("update") == update_id else []
        )
        self._begun.commit({"update": update_id, "days": sorted(days)})

        entries = incoming.distinct().withColumn(
            "update", lit(update_id).cast("bigint")
        )
        read_partitions = partial(
            read_periods, events.sparkSession, self._ledger, days, entries.schema
        )
        append_by_period(
            entries.join(read_partitions(), "event_id", "anti"),
            col("day"),
            self._ledger,
        )

        increments = aggregate_by_key(
            read_partitions().where(col("update") == update_id), MOVIE.keys, "rating"
        )
        combined = latest_totals.read().unionByName(increments)
        totals = combined.groupBy("movie_id").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        self._totals.replace(totals, update=update_id)

    def model(self, penalty: float = DEFAULT_PENALTY) -> AdditiveModel:
        """Return the regularised movie model, equivalent to a refit on all ratings counted so far."""
        return _build_movie_model(self._latest(), penalty)

    def history_model(self, penalty: float = DEFAULT_PENALTY) -> AdditiveModel:
        """Return the regularised movie model for the historical totals, before any updates."""
        return _build_movie_model(self._history, penalty)

    def _latest(self) -> Table:
        return self._totals if self._totals.exists() else self._history


def merge_feed(
    history: DataFrame, batches: Iterable[DataFrame], output: str
) -> DataFrame:
    """Merge batches into the `CurrentRatings` at `output`, initialising from `history` if needed."""
    current_ratings = CurrentRatings(history.sparkSession, output)
    current_ratings.start_from(history)
    for events in batches:
        current_ratings.merge(events)
    current_ratings.versions.settle()
    return current_ratings.read()


def refresh_effects(
    history: DataFrame,
    batches: Iterable[DataFrame],
    output: str,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Apply batches to the `MovieTotals` at `output`, initialising from `history` if needed.

    Returns `(movie_id, n_before, b_before, n_after, b_after)`, before and after applying the feed.
    """
    totals = MovieTotals(history.sparkSession, output)
    totals.start_from(history)
    for events in batches:
        totals.update(events)

    def get_movie_effects(model: AdditiveModel, suffix: str) -> DataFrame:
        return get_effect_table(model, "movie").toDF(
            "movie_id", f"n_{suffix}", f"b_{suffix}"
        )

    before = get_movie_effects(totals.history_model(penalty), "before")
    after = get_movie_effects(totals.model(penalty), "after")
    return before.join(after, "movie_id", "right").fillna(0, "n_before")


def _build_movie_model(totals: Table, penalty: float) -> AdditiveModel:
    totals_lookup = Lookup.measure(totals.read(), MOVIE.keys, sums=["total"])
    return model_from_totals(totals_lookup, MOVIE.penalised(penalty))
