"""Running aggregates of the rating feed: movie effects, daily activity and a model's daily error.

Each job maintains sums per movie or per day. A micro-batch adds its new events and atomically
commits the sums and derived metrics to the table `<output>/current`. Late events therefore update
earlier days, and readers always see a consistent snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, struct, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.numeric import double, regularized_mean, snap_to_zero
from halfstar.functions.periods import epoch_seconds, with_day
from halfstar.models.additive import DEFAULT_PENALTY, AdditiveModel
from halfstar.models.evaluation import RMSE_TARGET
from halfstar.operators.feed import RATING_VERSION_KEY, filter_new_ratings
from halfstar.sources.site import USER_MOVIE_KEY, drop_null_rows
from halfstar.storage.files import join_path
from halfstar.storage.scratch import materialise
from halfstar.storage.tables import Table
from halfstar.streaming.runtime import (
    cached,
    deduplicate_events,
    for_each_batch,
    replay_batch_for_state,
)

LATE_AFTER_SECONDS = 3600

Transform = Callable[[DataFrame], DataFrame]


def read_latest_result(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest result of any job in this module."""
    return _current(spark, output).read().drop("sums")


def start_movie_effects(
    feed: DataFrame,
    output: str,
    penalty: float = DEFAULT_PENALTY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `(movie_id, n, mean_rating, mu, b_movie)` over all ratings in the feed.

    A new rating changes the global mean, and therefore the effect of every movie.
    """

    def select_terms(events: DataFrame) -> DataFrame:
        return _select_sum_terms(
            events, "movie_id", {"n": lit(1), "total": col("rating")}
        )

    def add_metrics(movie_sums: DataFrame) -> DataFrame:
        n, total = col("sums.n"), col("sums.total")
        mu = double(movie_sums.agg(F.sum(total) / F.sum(n)).collect()[0][0])
        effect = regularized_mean(total, n, penalty, centre=mu)
        columns = {"n": n, "mean_rating": total / n, "mu": mu, "b_movie": effect}
        return snap_to_zero(movie_sums.withColumns(columns), "b_movie")

    events = filter_new_ratings(feed).select("event_id", "movie_id", "rating")
    return _start_running_sums(events, select_terms, add_metrics, output, every)


def start_daily_activity(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `(day, n_events, n_withdrawn, n_late, mean_rating)` by event time."""
    counts = {
        "n_events": lit(1),
        "n_withdrawn": col("withdrawn").cast("int"),
        "n_late": col("late").cast("int"),
    }

    def select_terms(events: DataFrame) -> DataFrame:
        rating = when(~col("withdrawn"), col("rating"))
        rating_terms = {"n_given": rating.isNotNull().cast("int"), "total": rating}
        return _select_sum_terms(events, "day", counts | rating_terms)

    def add_metrics(daily_sums: DataFrame) -> DataFrame:
        daily_sums = daily_sums.withColumns(
            {name: col("sums")[name] for name in counts}
        )
        return daily_sums.withColumn(
            "mean_rating", try_divide("sums.total", "sums.n_given")
        )

    delay = epoch_seconds(col("received_at")) - col("ts_epoch")
    events = with_day(drop_null_rows(feed, RATING_VERSION_KEY)).select(
        "event_id",
        "day",
        "rating",
        "withdrawn",
        (delay > LATE_AFTER_SECONDS).alias("late"),
    )
    return _start_running_sums(events, select_terms, add_metrics, output, every)


def start_error_monitor(
    feed: DataFrame, model: AdditiveModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `(day, n_scored, n_cold, rmse, meets_goal)` for a fixed model on new ratings."""

    def select_terms(events: DataFrame) -> DataFrame:
        squared_error = (col("rating") - col("prediction")) ** 2
        is_scored = model.knows().cast("int")
        terms = {
            "n_scored": is_scored,
            "n_cold": 1 - is_scored,
            "squares": squared_error,
        }
        return _select_sum_terms(
            model.weighted_by(events, "event_id").predict(events), "day", terms
        )

    def add_metrics(daily_sums: DataFrame) -> DataFrame:
        rmse = sqrt(try_divide("sums.squares", "sums.n_scored"))
        daily_sums = daily_sums.select("*", "sums.n_scored", "sums.n_cold")
        return daily_sums.withColumns({"rmse": rmse, "meets_goal": rmse < RMSE_TARGET})

    events = with_day(filter_new_ratings(feed)).select(
        "event_id", *USER_MOVIE_KEY, "day", "rating"
    )
    return _start_running_sums(events, select_terms, add_metrics, output, every)


def _start_running_sums(
    events: DataFrame,
    terms_fn: Transform,
    metrics_fn: Transform,
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Deduplicate events, sum the output of `terms_fn` per key, apply `metrics_fn` and commit."""
    table = _current(events.sparkSession, output)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.notes().get("batch") == batch_id:
            replay_batch_for_state(batch_df)
            return
        # Materialise the batch, because its keys may be counted before it is scored.
        terms_df = terms_fn(materialise(batch_df))
        if table.exists():
            terms_df = terms_df.union(table.read().select(*terms_df.columns))
        key = terms_df.columns[0]
        sum_fields = terms_df.schema["sums"].dataType.names
        sums_expr = struct(
            *(F.sum(col("sums")[name]).alias(name) for name in sum_fields)
        )
        with cached(terms_df.groupBy(key).agg(sums_expr.alias("sums"))) as sums_df:
            table.replace(metrics_fn(sums_df), batch=batch_id)

    return for_each_batch(
        deduplicate_events(events), merge_batch, output, "current", every, stateful=True
    )


def _select_sum_terms(
    events: DataFrame, key: str, terms: Mapping[str, Column]
) -> DataFrame:
    return events.select(
        key, struct(*(v.alias(n) for n, v in terms.items())).alias("sums")
    )


def _current(spark: SparkSession, output: str) -> Table:
    return Table(spark, join_path(output, "current"))
