"""Queries that process the stored rating feed incrementally, batched by arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.feed import split_by_arrival_time
from halfstar.plans.promotion import retrain_and_promote
from halfstar.plans.training import Training
from halfstar.plans.updates import merge_feed, refresh_effects
from halfstar.queries.definitions import (
    NOT_NULL_PREDICATE,
    RATING_COLUMNS,
    TRAIN_CTE,
    fit_model_ctes,
    snap_to_zero_sql,
    build_query,
)
from halfstar.sources.site import read_ratings, read_table, table_path
from halfstar.storage.scratch import new_scratch_path
from halfstar.storage.tables import Table

N_BATCHES = 3


def _read_feed_batches(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return split_by_arrival_time(read_table(spark, sf_dir, "rating_feed"), N_BATCHES)


def merge_rating_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the feed into the history and return the current rating per user and movie."""
    output_path = new_scratch_path(spark, "current-ratings")
    return merge_feed(
        read_ratings(spark, sf_dir), _read_feed_batches(spark, sf_dir), output_path
    )


# Feed events that upsert or delete a rating.
FEED_VERSIONS_QUERY = f"""
    SELECT {RATING_COLUMNS}, event_id, withdrawn FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts_epoch IS NOT NULL
        AND (withdrawn OR rating IS NOT NULL)"""

MERGE_RATING_FEED_SQL = build_query(
    TRAIN_CTE,
    f"versions AS ({FEED_VERSIONS_QUERY} UNION ALL SELECT {RATING_COLUMNS}, NULL, false FROM train)",
    f"""SELECT {RATING_COLUMNS}, event_id FROM versions
        QUALIFY NOT withdrawn AND 1 = row_number() OVER (
            PARTITION BY user_id, movie_id
            ORDER BY ts_epoch DESC, event_id DESC NULLS LAST, rating DESC)""",
)


def refresh_effects_from_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return regularised movie effects before and after the feed, without rescanning the history."""
    output_path = new_scratch_path(spark, "movie-totals")
    return refresh_effects(
        read_ratings(spark, sf_dir), _read_feed_batches(spark, sf_dir), output_path
    )


# Deduplicated feed events with a complete rating, excluding deletes.
NEW_RATINGS_SUBQUERY = (
    f"(SELECT DISTINCT * FROM rating_feed WHERE NOT withdrawn AND {NOT_NULL_PREDICATE})"
)

REFRESH_EFFECTS_FROM_FEED_SQL = build_query(
    TRAIN_CTE,
    f"""everything AS (
        SELECT movie_id, rating FROM train UNION ALL SELECT movie_id, rating FROM {NEW_RATINGS_SUBQUERY})""",
    fit_model_ctes({"movie": "5"}, "old"),
    fit_model_ctes({"movie": "5"}, "new", "everything"),
    f"""SELECT movie_id, coalesce(old_movie.n_movie, 0) AS n_before,
               {snap_to_zero_sql("old_movie.b_movie")} AS b_before, new_movie.n_movie AS n_after,
               {snap_to_zero_sql("new_movie.b_movie")} AS b_after
        FROM new_movie LEFT JOIN old_movie USING (movie_id)""",
)


def retrain_and_promote_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the current model with one retrained after merging the feed; report which is served."""
    history_path, probe_path, audit_path = (
        table_path(sf_dir, f"{prefix}ratings") for prefix in ("", "probe_", "audit_")
    )
    pipeline = Training.from_paths(
        spark, history_path, probe_path, new_scratch_path(spark, "training")
    )
    merged_table = Table(spark, new_scratch_path(spark, "merged"))
    merged_table.replace(merge_rating_feed(spark, sf_dir).drop("event_id"))
    current_model = pipeline.save_final_model()
    output_path = new_scratch_path(spark, "promotion")
    return retrain_and_promote(
        spark, current_model, merged_table.path, probe_path, audit_path, output_path
    )
