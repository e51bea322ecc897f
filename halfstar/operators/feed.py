"""The rating change feed: insert, update and delete events that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, width_bucket

from halfstar.functions.periods import epoch_seconds
from halfstar.sources.site import USER_MOVIE_KEY, RATING_COLUMNS, drop_null_rows

# For each user-movie pair, the latest timestamp takes precedence, then the highest event id. Stored
# ratings have a null event id, which sorts first; ties between them go to the higher rating.
VERSION_ORDER = ("ts_epoch", "event_id", "rating")

RATING_VERSION_KEY = (*USER_MOVIE_KEY, "ts_epoch")


def filter_new_ratings(feed: DataFrame) -> DataFrame:
    """Return the events that contain a complete rating and are not withdrawals."""
    return drop_null_rows(feed).where("NOT withdrawn")


def versions_from_feed(feed: DataFrame) -> DataFrame:
    """Return valid upserts and withdrawals with the rating columns, `event_id` and `withdrawn`."""
    valid_events = drop_null_rows(feed, RATING_VERSION_KEY).where(
        "withdrawn OR rating IS NOT NULL"
    )
    return valid_events.select(*RATING_COLUMNS, "event_id", "withdrawn")


def versions_from_history(ratings: DataFrame) -> DataFrame:
    """Convert stored ratings to the schema returned by `versions_from_feed`."""
    return ratings.selectExpr(
        *RATING_COLUMNS, "bigint(NULL) AS event_id", "false AS withdrawn"
    )


def split_by_arrival_time(feed: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a stored feed into consecutive, equal-width arrival time windows for backfilling."""
    arrival_ts = epoch_seconds(col("received_at")).cast("double")
    min_ts, max_ts = feed.agg(F.min(arrival_ts), F.max(arrival_ts)).collect()[0]
    if min_ts is None:
        return []
    batch_id = width_bucket(arrival_ts, lit(min_ts), lit(max_ts + 1), n_batches)
    return [feed.where(batch_id == i) for i in range(1, n_batches + 1)]
