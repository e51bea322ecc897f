"""Per-user aggregates of active ratings, updated as ratings are changed and withdrawn."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, try_divide
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from halfstar.operators.blocks import register_module_by_value
from halfstar.operators.feed import versions_from_feed
from halfstar.sources.site import USER_MOVIE_KEY
from halfstar.streaming.runtime import start_file_sink, read_file_sink
from halfstar.streaming.shards import (
    SHARD_SCHEMA,
    group_by_shard,
    find_run_starts,
    read_state_records,
    append_chunk,
)

register_module_by_value(__name__)

# The highest version per user-movie pair wins. `stars` is 0 if withdrawn and -1 before any event.
UNRATED = -1.0
VERSION_COLUMNS = ["ts_epoch", "event_id", "stars"]
STATE_RECORD_DTYPE = np.dtype(
    [
        (name, "<f8" if name == "stars" else "<i8")
        for name in (*USER_MOVIE_KEY, *VERSION_COLUMNS)
    ]
)

CHANGE_SCHEMA = "user_id BIGINT, old DOUBLE, new DOUBLE"
SUM_COLUMN_TYPES = {
    "n_standing": "BIGINT",
    "n_withdrawn": "BIGINT",
    "total": "DECIMAL(20, 17)",
}


def start_user_profiles(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain `(user_id, n_standing, n_withdrawn, mean_rating)` for `read_user_profiles`.

    The state store holds the latest event for each user-movie pair. When a batch replaces one, it
    appends the delta of the user's sums to `profiles`. An event therefore reads and writes only one
    shard, however many ratings its user has. The sums are decimals, so retracting a rating leaves
    no floating-point error.
    """

    def get_sum_terms(stars_col: str) -> list[Column]:
        counts = (expr(f"if({stars_col} {op} 0, 1L, 0L)") for op in (">", "="))
        return [*counts, greatest(stars_col, lit(0)).cast("decimal(19, 17)")]

    stars = expr("if(withdrawn, 0D, rating)")
    versions = (
        versions_from_feed(feed)
        .withColumn("stars", stars)
        .select(*USER_MOVIE_KEY, *VERSION_COLUMNS)
    )
    deltas = (
        group_by_shard(
            versions.mapInPandas(_keep_latest_per_chunk, versions.schema),
            USER_MOVIE_KEY,
        )
        .applyInPandasWithState(
            _replace, CHANGE_SCHEMA, SHARD_SCHEMA, "append", "NoTimeout"
        )
        .select(
            "user_id",
            *(
                new - old
                for new, old in zip(get_sum_terms("new"), get_sum_terms("old"))
            ),
        )
        .toDF("user_id", *SUM_COLUMN_TYPES)
    )
    return start_file_sink(deltas, output, "profiles", every, stateful=True)


def read_user_profiles(spark: SparkSession, output: str) -> DataFrame:
    schema = ", ".join(["user_id BIGINT", *map(" ".join, SUM_COLUMN_TYPES.items())])
    deltas_by_user = read_file_sink(spark, output, "profiles", schema).groupBy(
        "user_id"
    )
    sums_df = deltas_by_user.agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMN_TYPES)
    )
    mean_rating = try_divide(col("total").cast("double"), "n_standing")
    return sums_df.withColumn("mean_rating", mean_rating).drop("total")


def _keep_latest_per_chunk(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate map-side, so that a hot key shuffles only its latest row from each chunk."""
    for chunk in chunks:
        yield chunk.sort_values(VERSION_COLUMNS).drop_duplicates(
            list(USER_MOVIE_KEY), keep="last"
        )


def _replace(
    shard: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert versions into a shard's state and emit the old and new stars of each changed pair."""
    latest = read_state_records(state, STATE_RECORD_DTYPE)
    old_stars = latest["stars"]
    for chunk in chunks:
        versions, old_stars = append_chunk(latest, old_stars, chunk, UNRATED)
        order = np.lexsort(
            [versions[name] for name in reversed(STATE_RECORD_DTYPE.names)]
        )
        run_starts = find_run_starts([versions[name][order] for name in USER_MOVIE_KEY])
        latest = versions[order[np.append(run_starts[1:], len(order)) - 1]]
        old_stars = np.maximum.reduceat(old_stars[order], run_starts)
    state.update((latest.tobytes(),))
    if (changed := old_stars != latest["stars"]).any():
        user_ids = latest["user_id"][changed]
        new_stars = latest["stars"][changed]
        yield pd.DataFrame(
            {"user_id": user_ids, "old": old_stars[changed], "new": new_stars},
            copy=False,
        )
