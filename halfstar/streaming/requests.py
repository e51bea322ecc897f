"""Streaming jobs that score prediction requests and match them to subsequent ratings."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from halfstar.functions.periods import DAY_SECONDS, with_day
from halfstar.models.additive import AdditiveModel
from halfstar.operators.blocks import register_module_by_value
from halfstar.operators.copies import deduplicate_by_key
from halfstar.operators.feed import RATING_VERSION_KEY, filter_new_ratings
from halfstar.session import temporary_settings
from halfstar.sources.site import USER_MOVIE_KEY, drop_null_rows
from halfstar.streaming.runtime import start_file_sink, read_file_sink
from halfstar.streaming.shards import (
    SHARD_SCHEMA,
    group_by_shard,
    find_run_starts,
    read_state_records,
    append_chunk,
)

register_module_by_value(__name__)

PREDICTION_SCHEMA = "request_id BIGINT, n_effects INT, prediction DOUBLE"
OUTCOME_SCHEMA = (
    "request_id BIGINT, event_id BIGINT, rating DOUBLE, wait_seconds BIGINT"
)
MATCH_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, ts_epoch BIGINT, salt INT, event_id BIGINT, rating DOUBLE, "
    "wait_seconds BIGINT"
)

# A stream's hot keys are not known in advance, so every key is salted across this many tasks.
N_SALTS = 8

# With all of these enabled, AQE splits skewed partitions in each batch of a stateless stream.
SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
    "spark.sql.adaptive.streaming.stateless.enabled",
)

# Time slot length, in wait windows. Only requests in the last window are copied to the next slot.
WAIT_WINDOWS_PER_SLOT = 8

SLOT_KEY = [*USER_MOVIE_KEY, "slot"]

# Each second has one state record per request salt and, sorted last, one for its first event.
EVENT_SALT = N_SALTS
RECORD_KEY = [*SLOT_KEY, "ts_epoch", "salt"]
STATE_RECORD_DTYPE = np.dtype(
    [(name, "i1" if name == "salt" else "<i8") for name in (*RECORD_KEY, "event_id")]
    + [("rating", "<f8")]
)

# Spark rejects a join after a custom stateful operator, as a watermark could drop rows. None is set.
CHAINED_STATE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

# Tracking the row count of the join state only feeds a metric, and adds a read to every write.
NO_STATE_ROW_COUNT_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def start_scoring(
    requests: DataFrame,
    model: AdditiveModel,
    output: str,
    every: str | None = None,
    n_salts: int | None = None,
) -> StreamingQuery:
    """Append `(request_id, n_effects, prediction)` to `predictions`, using the known effects.

    An effect table too large to broadcast is shuffled in every batch, with each key replicated at
    least `n_salts` times. The default is 1: keys that were hot in training are already salted, and
    the AQE skew join handles the rest. If that is disabled in the session, all keys are salted.
    Spark also skips it downstream of a stateful operator, so pass `n_salts` for such `requests`.
    """
    aqe_enabled = all(
        requests.sparkSession.conf.get(key).lower() == "true"
        for key in SKEW_JOIN_SETTINGS
    )
    salted_model = model.spread(
        "request_id", n_salts or (1 if aqe_enabled else N_SALTS)
    )
    scored = salted_model.predict(with_day(requests), on_unseen="zero")
    predictions = scored.select(
        "request_id", model.n_known().alias("n_effects"), "prediction"
    )
    return start_file_sink(predictions, output, "predictions", every)


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    return read_file_sink(spark, output, "predictions", PREDICTION_SCHEMA)


def start_outcomes(
    requests: DataFrame,
    feed: DataFrame,
    output: str,
    wait: int = DAY_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Match each request to its earliest rating within `wait` seconds, if any, for `read_outcomes`.

    Either side may arrive first, with any delay, so both are buffered in state and a batch reads
    only its own files. A range join would pair every request of a hot user-movie key with every
    event. Instead the state holds a few records per second of a time slot, and emits each timestamp
    whose match improves. An equi-join attaches that match to the requests with that timestamp.
    """
    salt = pmod(F.hash("request_id"), lit(N_SALTS))
    requests = drop_null_rows(requests, ["request_id", *RATING_VERSION_KEY]).withColumn(
        "salt", salt
    )
    slot_seconds = WAIT_WINDOWS_PER_SLOT * wait
    slot, last_slot = (
        floor((col("ts_epoch") + offset) / slot_seconds) for offset in (0, wait)
    )
    slot_requests = requests.withColumn("slot", explode(sequence(slot, last_slot)))
    events = filter_new_ratings(feed).withColumns(
        {"slot": slot, "salt": lit(EVENT_SALT)}
    )
    records = _buffer_events_until_requested(
        events.select(*STATE_RECORD_DTYPE.names),
        slot_requests.selectExpr(*RECORD_KEY, "0L AS event_id", "0D AS rating"),
    )
    matches = group_by_shard(records, SLOT_KEY).applyInPandasWithState(
        partial(_match_requests_to_events, wait),
        MATCH_SCHEMA,
        SHARD_SCHEMA,
        "append",
        "NoTimeout",
    )
    outcomes = requests.join(matches, [*RATING_VERSION_KEY, "salt"])
    outcomes = outcomes.select(
        "request_id", matches.event_id, matches.rating, "wait_seconds"
    )
    with temporary_settings(
        feed.sparkSession, CHAINED_STATE_SETTINGS | NO_STATE_ROW_COUNT_SETTINGS
    ):
        return start_file_sink(outcomes, output, "outcomes", every, stateful=True)


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read `(request_id, event_id, rating, wait_seconds)`, dropping superseded matches."""
    outcomes = read_file_sink(spark, output, "outcomes", OUTCOME_SCHEMA)
    return deduplicate_by_key(
        outcomes, ["request_id"], ["wait_seconds", "event_id"], least=True
    )


def _buffer_events_until_requested(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Emit all requests, and events once their slot key has a request. Most never reach a shard."""
    events, requests = (
        df.mapInPandas(_deduplicate_per_second, df.schema) for df in (events, requests)
    )
    return requests.unionByName(
        events.join(requests.select(*SLOT_KEY).distinct(), SLOT_KEY)
    )


def _deduplicate_per_second(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate map-side, so that a hot timestamp shuffles only a few records per chunk."""
    for chunk in chunks:
        yield chunk.sort_values("event_id").drop_duplicates(RECORD_KEY)


def _match_requests_to_events(
    wait: int, shard: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a batch into a shard's state and emit the request timestamps that have a new match."""
    records = read_state_records(state, STATE_RECORD_DTYPE)
    is_new = np.zeros(len(records), bool)
    for chunk in chunks:
        records, is_new = append_chunk(records, is_new, chunk, True)
        order = np.lexsort(
            [records[name] for name in ("event_id", *reversed(RECORD_KEY))]
        )
        unique_idx = order[
            find_run_starts([records[name][order] for name in RECORD_KEY])
        ]
        records, is_new = records[unique_idx], is_new[unique_idx]
    state.update((records.tobytes(),))

    is_event = records["salt"] == EVENT_SALT
    event_idx = np.flatnonzero(is_event)
    request_idx = np.flatnonzero(~is_event[: event_idx.max(initial=0)])
    next_event_idx = event_idx[np.searchsorted(event_idx, request_idx)]
    delays = records["ts_epoch"][next_event_idx] - records["ts_epoch"][request_idx]
    is_new_match = (delays <= wait) & (is_new[request_idx] | is_new[next_event_idx])
    for name in SLOT_KEY:
        is_new_match &= records[name][request_idx] == records[name][next_event_idx]
    if is_new_match.any():
        join_keys = {
            name: records[name][request_idx[is_new_match]]
            for name in (*RATING_VERSION_KEY, "salt")
        }
        matches = {
            name: records[name][next_event_idx[is_new_match]]
            for name in ("event_id", "rating")
        }
        yield pd.DataFrame(
            join_keys | matches | {"wait_seconds": delays[is_new_match]}, copy=False
        )
