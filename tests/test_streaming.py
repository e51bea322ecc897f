"""Test that streams interrupted mid-batch match the brute-force result after resuming."""

from __future__ import annotations

import math
from collections import defaultdict
from contextlib import nullcontext
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from halfstar.models.additive import AdditiveModel, fit_baseline
from halfstar.session import get_shuffle_partitions, temporary_settings
from halfstar.sources.site import (
    FEED_SCHEMA,
    USER_MOVIE_KEY,
    RATING_COLUMNS,
    REQUEST_SCHEMA,
)
from halfstar.streaming import ingest, monitors, profiles, requests
from halfstar.streaming.runtime import (
    STATE_PARTITIONS_SETTING,
    STATE_SETTINGS,
    for_each_batch,
    await_queries,
    read_feed_stream,
    read_line_stream,
    read_request_stream,
)
from halfstar.streaming.shards import group_by_shard
from tests.brute_force import baseline
from tests.sites import (
    DAY,
    Event,
    make_growing_feed,
    epoch_to_datetime,
    make_edge_case_feed,
    make_edge_case_requests,
    write_rows,
)
from tests.support import create_df, sort_rows, rows_of, count_rows_read, stop_at_commit

RAW_EVENTS = make_edge_case_feed(160, seed=4)
EVENTS = [Event(*event) for event in set(RAW_EVENTS)]
VALID_EVENTS = [e for e in EVENTS if None not in (e.user_id, e.movie_id, e.ts_epoch)]
RATED_EVENTS = [e for e in VALID_EVENTS if not e.withdrawn and e.rating is not None]
REQUESTS = make_edge_case_requests(160, seed=5)


def write_input_files(
    input_dir: Path, schema: str, rows: list[tuple], file_indices=(0, 1, 2)
) -> str:
    """Write each file under a hidden name, then rename it, as file sources need atomic writes."""
    for file_index in file_indices:
        write_rows(input_dir / "_writing", schema, rows[file_index::3])
        (input_dir / "_writing").rename(input_dir / f"{file_index}.parquet")
    return str(input_dir)


def stop_and_resume(start_query, table: str) -> None:
    """Interrupt the second batch before its commit to `table`, then just after it, then finish."""
    for stop_options in ({"after": 1}, {"once_written": True}):
        with stop_at_commit(f"/{table}/_commits", **stop_options):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                await_queries(start_query())
    await_queries(start_query())


def stop_and_resume_sink(start_query, base_dir: Path, sink_name: str) -> StreamingQuery:
    """Like `stop_and_resume` for a file sink, using the `feed` and `asked` input directories.

    A batch writes its files and state, commits to the sink, and commits to the checkpoint. Deleting
    both commits simulates a failure before the sink commit; deleting only the checkpoint commit
    simulates a failure between the two.
    """
    sink_log = f"out/{sink_name}/_spark_metadata"
    checkpoint_log = f"out/checkpoints/{sink_name}/commits"
    for batch_id, logs_to_roll_back in enumerate(
        [(sink_log, checkpoint_log), (checkpoint_log,), ()]
    ):
        write_input_files(base_dir / "feed", FEED_SCHEMA, RAW_EVENTS, [batch_id])
        write_input_files(base_dir / "asked", REQUEST_SCHEMA, REQUESTS, [batch_id])
        await_queries(query := start_query())
        for log in logs_to_roll_back:
            (base_dir / log / str(batch_id)).unlink()
            (base_dir / log / f".{batch_id}.crc").unlink(missing_ok=True)
    return query


def group_events(events, key) -> dict:
    groups = defaultdict(list)
    for event in events:
        groups[key(event)].append(event)
    return groups


def day_of(event):
    return epoch_to_datetime(event.ts_epoch + DAY // 2).date()


def mean_rating(events):
    ratings = [e.rating for e in events if not e.withdrawn and e.rating is not None]
    return fmean(ratings) if ratings else None


def assert_rows(result_df, expected) -> None:
    assert rows_of(result_df) == [pytest.approx(row) for row in sort_rows(expected)]


@pytest.fixture
def feed(spark, tmp_path):
    return read_feed_stream(
        spark,
        write_input_files(tmp_path / "feed", FEED_SCHEMA, RAW_EVENTS),
        files_per_batch=1,
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_movie_effects(spark, feed, output):
    stop_and_resume(lambda: monitors.start_movie_effects(feed, output), "current")
    mu = mean_rating(RATED_EVENTS)
    expected = [
        (
            movie,
            len(group),
            mean_rating(group),
            mu,
            sum(e.rating - mu for e in group) / (len(group) + 5),
        )
        for movie, group in group_events(RATED_EVENTS, lambda e: e.movie_id).items()
    ]
    assert_rows(monitors.read_latest_result(spark, output), expected)


def test_daily_activity_stores_state_on_disk(spark, feed, output):
    stop_and_resume(lambda: monitors.start_daily_activity(feed, output), "current")

    def is_late(event) -> bool:
        return event.received_at - epoch_to_datetime(event.ts_epoch) > timedelta(
            hours=1
        )

    expected = [
        (
            day,
            len(group),
            sum(e.withdrawn for e in group),
            sum(map(is_late, group)),
            mean_rating(group),
        )
        for day, group in group_events(VALID_EVENTS, day_of).items()
    ]
    assert_rows(monitors.read_latest_result(spark, output), expected)
    assert any(Path(output).rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_stream_with_trigger_interval_picks_up_new_files(spark, output, tmp_path):
    input_dir = write_input_files(tmp_path / "feed", FEED_SCHEMA, RAW_EVENTS, [0])
    query = monitors.start_daily_activity(
        read_feed_stream(spark, input_dir), output, every="1 second"
    )
    try:
        query.processAllAvailable()
        write_input_files(tmp_path / "feed", FEED_SCHEMA, RAW_EVENTS, [1, 2])
        # The first call may return based on a file listing that began before the files arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    daily_rows = monitors.read_latest_result(spark, output).collect()
    assert sum(row.n_events for row in daily_rows) == len(VALID_EVENTS)


def test_error_monitor(spark, train, feed, output, no_broadcast):
    model = fit_baseline(train)
    stop_and_resume(
        lambda: monitors.start_error_monitor(feed, model, output), "current"
    )
    expected = []
    for day, group in group_events(RATED_EVENTS, day_of).items():
        errors = baseline(train.toPandas(), pd.DataFrame(group)).residual.dropna()
        rmse = math.sqrt((errors**2).mean()) if len(errors) else None
        expected.append(
            (day, len(errors), len(group) - len(errors), rmse, rmse and rmse < 1)
        )
    assert_rows(monitors.read_latest_result(spark, output), expected)


def test_user_profiles_keep_one_state_entry_per_pair(spark, output, tmp_path):
    def start_query() -> StreamingQuery:
        return profiles.start_user_profiles(
            read_feed_stream(spark, tmp_path / "feed"), output
        )

    stop_and_resume_sink(start_query, tmp_path, "profiles")
    change_events = [e for e in VALID_EVENTS if e.withdrawn or e.rating is not None]
    latest_events = [
        max(versions, key=lambda e: (e.ts_epoch, e.event_id))
        for versions in group_events(
            change_events, lambda e: (e.user_id, e.movie_id)
        ).values()
    ]
    expected = [
        (
            user,
            sum(not e.withdrawn for e in group),
            sum(e.withdrawn for e in group),
            mean_rating(group),
        )
        for user, group in group_events(latest_events, lambda e: e.user_id).items()
    ]
    assert_rows(profiles.read_user_profiles(spark, output), expected)

    newer_event = latest_events[0]._replace(event_id=10**6, ts_epoch=2**31 - 1)
    write_rows(tmp_path / "feed" / "later.parquet", FEED_SCHEMA, [newer_event])
    await_queries(query := start_query())
    state_metrics = query.lastProgress.stateOperators[0]
    n_shards = (
        group_by_shard(create_df(spark, latest_events, FEED_SCHEMA), USER_MOVIE_KEY)
        .count()
        .count()
    )
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (n_shards, 1)
    state_df = spark.read.format("statestore").load(f"{output}/checkpoints/profiles")
    n_bytes = sum(
        len(row.records) for row in state_df.select("value.groupState.*").collect()
    )
    assert n_bytes == len(latest_events) * profiles.STATE_RECORD_DTYPE.itemsize


def test_request_outcomes(spark, output, tmp_path):
    def start_query() -> StreamingQuery:
        requests_df = read_request_stream(spark, tmp_path / "asked")
        feed_df = read_feed_stream(spark, tmp_path / "feed")
        return requests.start_outcomes(requests_df, feed_df, output)

    stop_and_resume_sink(start_query, tmp_path, "outcomes")
    expected = []
    for request_id, user, movie, request_time in (
        row for row in REQUESTS if None not in row
    ):
        pair_events = [
            e for e in RATED_EVENTS if (e.user_id, e.movie_id) == (user, movie)
        ]
        candidates = [
            (e.ts_epoch - request_time, e.event_id, e.rating) for e in pair_events
        ]
        if matches := [
            candidate for candidate in candidates if 0 <= candidate[0] <= DAY
        ]:
            wait_seconds, event_id, rating = min(matches)
            expected.append((request_id, event_id, rating, wait_seconds))
    assert len(expected) > 20
    assert_rows(requests.read_outcomes(spark, output), expected)


def test_request_matches_earliest_rating_within_wait_window(spark, output, tmp_path):
    request_rows = [(t, 1, 1, t) for t in [-51, -50, 50, 51, 149, 150, 250, 251]] + [
        (9, 1, 2, 50)
    ]
    events = [(4, 1, 1, 2.0, 50), (3, 1, 1, 5.0, 50), (1, 1, 1, 1.0, 250)]
    write_input_files(
        tmp_path / "feed",
        FEED_SCHEMA,
        [(*event, False, epoch_to_datetime(0)) for event in events],
    )
    write_input_files(tmp_path / "asked", REQUEST_SCHEMA, request_rows)
    streams = read_request_stream(spark, tmp_path / "asked"), read_feed_stream(
        spark, tmp_path / "feed"
    )
    await_queries(requests.start_outcomes(*streams, output, wait=100))
    assert rows_of(requests.read_outcomes(spark, output)) == [
        (-50, 3, 5.0, 100),
        (50, 3, 5.0, 0),
        (150, 1, 1.0, 100),
        (250, 1, 1.0, 0),
    ]


def test_matches_span_time_buckets_and_prefer_earlier_events_arriving_late(
    spark, output, tmp_path
):
    bucket_boundary = requests.WAIT_WINDOWS_PER_SLOT * DAY
    request_rows = [
        (n, 1, 1, bucket_boundary - offset)
        for n, offset in enumerate([DAY + 1, DAY, 5, 5])
    ]
    for file_index, (event_id, event_time) in enumerate(
        [(7, bucket_boundary), (8, bucket_boundary - 5), (9, bucket_boundary - 4)]
    ):
        event = (event_id, 1, 1, 4.0, event_time, False, epoch_to_datetime(0))
        write_rows(tmp_path / "feed" / f"{file_index}.parquet", FEED_SCHEMA, [event])
        write_rows(
            tmp_path / "asked" / f"{file_index}.parquet",
            REQUEST_SCHEMA,
            request_rows[file_index::3],
        )
    streams = read_request_stream(spark, tmp_path / "asked", 1), read_feed_stream(
        spark, tmp_path / "feed", 1
    )
    await_queries(requests.start_outcomes(*streams, output))
    expected = [
        (1, 8, 4.0, DAY - 5),
        (2, 8, 4.0, 0),
        (3, 8, 4.0, 0),
        (0, 8, 4.0, DAY - 4),
    ]
    assert_rows(requests.read_outcomes(spark, output), expected)
    assert (3, 7, 4.0, 5) in rows_of(spark.read.parquet(f"{output}/outcomes"))


def test_each_request_is_scored_once_across_restarts(
    spark, train, output, tmp_path, no_broadcast
):
    model = fit_baseline(train)

    def start_query() -> StreamingQuery:
        return requests.start_scoring(
            read_request_stream(spark, tmp_path / "asked"), model, output
        )

    stop_and_resume_sink(start_query, tmp_path, "predictions")
    pairs = pd.DataFrame(
        [(*row[1:3], 0, 0) for row in REQUESTS], None, RATING_COLUMNS, object
    )
    effects = baseline(train.toPandas(), pairs)[["mu", "b_movie", "b_user"]]
    expected = zip(
        (row[0] for row in REQUESTS), effects.count(axis=1) - 1, effects.sum(axis=1)
    )
    assert_rows(requests.read_predictions(spark, output), expected)


def test_each_file_is_loaded_once_across_restarts(spark, output, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    first_batch = {"a": "1::2::3::40\n1::2::3::40\n\n5::6::0.5::-7\n"}
    second_batch = {"b": "header\n1::2::9::4\n", "c": "8::9::5::10\n"}
    lines_df = read_line_stream(spark, str(input_dir))
    failing_df = lines_df.withColumn(
        "line", expr("if(line = 'header', raise_error('Stop'), line)")
    )
    for files in (first_batch, second_batch):
        for name, text in files.items():
            (input_dir / name).write_text(text)
        with (
            pytest.raises(StreamingQueryException)
            if files is second_batch
            else nullcontext()
        ):
            await_queries(*ingest.start_ingest(failing_df, output))
    await_queries(*ingest.start_ingest(lines_df, output))
    file_summaries = rows_of(ingest.summarise_ingested_files(spark, output))
    assert [(Path(file).name, *stats) for file, *stats in file_summaries] == [
        ("a", 3, 1, 6.5, -7, 40),
        ("b", 0, 2, 0.0, None, None),
        ("c", 1, 0, 5.0, 10, 10),
    ]


@pytest.mark.parametrize("job", ["profiles", "outcomes"])
def test_batch_reads_only_new_files_regardless_of_history_size(
    spark, output, tmp_path, job
):
    def process_new_files() -> None:
        feed_df = read_feed_stream(spark, tmp_path / "feed")
        if job == "profiles":
            await_queries(profiles.start_user_profiles(feed_df, output))
        else:
            requests_df = read_request_stream(spark, tmp_path / "asked")
            await_queries(requests.start_outcomes(requests_df, feed_df, output))

    rows_read = []
    for file_index, events in enumerate(make_growing_feed()):
        request_rows = [(*event[:3], event[4]) for event in events]
        write_rows(tmp_path / "feed" / f"{file_index}.parquet", FEED_SCHEMA, events)
        write_rows(
            tmp_path / "asked" / f"{file_index}.parquet", REQUEST_SCHEMA, request_rows
        )
        rows_read.append(count_rows_read(spark, process_new_files))
    n_scans = 1 if job == "profiles" else 4
    assert rows_read == [n_scans * len(events) for events in make_growing_feed()]


@pytest.mark.parametrize("job", ["errors", "scores"])
def test_unseen_hot_key_is_distributed_across_tasks(
    spark, train, output, tmp_path, monkeypatch, no_broadcast, job
):
    events = [
        (n, 10**6 + n % 2 * n, 1, 3.0, 0, False, epoch_to_datetime(0))
        for n in range(16_000)
    ]
    write_rows(tmp_path / "feed" / "0.parquet", FEED_SCHEMA, events)
    model, original_predict, partition_sizes = (
        fit_baseline(train),
        AdditiveModel.predict,
        [],
    )

    def predict_and_record_partition_sizes(*args, **kwargs):
        scored_df = original_predict(*args, **kwargs)
        partition_ids = (
            scored_df.select("b_user", spark_partition_id().alias("task"))
            .toPandas()
            .task
        )
        partition_sizes.extend(partition_ids.value_counts())
        return scored_df

    if job == "errors":
        monkeypatch.setattr(
            AdditiveModel, "predict", predict_and_record_partition_sizes
        )
    feed_df = read_feed_stream(spark, tmp_path / "feed").withColumn(
        "request_id", col("event_id")
    )
    start_query = (
        monitors.start_error_monitor if job == "errors" else requests.start_scoring
    )
    spark_conf = {"spark.sql.adaptive.enabled": "false", STATE_PARTITIONS_SETTING: "8"}
    with temporary_settings(spark, spark_conf):
        await_queries(start_query(feed_df, model, output))
    # Each task of the file sink writes one file.
    output_files = Path(output).glob("predictions/*.parquet")
    partition_sizes += [pq.read_metadata(file).num_rows for file in output_files]
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == len(events)
        and max(partition_sizes) < 0.3 * len(events)
    )


def test_stateless_stream_uses_session_shuffle_partitions(spark, feed, output):
    partition_counts = set()

    def record_shuffle_partitions(batch_df, _) -> None:
        partition_counts.add(get_shuffle_partitions(batch_df.sparkSession))

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        await_queries(for_each_batch(feed, record_shuffle_partitions, output, "notes"))
    assert partition_counts == {37}
