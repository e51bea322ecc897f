from __future__ import annotations

from halfstar.session import temporary_settings
from halfstar.sources.site import FEED_SCHEMA
from halfstar.streaming.profiles import read_user_profiles, start_user_profiles
from halfstar.streaming.runtime import await_queries, read_feed_stream
from tests.sites import epoch_to_datetime, write_rows
from tests.support import rows_of


def test_python_calls_stay_bounded_with_many_user_movie_pairs(spark, tmp_path):
    users = range(2**62, 2**62 + 1000)
    output = str(tmp_path / "out")
    initial = [(movie, 2.0, 50, False) for movie in range(3)]
    updates = [
        (0, 5.0, 60, False),
        (0, 1.0, 55, False),
        (1, None, 60, True),
        (2, 4.0, 40, False),
    ]
    for batch, versions in enumerate([initial, updates]):
        payloads = (
            (user, *version, epoch_to_datetime(0))
            for user in users
            for version in versions
        )
        events = [(2 * i + batch, *payload) for i, payload in enumerate(payloads)]
        write_rows(tmp_path / "feed" / f"{batch}.parquet", FEED_SCHEMA, events)
        with temporary_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "101"}
        ):
            await_queries(
                query := start_user_profiles(
                    read_feed_stream(spark, tmp_path / "feed"), output
                )
            )
        assert 0 < query.lastProgress.stateOperators[0].numRowsUpdated <= 1024
    assert rows_of(read_user_profiles(spark, output)) == [
        (user, 2, 1, 3.5) for user in users
    ]
