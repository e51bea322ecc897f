from __future__ import annotations

from halfstar.sources.site import FEED_SCHEMA, REQUEST_SCHEMA
from halfstar.streaming.requests import read_outcomes, start_outcomes
from halfstar.streaming.runtime import (
    await_queries,
    read_feed_stream,
    read_request_stream,
)
from tests.sites import epoch_to_datetime, write_rows
from tests.support import rows_of


def test_python_calls_are_bounded_for_many_user_movie_pairs(spark, tmp_path):
    ids = range(2**62, 2**62 + 3000)
    events = [(n, n, n % 7, 4.0, 100 + n % 9, False, epoch_to_datetime(0)) for n in ids]
    write_rows(tmp_path / "feed" / "0.parquet", FEED_SCHEMA, events)
    write_rows(
        tmp_path / "asked" / "0.parquet",
        REQUEST_SCHEMA,
        [(n, n, n % 7, 102) for n in ids],
    )
    streams = read_request_stream(spark, tmp_path / "asked"), read_feed_stream(
        spark, tmp_path / "feed"
    )
    await_queries(query := start_outcomes(*streams, output := str(tmp_path / "out")))

    expected = [(n, n, 4.0, n % 9 - 2) for n in ids if n % 9 >= 2]
    assert rows_of(read_outcomes(spark, output)) == expected
    (state_operator,) = (
        s for s in query.lastProgress.stateOperators if "Pandas" in s.operatorName
    )
    assert 0 < state_operator.numRowsUpdated <= 1024
