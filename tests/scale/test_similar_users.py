from __future__ import annotations

from halfstar.operators.similar_users import MIN_JACCARD, _filter_candidate_buckets
from tests.support import create_df, get_executed_plan, rows_of


def test_rereading_candidate_buckets_does_not_shuffle(spark, no_broadcast):
    rows = [(1, 20, 20, 7), (2, 20, 20, 7), (3, 20, 20, 8)]
    entries = create_df(
        spark, rows, "set_id BIGINT, size BIGINT, room BIGINT, bucket BIGINT"
    )
    candidates = _filter_candidate_buckets(entries, MIN_JACCARD)
    assert "Exchange" not in get_executed_plan(candidates)
    assert rows_of(candidates.select("set_id", "n_hosts", "n_members")) == [
        (1, 2, 2),
        (2, 2, 2),
    ]
