from __future__ import annotations

import pytest

from halfstar.models.store import load_model
from halfstar.plans.promotion import retrain_and_promote
from halfstar.plans.training import Training
from halfstar.queries.updates import retrain_and_promote_model
from halfstar.sources.site import RATING_SCHEMA
from tests.sites import epoch_to_datetime, write_rows, write_site
from tests.support import Stopped, rows_of, stop_at_commit

COLD_START_RATING = (9, 9, 4.0, 0)


def make_constant_ratings(rating: float) -> list[tuple]:
    return [(user, movie, rating, 0) for user in range(2) for movie in range(2)]


def test_candidate_is_trained_on_ratings_after_feed_merge(spark, tmp_path):
    feed = [
        (n, *row, n == 0, epoch_to_datetime(n))
        for n, row in enumerate(make_constant_ratings(3.5))
    ]
    site = write_site(
        tmp_path,
        ratings=make_constant_ratings(2.0) * 2,
        rating_feed=feed + feed,
        probe_ratings=make_constant_ratings(4.0),
        audit_ratings=[
            *make_constant_ratings(4.0),
            COLD_START_RATING,
            (None, 1, 1.0, 0),
        ],
    )
    assert rows_of(retrain_and_promote_model(spark, site)) == [
        ("candidate", 3, 0, 0, 0, 5, 1, 0.5, True),
        ("current", 8, 0, 0, 0, 5, 1, 2.0, False),
    ]


def test_candidate_is_promoted_only_if_better_and_meets_target(spark, tmp_path):
    def get_or_create_table(rating: float) -> str:
        path = tmp_path / f"{rating}.parquet"
        if not path.exists():
            write_rows(path, RATING_SCHEMA, make_constant_ratings(rating))
        return str(path)

    def retrain_and_get_serving_mean(rating: float) -> float:
        retrain_and_promote(
            spark,
            current,
            get_or_create_table(rating),
            get_or_create_table(4),
            get_or_create_table(4),
            str(tmp_path / "out"),
        )
        return load_model(spark, serving_path).mean

    serving_path = str(tmp_path / "out" / "in_service")
    current = Training.from_paths(
        spark, get_or_create_table(1), get_or_create_table(4), str(tmp_path / "first")
    )
    current = current.save_final_model()
    with stop_at_commit("/in_service/", after=1), pytest.raises(Stopped):
        retrain_and_get_serving_mean(3.5)
    assert load_model(spark, serving_path).mean == 1
    assert retrain_and_get_serving_mean(2) == 1
    current = serving_path
    assert retrain_and_get_serving_mean(3.5) == 3.5
