from __future__ import annotations

from halfstar.functions.periods import with_day
from halfstar.models.additive import fit_baseline
from halfstar.models.three_way import ThreeWaySettings, fit_three_way
from tests.scale.ratings import make_skewed_ratings
from tests.support import collect_stage_metrics


def test_user_factors_are_written_once_regardless_of_iteration_count(spark):
    ratings = make_skewed_ratings(spark, 20_000, 8000)
    train = with_day(ratings.withColumn("ts_epoch", ratings.ts_epoch % 1_000_000))
    baseline = fit_baseline(train)
    settings = ThreeWaySettings(tolerance=1.0)
    stages = collect_stage_metrics(
        spark, lambda: fit_three_way(baseline, train, settings)
    )
    n_users = baseline.effect("user").table.n_keys
    assert [stage.outputRecords() for stage in stages].count(n_users) == 1
