from __future__ import annotations

from contextlib import ExitStack

import pyarrow.parquet as pq

from halfstar import session
from halfstar.models.additive import fit_baseline
from tests.scale.ratings import make_skewed_ratings
from tests.support import collect_stage_metrics


def test_every_effect_is_fitted_in_small_tasks(spark, tmp_path, monkeypatch):
    path = tmp_path / "ratings.parquet"
    split_size_key = "spark.sql.files.maxPartitionBytes"
    pq.write_table(
        make_skewed_ratings(spark, 40_000, 5000).toArrow(), path, row_group_size=2000
    )
    monkeypatch.setitem(session.TASK_BYTES, split_size_key, path.stat().st_size // 10)
    stages = collect_stage_metrics(
        spark, lambda: fit_baseline(spark.read.parquet(str(path)))
    )
    scan_task_counts = [
        stage.numTasks() for stage in stages if stage.inputRecords() == 40_000
    ]
    assert len(scan_task_counts) == 2 and min(scan_task_counts) >= 10


def test_small_tasks_settings_apply_until_last_overlapping_context_exits(spark):
    def get_task_sizes() -> list[str | None]:
        return [spark.conf.get(key, None) for key in session.TASK_BYTES]

    original_sizes = get_task_sizes()
    with ExitStack() as first_context:
        first_context.enter_context(session.small_tasks(spark))
        with session.small_tasks(spark):
            first_context.close()
            assert get_task_sizes() == list(map(str, session.TASK_BYTES.values()))
    assert get_task_sizes() == original_sizes
