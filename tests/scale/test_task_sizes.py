"""Task count, not task size, must grow with input. The size limit is scaled down for test data."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from halfstar import session
from halfstar.models.additive import aggregate_by_key
from halfstar.operators.blocks import build_user_blocks
from halfstar.operators.copies import null_safe_anti_join
from halfstar.operators.merge import MergeTable
from halfstar.session import small_tasks, temporary_settings
from halfstar.sources.site import USER_MOVIE_KEY
from tests.scale.ratings import make_skewed_ratings
from tests.support import collect_stage_metrics

N_ROWS = 40_000
SPLIT, SHUFFLED = session.TASK_BYTES


@pytest.fixture
def ratings(spark, tmp_path, monkeypatch):
    path = tmp_path / "ratings.parquet"
    pq.write_table(
        make_skewed_ratings(spark, N_ROWS, 5000).toArrow(), path, row_group_size=2000
    )
    monkeypatch.setitem(session.TASK_BYTES, SPLIT, path.stat().st_size // 10)
    return spark.read.parquet(str(path))


def measure_max_scan_tasks(spark, job) -> int:
    return max(
        stage.numTasks()
        for stage in collect_stage_metrics(spark, job)
        if stage.inputRecords() > 1000
    )


def test_small_tasks_keeps_lower_session_limits_and_restores_settings(spark):
    with temporary_settings(spark, {SPLIT: "2mb", SHUFFLED: "1g"}):
        with small_tasks(spark, 500 * session.ROWS_PER_TASK):
            active_settings = list(
                map(
                    spark.conf.get,
                    [SPLIT, SHUFFLED, session.INITIAL_PARTITIONS_SETTING],
                )
            )
        assert active_settings == ["2mb", str(16 * 2**20), "500"]
        assert spark.conf.get(SHUFFLED) == "1g"


def test_merge_uses_small_tasks(spark, ratings, tmp_path):
    table = MergeTable(spark, str(tmp_path / "merged"), USER_MOVIE_KEY, ["ts_epoch"])
    assert measure_max_scan_tasks(spark, lambda: table.merge(ratings)) >= 10


def test_build_user_blocks_uses_small_tasks(spark, ratings):
    def build_blocks() -> None:
        with build_user_blocks(
            aggregate_by_key(ratings, USER_MOVIE_KEY, "rating"), ["total"], N_ROWS
        ).cached() as blocks:
            blocks.packed.count()

    assert measure_max_scan_tasks(spark, build_blocks) >= 10


def test_null_safe_anti_join_uses_small_tasks(spark, ratings):
    assert (
        measure_max_scan_tasks(
            spark, lambda: null_safe_anti_join(ratings.where("user_id = 1"), ratings)
        )
        >= 10
    )
