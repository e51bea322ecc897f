from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from halfstar.operators.merge import MergeTable
from halfstar.storage import scratch
from halfstar.storage.files import FileSystem
from halfstar.storage.stages import StageCache
from halfstar.storage.tables import CommitLog, Table
from tests.support import Stopped, create_df, rows_of, stop_at_commit


def ids(df) -> list[int]:
    return [row[0] for row in rows_of(df)]


def mock_session_without_checkpoint_dir(master: str) -> mock.Mock:
    spark = mock.Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.side_effect = [None, "file:/made/up"]
    spark.sparkContext.master = master
    return spark


def test_latest_commit_is_found_for_any_log_length(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert log.latest() is None
    for number in range(18):
        log.commit({"number": number})
        assert log.latest() == {"number": number}


def test_commit_file_is_never_overwritten(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = str(tmp_path / "record")
    fs.create_text(path, "première")
    with pytest.raises(FileExistsError):
        fs.create_text(path, "second")
    assert fs.read_text(path) == "première"


def test_table_supports_append_and_self_overwrite(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    table.append(spark.range(1, 3), batch=7)
    assert (ids(table.read()), table.notes()) == ([0, 1, 1, 2], {"batch": 7})
    table.replace(table.read().distinct())
    assert ids(Table(spark, tmp_path).read()) == [0, 1, 2]


def test_interrupted_write_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(2))
    with stop_at_commit("_commits"), pytest.raises(Stopped):
        table.replace(spark.range(5))
    assert ids(table.read()) == [0, 1]


def test_stage_is_rebuilt_only_when_inputs_or_settings_change(spark, tmp_path):
    source = tmp_path / "source.txt"
    source.write_text("one")
    build = mock.Mock(return_value=spark.range(1))

    def run_and_count_builds(seed: int) -> int:
        StageCache(spark, str(tmp_path / "out"), [str(source)], seed=seed).table(
            "stage", build
        )
        return build.call_count

    assert [
        run_and_count_builds(1),
        run_and_count_builds(1),
        run_and_count_builds(2),
    ] == [1, 1, 2]
    source.write_text("another")
    assert run_and_count_builds(2) == 3


def test_merges_are_order_independent_idempotent_and_compacted(
    spark, tmp_path, either_join
):
    table = MergeTable(spark, str(tmp_path), ["key"], ["version"], max_parts=3)
    batches = [
        [(1, 1, "a"), (2, 5, "b"), (4, 1, "z")],
        [(1, 3, "c"), (1, 2, "d")],
        [(2, 4, "e")],
    ]
    for batch in [*batches, batches[0], [(3, 1, None)]]:
        table.merge(create_df(spark, batch, "key INT, version INT, value STRING"))
    assert rows_of(table.read()) == [
        (1, 3, "c"),
        (2, 5, "b"),
        (3, 1, None),
        (4, 1, "z"),
    ]
    assert len(table.table.parts()) == 2


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["id"], ["version"], max_parts=2)
    table.merge(spark.range(50_000).selectExpr("id", "0 AS version"))
    (base_part,) = table.table.parts()
    for version in (2, 1):
        table.merge(spark.range(1).selectExpr("id", f"{version} AS version"))
    assert table.table.parts()[:-1] == [base_part]
    table.compact()
    assert len(table.table.parts()) == 1
    assert tuple(table.read().selectExpr("count(*)", "sum(version)").first()) == (
        50_000,
        2,
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_keeps_other_files(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    unrelated_file = checkpoint_dir / "bystander"
    unrelated_file.write_text("")
    with mock.patch.object(scratch, "_written", []):
        scratch_file = Path(
            urlparse(scratch.materialise(spark.range(3)).inputFiles()[0]).path
        )
        assert scratch_file.is_relative_to(checkpoint_dir) and scratch_file.exists()
        scratch.release_scratch(spark)
    assert unrelated_file.exists() and not scratch_file.exists()


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.new_scratch_path(mock_session_without_checkpoint_dir("yarn"), "table")


def test_local_session_gets_default_checkpoint_dir():
    spark = mock_session_without_checkpoint_dir("local[2]")
    assert scratch.new_scratch_path(spark, "table").startswith("file:/made/up/")
    spark.sparkContext.setCheckpointDir.assert_called_once()
