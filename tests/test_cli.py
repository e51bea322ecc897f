from __future__ import annotations

import inspect
from unittest import mock

import pytest

from halfstar import cli
from halfstar.queries.updates import MERGE_RATING_FEED_SQL
from halfstar.sources.site import read_table, table_path
from halfstar.storage import scratch
from halfstar.storage.tables import Table
from tests.support import assert_same_table, run_sql


@pytest.fixture
def run(spark, capsys):
    """Run a command in the shared session, without releasing other tests' scratch tables."""

    def run_command(*args) -> str:
        with (
            mock.patch.object(cli, "build_session", return_value=spark),
            mock.patch.object(scratch, "_written", []),
        ):
            cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_pipeline_commands_run_end_to_end(spark, run, odd_site, tmp_path):
    splits_dir = tmp_path / "sets"
    model_dir = tmp_path / "training" / "model"
    run(
        "split",
        table_path(odd_site, "ratings"),
        splits_dir,
        "--seed",
        3,
        "--share",
        0.3,
    )
    n_train, n_test = (
        Table(spark, splits_dir / name).read().count() for name in ("train", "test")
    )
    assert 0.27 < n_test / (n_train + n_test) < 0.31
    train_output = run(
        "train",
        splits_dir / "train",
        splits_dir / "test",
        model_dir.parent,
        "--grid",
        "12.5,1012.5",
    )
    assert "day_reg" in train_output and train_output.count("12.5") == 3
    assert "meets_goal" in run("validate", splits_dir / "validation", model_dir)
    for _ in range(2):
        run(
            "score",
            table_path(odd_site, "score_requests"),
            model_dir,
            tmp_path / "scores",
        )
    n_requests = read_table(spark, odd_site, "score_requests").count()
    assert Table(spark, tmp_path / "scores").read().count() == n_requests


def test_merged_ratings_require_export_before_downstream_use(
    spark, run, odd_site, tmp_path
):
    merged_dir = tmp_path / "merged"
    export_dir = tmp_path / "exported"
    run(
        "merge-feed",
        table_path(odd_site, "ratings"),
        table_path(odd_site, "rating_feed"),
        merged_dir,
    )
    with pytest.raises(ValueError, match="superseded"):
        run("split", merged_dir, tmp_path / "sets")
    run("export-current", merged_dir, export_dir)
    current_ratings = Table(spark, export_dir).read().toArrow()
    assert_same_table(current_ratings, run_sql(MERGE_RATING_FEED_SQL, odd_site))


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_help_lists_all_arguments(capsys, name):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out.lower()
    _, *parameters = inspect.signature(cli.COMMANDS[name]).parameters
    assert all(parameter in help_text for parameter in parameters)
