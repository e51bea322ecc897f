"""Test the outputs of multi-stage jobs and how they resume after an interruption."""

from __future__ import annotations

from fractions import Fraction
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from halfstar.plans import training
from halfstar.plans.sensitivity import run_sensitivity
from halfstar.plans.study import Study, StudySettings, run_study, write_report
from halfstar.plans.training import NothingToScoreError, Training
from halfstar.sources.site import table_path
from halfstar.storage.tables import Table
from tests.sites import FILMS, make_edge_case_ratings, write_site
from tests.support import Stopped, rows_of, stop_at_commit

ROWS = make_edge_case_ratings(900, seed=6)


def list_commits(output_dir: Path) -> set[str]:
    return {
        str(file.relative_to(output_dir))
        for file in output_dir.rglob("_commits/*.json")
    }


def get_committed_tables(commits: set[str]) -> list[str]:
    return sorted(commit.split("/_commits/")[0] for commit in commits)


def create_training(spark, site: str, output_dir: Path) -> Training:
    paths = table_path(site, "ratings"), table_path(site, "probe_ratings")
    return Training.from_paths(spark, *paths, str(output_dir))


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    """Interrupt and resume a study twice, recording the commits present after each run."""
    base_dir = tmp_path_factory.mktemp("study")
    (base_dir / "ratings.txt").write_text(
        "".join("::".join(map(str, row)) + "\n" for row in ROWS)
    )
    (base_dir / "films.txt").write_text(
        "".join(f"{m}::Film no. {m}::Drama\n" for m in FILMS[2:])
    )
    output_dir = base_dir / "out"
    args = (
        spark,
        str(base_dir / "ratings.txt"),
        str(base_dir / "films.txt"),
        str(output_dir),
    )

    commits = []
    with stop_at_commit("/model/"), pytest.raises(Stopped):
        run_study(*args)
    commits.append(list_commits(output_dir))
    leaderboard = rows_of(run_study(*args))
    commits.append(list_commits(output_dir))
    with stop_at_commit("/shrinkage_users/"), pytest.raises(Stopped):
        write_report(*args)
    commits.append(list_commits(output_dir))
    manifest = dict(rows_of(write_report(*args)))
    commits.append(list_commits(output_dir))

    site = base_dir / "site"
    stage_to_table = {
        "train": "ratings",
        "test": "probe_ratings",
        "validation": "audit_ratings",
        "catalogue": "movies",
    }
    for stage, table_name in stage_to_table.items():
        Table(spark, output_dir / stage).read().write.parquet(
            table_path(str(site), table_name)
        )
    for stage, table_name in (("train", "rating_lines"), ("catalogue", "movie_lines")):
        lines_df = (
            Table(spark, output_dir / stage)
            .read()
            .selectExpr("1L", "concat_ws('::', *)")
        )
        lines_df.toDF("file_id", "line").write.parquet(
            table_path(str(site), table_name)
        )
    return SimpleNamespace(
        arguments=args,
        output=output_dir,
        site=str(site),
        commits=commits,
        leaderboard=leaderboard,
        manifest=manifest,
    )


def test_resumed_study_writes_only_missing_stages(study):
    assert {"train", "curves/day_reg", "comparison"} <= set(
        get_committed_tables(study.commits[0])
    )
    assert get_committed_tables(study.commits[1] - study.commits[0]) == [
        "leaderboard",
        "model",
    ]


def test_manifest_is_written_after_last_report_section(study):
    written_tables = get_committed_tables(study.commits[3] - study.commits[2])
    assert written_tables == ["panel", "report/manifest", "report/shrinkage_users"]


def test_split_and_quarantine_counts_sum_to_input_count(spark, study):
    stages = ("train", "test", "validation", "dropped", "quarantine")
    counts = [Table(spark, study.output / stage).read().count() for stage in stages]
    assert all(counts) and sum(counts) == len(ROWS)


def test_rating_files_are_scanned_once_for_splits_and_quarantine(study, tmp_path):
    original_init = DataFrameWriter.__init__
    with mock.patch.object(
        DataFrameWriter, "__init__", autospec=True, side_effect=original_init
    ) as mock_init:
        assert Study(*study.arguments[:3], str(tmp_path)).split.train.count()
    scanned_files = [
        file for call in mock_init.call_args_list for file in call.args[1].inputFiles()
    ]
    assert sum(file.endswith("ratings.txt") for file in scanned_files) == 1


def test_conclusion_excludes_coarse_time_models(spark, study):
    conclusion_df = Table(spark, study.output / "report" / "conclusion").read()
    assert rows_of(conclusion_df) == study.leaderboard[:4] + study.leaderboard[7:]


def test_changing_panel_rewrites_report_but_not_study(spark, study):
    commits_before = list_commits(study.output)
    assert (
        dict(rows_of(write_report(*study.arguments, panel=[0, 33]))) == study.manifest
    )
    assert [row[0] for row in rows_of(Table(spark, study.output / "panel").read())] == [
        0,
        33,
    ]
    written_tables = get_committed_tables(list_commits(study.output) - commits_before)
    assert all(name.startswith(("report/", "panel")) for name in written_tables)


def test_sensitivity_runs_are_isolated_and_use_their_own_settings(
    spark, study, tmp_path
):
    run_settings = [
        StudySettings(),
        StudySettings(seed=2, share=Fraction(1, 4), grid=(17.0, 33.0)),
    ]
    default_run, custom_run = sorted(
        run_sensitivity(*study.arguments[:2], str(tmp_path), run_settings).collect()
    )
    assert (default_run.rmse, default_run.n_scored) == pytest.approx(
        study.leaderboard[-1][3:]
    )
    assert {custom_run.lam_movie, custom_run.lam_user, custom_run.lam_day} <= {17, 33}
    assert 0.22 < custom_run.n_test / (custom_run.n_train + custom_run.n_test) < 0.26
    assert rows_of(Table(spark, tmp_path / "run-2" / "settings").read()) == [
        (2, 0.25, [17, 33])
    ]
    assert Table(spark, tmp_path / "run-2" / "curves" / "day_reg").read().count() == 2


def test_job_fails_when_method_has_no_rows_to_score(spark, tmp_path):
    site = write_site(
        tmp_path, ratings=[(1, 1, 3.0, 0)], probe_ratings=[(1, 1, 4.0, 10**6)]
    )
    with pytest.raises(NothingToScoreError, match="for day_reg"):
        create_training(spark, site, tmp_path / "out").save_final_model()
