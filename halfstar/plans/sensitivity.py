"""Sensitivity analysis: rerun the study's split, tuning and validation with different settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.functions.periods import with_day
from halfstar.models.evaluation import validate
from halfstar.plans.ingest import ingest_ratings
from halfstar.operators.splits import three_way_split
from halfstar.plans.splitting import write_split
from halfstar.plans.study import StudySettings
from halfstar.plans.training import Training
from halfstar.session import run_concurrently
from halfstar.storage.files import join_path
from halfstar.storage.stages import StageCache


def run_sensitivity(
    spark: SparkSession, rating_files: str, output: str, runs: Sequence[StudySettings]
) -> DataFrame:
    """Return `n_train`, `n_test` and the `validate` metrics for each `run`, numbered from 1.

    The files are ingested once. Each run writes its `settings`, splits, `curves`, `model` and
    `result` under `run-<number>`, and a restart reuses completed stages.
    """
    ratings = ingest_ratings(spark, rating_files, join_path(output, "loaded")).ratings

    def execute_run(run_id: int, settings: StudySettings) -> DataFrame:
        stages = StageCache(
            spark,
            join_path(output, f"run-{run_id}"),
            [rating_files],
            **asdict(settings),
        )
        settings_df = spark.range(1).select(
            lit(settings.seed).alias("seed"),
            lit(float(settings.share)).alias("share"),
            lit(list(settings.grid)).cast("array<double>").alias("grid"),
        )
        stages.table("settings", lambda: settings_df)
        result = stages.table(
            "result", partial(_run_experiment, stages, ratings, settings)
        )
        return result.select(lit(run_id).alias("run"), "*")

    jobs = [partial(execute_run, *run_args) for run_args in enumerate(runs, start=1)]
    return reduce(DataFrame.unionByName, run_concurrently(spark, jobs))


def _run_experiment(
    stages: StageCache, ratings: DataFrame, settings: StudySettings
) -> DataFrame:
    split = write_split(
        stages, partial(three_way_split, ratings, settings.share, settings.seed)
    )
    model = Training(split.train, split.test, stages, settings.grid).final_model
    row_counts = {"n_train": model.n_rows, "n_test": split.test.count()}
    count_columns = (
        lit(n).cast("bigint").alias(name) for name, n in row_counts.items()
    )
    return validate(model, with_day(split.validation)).select(*count_columns, "*")
