"""Write the train, test and validation splits, or a k-core filtered training set."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import fields
from fractions import Fraction
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.cores import MIN_SUPPORT, mark_k_core
from halfstar.operators.splits import HOLDOUT_FRACTION, SEED, Split, three_way_split
from halfstar.sources.site import load_ratings
from halfstar.storage.stages import StageCache
from halfstar.storage.tables import Table


def split_ratings(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    seed: int = SEED,
    holdout_fraction: Fraction = HOLDOUT_FRACTION,
) -> Split:
    """Split a Parquet table into the tables `train`, `test`, `validation` and `dropped`."""
    stages = StageCache(
        spark, output, [ratings_path], seed=seed, share=holdout_fraction
    )
    return write_split(
        stages,
        partial(
            three_way_split, load_ratings(spark, ratings_path), holdout_fraction, seed
        ),
    )


def write_split(stages: StageCache, build_split: Callable[[], Split]) -> Split:
    """Write each split as a stage. Splits are deterministic, so a restart can add missing ones."""
    get_split = cache(build_split)

    def build(name: str) -> DataFrame:
        return getattr(get_split(), name)

    return Split(
        **stages.tables({f.name: partial(build, f.name) for f in fields(Split)})
    )


def write_core(
    ratings: DataFrame,
    output: str,
    min_movies: int = MIN_SUPPORT,
    min_users: int = MIN_SUPPORT,
) -> DataFrame:
    """Write the k-core ratings to a table. Returns all ratings with an `in_core` flag."""
    flagged = mark_k_core(ratings, min_movies, min_users)
    Table(ratings.sparkSession, output).replace(
        flagged.where("in_core").drop("in_core")
    )
    return flagged
