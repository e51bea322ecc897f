"""Synthetic ratings and Spark I/O metrics for the scale tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_stage_metrics


def make_skewed_ratings(
    spark: SparkSession, n_rows: int, n_users: int, seed: int = 0
) -> DataFrame:
    """Generate ratings for 500 movies over 30 years. User 0 is a hot key with 10% of the rows."""
    user_hash, movie_hash, rating_hash, ts_hash = (
        f"xxhash64(id, {seed}, {column})" for column in range(4)
    )
    return spark.range(n_rows, numPartitions=2).selectExpr(
        f"if(id % 10 = 0, 0, pmod({user_hash}, {n_users})) AS user_id",
        f"pmod({movie_hash}, 500) AS movie_id",
        f"(1 + pmod({rating_hash}, 10)) / 2 AS rating",
        f"pmod({ts_hash}, 946000000) AS ts_epoch",
    )


def measure_shuffle_and_output_bytes(
    spark: SparkSession, job: Callable[[], object]
) -> int:
    """Run the job and return the sum of its shuffle write bytes and output bytes."""
    return sum(
        stage.shuffleWriteBytes() + stage.outputBytes()
        for stage in collect_stage_metrics(spark, job)
    )


def count_shuffled_rows(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )
