"""Parquet storage partitioned by time period, so that readers list only the partitions they need."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.storage.files import FileSystem, join_path


def append_by_period(df: DataFrame, period: Column, path: str) -> None:
    """Append rows to their period partitions. Not idempotent: a repeated call writes duplicates."""
    df.withColumn("period", period).write.parquet(
        path, mode="append", partitionBy="period"
    )


def read_periods(
    spark: SparkSession, path: str, periods: Iterable[int], schema: StructType | str
) -> DataFrame:
    """Read the partitions for the given periods, skipping any that do not exist."""
    partition_paths = (
        join_path(path, f"period={period}") for period in sorted(set(periods))
    )
    return spark.read.schema(schema).parquet(
        *filter(FileSystem(spark, path).exists, partition_paths)
    )
