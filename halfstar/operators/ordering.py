"""Exact quantiles, prefix sums and ranks that avoid sorting a table in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
    struct,
    width_bucket,
)

from halfstar.storage.scratch import materialise

HISTOGRAM_BINS = 1024
TOP_K_MERGE_BUCKETS = 1024


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    usual_range: tuple[float, float],
) -> list[float]:
    """Return linearly interpolated quantiles of a column of finite numbers, or [] if it has none.

    A histogram locates the bin containing each target rank, and that bin is subdivided until it
    holds one distinct value. Only bin statistics are collected. A rating scale needs a single
    scan. `usual_range` sets the initial bins; values outside it cost extra scans but do not change
    the result.
    """
    bins = _histogram(_select_non_null_values(df, column), *usual_range)
    return quantiles_from_bins(df, column, probabilities, bins)


def value_bin(value: str | Column, low: float, high: float) -> Column:
    return width_bucket(value, lit(float(low)), lit(float(high)), HISTOGRAM_BINS)


def quantiles_from_bins(
    df: DataFrame, column: str, probabilities: Sequence[float], bins: Sequence[Row]
) -> list[float]:
    """Compute `exact_quantiles` from an initial histogram: sorted bins with `n`, `low`, `high`."""
    if not bins:
        return []
    values_df = _select_non_null_values(df, column)
    positions = [p * (sum(bin_row.n for bin_row in bins) - 1) for p in probabilities]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _values_at_ranks(values_df, bins, ranks, first_rank=0)

    def interpolate(position: float) -> float:
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return [interpolate(position) for position in positions]


def add_bucketed_prefix_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    bucket: Column,
    order_by: Sequence[str | Column],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum of each of `sum_exprs` per `partition_by` group, starting at 0.

    `bucket` must be non-decreasing in `order_by` and split a group into buckets of bounded size.
    A row's sum covers the preceding buckets plus the preceding rows of its own bucket, so the only
    window over a whole group sees one row per bucket. `df` is read twice and should be
    materialised.
    """
    df = df.withColumns({"_stretch": bucket, **sum_exprs})
    bucket_keys = [*partition_by, "_stretch"]

    def sum_preceding(name: str, window: Window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(name).over(frame), lit(0))

    group_window = Window.partitionBy(*partition_by).orderBy("_stretch")
    offsets_df = (
        df.groupBy(*bucket_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_exprs))
        .select(
            *bucket_keys,
            struct(
                *(sum_preceding(name, group_window).alias(name) for name in sum_exprs)
            ),
        )
        .toDF(*bucket_keys, "_offset")
    )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(*order_by)
    return (
        df.join(offsets_df, bucket_keys)
        .withColumns(
            {
                name: col("_offset")[name] + sum_preceding(name, bucket_window)
                for name in sum_exprs
            }
        )
        .drop("_stretch", "_offset")
    )


def with_prefix_sums(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str | Column],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Apply `add_bucketed_prefix_sums`, bucketing by range partition. `order_by` must not tie."""
    partitioned_df = df.repartitionByRange(*partition_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    return add_bucketed_prefix_sums(
        materialise(partitioned_df), partition_by, col("_range"), order_by, sum_exprs
    ).drop("_range")


def with_rank(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a 1-based `rank` within each `partition_by` group. `order_by` must have no ties."""
    ranked_df = with_prefix_sums(df, partition_by, order_by, {"rank": lit(1)})
    return ranked_df.withColumn("rank", col("rank") + 1)


def top_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each `partition_by` group, with a 1-based `rank`.

    Runs in two stages so that no task receives a group's rows from every input partition.
    """

    def take_top_k(df: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("rank", rank).where(col("rank") <= k)

    bucketed_df = df.withColumn("_merger", spark_partition_id() % TOP_K_MERGE_BUCKETS)
    return take_top_k(
        take_top_k(bucketed_df, *partition_by, "_merger").drop("_merger"), *partition_by
    )


def top_with_ties(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the top `k` rows by `column`, including ties. `df` should be materialised."""
    cutoff = df.orderBy(desc(column)).limit(k).agg(F.min(column)).collect()[0][0]
    return df.where(col(column) >= lit(cutoff))


def _select_non_null_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(col(column).cast("double").alias("value")).where(
        "value IS NOT NULL"
    )


def _histogram(values_df: DataFrame, low: float, high: float) -> list[Row]:
    """Return the non-empty bins in order, each with its row count, minimum and maximum."""
    bins_df = values_df.groupBy(value_bin("value", low, high)).agg(
        count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    return sorted(bins_df.collect(), key=lambda bin_row: bin_row.low)


def _values_at_ranks(
    values_df: DataFrame, bins: list[Row], ranks: set[int], first_rank: int
) -> dict[int, float]:
    values_by_rank: dict[int, float] = {}
    for bin_row in bins:
        ranks_in_bin = {
            rank for rank in ranks if first_rank <= rank < first_rank + bin_row.n
        }
        if ranks_in_bin and bin_row.low == bin_row.high:
            values_by_rank |= dict.fromkeys(ranks_in_bin, bin_row.low)
        elif ranks_in_bin:
            bin_values_df = values_df.where(
                col("value").between(bin_row.low, bin_row.high)
            )
            sub_bins = _histogram(bin_values_df, bin_row.low, bin_row.high)
            if len(sub_bins) == 1:
                raise ValueError("quantiles need finite numbers")
            values_by_rank |= _values_at_ranks(
                values_df, sub_bins, ranks_in_bin, first_rank
            )
        first_rank += bin_row.n
    return values_by_rank
