"""Point-in-time running counts and sums over strictly earlier events."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    when,
)

from halfstar.operators.lookup import Lookup
from halfstar.operators.ordering import add_bucketed_prefix_sums
from halfstar.session import get_shuffle_partitions
from halfstar.storage.scratch import materialise

SLOTS_PER_PARTITION = 16

# A time slot is skewed when it exceeds its target row count by this factor.
SKEW_FACTOR = 8

# Timestamps are grouped into buckets of 2**20 seconds, about twelve days.
TIME_BUCKET_BITS = 20


def with_prior_totals(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Add the row count and sum of `value_column` over rows with a strictly earlier `ts_epoch`.

    `n_before` and `total_before` are per key; `all_n_before` and `all_total_before` are global.
    Rows are partitioned into time slots small enough for one task. Each result is the slot's
    starting offset, joined from a small aggregate table, plus a window aggregate within the slot.
    """
    slotted_df = df.withColumns(_slots(df))
    slot_offsets = _compute_slot_offsets(slotted_df, key, value_column)

    def build_window_totals(prefix: str, *partition_by: str) -> dict[str, Column]:
        window = Window.partitionBy("_slot", "_spread", *partition_by).orderBy(
            "ts_epoch"
        )
        frame = window.rangeBetween(Window.unboundedPreceding, -1)
        return {
            f"_{prefix}n_before": count("*").over(frame),
            f"_{prefix}total_before": coalesce(F.sum(value_column).over(frame), lit(0)),
        }

    # Apply the coarser window first so that the per-key window reuses its shuffle.
    windowed_df = slotted_df.withColumns(build_window_totals("all_")).withColumns(
        build_window_totals("", key)
    )
    total_columns = ["n_before", "total_before", "all_n_before", "all_total_before"]
    return slot_offsets.join(windowed_df, *total_columns, how="inner").select(
        *df.columns,
        *((col(name) + col(f"_{name}")).alias(name) for name in total_columns),
    )


def _slots(df: DataFrame) -> dict[str, Column]:
    """Build `_slot`, the start time of the row's slot, and `_spread`, a salt for skewed slots.

    Skewed slots are split into one-second slots. Rows with the same timestamp do not contribute to
    each other's totals, so they can be distributed across any number of tasks.
    """
    timestamp = col("ts_epoch")
    n_rows, n_buckets = df.agg(
        count("*"), approx_count_distinct(shiftright(timestamp, TIME_BUCKET_BITS))
    ).collect()[0]
    n_slots = SLOTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    slot_start = timestamp - pmod(
        timestamp, lit(max(1, (n_buckets << TIME_BUCKET_BITS) // n_slots))
    )

    # Fewer than n_slots / SKEW_FACTOR slots can be skewed.
    skew_threshold = SKEW_FACTOR * math.ceil(n_rows / n_slots)
    skewed_slots = (
        df.groupBy(slot_start).count().where(col("count") > skew_threshold).collect()
    )
    is_skewed = slot_start.isin([slot for slot, _ in skewed_slots])
    return {
        "_slot": when(is_skewed, timestamp).otherwise(slot_start),
        "_spread": when(is_skewed, spark_partition_id()).otherwise(0),
    }


def _compute_slot_offsets(slotted_df: DataFrame, key: str, value_column: str) -> Lookup:
    """Compute the four running totals at the start of each slot, for each key in that slot."""
    key_totals_df = materialise(
        slotted_df.groupBy(key, "_slot").agg(
            count("*").alias("n"), F.sum(value_column).alias("total")
        )
    )
    slot_totals_df = key_totals_df.groupBy("_slot").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )

    def add_running_totals(
        totals_df: DataFrame, partition_by: list[str], prefix: str
    ) -> DataFrame:
        sum_exprs = {
            f"{prefix}n_before": col("n"),
            f"{prefix}total_before": col("total"),
        }
        time_bucket = shiftright("_slot", TIME_BUCKET_BITS)
        return add_bucketed_prefix_sums(
            totals_df, partition_by, time_bucket, ["_slot"], sum_exprs
        ).drop("total")

    offsets_df = add_running_totals(key_totals_df, [key], "").join(
        add_running_totals(slot_totals_df, [], "all_").drop("n"), "_slot"
    )
    return Lookup.store(offsets_df, [key, "_slot"])
