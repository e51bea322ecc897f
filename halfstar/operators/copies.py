"""Deduplication, replication and anti-join operators for rows with any number of duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence, struct

from halfstar.operators.lookup import Lookup
from halfstar.session import small_tasks

# Maximum number of copies of a single row that a task generates at once.
COPIES_PER_CHUNK = 50_000


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, replacing that column with a zero-based copy index.

    Counts must be at least 1. Large counts are split into chunks that separate tasks expand.
    """
    last_idx = col(count_col) - 1
    is_large = col(count_col) > COPIES_PER_CHUNK
    starts = explode(sequence(lit(0), last_idx, lit(COPIES_PER_CHUNK)))
    chunked = (
        rows.where(is_large)
        .withColumn("_start", starts)
        .repartition(*rows.columns, "_start")
    )
    unchunked = rows.where(~is_large).withColumn("_start", lit(0).cast("long"))
    indices = sequence(
        "_start", F.least(col("_start") + (COPIES_PER_CHUNK - 1), last_idx)
    )
    return (
        unchunked.unionByName(chunked)
        .withColumn(count_col, explode(indices))
        .drop("_start")
    )


def deduplicate_with_counts(rows: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows, with the number of occurrences of each in `count_col`."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(count_col))


def null_safe_anti_join(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Anti-join `rows` with `other` on all columns using null-safe equality, keeping duplicates.

    One aggregation over both sides combines duplicates before the shuffle and finds the common
    rows. There are usually few, in which case they are removed without shuffling `rows` again.
    """
    row_struct = struct(*rows.columns).alias("_row")
    combined = rows.select(row_struct, lit(True).alias("own")).union(
        other.select(row_struct, lit(False))
    )
    common_rows = (
        combined.groupBy("_row")
        .agg(count_if("own").alias("n"), count("*").alias("n_both"))
        .where("n > 0 AND n < n_both")
    )
    with small_tasks(rows.sparkSession, rows.count() + other.count()):
        lookup = Lookup.store(common_rows.select("_row", "n"), ["_row"])
    return lookup.join(rows.select(row_struct), how="anti").select("_row.*")


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    least: bool = False,
) -> DataFrame:
    """Keep the greatest row per key by `order_by`, or the smallest if `least`. Nulls sort first.

    Uses an aggregate rather than a window, so hot keys are reduced before the shuffle. The
    remaining columns break ties, which makes the result independent of the input order.
    """
    tiebreakers = [name for name in rows.columns if name not in {*keys, *order_by}]
    selected = (F.min if least else F.max)(struct(*order_by, *tiebreakers)).alias(
        "_winner"
    )
    return (
        rows.groupBy(*keys)
        .agg(selected)
        .select(*keys, "_winner.*")
        .select(*rows.columns)
    )
