"""Run NumPy kernels over Spark columns in batches of a few megabytes."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, lit, make_valid_utf8

from halfstar.llm.arrays import (
    RaggedArray,
    TextArray,
    lengths_to_bounds,
    run_start_mask,
    mix64,
    take_unchecked,
)

# Kernels that work on distinct words benefit from large slices. Kernels that scan bytes benefit
# from slices small enough to fit in the CPU cache.
SLICE_SIZE = 2**22
CACHED_SLICE_SIZE = 2**18

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**23

SLOTS_PER_STRIPE = 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already configures a size.

    Spark's default suits narrow rows. With text columns, it uses hundreds of megabytes per worker.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS so that idle workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    _freeze_gc()


@cache
def _freeze_gc() -> None:
    """Freeze live objects once so that the worker's GC after each task skips loaded libraries."""
    gc.collect()
    gc.freeze()


def sanitize_text(column: str | Column) -> Column:
    """Prepare text for kernels: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def slice_by_size(values: pa.Array, slice_size: int = SLICE_SIZE) -> list[slice]:
    """Split texts or lists into slices of about `slice_size` bytes or elements, keeping rows whole."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    bounds = lengths_to_bounds(length_fn(values).fill_null(0).to_numpy())
    slice_ids = bounds[:-1] * round(bounds[-1] / slice_size) // (bounds[-1] + 1)
    slice_bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    return [slice(*pair) for pair in pairwise(slice_bounds)]


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup a task's batches, whatever their size, into tables with about `target_bytes` of `column`."""
    chunks, n_bytes = [], 0
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in slice_by_size(
                batch[column], min(target_bytes, CACHED_SLICE_SIZE)
            )
        ):
            chunks.append(chunk)
            n_bytes += chunk[column].nbytes
            if n_bytes >= target_bytes:
                yield pa.Table.from_batches(chunks)
                chunks, n_bytes = [], 0
    if chunks:
        yield pa.Table.from_batches(chunks)


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply a kernel to a column as an Arrow UDF, returning one value per row."""
    limit_arrow_batch_size(SparkSession.active())

    def process_batch(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                kernel(values[row_slice])
                for row_slice in slice_by_size(values, slice_size)
            ]
        )
        release_memory()
        return results

    # Kernels are deterministic, but this flag stops Spark re-evaluating the UDF for a later filter.
    return arrow_udf(process_batch, schema).asNondeterministic()(column)


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.record_batch(dict(fields)).to_struct_array()


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, overwriting only columns with the same names."""
    temp_name = field_names[0]
    return df.withColumn(temp_name, struct_col).withColumns(
        {name: col(temp_name)[name] for name in field_names}
    )


def pack_buckets(keys: np.ndarray, n_buckets: int, **columns: np.ndarray) -> pa.Table:
    """Hash-partition columns by key into one row per non-empty bucket, packed as raw bytes.

    Spark copies binary values in bulk, whereas it would convert list elements one by one.
    """
    hashes = mix64(keys)
    # In NumPy, floor division by a constant is many times faster than modulo.
    buckets = (hashes - hashes // n_buckets * n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(take_unchecked(buckets, order)))
    bounds = np.append(bucket_starts, len(order))
    packed = {
        name: TextArray(
            take_unchecked(values, order).view(np.uint8), values.itemsize * bounds
        ).to_arrow()
        for name, values in columns.items()
    }
    return pa.table({"bucket": buckets[order[bucket_starts]].astype(np.int64)} | packed)


def unpack_buckets(
    packed: pa.Table | pa.RecordBatch, *dtypes: type
) -> list[np.ndarray]:
    """Decode `pack_buckets` rows into NumPy arrays, given the dtype of each column after `bucket`."""
    columns = (
        TextArray.of(column.combine_chunks()) for column in pa.table(packed).columns[1:]
    )
    return [
        column.values.view(dtype) for column, dtype in zip(columns, dtypes, strict=True)
    ]


def aggregate_slot_counts(
    texts_df: DataFrame,
    count_fn: Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray | int]]],
    n_slots: int,
    slice_size: int = SLICE_SIZE,
) -> np.ndarray:
    """Aggregate a single-column text DataFrame into `n_slots` counters.

    `count_fn` yields slot indices and increments. Each task pre-aggregates its partition, and Spark
    sums the partial counts by stripe (a range of slots), so the result size is fixed regardless of
    input size.
    """
    limit_arrow_batch_size(texts_df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_slots, np.int64)
        for values in (batch.column(0) for batch in batches):
            for row_slice in slice_by_size(values, slice_size):
                for slots, increments in count_fn(values[row_slice]):
                    np.add.at(totals, slots, increments)
        nonzero_slots = np.flatnonzero(totals).astype(np.int32)
        stripes, stripe_starts = np.unique(
            nonzero_slots // SLOTS_PER_STRIPE, return_index=True
        )
        counters = to_struct_array({"slot": nonzero_slots, "n": totals[nonzero_slots]})
        counters_by_stripe = RaggedArray(
            counters, np.append(stripe_starts, len(nonzero_slots))
        ).to_arrow()
        yield pa.record_batch({"stripe": stripes, "counters": counters_by_stripe})
        release_memory()

    slot_counts = (
        texts_df.mapInArrow(
            count_partition, "stripe INT, counters ARRAY<STRUCT<slot: INT, n: BIGINT>>"
        )
        .repartition("stripe")
        .select("stripe", inline("counters"))
        .groupBy("stripe", "slot")
        .agg(F.sum("n").alias("n"))
        .drop("stripe")
        .toArrow()
    )
    totals = np.zeros(n_slots, np.int64)
    totals[slot_counts["slot"].to_numpy()] = slot_counts["n"].to_numpy()
    return totals
