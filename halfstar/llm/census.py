"""Count tokens exclusive to one owner, which cannot contribute to any overlap between owners."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.arrays import RaggedArray, run_start_mask
from halfstar.llm.batches import (
    CACHED_SLICE_SIZE,
    pack_buckets,
    release_memory,
    slice_by_size,
    unpack_buckets,
)

POSTINGS_PER_BUCKET = 1_500_000

# Sentinel for tokens with multiple owners. A real owner with this id simply gets no count.
SHARED_OWNER = -1


def count_exclusive_tokens(
    df: DataFrame, tokenize: Callable[[pa.Array], RaggedArray], n_tokens: float
) -> DataFrame:
    """Count the tokens exclusive to each owner, returning `(owner, n_private)`.

    `df` has two columns: the owner and the content passed to `tokenize`. `n_tokens` estimates the
    total token count. Tokens and counts are shuffled as packed arrays, with one posting per token
    per batch regardless of frequency. Counts may be underestimated but are never overestimated.
    """
    min_buckets = math.ceil(n_tokens / POSTINGS_PER_BUCKET)
    n_buckets = max(min_buckets, df.sparkSession.sparkContext.defaultParallelism)

    def build_postings(sub_batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens = tokenize(sub_batch["content"])
        return tokens.values, np.repeat(
            np.asarray(sub_batch["owner"], np.int64), tokens.lengths
        )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sub_batches = (
                batch[row_slice]
                for row_slice in slice_by_size(batch["content"], CACHED_SLICE_SIZE)
            )
            tokens, owners = _deduplicate_postings(
                *map(np.concatenate, zip(*map(build_postings, sub_batches)))
            )
            # 32 bits suffice within a bucket: a collision only marks an exclusive token as shared.
            truncated = tokens.astype(np.int32)
            yield from pack_buckets(
                tokens, n_buckets, tokens=truncated, owners=owners
            ).to_batches()
        release_memory()

    def count_by_owner(bucket: pa.Table) -> pa.Table:
        _, owners = _deduplicate_postings(*unpack_buckets(bucket, np.int32, np.int64))
        owners, counts = np.unique(owners[owners != SHARED_OWNER], return_counts=True)
        release_memory()
        return pack_buckets(
            owners, n_buckets, owners=owners, counts=counts.astype(np.int32)
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        owner_ids, counts = unpack_buckets(bucket, np.int64, np.int32)
        owners = pa.array(owner_ids).dictionary_encode()
        totals = np.bincount(owners.indices, counts)
        return pa.table(
            {"owner": owners.dictionary, "n_private": totals.astype(np.int64)}
        )

    return (
        df.toDF("owner", "content")
        .mapInArrow(emit_postings, "bucket BIGINT, tokens BINARY, owners BINARY")
        .groupBy("bucket")
        .applyInArrow(count_by_owner, "bucket BIGINT, owners BINARY, counts BINARY")
        .groupBy("bucket")
        .applyInArrow(sum_partial_counts, "owner BIGINT, n_private BIGINT")
    )


def _deduplicate_postings(
    tokens: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep one posting per token, in input order, assigning shared tokens to `SHARED_OWNER`."""
    order = np.argsort(tokens)
    is_run_start = run_start_mask(tokens[order])
    run_starts = np.flatnonzero(is_run_start)
    is_shared = np.logical_or.reduceat(
        run_start_mask(owners[order]) & ~is_run_start, run_starts
    )
    resolved_owners = owners.copy()
    unique_indices = np.sort(order[run_starts])
    resolved_owners[order[run_starts[is_shared]]] = SHARED_OWNER
    return tokens[unique_indices], resolved_owners[unique_indices]
