"""Word shingle sets, and counts of the shingles that occur in only one text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from halfstar.llm.arrays import RaggedArray, TextArray, window_hashes
from halfstar.llm.batches import CACHED_SLICE_SIZE, apply_kernel
from halfstar.llm.census import count_exclusive_tokens

# Exclusive shingles are counted over this fraction of the hash range, enough to prove that most
# texts have no near-duplicate. The remaining texts go through the full join, so no match is missed.
CENSUS_SHARE = 1 / 3


def compute_shingle_sets(batch: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than `width` words has one shingle, and a
    text with no words has none.
    """
    words = TextArray.of(batch).lowered().word_hashes()
    hashes, is_valid = window_hashes(words, width)
    is_valid[words.bounds[:-1][words.lengths > 0]] = True
    return RaggedArray(hashes.view(np.int64), words.bounds).where(is_valid).distinct()


def shingle_hashes(text: Column, width: int) -> Column:
    def kernel(batch: pa.Array) -> pa.Array:
        return compute_shingle_sets(batch, width).to_arrow()

    return apply_kernel(kernel, text, "ARRAY<BIGINT>", CACHED_SLICE_SIZE)


def n_shingles(text: Column, width: int) -> Column:
    def kernel(batch: pa.Array) -> pa.Array:
        return pa.array(compute_shingle_sets(batch, width).lengths)

    return apply_kernel(kernel, text, "BIGINT", CACHED_SLICE_SIZE)


def count_exclusive_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return `(digest, n_private)`, a lower bound on the number of shingles unique to each text.

    `texts` has columns `(digest, text)`, and `total_shingles` is its total shingle count.
    """

    def sample_shingles(batch: pa.Array) -> RaggedArray:
        shingle_sets = compute_shingle_sets(batch, width)
        return shingle_sets.where(
            shingle_sets.values.view(np.uint64) < int(CENSUS_SHARE * 2**64)
        )

    counts = count_exclusive_tokens(
        texts.select("digest", "text"), sample_shingles, total_shingles * CENSUS_SHARE
    )
    return counts.withColumnRenamed("owner", "digest")
