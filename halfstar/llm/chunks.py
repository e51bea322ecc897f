"""Split texts into overlapping word chunks using prefix-free parsing (Boucher et al., 2019).

A sliding window of words is a trigger if its hash is divisible by the period. A chunk spans from
the start of one trigger to the end of the next, so adjacent chunks overlap by one window.
Boundaries are content-defined: a repeated passage splits the same way at any position, so its
chunks are stored in the dictionary only once.

Each word in a chunk is followed by one byte: a line feed if it ends a clause, otherwise a space.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from halfstar.llm.arrays import (
    ByteSpans,
    TextArray,
    lengths_to_bounds,
    concat_ranges,
    window_hashes,
)
from halfstar.llm.batches import (
    CACHED_SLICE_SIZE,
    limit_arrow_batch_size,
    release_memory,
    slice_by_size,
)

CLAUSE_DELIMITERS = ".,;:!?\n\v\f\r"
SPACE, CLAUSE_END = b" \n"

NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{CLAUSE_DELIMITERS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(CLAUSE_DELIMITERS),
)


def build_chunk_dictionary(texts: DataFrame, overlap: int, period: int) -> DataFrame:
    """Return the distinct chunks of a `(lang, text)` table as `(lang, chunk, n_own, frequency)`.

    A chunk owns its first `n_own` words (`period` on average), which precede the next chunk. Every
    word is owned by exactly one chunk, which also contains the `overlap` words that follow it.
    """
    limit_arrow_batch_size(texts.sparkSession)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in (
                batch[row_slice]
                for row_slice in slice_by_size(batch["text"], CACHED_SLICE_SIZE)
            ):
                text_indices, chunks, n_own = parse_chunks(
                    sub_batch["text"], overlap, period
                )
                langs = sub_batch["lang"].take(text_indices)
                yield pa.record_batch({"lang": langs, "chunk": chunks, "n_own": n_own})
        release_memory()

    parsed = texts.mapInArrow(parse_batches, "lang STRING, chunk STRING, n_own BIGINT")
    return parsed.groupBy(*parsed.columns).agg(count("*").alias("frequency"))


def parse_chunks(
    batch: pa.Array, overlap: int, period: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts into chunks and return each chunk's text index, content and `n_own`, in order."""
    terminated = TextArray.of(pc.binary_join_element_wise(batch, "\n", ""))
    texts = TextArray(terminated.translated(NORMALIZATION_TABLE), terminated.bounds)
    keep_mask = (texts.values != SPACE) & (texts.values != CLAUSE_END)
    spans = texts.runs(keep_mask)

    hashes, is_full_window = window_hashes(texts.hashes(spans), overlap)
    is_boundary = np.append(is_full_window & (hashes % period == 0), True)
    is_boundary[spans.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(spans.bounds, boundaries[:-1], side="right") - 1
    chunk_ends = np.minimum(boundaries[1:] + overlap, spans.bounds[text_indices + 1])

    n_words_before = np.searchsorted(
        spans.ends, np.flatnonzero(texts.values == CLAUSE_END), side="right"
    )
    texts.values[spans.ends[n_words_before[n_words_before > 0] - 1]] = CLAUSE_END
    keep_mask[spans.ends] = True
    words = TextArray(
        texts.values[keep_mask], lengths_to_bounds(spans.ends - spans.starts + 1)
    )
    return (
        text_indices,
        words.cut(words.bounds[boundaries[:-1]], words.bounds[chunk_ends]),
        np.diff(boundaries),
    )


@dataclass(frozen=True)
class ChunkWords:
    """The words in a batch of chunks, indexed consecutively across the batch."""

    chunks: TextArray
    spans: ByteSpans

    @classmethod
    def of(cls, batch: pa.Array) -> ChunkWords:
        chunks = TextArray.of(batch)
        return cls(
            chunks,
            chunks.runs((chunks.values != SPACE) & (chunks.values != CLAUSE_END)),
        )

    def own_phrases(
        self, n_own: np.ndarray, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk and first-word indices of phrases starting at a chunk's owned words."""
        chunk_indices = np.repeat(np.arange(len(n_own)), n_own)
        starts = concat_ranges(self.spans.bounds[:-1], n_own)
        clause_continues = self.chunks.values[self.spans.ends] == SPACE
        for offset in range(n_words - 1):
            in_clause = clause_continues[starts + offset]
            chunk_indices = chunk_indices[in_clause]
            starts = starts[in_clause]
        return chunk_indices, starts

    def hashes(self, n_words: int) -> np.ndarray:
        """Return the hash of the phrase of length `n_words` starting at each word."""
        return window_hashes(self.chunks.hashes(self.spans), n_words)[0]

    def spelled(self, starts: np.ndarray, n_words: int) -> pa.Array:
        return self.chunks.cut(
            self.spans.starts[starts], self.spans.ends[starts + n_words - 1]
        )
