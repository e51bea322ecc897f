"""Block-compressed posting lists that record each block's last document id and maximum impact.

Document ids are local to a shard. A block holds up to `BLOCK_SIZE` postings for one term, each
stored as two variable-byte integers: the delta from the previous document id, then the term
frequency. A posting's impact is its contribution to the BM25 score per unit of term weight.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    RaggedArray,
    TextArray,
    lengths_to_bounds,
    run_start_mask,
    concat_ranges,
)

BLOCK_SIZE = 32
NO_BLOCK = -1

LIST_SCHEMA = "term STRING, n_holders INT, last_docs ARRAY<INT>, maxima ARRAY<INT>, blocks ARRAY<BINARY>"

# Integers are encoded seven bits per byte, least significant first. This bit marks the last byte.
VBYTE_STOP_BIT = 0x80


def compute_impacts(term_freqs: np.ndarray, dampings: np.ndarray) -> np.ndarray:
    """Return `tf / (tf + damping)` in millionths. `dampings` are given in thousandths."""
    return 10**9 * term_freqs // (1000 * term_freqs + dampings)


def build_posting_lists(terms: pa.ListArray, dampings: np.ndarray) -> pa.Table:
    """Build the posting lists for a shard's documents, with one `LIST_SCHEMA` row per term."""
    encoded_terms = terms.flatten().dictionary_encode()
    posting_keys = encoded_terms.indices.to_numpy().astype(np.int64) << 32
    posting_keys |= terms.value_parent_indices().to_numpy()
    posting_keys.sort()
    run_starts = np.flatnonzero(run_start_mask(posting_keys))
    term_freqs = np.diff(run_starts, append=len(posting_keys))
    posting_keys = posting_keys[run_starts]
    doc_ids = posting_keys.astype(np.int32)
    doc_freqs = np.bincount(posting_keys >> 32)

    n_blocks = -(-doc_freqs // BLOCK_SIZE)
    block_starts = np.repeat(
        lengths_to_bounds(doc_freqs)[:-1], n_blocks
    ) + BLOCK_SIZE * concat_ranges(0, n_blocks)
    block_bounds = np.append(block_starts, len(doc_ids))
    postings = np.column_stack([np.diff(doc_ids, prepend=0), term_freqs]).astype(
        np.uint32
    )
    postings[block_starts, 0] = doc_ids[block_starts]
    compressed = _vbyte_encode(postings.ravel())
    max_impacts = np.maximum.reduceat(
        compute_impacts(term_freqs, dampings[doc_ids]), block_starts
    )
    block_columns = {
        "last_docs": doc_ids[block_bounds[1:] - 1],
        "maxima": max_impacts.astype(np.int32),
        "blocks": TextArray(
            compressed.values, compressed.bounds[2 * block_bounds]
        ).to_arrow(),
    }
    list_columns = {
        name: RaggedArray(values, lengths_to_bounds(n_blocks)).to_arrow()
        for name, values in block_columns.items()
    }
    return pa.table(
        {
            "term": encoded_terms.dictionary,
            "n_holders": doc_freqs.astype(np.int32),
            **list_columns,
        }
    )


class PostingReader:
    """Reader for one shard's `LIST_SCHEMA` rows. Blocks are decompressed lazily on first read."""

    def __init__(self, posting_lists: pa.Table, dampings: np.ndarray) -> None:
        last_docs = RaggedArray.of(posting_lists["last_docs"])
        max_impacts = RaggedArray.of(posting_lists["maxima"]).values
        self.n_docs = len(dampings)
        self.list_maxima = np.maximum.reduceat(max_impacts, last_docs.bounds[:-1])
        self._dampings = dampings
        self._first_blocks = last_docs.bounds
        self._skips = last_docs.owners << 32 | last_docs.values
        self._written = TextArray.of(
            pc.list_flatten(posting_lists["blocks"]).combine_chunks()
        )

        # These arrays end with a sentinel entry so that `NO_BLOCK` indexes an empty block.
        self.block_maxima = np.append(max_impacts, 0)
        self.is_decompressed = np.append(np.zeros(len(max_impacts), bool), True)
        self._docs, self._impacts = np.zeros(
            (2, len(max_impacts) + 1, BLOCK_SIZE), np.int32
        )

    def blocks_at(self, list_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return the only candidate block for each (list, document) pair, without decompressing."""
        block_ids = np.searchsorted(self._skips, list_ids[:, None] << 32 | doc_ids)
        return np.where(
            block_ids < self._first_blocks[list_ids + 1, None], block_ids, NO_BLOCK
        )

    def blocks_within(self, list_ids: np.ndarray, start: int, end: int) -> RaggedArray:
        """Return each list's blocks that may contain a document id in `[start, end)`."""
        first, last = np.searchsorted(
            self._skips, [list_ids << 32 | start, list_ids << 32 | end - 1]
        )
        counts = np.minimum(last + 1, self._first_blocks[list_ids + 1]) - first
        return RaggedArray(concat_ranges(first, counts), lengths_to_bounds(counts))

    def read(self, block_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return document ids and impacts, one row per block. Padding entries have zero impact."""
        if not self.is_decompressed[block_ids].all():
            self._decompress(np.unique(block_ids[~self.is_decompressed[block_ids]]))
        return self._docs[block_ids], self._impacts[block_ids]

    def _decompress(self, block_ids: np.ndarray) -> None:
        starts = self._written.bounds[block_ids]
        n_bytes = self._written.bounds[block_ids + 1] - starts
        compressed = RaggedArray(
            self._written.values[concat_ranges(starts, n_bytes)],
            lengths_to_bounds(n_bytes),
        )
        deltas, term_freqs = _vbyte_decode(compressed.values).reshape(-1, 2).T
        block_sizes = compressed.count(compressed.values >= VBYTE_STOP_BIT) // 2
        prefix_sums = lengths_to_bounds(deltas)
        doc_ids = prefix_sums[1:] - np.repeat(
            prefix_sums[lengths_to_bounds(block_sizes)[:-1]], block_sizes
        )
        posting_idx = np.repeat(block_ids, block_sizes), concat_ranges(0, block_sizes)
        self._docs[posting_idx] = doc_ids
        self._impacts[posting_idx] = compute_impacts(
            term_freqs, self._dampings[doc_ids]
        )
        self.is_decompressed[block_ids] = True


def _vbyte_encode(values: np.ndarray) -> RaggedArray:
    """Encode each unsigned 32-bit integer as a variable-byte sequence."""
    bounds = lengths_to_bounds(
        sum((values >= 2**bits for bits in range(7, 32, 7)), np.uint8(1))
    )
    encoded = np.zeros(bounds[-1], np.uint8)
    offsets = bounds[:-1]
    while len(offsets):
        encoded[offsets] = values % VBYTE_STOP_BIT
        has_more_bytes = values >= VBYTE_STOP_BIT
        values, offsets = values[has_more_bytes] >> 7, offsets[has_more_bytes] + 1
    encoded[bounds[1:] - 1] |= VBYTE_STOP_BIT
    return RaggedArray(encoded, bounds)


def _vbyte_decode(encoded: np.ndarray) -> np.ndarray:
    lengths = np.diff(np.flatnonzero(encoded >= VBYTE_STOP_BIT), prepend=-1)
    return np.add.reduceat(
        encoded % VBYTE_STOP_BIT << 7 * concat_ranges(0, lengths),
        lengths_to_bounds(lengths)[:-1],
    )
