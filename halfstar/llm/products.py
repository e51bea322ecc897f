"""All-pairs scoring of a block of seeds against a block of documents, in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import (
    lengths_to_bounds,
    factorize,
    take_unchecked,
    concat_ranges,
    stable_argsort,
)

BLOCK_SCHEMA = "terms ARRAY<BIGINT>, counts ARRAY<BIGINT>, items BINARY, places BINARY, weights BINARY"

SCORE_BATCH_SIZE = 2**18
DENSE_CELLS = 2**21

# Dense matrix multiplication is cheaper for terms shared by more than this fraction of all pairs.
DENSE_SHARE = 1 / 256

# Postings are gathered in rows of this width, which costs little more than gathering just one.
ROW_WIDTH = 8

# Splitting a seed's scores into more groups makes its top scores less likely to share a group.
GROUPS_PER_HIT = 12


class PostingBlock(NamedTuple):
    """Posting lists for a block of items.

    `terms` is sorted, and `counts` holds the number of postings per term. Each posting has an index
    into `items`, stored in `places`, and a weight, stored in `weights`.
    """

    terms: np.ndarray
    counts: np.ndarray
    items: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, ids: np.ndarray, weights: np.ndarray
    ) -> PostingBlock:
        (items, item_idx), (unique_terms, term_idx) = _unique_with_inverse(
            ids
        ), _unique_with_inverse(terms)
        order = stable_argsort(term_idx)
        item_idx = item_idx.astype(np.int32).take(order)
        return cls(
            unique_terms,
            np.bincount(term_idx),
            items,
            item_idx,
            take_unchecked(weights, order),
        )

    @classmethod
    def from_row(cls, row: pa.Table) -> PostingBlock:
        list_columns = (row[name][0].values.to_numpy() for name in cls._fields[:2])
        binary_fields = zip(cls._fields[2:], (np.int64, np.int32, np.float32))
        return cls(
            *list_columns,
            *(
                np.frombuffer(row[name][0].as_py(), dtype)
                for name, dtype in binary_fields
            ),
        )

    def to_row(self) -> dict[str, pa.Array]:
        list_columns = (pa.array([values], pa.list_(pa.int64())) for values in self[:2])
        return dict(
            zip(
                self._fields,
                [*list_columns, *(pa.array([array.tobytes()]) for array in self[2:])],
            )
        )

    def postings_of(self, term_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected terms' posting indices and each posting's index into `term_idx`."""
        starts = (np.cumsum(self.counts) - self.counts)[term_idx]
        counts = self.counts[term_idx]
        return concat_ranges(starts, counts), np.repeat(
            np.arange(len(term_idx)), counts
        )


def split_score_batches(sizes: np.ndarray) -> list[slice]:
    """Split rows into contiguous batches whose sizes sum to roughly `SCORE_BATCH_SIZE`."""
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // SCORE_BATCH_SIZE, prepend=-1)
    )
    return [slice(*pair) for pair in pairwise([*batch_starts, len(sizes)])]


def iter_score_batches(
    seeds: PostingBlock, boosts: np.ndarray, docs: PostingBlock
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of seed ids with their scores against every document.

    `boosts` is aligned with `seeds.terms`. The most common shared terms are scored by dense matrix
    multiplication, and the rest are accumulated from their postings.
    """
    _, seed_term_idx, doc_term_idx = np.intersect1d(
        seeds.terms, docs.terms, True, return_indices=True
    )
    if not len(seed_term_idx):
        return
    n_seeds = len(seeds.items)
    n_docs = len(docs.items)
    n_pairs = seeds.counts[seed_term_idx] * docs.counts[doc_term_idx]
    order = stable_argsort(n_pairs.max() - n_pairs)
    seed_term_idx = seed_term_idx[order]
    doc_term_idx = doc_term_idx[order]
    n_dense = min(
        (n_pairs > DENSE_SHARE * n_seeds * n_docs).sum(), DENSE_CELLS // n_docs
    )

    postings, terms = docs.postings_of(doc_term_idx)
    doc_idx = take_unchecked(docs.places, postings)
    weights = take_unchecked(docs.weights, postings) * take_unchecked(
        boosts[seed_term_idx], terms
    )
    counts = docs.counts[doc_term_idx]
    dense_weights = np.zeros((n_dense, n_docs))
    dense_slice = slice(counts[:n_dense].sum())
    dense_weights[terms[dense_slice], doc_idx[dense_slice]] = weights[dense_slice]
    bounds, doc_idx, weights = _to_padded_rows(counts, doc_idx, weights)

    postings, terms = seeds.postings_of(seed_term_idx)
    seed_terms = np.sort(
        take_unchecked(seeds.places, postings).astype(np.int64) << 32 | terms
    )
    seed_idx = seed_terms >> 32
    terms = seed_terms & (2**32 - 1)
    batch_size = max(1, SCORE_BATCH_SIZE // max(n_docs, n_dense))
    for offset in range(0, n_seeds, batch_size):
        seed_ids = seeds.items[offset : offset + batch_size]
        batch_slice = slice(*np.searchsorted(seed_idx, [offset, offset + batch_size]))
        rows = seed_idx[batch_slice] - offset
        batch_terms = terms[batch_slice]
        seed_terms = np.zeros((len(seed_ids), n_dense))
        is_dense = batch_terms < n_dense
        seed_terms[rows[is_dense], batch_terms[is_dense]] = 1
        scores = seed_terms @ dense_weights
        rows = rows[~is_dense]
        batch_terms = batch_terms[~is_dense]
        starts = bounds[batch_terms]
        sizes = bounds[batch_terms + 1] - bounds[batch_terms]
        for chunk in split_score_batches(sizes * ROW_WIDTH):
            posting_rows = concat_ranges(starts[chunk], sizes[chunk])
            flat_idx = np.repeat(rows[chunk] * n_docs, sizes[chunk] * ROW_WIDTH)
            flat_idx += doc_idx.take(posting_rows, axis=0, mode="wrap").ravel()
            np.add.at(
                scores.reshape(-1),
                flat_idx,
                weights.take(posting_rows, axis=0, mode="wrap").ravel(),
            )
        yield seed_ids, scores.astype(np.float32)


def find_top_candidates(scores: np.ndarray, k: int) -> np.ndarray:
    """Return flat indices for a superset of each row's top `k` positive scores, including ties.

    Each row is split into groups. The `k`-th largest group maximum is a lower bound on the row's
    `k`-th largest score, so it is a safe threshold, although it may admit a few extra candidates.
    """
    n_groups = min(GROUPS_PER_HIT * k, scores.shape[1])
    grouped = scores[:, : scores.shape[1] // n_groups * n_groups].reshape(
        len(scores), -1, n_groups
    )
    kth = -min(k, n_groups)
    thresholds = np.partition(grouped.max(axis=1), kth)[:, [kth]]
    return np.flatnonzero(
        scores >= np.maximum(thresholds, np.finfo(scores.dtype).smallest_subnormal)
    )


def _to_padded_rows(counts: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the posting lists' row offsets, then each column as zero-padded fixed-width rows."""
    bounds = lengths_to_bounds(-(-counts // ROW_WIDTH))
    flat_idx = concat_ranges(bounds[:-1] * ROW_WIDTH, counts)
    matrices = [np.zeros((bounds[-1], ROW_WIDTH), column.dtype) for column in columns]
    for matrix, column in zip(matrices, columns):
        matrix.reshape(-1)[flat_idx] = column
    return [bounds, *matrices]


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices, like `np.unique`.

    Only the distinct values are sorted, which is faster when there are many duplicates.
    """
    uniques, codes = factorize(values)
    sorted_uniques, ranks = np.unique(uniques, return_inverse=True)
    return sorted_uniques, take_unchecked(ranks, codes)
