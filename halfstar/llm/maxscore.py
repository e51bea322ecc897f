"""Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti et al., 2011) within a single shard.

Documents are scanned in windows of increasing size, and the top-k score threshold is updated after
each window. Posting lists whose combined upper bounds do not exceed the threshold are non-essential;
only the essential lists generate candidates. Non-essential lists are then probed only for candidates
that could still enter the top k, based on the maxima of the blocks that would contain them.
"""

from __future__ import annotations

import numpy as np

from halfstar.llm.postings import PostingReader

FIRST_WINDOW, LONGEST_WINDOW = 256, 2**15

# For long queries, probe at most this many of the lowest-scoring lists. The rest are cheaper to scan.
MAX_PROBED_LISTS = 64


def find_top_k_documents(
    reader: PostingReader, list_ids: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` documents scoring above 0, with scores. Ties go to the earlier document."""
    upper_bounds = weights * reader.list_maxima[list_ids]
    order = np.argsort(upper_bounds, kind="stable")
    list_ids = list_ids[order]
    weights = weights[order]
    cumulative_bounds = np.cumsum(upper_bounds[order])

    top_k, threshold = np.empty((2, 0), np.int64), 0
    start, end = 0, FIRST_WINDOW
    while start < reader.n_docs and cumulative_bounds[-1] > threshold:
        n_nonessential = min(
            np.searchsorted(cumulative_bounds, threshold, side="right"),
            MAX_PROBED_LISTS,
        )
        candidates = _candidates(
            reader, list_ids[n_nonessential:], weights[n_nonessential:], start, end
        )
        candidates = _score_remaining_lists(
            reader,
            list_ids[:n_nonessential],
            weights[:n_nonessential],
            *candidates,
            threshold,
        )
        top_k = np.hstack([top_k, candidates])
        top_k = top_k[:, np.argsort(-top_k[1], kind="stable")[:k]]
        threshold = top_k[1, -1] if top_k.shape[1] == k else 0
        start = end
        end = end + min(2 * end, LONGEST_WINDOW)
    return top_k[0], top_k[1]


def _candidates(
    reader: PostingReader,
    list_ids: np.ndarray,
    weights: np.ndarray,
    start: int,
    end: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window's documents that appear in the essential lists, with their partial scores."""
    blocks = reader.blocks_within(list_ids, start, end)
    docs, impacts = reader.read(blocks.values)
    term_scores = impacts * np.repeat(weights, blocks.lengths)[:, None]
    in_window = (docs >= start) & (docs < end)
    scores = np.zeros(min(end, reader.n_docs) - start, np.int64)
    np.add.at(scores, docs[in_window] - start, term_scores[in_window])
    hit_offsets = np.flatnonzero(scores)
    return start + hit_offsets, scores[hit_offsets]


def _score_remaining_lists(
    reader: PostingReader,
    list_ids: np.ndarray,
    weights: np.ndarray,
    docs: np.ndarray,
    scores: np.ndarray,
    threshold: int,
) -> np.ndarray:
    """Add scores from the non-essential lists, in descending order of upper bound.

    Each candidate is pruned as soon as it can no longer exceed `threshold`.
    """
    blocks = reader.blocks_at(list_ids, docs)
    remaining_bounds = np.cumsum(weights[:, None] * reader.block_maxima[blocks], axis=0)
    active = np.arange(len(docs))
    for i in reversed(range(len(list_ids))):
        active = active[scores[active] + remaining_bounds[i, active] > threshold]
        if not len(active):
            break
        block_docs, impacts = reader.read(blocks[i, active])
        scores[active] += weights[i] * (
            impacts * (block_docs == docs[active, None])
        ).sum(axis=1)
    return np.stack([docs[active], scores[active]])
