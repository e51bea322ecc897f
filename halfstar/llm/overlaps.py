"""Exact comparison of a bounded number of token sets using binary incidence matrix products."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from halfstar.llm.arrays import RaggedArray, find_duplicate_values
from halfstar.llm.graph import min_component_ids

COLUMN_BATCH_SIZE = 8192

GROUPED_SCHEMA = (
    "node BIGINT, id BIGINT, size BIGINT, root BIGINT, group BIGINT, connected BOOLEAN, "
    "tokens ARRAY<BIGINT>, added ARRAY<BIGINT>"
)

Numbers = Column | np.ndarray


def meets_jaccard_threshold(
    overlap: Numbers, total_size: Numbers, min_similarity: Fraction
) -> Numbers:
    """Check whether two sets reach `min_similarity`, given their overlap and summed sizes."""
    return (
        overlap * (min_similarity.numerator + min_similarity.denominator)
        >= total_size * min_similarity.numerator
    )


def split_chunk(chunk: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Match the sets within a chunk and split them into two groups.

    All sets connected to the anchor, in any chunk, form one `connected` group keyed by the anchor's
    node. The rest of the chunk forms a separate group. `root` is an id known to be in the same
    component, and `added` holds the tokens that the set adds to its group's union.
    """
    sets = RaggedArray.of(chunk["tokens"])
    nodes = chunk["node"].to_numpy()
    ids = chunk["id"].to_numpy()
    is_anchor = chunk["is_anchor"].to_numpy()
    roots = min_component_ids(
        ids,
        *_find_similar_pairs(
            sets, sets, find_duplicate_values(sets.values), min_similarity
        ),
    )
    connected = roots == roots[is_anchor]
    is_added = np.zeros(len(sets.values), bool)
    for mask in (connected, ~connected):
        token_indices = np.flatnonzero(np.repeat(mask, sets.lengths))
        is_added[
            token_indices[np.unique(sets.values[token_indices], return_index=True)[1]]
        ] = True
    grouped = pa.table(
        {
            "node": nodes,
            "id": ids,
            "size": sets.lengths,
            "root": np.where(connected, ids[is_anchor], roots),
            "group": np.where(connected, nodes[is_anchor], nodes[connected.argmin()]),
            "connected": connected,
            "tokens": sets.to_arrow(),
            "added": sets.where(is_added).to_arrow(),
        }
    )
    return grouped if chunk["chunk"][0].as_py() == 0 else grouped.filter(~is_anchor)


def link_tile(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Return `(id, root)` edges connecting the roots of matching group members and queries.

    Group members are flagged by `is_host`. The edges form one star graph per component.
    """
    is_member = tile["is_host"].to_numpy()
    ids = tile["root"].to_numpy()
    members, queries = (
        RaggedArray.of(tile["tokens"].filter(mask)) for mask in (is_member, ~is_member)
    )
    shared_tokens = find_duplicate_values(
        np.concatenate([members.values, queries.values])
    )
    member_indices, query_indices = _find_similar_pairs(
        members, queries, shared_tokens, min_similarity
    )
    roots = min_component_ids(
        ids,
        np.flatnonzero(is_member)[member_indices],
        np.flatnonzero(~is_member)[query_indices],
    )
    return pa.table({"id": ids[ids != roots], "root": roots[ids != roots]})


def _find_similar_pairs(
    left: RaggedArray,
    right: RaggedArray,
    shared_tokens: np.ndarray,
    min_similarity: Fraction,
) -> tuple:
    """Return the indices of the pairs that reach `min_similarity`.

    `shared_tokens` must be sorted and include every token that a pair has in common.
    """
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_tokens), COLUMN_BATCH_SIZE):
        tokens = shared_tokens[start : start + COLUMN_BATCH_SIZE]
        left_matrix = _build_incidence_matrix(left, tokens)
        right_matrix = (
            left_matrix if right is left else _build_incidence_matrix(right, tokens)
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return np.nonzero(
        meets_jaccard_threshold(
            overlaps, left.lengths[:, None] + right.lengths, min_similarity
        )
    )


def _build_incidence_matrix(sets: RaggedArray, tokens: np.ndarray) -> np.ndarray:
    in_range = sets.where((sets.values >= tokens[0]) & (sets.values <= tokens[-1]))
    columns = np.searchsorted(tokens, in_range.values)
    is_match = tokens[columns] == in_range.values
    matrix = np.zeros((len(sets), len(tokens)), np.float32)
    matrix[in_range.owners[is_match], columns[is_match]] = 1
    return matrix
