"""Exact top-k inner product search over one pivot's vectors, with pruning by annulus.

An annulus is a contiguous block of the vectors sorted by distance from the pivot. By the triangle
inequality, a query's distance to any vector in the block is at least the gap between the query's
pivot distance and the block's distance range. Since `2 * dot(q, x) = |q|^2 + |x|^2 - |q - x|^2`,
that gap gives an upper bound on the inner product. The product of the two norms gives another.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import least

from halfstar.operators.blocks import to_matrix

Numbers = TypeVar("Numbers", np.ndarray, Column)

ANNULUS_SIZE = 256

# Upper bounds are padded by this fraction of the squared norms, well above any rounding error.
ROUNDING_TOLERANCE = 1e-6

NO_SCORE = np.iinfo(np.int64).min + 1
EXACT_DOUBLE_LIMIT = 2.0**52


def distance_to_annulus(
    distance: np.ndarray, inner_radius: np.ndarray, outer_radius: np.ndarray
) -> np.ndarray:
    """Return how far a pivot distance lies outside the range `[inner_radius, outer_radius]`."""
    return abs(distance - np.clip(distance, inner_radius, outer_radius))


def inner_product_upper_bound(
    square: Numbers, max_squared_norm: Numbers, apart: Numbers
) -> Numbers:
    """Bound the inner product of two vectors given their squared norms and minimum distance."""
    squared_norm_sum = square + max_squared_norm
    minimum = least if isinstance(apart, Column) else np.minimum
    bound = minimum(
        (squared_norm_sum - apart * apart) / 2, (square * max_squared_norm) ** 0.5
    )
    return bound + ROUNDING_TOLERANCE * squared_norm_sum


@dataclass(frozen=True)
class Points:
    """Integer vectors and their squared norms, sorted by distance from one pivot."""

    rows: pa.Table
    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> Points:
        rows = rows.sort_by("distance")
        ids, squared_norms, distances = (
            rows[name].to_numpy() for name in ("id", "square", "distance")
        )
        return cls(rows, ids, to_matrix(rows["vector"]), squared_norms, distances)


def find_top_k_matches(
    queries: Points, min_scores: np.ndarray, points: Points, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of each query's top `k` points, padded with `NO_SCORE`.

    Each query starts at the annulus for its pivot distance, then scans outwards and then inwards.
    An annulus is pruned if its upper bound is below the query's `k`-th score or minimum score.
    Ties are broken by the smaller id, and self-matches (same id as the query) are excluded.
    """
    starts = np.arange(0, len(points.ids), ANNULUS_SIZE)
    initial_annuli = np.searchsorted(points.distances[starts[1:]], queries.distances)
    ids, scores = np.full((2, len(initial_annuli), k), NO_SCORE)

    outward_scan = [
        (annulus, initial_annuli <= annulus) for annulus in range(len(starts))
    ]
    inward_scan = [
        (annulus, ~outward_mask) for annulus, outward_mask in reversed(outward_scan)
    ]
    for annulus, query_mask in outward_scan + inward_scan:
        point_idx = np.arange(
            starts[annulus], min(starts[annulus] + ANNULUS_SIZE, len(points.ids))
        )
        min_distances = distance_to_annulus(
            queries.distances, *points.distances[point_idx[[0, -1]]]
        )
        upper_bounds = inner_product_upper_bound(
            queries.squares, points.squares[point_idx].max(), min_distances
        )
        query_idx = np.flatnonzero(
            query_mask & (upper_bounds >= np.maximum(min_scores, scores[:, -1]))
        )
        if not len(query_idx):
            continue
        products = inner_products(queries, query_idx, points, point_idx)
        products[queries.ids[query_idx, None] == points.ids[point_idx]] = NO_SCORE
        can_improve = (
            products.max(axis=1) >= np.maximum(min_scores, scores[:, -1])[query_idx]
        )
        query_idx = query_idx[can_improve]
        products = products[can_improve]
        candidate_ids = np.hstack(
            [ids[query_idx], np.broadcast_to(points.ids[point_idx], products.shape)]
        )
        ids[query_idx], scores[query_idx] = _select_top_k(
            candidate_ids, np.hstack([scores[query_idx], products]), k
        )
    return ids, np.where(scores >= min_scores[:, None], scores, NO_SCORE)


def inner_products(
    queries: Points, rows: np.ndarray, points: Points, own: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 when no rounding can occur."""
    fits_float64 = (
        queries.squares[rows].max() * points.squares[own].max() < EXACT_DOUBLE_LIMIT**2
    )
    dtype = np.float64 if fits_float64 else np.int64
    products = queries.vectors[rows].astype(dtype) @ points.vectors[own].astype(dtype).T
    return products.astype(np.int64)


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` ids and scores per row, by descending score and then ascending id."""
    rows, columns = np.nonzero(scores >= np.partition(scores, -k)[:, [-k]])
    ids = ids[rows, columns]
    scores = scores[rows, columns]
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    top_k_idx = np.lexsort((ids, -scores, rows))[row_starts[:, None] + np.arange(k)]
    return ids[top_k_idx], scores[top_k_idx]
