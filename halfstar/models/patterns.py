"""The strongest shared patterns in the residuals: a truncated singular value decomposition.

With `R` the user by movie matrix of residual cells, the patterns are the leading eigenvectors of
`RᵀR`. They are found by a restarted block Krylov method. Each iteration takes one pass over the
user blocks, picks the best vectors within the directions seen so far, and adds their errors as new
directions. Many directions are carried at once, because passes cost more than width. The
directions stay in a DataFrame; only their inner products, a small square matrix, are collected.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode

from halfstar.functions.vectors import noise_sql, array_from_sql
from halfstar.models.additive import AdditiveModel, compute_residual_cells
from halfstar.operators.blocks import (
    Block,
    UserBlocks,
    inner_products,
    map_vectors,
    register_module_by_value,
    build_user_blocks,
)
from halfstar.storage.scratch import materialise

register_module_by_value(__name__)

N_OVERSAMPLES = 19
MAX_ITERATIONS = 100

# Unit directions whose combination has a smaller squared length than this repeat one another.
LINEAR_DEPENDENCE_TOLERANCE = 1e-6

# Eigenvalues below this share of the largest, or below the absolute floor, are rounding noise.
RELATIVE_NOISE_FLOOR = 1e-9
NOISE_FLOOR = 1e-18


def compute_principal_components(
    base: AdditiveModel, train: DataFrame, n_patterns: int = 5, tolerance: float = 1e-3
) -> DataFrame:
    """`(pattern, movie_id, singular_value, loading)`, with fewer patterns if the rank is lower.

    Each squared singular value is within the share `tolerance` of a true one.
    """
    n_new = n_patterns + N_OVERSAMPLES
    with build_user_blocks(
        compute_residual_cells(base, train), ["cell"], base.n_rows
    ).cached() as blocks:
        state, width, fresh = _start(blocks, n_new), n_new, n_new
        for _ in range(MAX_ITERATIONS):
            state = materialise(_append_gram_products(blocks, state, width, fresh))
            values, mix, errors = _rayleigh_ritz(inner_products(state, 2 * width))
            noise = max(RELATIVE_NOISE_FLOOR * values.max(initial=0.0), NOISE_FLOOR)
            found = min(n_patterns, int((values > noise).sum()))
            if (errors <= tolerance * values + 100 * noise)[:found].all():
                return _compute_loadings(state, values[:found], mix[:, :found])
            kept, fresh = min(2 * n_new, len(values)), min(n_new, len(values))
            state = map_vectors(
                state,
                partial(
                    _right_multiply, _build_restart_matrix(values, mix[:, :kept], fresh)
                ),
            )
            width = kept + fresh
    raise RuntimeError(f"the patterns did not converge in {MAX_ITERATIONS} iterations")


def _start(blocks: UserBlocks, width: int) -> DataFrame:
    """Random directions. Most lean towards the films with large residuals, where patterns lie."""
    weights = ["vector[0]" if index % 4 else "1" for index in range(width)]
    start = (
        f"{weight} * {noise_sql('movie_id', i, seed=1)}"
        for i, weight in enumerate(weights)
    )
    return materialise(
        blocks.per_movie(_sum_squares_by_movie, 1).withColumn(
            "vector", array_from_sql(start)
        )
    )


def _append_gram_products(
    blocks: UserBlocks, state: DataFrame, width: int, fresh: int
) -> DataFrame:
    """Complete each movie's vector: `width` directions, followed by their products with `RᵀR`.

    Only the products of the last `fresh` directions are missing.
    """
    directions = state.withColumn("vector", F.slice("vector", width - fresh + 1, fresh))
    images = blocks.per_movie(_gram_matvec, fresh, directions).withColumnRenamed(
        "vector", "image"
    )
    return state.join(images, "movie_id").selectExpr(
        "movie_id", "concat(vector, image) AS vector"
    )


def _rayleigh_ritz(products: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rayleigh-Ritz: falling eigenvalues, each one's mix of directions, and its error."""
    width = len(products) // 2
    plain = products[:width, :width]
    mixed = products[:width, width:]
    lengths = np.sqrt(plain.diagonal())
    scale = np.divide(1, lengths, out=np.zeros(width), where=lengths > 0)
    spread, axes = np.linalg.eigh(plain * np.outer(scale, scale))
    independent = spread > LINEAR_DEPENDENCE_TOLERANCE
    orthonormal = scale[:, None] * axes[:, independent] / np.sqrt(spread[independent])
    values, rotation = np.linalg.eigh(
        orthonormal.T @ (mixed + mixed.T) @ orthonormal / 2
    )
    values = values[::-1]
    mix = orthonormal @ rotation[:, ::-1]
    image_squares = (mix * (products[width:, width:] @ mix)).sum(axis=0)
    return values, mix, np.sqrt(np.maximum(image_squares - values**2, 0))


def _build_restart_matrix(
    values: np.ndarray, mix: np.ndarray, fresh: int
) -> np.ndarray:
    """The matrix from (directions, images) to (best vectors, their errors, their images)."""
    zero, leading = np.zeros_like(mix), mix[:, :fresh]
    return np.block([[mix, -leading * values[:fresh], zero], [zero, leading, mix]])


def _compute_loadings(
    state: DataFrame, values: np.ndarray, mix: np.ndarray
) -> DataFrame:
    vectors = map_vectors(
        state, partial(_right_multiply, np.vstack([mix, np.zeros_like(mix)]))
    )
    singular_values = lit(np.sqrt(values).tolist()).cast("array<double>")
    return vectors.select(
        "movie_id", posexplode("vector").alias("index", "loading")
    ).select(
        (col("index") + 1).alias("pattern"),
        "movie_id",
        get(singular_values, "index").alias("singular_value"),
        "loading",
    )


def _right_multiply(right: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return rows @ right


def _sum_squares_by_movie(block: Block, _: np.ndarray) -> np.ndarray:
    return block.sum_by_movie(block.values[0] ** 2)[:, None]


def _gram_matvec(block: Block, directions: np.ndarray) -> np.ndarray:
    """This block's share of `RᵀR` times each direction."""
    cells = block.values[0]
    scores = (
        block.sum_by_user(cells * column[block.films]) for column in directions.T.copy()
    )
    return np.column_stack(
        [block.sum_by_movie(cells * block.to_cells(s)) for s in scores]
    )
