"""Movie and user effects that minimise the penalised squared error together.

Given the movie effects `x`, each user's best effect is known in closed form. Putting that in leaves
a linear system `S x = b` with one unknown per movie, where, for the matrix `N` of rating counts,

    S = diag(n_movie + penalty) - Nᵀ diag(1 / (n_user + penalty)) N

It is solved by conjugate gradients, with one pass over the user blocks per iteration. Refitting
the two sides in turn would get there too, but very slowly for users who only rate the same few
films.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from halfstar.functions.numeric import double
from halfstar.models.additive import (
    DEFAULT_PENALTY,
    MOVIE,
    USER,
    AdditiveModel,
    Effect,
    fit_effects,
    aggregate_by_key,
    shrunk,
)
from halfstar.operators.blocks import (
    Block,
    UserBlocks,
    register_module_by_value,
    build_user_blocks,
)
from halfstar.operators.lookup import Lookup
from halfstar.sources.site import USER_MOVIE_KEY
from halfstar.storage.scratch import materialise

register_module_by_value(__name__)

MAX_ITERATIONS = 500


def fit_joint_effects(
    train: DataFrame, penalty: float = DEFAULT_PENALTY, tolerance: float = 1e-4
) -> AdditiveModel:
    """Fit until every effect is provably within `tolerance` of its value at the minimum."""
    if penalty <= 0:
        raise ValueError("the minimum is unique only with a positive penalty")
    model = fit_effects(train, [])
    centred = train.withColumn("centred", col("rating") - double(model.mean))
    movie, user = shrunk(MOVIE, USER, penalty=penalty)
    cells = aggregate_by_key(centred, USER_MOVIE_KEY, "centred")
    with build_user_blocks(cells, ["n", "total"], model.n_rows).cached() as blocks:
        solved = _solve_movie_effects(blocks, penalty, tolerance)
        users = blocks.per_user(
            partial(_compute_user_effects, penalty),
            solved.selectExpr("movie_id", "array(x) AS vector"),
        ).selectExpr("user_id", "bigint(vector[0]) AS n", f"vector[1] AS {user.column}")
        user_table = Lookup.store(users, user.keys)
    films = solved.selectExpr("movie_id", "n", f"x AS {movie.column}")
    model = model.with_effect(Effect(movie, Lookup.measure(films, movie.keys)))
    return model.with_effect(Effect(user, user_table))


def _solve_movie_effects(
    blocks: UserBlocks, penalty: float, tolerance: float
) -> DataFrame:
    """Conjugate gradients, scaled by the diagonal of `S`.

    The steps are arranged as by Chronopoulos and Gear (1989), which needs one aggregation per
    iteration instead of two. `S` has no positive entry off its diagonal and positive row sums, so
    no effect is further from the solution than the largest ratio of residual to row sum.
    """
    state = materialise(
        blocks.per_movie(partial(_system, penalty), 4).select(
            "movie_id",
            col("vector")[0].cast("bigint").alias("n"),
            col("vector")[1].alias("residual"),
            (col("vector")[2] + penalty).alias("diagonal"),
            (col("vector")[3] + penalty).alias("row_sum"),
            *(lit(0.0).alias(name) for name in ("x", "direction", "s_direction")),
        )
    )
    scaled = col("residual") / col("diagonal")
    s_scaled = col("vector")[0] + penalty * scaled
    last_norm = step = None
    for _ in range(MAX_ITERATIONS):
        vectors = state.withColumn("vector", array(scaled))
        product = blocks.per_movie(partial(_system_matvec, penalty), 1, vectors)
        state = materialise(state.join(product, "movie_id"))
        error_bound, norm, curvature = state.agg(
            F.max(F.abs("residual") / col("row_sum")),
            F.sum(col("residual") * scaled),
            F.sum(s_scaled * scaled),
        ).collect()[0]
        if error_bound is None or error_bound <= tolerance:
            return state
        carry = norm / last_norm if last_norm else 0.0
        step = norm / (curvature - (carry * norm / step if last_norm else 0.0))
        last_norm = norm
        direction = scaled + carry * col("direction")
        s_direction = s_scaled + carry * col("s_direction")
        state = state.withColumns(
            {
                "x": col("x") + step * direction,
                "residual": col("residual") - step * s_direction,
                "direction": direction,
                "s_direction": s_direction,
            }
        ).drop("vector")
    raise RuntimeError(
        f"the joint effects did not converge in {MAX_ITERATIONS} iterations"
    )


def _system(penalty: float, block: Block, _: np.ndarray) -> np.ndarray:
    """Per movie: its ratings, `b`, and the diagonal and row sum of `S` less the penalty."""
    n, total = block.values
    share = n / block.to_cells(block.sum_by_user(n) + penalty)
    right_side = total - share * block.to_cells(block.sum_by_user(total))
    per_cell = (n, right_side, n - share * n, share * penalty)
    return np.column_stack([block.sum_by_movie(values) for values in per_cell])


def _system_matvec(penalty: float, block: Block, vectors: np.ndarray) -> np.ndarray:
    """`S x` less `penalty * x`."""
    n = block.values[0]
    x = vectors[block.films, 0]
    absorbed = block.sum_by_user(n * x) / (block.sum_by_user(n) + penalty)
    return block.sum_by_movie(n * (x - block.to_cells(absorbed)))[:, None]


def _compute_user_effects(
    penalty: float, block: Block, movie_effects: np.ndarray
) -> np.ndarray:
    n, total = block.values
    n_ratings = block.sum_by_user(n)
    left = block.sum_by_user(total - n * movie_effects[block.films, 0])
    return np.column_stack([n_ratings, left / (n_ratings + penalty)])
