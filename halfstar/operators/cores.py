"""The dense core of a rating table: its largest part in which no user and no film is thin.

Dropping a thin user can leave a film thin, and so on, so both are peeled until none is. The pairs
are shuffled into blocks of users once. A pass then moves only one number per film: each block finds
its users who still have enough films, and counts them towards the films again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from halfstar.operators.blocks import Block, build_user_blocks
from halfstar.operators.lookup import Lookup
from halfstar.sources.site import USER_MOVIE_KEY

MIN_SUPPORT = 5


def mark_k_core(
    ratings: DataFrame, min_films: int = MIN_SUPPORT, min_users: int = MIN_SUPPORT
) -> DataFrame:
    """Add `in_core`. There every user has `min_films` distinct films, and every film `min_users`.

    The core may be empty. Rows of one user and film count once and share their mark. The number of
    passes is the length of the longest chain in which one removal causes the next.
    """

    def stays(block: Block, supports: np.ndarray) -> np.ndarray:
        """For each user. Before the first pass the films have no supports, and all count."""
        counts = (supports[:, :1] >= min_users).all(axis=1)[block.films]
        return block.sum_by_user(counts.astype(np.int64)) >= min_films

    def of_films(block: Block, supports: np.ndarray) -> np.ndarray:
        counted = block.to_cells(stays(block, supports)), block.values[0]
        return np.column_stack([block.sum_by_movie(own) for own in counted])

    def of_users(block: Block, supports: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [stays(block, supports), block.sum_by_user(block.values[0])]
        )

    def stored(vectors: DataFrame, key: str, least: int) -> Lookup:
        marks = {
            "n": expr("bigint(vector[1])"),
            "stays": expr(f"int(vector[0] >= {least})"),
        }
        return Lookup.store(vectors.withColumns(marks), [key], sums=["stays"])

    pairs = ratings.groupBy(*USER_MOVIE_KEY).agg(count("*").alias("n"))
    with build_user_blocks(pairs, ["n"], ratings.count()).cached() as blocks:
        films = stored(blocks.per_movie(of_films, 2), "movie_id", min_users)
        n_before = films.n_keys
        while films.sums["stays"] < n_before:
            n_before = films.sums["stays"]
            films = stored(
                blocks.per_movie(of_films, 2, films.rows), "movie_id", min_users
            )
        users = stored(blocks.per_user(of_users, films.rows), "user_id", 1)

    marked = films.join(ratings, col("stays").alias("_film_stays"))
    marked = users.join(marked, col("stays").alias("_user_stays"))
    return marked.select(
        *ratings.columns, expr("_film_stays + _user_stays = 2 AS in_core")
    )
