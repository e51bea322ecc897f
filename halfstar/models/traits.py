"""What the catalogue tells about ratings: genres and release years."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from halfstar.functions.text import genre_names
from halfstar.models.additive import (
    DEFAULT_PENALTY,
    MOVIE,
    USER,
    Term,
    fit_effects,
    shrunk,
)
from halfstar.models.evaluation import compare_models
from halfstar.operators.catalogue import extract_movie_attributes
from halfstar.operators.lookup import Lookup
from halfstar.session import run_concurrently

ATTRIBUTE_TERMS = (
    Term("genres", ("genre_set",)),
    Term("release_year", ("release_year",)),
)

# Films without genres, or without a year, form a group of their own.
ATTRIBUTE_DEFAULTS = {"genre_set": "", "release_year": 0}


def genre_effects(train: DataFrame, catalogue: DataFrame) -> DataFrame:
    """`(genre, n_films, n, effect)`: how far each genre's ratings lie from the overall mean.

    A rating counts towards every genre of its movie. Ratings are summed per movie first.
    """
    films = fit_effects(train, [MOVIE]).effect("movie").table.rows
    return (
        films.join(catalogue, "movie_id")
        .withColumn("genre", explode(genre_names(col("genres"))))
        .groupBy("genre")
        .agg(
            count("*").alias("n_films"),
            F.sum("n").alias("n"),
            expr("sum(n * b_movie) / sum(n) AS effect"),
        )
    )


def compare_attribute_models(
    train: DataFrame,
    test: DataFrame,
    catalogue: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """`compare_models` for the shrunk movie and user model, alone and after each trait.

    A trait goes first, so a thinly rated movie is shrunk towards films like it instead of towards
    the overall mean. Fitted after the movie, a trait would find next to nothing left.
    """
    traits = Lookup.store(extract_movie_attributes(catalogue), ["movie_id"])

    def described(rows: DataFrame) -> DataFrame:
        return (
            traits.weighted_by(rows)
            .join(rows, *ATTRIBUTE_DEFAULTS)
            .fillna(ATTRIBUTE_DEFAULTS)
        )

    methods = {"baseline": [MOVIE, USER]} | {
        trait.name: [
            trait,
            *(replace(t, name=f"{t.name}_{trait.name}") for t in (MOVIE, USER)),
        ]
        for trait in ATTRIBUTE_TERMS
    }
    rows = described(train)
    fits = [
        partial(fit_effects, rows, shrunk(*t, penalty=penalty))
        for t in methods.values()
    ]
    models = dict(zip(methods, run_concurrently(train.sparkSession, fits)))
    return compare_models(models, described(test), only=models["baseline"].knows())
