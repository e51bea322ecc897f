"""Effects and taste vectors for users and films that came after a factor model was trained.

Each newcomer is solved alone against its known partners, whose values stay as they are. Its ratings
are summed into normal equations before the shuffle, so a busy newcomer does not crowd one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, count, expr, lit, nvl

from halfstar.functions.numeric import double, regularized_mean
from halfstar.functions.vectors import array_from_sql
from halfstar.models.additive import DEFAULT_PENALTY, AdditiveModel, Effect
from halfstar.models.factors import FactorModel
from halfstar.models.ridge import Ridge
from halfstar.operators.blocks import map_vectors
from halfstar.operators.lookup import Lookup
from halfstar.session import small_tasks
from halfstar.sources.site import USER_MOVIE_KEY, is_complete
from halfstar.storage.scratch import materialise


def fit_cold_start_factors(
    model: FactorModel, ratings: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """`(term, term_key, n, effect, factors)` for each user and film that the model does not know.

    `n` counts the newcomer's ratings whose partner is known; a rating between two newcomers counts
    for neither. The effect is their shrunk mean residual, and `factors` the ridge solution for what
    that leaves. Without such ratings both are zero.
    """
    if not penalty > 0:
        raise ValueError("the penalty must be above 0")
    with small_tasks(ratings.sparkSession):
        fresh = materialise(
            _filter_cold_start_ratings(
                model.base, ratings.select(*USER_MOVIE_KEY, "rating")
            )
        )
        fresh = materialise(model.base.weighted_by(fresh).attach(fresh))
    ridge = Ridge(model.settings.rank, penalty)

    def side(name: str, partner: str, vectors: Lookup) -> DataFrame:
        own = fresh.where(f"b_{name} IS NULL")
        rest = col("rating") - double(model.base.mean) - col(f"b_{partner}")
        effect = regularized_mean(expr("nvl(sum(rest), 0)"), count("rest"), penalty)
        parts = [col("factors")[index] for index in range(ridge.rank)]
        right_side = (
            nvl(F.sum(x * col("rest")) - effect * F.sum(x), lit(0)) for x in parts
        )
        triangle = array_from_sql(
            f"nvl(sum(factors[{i}] * factors[{j}]), 0)" for i, j in ridge.triangle
        )
        equations = concat(array(count("rest"), *right_side), triangle)
        return (
            vectors.weighted_by(own)
            .join(own.withColumn("rest", rest), "factors")
            .groupBy(lit(name).alias("term"), col(f"{name}_id").alias("term_key"))
            .agg(
                count("rest").alias("n"),
                effect.alias("effect"),
                equations.alias("factors"),
            )
        )

    both = side("user", "movie", model.films).union(side("movie", "user", model.users))
    return map_vectors(both, ridge.solve, "factors")


def add_cold_start_factors(model: FactorModel, newcomers: DataFrame) -> FactorModel:
    """The model extended by stored rows of `solve_newcomers`."""

    def extended(table: Lookup, name: str, value: str, column: str) -> Lookup:
        added = newcomers.where(col("term") == name).select("term_key", "n", value)
        rows = table.rows.select(*table.keys, "n", column).union(added)
        return Lookup.measure(rows, table.keys)

    effects = tuple(
        Effect(own.term, extended(own.table, own.term.name, "effect", own.term.column))
        for own in model.base.effects
    )
    return replace(
        model,
        base=replace(model.base, effects=effects),
        users=extended(model.users, "user", "factors", "factors"),
        films=extended(model.films, "movie", "factors", "factors"),
    )


def _filter_cold_start_ratings(base: AdditiveModel, ratings: DataFrame) -> DataFrame:
    """The ratings with an unknown key. While such keys are few, no rating is shuffled."""
    marked = ratings.withColumn("_is_new", ~is_complete(USER_MOVIE_KEY))
    for known in (effect.table for effect in base.effects):
        counts = ratings.groupBy(*known.keys).agg(count("*").alias("n"))
        unknown = Lookup.store(
            counts.join(known.rows, list(known.keys), "anti"), known.keys
        )
        marked = unknown.join(marked, "n")
        marked = marked.withColumn("_is_new", expr("_is_new OR n IS NOT NULL")).drop(
            "n"
        )
    return marked.where("_is_new").select(*ratings.columns)
