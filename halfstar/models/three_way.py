"""Three-way (CP) tensor factorisation of ratings by user, movie and day.

The additive model's residual is approximated by a sum over a few components, each the product of a
user, a movie and a day factor (Carroll and Chang, 1970). The three factor matrices are fitted by
alternating least squares (ALS) on the observed cells only.

User and movie factors are regularised towards zero, and day factors towards one. A day with few
ratings thus leaves every component unscaled, and with no time signal this is the two-way model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, sqrt, unix_date

from halfstar.models.additive import DAY, MOVIE, USER, AdditiveModel
from halfstar.models.factors import NOISE, start_vectors
from halfstar.models.ridge import Ridge
from halfstar.models.store import (
    IncompleteModelError,
    load_with_extras,
    load_model_metadata,
    save_model,
)
from halfstar.operators.blocks import map_vectors, register_module_by_value
from halfstar.operators.cubes import Cube, cached_cube
from halfstar.operators.lookup import Lookup

register_module_by_value(__name__)

AXES = (USER, MOVIE, DAY)


@dataclass(frozen=True)
class ThreeWaySettings:
    """Hyperparameters for the three-way factorisation.

    Each vector's squared distance from its centre is penalised with a weight that grows with its
    cell count. Fitting stops when the relative decrease in penalised loss falls below `tolerance`.
    """

    rank: int = 8
    penalty: float = 4.0
    day_penalty: float = 20.0
    penalty_per_cell: float = 0.05
    tolerance: float = 0.005
    seed: int = 1


@dataclass(frozen=True)
class ThreeWayModel:
    """An additive model plus a `(key, n, factors)` table per term; `n` counts the key's cells."""

    base: AdditiveModel
    vectors: Mapping[str, Lookup]
    settings: ThreeWaySettings

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `cold`, `baseline` and `prediction` to rows with `user_id`, `movie_id` and `day`.

        A row is cold if any of the three keys is unknown. The factors of an unknown day default to
        one; for an unknown user or movie, the prediction is the baseline of the known effects.
        """
        joined = self.base.weighted_by(rows).attach(rows)
        for name, table in self.vectors.items():
            joined = table.weighted_by(rows).join(
                joined, col("factors").alias(f"_{name}")
            )
        products = (
            f"_user[{i}] * _movie[{i}] * nvl(_day[{i}], 1)"
            for i in range(self.settings.rank)
        )
        baseline = self.base.fallback_prediction()
        return joined.select(
            *rows.columns,
            (~self.base.knows()).alias("cold"),
            baseline.alias("baseline"),
            (baseline + expr(f"nvl({' + '.join(products)}, 0)")).alias("prediction"),
        )

    def save(self, spark: SparkSession, path: str, **notes: str) -> None:
        save_model(
            spark,
            self.base,
            path,
            self.vectors,
            settings=asdict(self.settings),
            **notes,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ThreeWayModel:
        saved = load_with_extras(spark, path)
        if saved.extras.keys() != {term.name for term in AXES}:
            raise IncompleteModelError(f"the model in {path} has no three-way vectors")
        settings = ThreeWaySettings(**load_model_metadata(spark, path)["settings"])
        return cls(saved.model, saved.extras, settings)


def fit_three_way(
    base: AdditiveModel,
    train: DataFrame,
    settings: ThreeWaySettings = ThreeWaySettings(),
) -> ThreeWayModel:
    """Factorise the residuals of `base` on its training data `train`, which must include `day`.

    A cell is the mean residual of one user, movie and day, weighted by the square root of its
    rating count. Initialisation depends only on the seed and the movie ids, so results are
    reproducible up to rounding.
    """
    cells = (
        base.residuals(train)
        .groupBy("user_id", "movie_id", unix_date("day").alias("day"))
        .agg(avg("residual").alias("cell"), sqrt(count("*")).alias("weight"))
    )
    keys = [term.keys[0] for term in AXES]
    with cached_cube(cells, keys, ["cell", "weight"], base.n_rows) as cube:
        movie_factors = start_vectors(base, settings.rank, settings.seed).toDF(
            "key", "vector"
        )
        factor_tables = _run_als(cube, movie_factors, settings)

    vectors = {}
    for term, table in zip(AXES, factor_tables):
        key = expr("date_from_unix_date(int(key))" if term == DAY else "key").alias(
            *term.keys
        )
        rows = table.rows.select(key, "n", col("vector").alias("factors"))
        vectors[term.name] = replace(table, rows=rows, keys=term.keys)
    return ThreeWayModel(base, vectors, settings)


def _run_als(
    cube: Cube, movie_factors: DataFrame, settings: ThreeWaySettings
) -> list[Lookup]:
    ridge = Ridge(settings.rank, settings.penalty, settings.penalty_per_cell)
    day_solver = _AxisSolver(replace(ridge, penalty=settings.day_penalty), centre=1)
    user_movie_solver = _AxisSolver(ridge, centre=0)
    width = ridge.width + 1
    solvers = {AXES.index(MOVIE): user_movie_solver, AXES.index(DAY): day_solver}

    def solve_and_store(sums: DataFrame, solver: _AxisSolver) -> Lookup:
        results = map_vectors(sums, solver.results).selectExpr(
            "key",
            "bigint(vector[0]) AS n",
            "vector[1] AS error",
            "vector[2] AS cost",
            f"get(vector, {3 + settings.rank}) AS cost_of_users",
            f"slice(vector, 4, {settings.rank}) AS vector",
        )
        return Lookup.store(results, ["key"], sums=["error", "cost", "cost_of_users"])

    vectors = {AXES.index(MOVIE): movie_factors}
    loss = math.inf
    while True:
        user_sums, factor_tables = (
            cube.first_sums(vectors, user_movie_solver.equations, width),
            [],
        )
        for axis, solver in solvers.items():
            vectors.pop(axis, None)
            sums = cube.per_key(
                axis,
                vectors,
                solver.equations,
                width,
                user_sums,
                user_movie_solver.charged,
            )
            factor_tables.append(solve_and_store(sums, solver))
            vectors[axis] = factor_tables[-1].rows
        reg_loss = factor_tables[-1].sums["cost_of_users"] + sum(
            table.sums["cost"] for table in factor_tables
        )
        prev_loss = loss
        loss = factor_tables[-1].sums["error"] + reg_loss
        if prev_loss - loss <= settings.tolerance * loss + NOISE:
            return [
                solve_and_store(cube.per_first_key(user_sums), user_movie_solver),
                *factor_tables,
            ]


@dataclass(frozen=True)
class _AxisSolver:
    """Solves for each vector's offset from `centre` on one axis, holding the other axes fixed."""

    ridge: Ridge
    centre: float

    def equations(
        self, sum_by_key: Callable, products: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Return each key's normal equations, then its weighted squared error at the centre."""
        cells, weights = values
        residuals = cells - self.centre * products.sum(axis=0)
        equations = self.ridge.equations(sum_by_key, products, residuals, weights)
        return np.column_stack([equations, sum_by_key(weights * residuals**2)])

    def results(self, sums: np.ndarray) -> np.ndarray:
        """Return each key's cell count, weighted squared error, penalty, factors and extra sums."""
        equations, error_at_centre, extra_sums = np.hsplit(
            sums, [self.ridge.width, self.ridge.width + 1]
        )
        offsets = self.ridge.solve(equations)
        n_cells = sums[:, 0]
        reg_loss = self.ridge.price(n_cells) * (offsets**2).sum(axis=1)
        error = error_at_centre[:, 0] - self.ridge.gain(equations, offsets) - reg_loss
        return np.column_stack(
            [n_cells, error, reg_loss, self.centre + offsets, extra_sums]
        )

    def charged(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's fitted factors and its penalty divided by its cell count."""
        results = self.results(sums)
        return results[:, 3:], results[:, 2] / results[:, 0]
