"""Tune the regularisation penalties, then fit and save the final model."""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from halfstar.functions.periods import with_day
from halfstar.models.additive import DAY, MOVIE, USER, AdditiveModel, Term, fit_effects
from halfstar.models.grid import PENALTY_GRID, GridFit, fit_grid
from halfstar.models.store import load_model, load_model_metadata, save_model
from halfstar.operators.splits import drop_cold_start_rows
from halfstar.sources.site import load_ratings
from halfstar.storage.scratch import materialise
from halfstar.storage.stages import StageCache

# Each regularised method adds one term to the previous method.
METHODS = {"movie_reg": MOVIE, "user_reg": USER, "day_reg": DAY}
TERMS = tuple(METHODS.values())

# Every method is evaluated only on ratings whose movie and user appear in the training set.
REQUIRED_TERMS = 2


class NothingToScoreError(ValueError):
    """Raised when no held-out rating can be scored, so no penalty can be selected."""


class Training:
    """Lazily compute the `curves/<method>`, `penalties` and `model` stages."""

    def __init__(
        self,
        train: DataFrame,
        test: DataFrame,
        stages: StageCache,
        grid: Sequence[float] = PENALTY_GRID,
    ) -> None:
        self._train = with_day(train)
        self._test = with_day(test)
        self._stages = stages
        self._grid = grid
        self._fit: GridFit | None = None

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        train: str,
        test: str,
        output: str,
        grid: Sequence[float] = PENALTY_GRID,
    ) -> Training:
        """Create a pipeline that trains on one Parquet ratings table and tunes on another."""
        stages = StageCache(spark, output, [train, test], grid=list(grid))
        return cls(load_ratings(spark, train), load_ratings(spark, test), stages, grid)

    @cached_property
    def curves(self) -> dict[str, DataFrame]:
        """Each method's tuning curve, `(lam, rmse, n_scored, is_best)`. Its terms share `lam`."""
        missing_terms = [
            t
            for method, t in METHODS.items()
            if not self._stages.is_done(_curve_stage_name(method))
        ]
        new_curves = self._compute_curves(missing_terms) if missing_terms else None

        def get_curve(term: Term) -> DataFrame:
            return new_curves.where(col("term") == term.name).drop("term")

        builders = {
            _curve_stage_name(method): partial(get_curve, term)
            for method, term in METHODS.items()
        }
        return dict(zip(METHODS, self._stages.tables(builders).values()))

    @cached_property
    def penalties(self) -> DataFrame:
        """The best point on each tuning curve, as `(method, lam, rmse, n_scored)`."""
        return self._stages.table("penalties", self._choose_penalties)

    def save_final_model(self) -> str:
        """Save the model with each term using its own method's best penalty. Returns the path."""
        spark = self._stages.spark
        path = self._stages.path("model")
        fingerprint = self._stages.stamp
        if load_model_metadata(spark, path).get("stamp") != fingerprint:
            best_penalties = {row.method: row.lam for row in self.penalties.collect()}
            save_model(
                spark,
                self.model([best_penalties[method] for method in METHODS]),
                path,
                stamp=fingerprint,
            )
        return path

    @cached_property
    def final_model(self) -> AdditiveModel:
        return load_model(self._stages.spark, self.save_final_model())

    def model(self, penalties: Sequence[float]) -> AdditiveModel:
        """Fit the leading terms, one per penalty, reusing this run's grid fit when possible."""
        if self._fit and len(self._fit.terms) >= len(penalties):
            return self._fit.model(penalties)
        return fit_effects(self._train, list(map(Term.penalised, TERMS, penalties)))

    def _compute_curves(self, terms: Sequence[Term]) -> DataFrame:
        n_terms = max(REQUIRED_TERMS, TERMS.index(terms[-1]) + 1)
        self._fit = fit_grid(self._train, TERMS[:n_terms], self._grid)
        return materialise(self._fit.curves(self._test, REQUIRED_TERMS, terms))

    def _choose_penalties(self) -> DataFrame:
        labelled_curves = (
            self.curves[name].select(lit(name).alias("method"), "*") for name in METHODS
        )
        best_points = (
            reduce(DataFrame.unionByName, labelled_curves)
            .where("is_best")
            .drop("is_best")
        )
        _require_all_scored(METHODS, [row.method for row in best_points.collect()])
        return best_points


def fit_raw_and_tuned(
    train: DataFrame, test: DataFrame, last_term: Term
) -> tuple[AdditiveModel, AdditiveModel]:
    """Fit the unregularised and tuned models up to and including `last_term`. Writes no output."""
    terms = TERMS[: TERMS.index(last_term) + 1]
    if USER not in terms:
        test = drop_cold_start_rows(test, train, USER.keys)
    grid_fit = fit_grid(with_day(train), terms)
    best_points = grid_fit.curves(with_day(test), REQUIRED_TERMS, terms).where(
        "is_best"
    )
    best_penalties = {row.term: row.lam for row in best_points.collect()}
    _require_all_scored([term.name for term in terms], best_penalties)
    return grid_fit.model([0] * len(terms)), grid_fit.model(
        [best_penalties[term.name] for term in terms]
    )


def _curve_stage_name(method: str) -> str:
    return f"curves/{method}"


def _require_all_scored(required: Iterable[str], scored: Container[str]) -> None:
    if missing := [name for name in required if name not in scored]:
        raise NothingToScoreError(
            f"no held-out rating can be scored for {', '.join(missing)}"
        )
