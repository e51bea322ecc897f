"""Additive model: a global mean plus one effect for each of several keys.

Effects are fitted in one forward pass. With `r` the target minus the mean and all earlier effects,

    effect(key) = sum of r over the key's rows / (the key's row count + penalty)

so term order matters, and the penalty shrinks effects with few observations towards zero.
Predictions are not clipped to the rating scale. The model works on any table with a numeric target
and categorical keys, provided neither is null in the training data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    every,
    lit,
    raise_error,
    when,
)

from halfstar.functions.numeric import double, regularized_mean
from halfstar.operators.lookup import Lookup
from halfstar.session import small_tasks
from halfstar.sources.site import is_complete

# Regularization penalty for jobs that do not tune their own.
DEFAULT_PENALTY = 5.0


@dataclass(frozen=True)
class Term:
    """Specification of an effect to fit: its name, key columns and regularization penalty."""

    name: str
    keys: tuple[str, ...]
    penalty: float = 0.0

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"a term's name must be an identifier, not {self.name!r}")
        if not self.penalty >= 0:
            raise ValueError(f"the penalty of {self.name} must not be negative")

    @property
    def column(self) -> str:
        """The name of the column that holds the effect."""
        return f"b_{self.name}"

    def penalised(self, penalty: float) -> Term:
        return replace(self, penalty=float(penalty))


MOVIE = Term("movie", ("movie_id",))
USER = Term("user", ("user_id",))
DAY = Term("day", ("day",))


def shrunk(*terms: Term, penalty: float = DEFAULT_PENALTY) -> list[Term]:
    """Return copies of the terms that all use the given regularization penalty."""
    return [term.penalised(penalty) for term in terms]


@dataclass(frozen=True)
class Effect:
    """A fitted term, with a lookup table of its keys, their row count `n` and the effect."""

    term: Term
    table: Lookup

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join the effect column onto `rows`. It is null for null or unseen keys."""
        return self.table.join(rows, self.term.column)

    def weighted_by(self, rows: DataFrame, salt_by: str | None = None) -> Effect:
        return replace(self, table=self.table.weighted_by(rows, salt_by))


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with distributed effect tables. `mean` is None for an empty training set."""

    target: str
    mean: float | None
    n_rows: int
    effects: tuple[Effect, ...] = ()

    @property
    def terms(self) -> list[Term]:
        return [effect.term for effect in self.effects]

    def effect(self, name: str) -> Effect:
        return self.up_to(name).effects[-1]

    def up_to(self, name: str) -> AdditiveModel:
        """Return the submodel with all terms up to and including the named one."""
        index = [term.name for term in self.terms].index(name)
        return replace(self, effects=self.effects[: index + 1])

    def nested(self) -> dict[str, AdditiveModel]:
        """Return the nested submodels keyed by last term name, starting with the 'mean' model."""
        submodels = {term.name: self.up_to(term.name) for term in self.terms}
        return {"mean": replace(self, effects=()), **submodels}

    def with_effect(self, effect: Effect) -> AdditiveModel:
        return replace(self, effects=(*self.effects, effect))

    def extended(self, train: DataFrame, term: Term) -> AdditiveModel:
        """Return this model extended with `term`, fitted to the training residuals in one scan."""
        totals = aggregate_by_key(self.residuals(train), term.keys, "residual")
        effect = regularized_mean(col("total"), col("n"), term.penalty).alias(
            term.column
        )
        with small_tasks(train.sparkSession, self.n_rows):
            table = Lookup.store(totals.select(*term.keys, "n", effect), term.keys)
        return self.with_effect(Effect(term, table))

    def weighted_by(self, rows: DataFrame, salt_by: str | None = None) -> AdditiveModel:
        """Return a copy of the model with its joins salted for the hot keys in `rows`."""
        effects = (effect.weighted_by(rows, salt_by) for effect in self.effects)
        return replace(self, effects=tuple(effects))

    def spread(self, salt_by: str, n_salts: int) -> AdditiveModel:
        """Return a copy with at least `n_salts` salts per key, assigned by the `salt_by` ID column.

        Use this when the input's key frequencies cannot be counted.
        """
        tables = (
            replace(e.table, spread_by=salt_by, min_salts=n_salts) for e in self.effects
        )
        return replace(self, effects=tuple(map(Effect, self.terms, tables)))

    def attach(self, rows: DataFrame) -> DataFrame:
        """Join one column per effect onto `rows`, as required by the column expressions below."""
        return reduce(lambda df, effect: effect.attach(df), self.effects, rows)

    def prediction(self) -> Column:
        """Return the mean plus all effects, or null if any effect is missing."""
        return sum((col(term.column) for term in self.terms), double(self.mean))

    def fallback_prediction(self) -> Column:
        """Return the mean plus all effects, treating missing effects as zero."""
        return sum(
            (coalesce(term.column, lit(0.0)) for term in self.terms), double(self.mean)
        )

    def n_known(self) -> Column:
        """Return the number of non-null effects in each row."""
        return sum(
            (col(term.column).isNotNull().cast("int") for term in self.terms), lit(0)
        )

    def knows(self) -> Column:
        """Return a predicate that is true when all of a row's keys have a fitted effect."""
        not_null = (col(term.column).isNotNull() for term in self.terms)
        return reduce(
            lambda left, right: left & right, not_null, lit(self.mean is not None)
        )

    def predict(self, rows: DataFrame, on_unseen: str = "null") -> DataFrame:
        """Add the effect columns and a `prediction` column.

        `on_unseen` controls how rows with an unseen key are handled: predict null ('null'), drop
        the row ('drop'), or treat the missing effects as zero ('zero').
        """
        if on_unseen not in ("null", "drop", "zero"):
            raise ValueError(
                f"on_unseen must be 'null', 'drop' or 'zero', not {on_unseen!r}"
            )
        prediction = (
            self.fallback_prediction() if on_unseen == "zero" else self.prediction()
        )
        predictions = self.attach(rows).withColumn("prediction", prediction)
        return predictions.where(self.knows()) if on_unseen == "drop" else predictions

    def residuals(self, rows: DataFrame) -> DataFrame:
        """Add `prediction` and `residual` (target - prediction), dropping rows with unseen keys."""
        residual = col(self.target) - col("prediction")
        return self.predict(rows, "drop").withColumn("residual", residual)


def aggregate_by_key(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute an effect's sufficient statistics per key: row count `n` and value sum `total`."""
    total = F.sum(col(value_col).cast("double")).alias("total")
    return rows.groupBy(*keys).agg(
        count_rows_or_fail_on_null([*keys, value_col]).alias("n"), total
    )


def count_rows_or_fail_on_null(columns: Sequence[str]) -> Column:
    """Return a row count aggregate that fails on nulls, which would silently bias the effects."""
    null_error = raise_error(f"training rows must not be null in {', '.join(columns)}")
    return when(every(is_complete(columns)), count("*")).otherwise(null_error)


def model_from_totals(
    totals: Lookup, term: Term, target: str = "rating"
) -> AdditiveModel:
    """Build a single-term model from `aggregate_by_key` output stored with `sums=["total"]`."""
    n_rows = totals.sums["n"]
    mean = totals.sums["total"] / n_rows if n_rows else None
    effect = regularized_mean(col("total"), col("n"), term.penalty, centre=double(mean))
    table = totals.derive(**{term.column: effect})
    return AdditiveModel(target, mean, n_rows, (Effect(term, table),))


def fit_effects(
    train: DataFrame, terms: Sequence[Term], target: str = "rating"
) -> AdditiveModel:
    """Fit the terms in order, with one scan each. The first scan also computes the global mean."""
    if not terms:
        mean, n_rows = train.agg(avg(target).cast("double"), count("*")).collect()[0]
        return AdditiveModel(target, mean, n_rows)
    first, *remaining_terms = terms
    with small_tasks(train.sparkSession):
        totals = Lookup.store(
            aggregate_by_key(train, first.keys, target), first.keys, sums=["total"]
        )
    model = model_from_totals(totals, first, target)
    for term in remaining_terms:
        model = model.extended(train, term)
    return model


def fit_baseline(train: DataFrame, penalty: float = DEFAULT_PENALTY) -> AdditiveModel:
    """Fit the regularized movie and user baseline that the more complex models build on."""
    return fit_effects(train, shrunk(MOVIE, USER, penalty=penalty))


def compute_residual_cells(model: AdditiveModel, train: DataFrame) -> DataFrame:
    """Return the mean residual `cell` and rating count `n` for each `(user_id, movie_id)`."""
    grouped = model.residuals(train).groupBy("user_id", "movie_id")
    return grouped.agg(avg("residual").alias("cell"), count("*").alias("n"))
