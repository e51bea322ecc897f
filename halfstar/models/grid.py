"""Grid search for the additive model that fits and scores all penalties at once.

Fitting each penalty separately would scan the training data once per penalty and term. Here each
term takes one scan regardless of grid size, because its aggregation computes one residual sum per
penalty. The nested submodels come from the same fit, so one scan of the test data scores them all.

For high-cardinality keys such as user IDs, those sums are larger than the ratings themselves, so
they are neither stored nor shuffled. Instead, the required training columns are shuffled into
buckets and stored once, and each task computes the sums it needs. Subsequent terms, test errors and
the final model all read those bucketed rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from halfstar.functions.numeric import double, rmse, regularized_mean
from halfstar.functions.vectors import array_from_sql
from halfstar.models.additive import (
    AdditiveModel,
    Effect,
    Term,
    count_rows_or_fail_on_null,
    aggregate_by_key,
    model_from_totals,
)
from halfstar.operators.buckets import Buckets
from halfstar.operators.lookup import FIELD_BYTES, Lookup
from halfstar.session import ROWS_PER_TASK

# The candidate penalties: 0 to 10 in steps of 0.25.
PENALTY_GRID = tuple(step * 0.25 for step in range(41))

# Errors within this tolerance are tied. Ties are broken by the smaller penalty.
TIE_TOLERANCE = 1e-12

TOTALS_PER_TASK = 4_000_000


@dataclass(frozen=True)
class GridFit:
    """Per-key residual totals for each term, for every grid penalty shared by the preceding terms.

    Each table has the term's keys, their row count `n` and `total`. The first term has no preceding
    terms, so its total is a scalar; the others have an array with one total per penalty. If a
    term's totals are too large to store, its table omits `total` and `buckets` holds the training
    rows bucketed by that term's keys.
    """

    train: DataFrame
    mean_model: AdditiveModel
    grid: tuple[float, ...]
    terms: tuple[Term, ...]
    tables: tuple[Lookup, ...]
    buckets: Buckets | None = None

    def extended(self, term: Term, remaining_terms: Sequence[Term] = ()) -> GridFit:
        """Return this fit extended with `term`. Takes one scan, plus a key count for large inputs.

        Bucketed rows include the keys of `remaining_terms`, so they only need to be stored once.
        """
        fit = self
        terms = (*self.terms, term)
        table = self._counts_if_too_wide(term)
        if table is not None:
            fit = self._in_buckets(table, [*terms, *remaining_terms])
        else:
            if self.buckets and not set(term.keys) <= set(self._rows.columns):
                fit = self._in_buckets(self.buckets.counts, [*terms, *remaining_terms])
            table = Lookup.store(
                fit._totals(fit._rows, len(self.terms), term.keys), term.keys
            )
        return replace(fit, terms=terms, tables=(*self.tables, table))

    def errors(
        self,
        test: DataFrame,
        required: int,
        scored: Sequence[Term],
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return `(*by, lam, term, rmse, n_scored)` for the submodel ending at each `scored` term.

        All terms in a submodel share `lam`. Rows with an unseen key in the first `required` terms
        are excluded, and larger submodels also exclude any other rows they cannot predict.
        """
        depths = {term.name: depth for depth, term in enumerate(self.terms, start=1)}
        metrics = []
        for term in scored:
            error = expr(self._residual_sql(depths[term.name], "step", "lam"))
            name = lit(term.name).alias("term")
            metrics.append(
                struct(name, rmse(error).alias("rmse"), count(error).alias("n_scored"))
            )
        return (
            self._per_penalty(self._attach(test, required))
            .groupBy(*by, "step")
            .agg(array(*metrics).alias("scores"))
            .select(*by, self._penalty_at("step").alias("lam"), inline("scores"))
        )

    def curves(
        self, test: DataFrame, required: int, scored: Sequence[Term]
    ) -> DataFrame:
        """Return `errors` with `is_best` and a row for each penalty, even if nothing was scored."""
        term_names = explode(lit([term.name for term in scored]))
        param_grid = self._points("lam").withColumn("term", term_names)
        curves = param_grid.join(
            self.errors(test, required, scored), ["term", "lam"], "left"
        )
        return mark_best(curves.fillna(0, "n_scored"), ["lam"], by=["term"])

    def surface(self, test: DataFrame) -> DataFrame:
        """Compute the RMSE of the first two terms for every *pair* of penalties.

        Returns two `lam_<term>` columns, `rmse`, `n_scored` and `is_best`. Let `e` be a row's
        residual after the first term, and `t` and `n` the total and count for its second key. The
        squared error is `e^2 - 2et / (n + lam) + t^2 / (n + lam)^2`. The three products are summed
        per value of `n` before the second penalty is applied, so the cost per row is linear rather
        than quadratic in the grid size.
        """
        first, second = self.terms[:2]
        penalty_cols = [f"lam_{first.name}", f"lam_{second.name}"]
        e = expr(self._residual_sql(1, "step", "lam"))
        t = col(f"_total_{second.name}")[col("step")]
        moments = (
            self._per_penalty(self._attach(test, 2))
            .groupBy("step", col(f"_n_{second.name}").alias("n"))
            .agg(
                F.sum(e * e).alias("ee"),
                F.sum(e * t).alias("et"),
                F.sum(t * t).alias("tt"),
                count("*").alias("n_scored"),
            )
        )
        denom = col("n") + col(penalty_cols[1])
        squared_errors = col("ee") - 2 * col("et") / denom + col("tt") / (denom * denom)
        mse = greatest(F.sum(squared_errors), lit(0.0)) / F.sum("n_scored")
        errors = (
            moments.withColumn(penalty_cols[1], explode(_grid_to_array(self.grid)))
            .groupBy(self._penalty_at("step").alias(penalty_cols[0]), penalty_cols[1])
            .agg(sqrt(mse).alias("rmse"), F.sum("n_scored").alias("n_scored"))
        )
        surface = self._points(*penalty_cols).join(errors, penalty_cols, "left")
        return mark_best(surface.fillna(0, "n_scored"), penalty_cols)

    def model(self, penalties: Sequence[float]) -> AdditiveModel:
        """Build the model for the given penalties, one per term.

        A term reuses the grid fit if its totals are stored and all preceding terms share a penalty
        from the grid. Otherwise it is refitted with an extra scan.
        """
        model = self.mean_model
        for term, table, penalty in zip(self.terms, self.tables, penalties):
            term = term.penalised(penalty)
            prev_penalties = {fitted.penalty for fitted in model.terms}
            if (
                not _has_totals(table)
                or len(prev_penalties) > 1
                or not prev_penalties <= set(self.grid)
            ):
                model = self._refitted(model, term)
                continue
            total = (
                col("total")[self.grid.index(*prev_penalties)]
                if prev_penalties
                else col("total")
            )
            effect = regularized_mean(total, col("n"), penalty)
            model = model.with_effect(
                Effect(term, table.derive(**{term.column: effect}))
            )
        return model

    @property
    def _rows(self) -> DataFrame:
        return self.buckets.rows if self.buckets else self.train

    def _refitted(self, model: AdditiveModel, term: Term) -> AdditiveModel:
        """Extend `model` with `term`, recomputing any preceding bucketed effect per bucket."""
        depth = next(
            (i for i, table in enumerate(self.tables) if not _has_totals(table)), None
        )
        if depth is None or depth >= len(model.terms):
            return model.extended(self._rows, term)
        submodel = replace(model, effects=model.effects[:depth])
        bucketed_term = model.terms[depth]

        def compute_effects(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            effect = regularized_mean(col("total"), col("n"), bucketed_term.penalty)
            totals = aggregate_by_key(submodel.residuals(df), keys, "residual")
            return totals.select(*keys, effect.alias(bucketed_term.column))

        df = self.buckets.join_totals(self._rows, self._rows, compute_effects)
        adjusted = df.withColumn(
            model.target, col(model.target) - col(bucketed_term.column)
        )
        reduced_model = replace(
            model, effects=submodel.effects + model.effects[depth + 1 :]
        )
        return model.with_effect(reduced_model.extended(adjusted, term).effects[-1])

    def _points(self, *penalty_cols: str) -> DataFrame:
        return build_param_grid(self.train.sparkSession, self.grid, *penalty_cols)

    def _attach(self, df: DataFrame, required: int) -> DataFrame:
        """Join each term's count and total, dropping rows unmatched in the first `required` terms.

        The tables hold training key counts. Joins with other data are salted using that data's
        own key counts.
        """
        centred = col(self.mean_model.target) - double(self.mean_model.mean)
        joined = df.withColumn("_centred", centred)
        for depth, (term, table) in enumerate(zip(self.terms, self.tables)):
            n = f"_n_{term.name}"
            total = f"_total_{term.name}"
            if not _has_totals(table):
                joined = self._with_totals_in_place(joined, df, depth)
                joined = (
                    joined if depth >= required else joined.where(col(n).isNotNull())
                )
                continue
            renamed = table.rows.withColumn(n, col("n")).withColumnRenamed(
                "total", total
            )
            table = replace(table, rows=renamed)
            if df is not self.train:
                table = table.weighted_by(df)
            if depth >= required:
                joined = table.join(joined, n, total)
            else:
                joined = table.join(joined, n, total, how="inner").where(
                    col(n).isNotNull()
                )
        return joined

    def _counts_if_too_wide(self, term: Term) -> Lookup | None:
        """Return per-key counts if the term's totals outnumber the rows and cannot be broadcast."""
        n_rows = self.mean_model.n_rows
        width = len(self.grid)
        counts_df = self.train.groupBy(*term.keys).agg(
            count_rows_or_fail_on_null(term.keys).alias("n")
        )

        def can_broadcast(n_keys: int) -> bool:
            return Lookup(
                counts_df, term.keys, n_keys, n_keys * width * FIELD_BYTES
            ).fits_broadcast()

        # A second term without stored totals would recompute the first one's in each of its joins.
        if can_broadcast(n_rows) or not all(map(_has_totals, self.tables)):
            return None
        counts = Lookup.store(counts_df, term.keys)
        return (
            counts
            if counts.n_keys * width > n_rows and not can_broadcast(counts.n_keys)
            else None
        )

    def _totals(self, train: DataFrame, depth: int, keys: Sequence[str]) -> DataFrame:
        """Aggregate the `train` residuals after the first `depth` terms to `(*keys, n, total)`."""
        fit = replace(
            self, train=train, terms=self.terms[:depth], tables=self.tables[:depth]
        )
        totals = array_from_sql(
            f"sum({self._residual_sql(depth, str(step), f'{penalty!r}D')})"
            for step, penalty in enumerate(self.grid)
        )
        grouped = fit._attach(train, depth).groupBy(*keys)
        return grouped.agg(
            count_rows_or_fail_on_null(keys).alias("n"), totals.alias("total")
        )

    def _in_buckets(self, counts: Lookup, terms: Sequence[Term]) -> GridFit:
        """Return a copy with the training columns for `terms` bucketed by the keys of `counts`."""
        n_totals = counts.n_keys * len(self.grid)
        min_tasks = max(
            self.mean_model.n_rows / ROWS_PER_TASK, n_totals / TOTALS_PER_TASK
        )
        n_tasks = max(
            math.ceil(min_tasks),
            self.train.sparkSession.sparkContext.defaultParallelism,
        )
        columns = [
            *(key for term in terms for key in term.keys),
            self.mean_model.target,
        ]
        projected = self.train.select(*dict.fromkeys(columns))
        return replace(self, buckets=Buckets.store(projected, counts, n_tasks))

    def _with_totals_in_place(
        self, joined: DataFrame, source: DataFrame, depth: int
    ) -> DataFrame:
        """Add a bucketed term's count and totals to `joined`, which is derived from `source`.

        Both columns are null for unseen keys.
        """
        name = self.terms[depth].name

        def compute_totals(train: DataFrame, keys: Sequence[str]) -> DataFrame:
            return self._totals(train, depth, keys).toDF(
                *keys, f"_n_{name}", f"_total_{name}"
            )

        return self.buckets.join_totals(joined, source, compute_totals)

    def _residual_sql(self, depth: int, step: str, penalty: str) -> str:
        """Build the SQL expression for the residual after the first `depth` terms at one grid step.

        The expression references columns added by `_attach`.
        """
        effects = (
            f"_total_{term.name}{f'[{step}]' if index else ''} / (_n_{term.name} + {penalty})"
            for index, term in enumerate(self.terms[:depth])
        )
        return " - ".join(["_centred", *effects])

    def _per_penalty(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per penalty.

        The exploded rows are aggregated in the same task, so they are never shuffled.
        """
        return df.select(
            "*", posexplode(_grid_to_array(self.grid)).alias("step", "lam")
        )

    def _penalty_at(self, step_col: str) -> Column:
        return _grid_to_array(self.grid)[col(step_col)]


def fit_grid(
    train: DataFrame,
    terms: Sequence[Term],
    grid: Sequence[float] = PENALTY_GRID,
    target: str = "rating",
) -> GridFit:
    """Fit the terms in order for every penalty in the grid, ignoring each term's own penalty."""
    first, *remaining_terms = terms
    totals = Lookup.store(
        aggregate_by_key(train, first.keys, target), first.keys, sums=["total"]
    )
    mean_model = model_from_totals(totals, first, target).nested()["mean"]
    centred = totals.derive(total=col("total") - col("n") * double(mean_model.mean))
    fit = GridFit(train, mean_model, validate_grid(grid), (first,), (centred,))
    for term in remaining_terms:
        fit = fit.extended(term, remaining_terms)
    return fit


def validate_grid(grid: Sequence[float]) -> tuple[float, ...]:
    """Validate the grid and return its distinct penalties in ascending order."""
    if not len(grid) or not all(0 <= penalty < math.inf for penalty in grid):
        raise ValueError(
            "the grid must hold one or more finite penalties, none negative"
        )
    return tuple(sorted({float(penalty) for penalty in grid}))


def build_param_grid(
    spark: SparkSession, grid: Sequence[float], *penalty_cols: str
) -> DataFrame:
    """Return the Cartesian product of the penalties, with one column per name in `penalty_cols`."""
    param_grid = spark.range(1, numPartitions=1)
    for name in penalty_cols:
        param_grid = param_grid.withColumn(name, explode(_grid_to_array(grid)))
    return param_grid.drop("id")


def mark_best(
    curve: DataFrame,
    penalty_cols: Sequence[str],
    error_col: str = "rmse",
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an `is_best` flag for the lowest non-null error. Expects one row per grid point."""
    window = Window.partitionBy(*by)
    point = struct(*penalty_cols)
    is_lowest = col(error_col) <= F.min(error_col).over(window) + TIE_TOLERANCE
    best_point = F.min(when(col("is_best"), point)).over(window)
    return curve.withColumn("is_best", is_lowest).withColumn(
        "is_best", point.eqNullSafe(best_point)
    )


def _has_totals(table: Lookup) -> bool:
    return "total" in table.rows.columns


def _grid_to_array(grid: Sequence[float]) -> Column:
    return array_from_sql(f"{penalty!r}D" for penalty in grid)
