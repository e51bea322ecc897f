"""Evaluate fitted models on held-out ratings.

Shuffle joins are salted using the key counts of the held-out data, whose hot keys may differ from
those in the training data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    floor,
    inline,
    length,
    lit,
    percentile_approx,
    struct,
    when,
)

from halfstar.functions.numeric import double, rmse, standard_error
from halfstar.functions.periods import with_periods
from halfstar.models.additive import AdditiveModel
from halfstar.models.time_effects import fit_time_models

# A model is acceptable when its RMSE is below one star.
RMSE_TARGET = 1.0

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compare_models(
    models: Mapping[str, AdditiveModel], test: DataFrame, only: Column | None = None
) -> DataFrame:
    """Return `(position, method, rmse, strict_rmse, n_scored, n_unscored)` per model in one scan.

    `rmse` excludes rows that a model cannot predict, and `strict_rmse` is null if there are any.
    Terms with the same name must share the same fitted effect. `only` filters the test rows and may
    reference the effect columns.
    """
    effects = {e.term.name: e for model in models.values() for e in model.effects}
    salted_effects = (effect.weighted_by(test) for effect in effects.values())
    joined = reduce(lambda df, effect: effect.attach(df), salted_effects, test)
    metrics = []
    for position, (method, model) in enumerate(models.items(), start=1):
        error = col(model.target) - model.prediction()
        metrics.append(
            {
                "position": lit(position),
                "method": lit(method),
                "rmse": rmse(error),
                "strict_rmse": when(count(error) == count("*"), rmse(error)),
                "n_scored": count(error),
                "n_unscored": count("*") - count(error),
            }
        )
    return _aggregate_to_rows(joined if only is None else joined.where(only), metrics)


def compare_unpenalised(
    baseline: AdditiveModel, train: DataFrame, test: DataFrame
) -> DataFrame:
    """Run `compare_models` on the mean, the submodels of `baseline` and its four time extensions.

    `baseline` is the unregularized movie and user model. Only test rows it can predict are scored.
    """
    models = baseline.nested() | fit_time_models(baseline, train)
    return compare_models(models, with_periods(test), only=baseline.knows())


def validate(model: AdditiveModel, validation: DataFrame) -> DataFrame:
    """Return one row of the model's penalties, `n_scored`, `n_dropped`, `rmse` and `meets_goal`."""
    error = col(model.target) - col("prediction")
    return (
        model.weighted_by(validation)
        .predict(validation)
        .agg(
            *(double(term.penalty).alias(f"lam_{term.name}") for term in model.terms),
            count(error).alias("n_scored"),
            (count("*") - count(error)).alias("n_dropped"),
            rmse(error).alias("rmse"),
            (rmse(error) < RMSE_TARGET).alias("meets_goal"),
        )
    )


def coverage(model: AdditiveModel, test: DataFrame) -> DataFrame:
    """Return the test row count `n` and `rmse` for each combination of `<term>_known` flags.

    Other metrics exclude rows with unseen keys. This shows how many such rows there are and how
    much higher their error is when missing effects are treated as zero.
    """
    flags = (
        col(term.column).isNotNull().alias(f"{term.name}_known") for term in model.terms
    )
    error = col(model.target) - col("prediction")
    return (
        model.weighted_by(test)
        .predict(test, on_unseen="zero")
        .groupBy(*flags)
        .agg(count("*").alias("n"), rmse(error).alias("rmse"))
    )


def gain_per_term(model: AdditiveModel, test: DataFrame) -> DataFrame:
    """Return each term's mean reduction in squared error as `(term, n, mean_gain, std_error)`.

    All terms are evaluated on the same rows, so the comparison is paired.
    """
    target = col(model.target)
    squared_errors = {
        name: (target - m.prediction()) ** 2 for name, m in model.nested().items()
    }
    gains = [
        {
            "term": lit(name),
            "n": count("*"),
            "mean_gain": avg(squared_errors[previous] - squared_errors[name]),
            "std_error": standard_error(
                squared_errors[previous] - squared_errors[name]
            ),
        }
        for previous, name in pairwise(squared_errors)
    ]
    return _aggregate_to_rows(model.weighted_by(test).predict(test, "drop"), gains)


def calibration(
    model: AdditiveModel, test: DataFrame, bin_width: float = 0.5
) -> DataFrame:
    """Return `(band, n, mean_prediction, mean_rating, rmse)` for each prediction bin.

    Predictions are binned by rounding to the nearest multiple of `bin_width`.
    """
    prediction_bin = floor(col("prediction") / bin_width + 0.5) * float(bin_width)
    return (
        model.weighted_by(test)
        .residuals(test)
        .groupBy(prediction_bin.alias("band"))
        .agg(
            count("*").alias("n"),
            avg("prediction").alias("mean_prediction"),
            avg(model.target).alias(f"mean_{model.target}"),
            rmse(col("residual")).alias("rmse"),
        )
    )


def error_quantiles(
    model: AdditiveModel, test: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate absolute error percentiles per actual rating using mergeable quantile sketches.

    Returns `(rating, percentile, n, abs_error)`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(F.abs("residual"), probabilities, QUANTILE_ACCURACY)
    return (
        model.weighted_by(test)
        .residuals(test)
        .groupBy(model.target)
        .agg(count("*").alias("n"), quantiles.alias("abs_error"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(model.target, "n", inline(arrays_zip("percentile", "abs_error")))
        .select(model.target, "percentile", "n", "abs_error")
    )


def error_by_support(
    raw: AdditiveModel, regularized: AdditiveModel, test: DataFrame
) -> DataFrame:
    """Compare unregularized and regularized RMSE by training support.

    Returns `(term, min_support, n, rmse_raw, rmse_reg)`. For each term, test rows are binned by
    their key's training row count, with bins starting at powers of two.
    """
    df = raw.weighted_by(test).residuals(test)
    df = df.select(*test.columns, col("residual").alias("raw_residual"))
    support_bin = F.pow(2, length(F.bin("n")) - 1).cast("bigint")
    for effect in regularized.effects:
        columns = {
            effect.term.column: col(effect.term.column),
            effect.term.name: support_bin,
        }
        df = effect.table.derive(**columns).weighted_by(test).join(df, *columns)
    df = df.where(regularized.knows())
    term_names = [term.name for term in regularized.terms]
    return (
        df.withColumn("residual", col(regularized.target) - regularized.prediction())
        .unpivot(["raw_residual", "residual"], term_names, "term", "min_support")
        .groupBy("term", "min_support")
        .agg(
            count("*").alias("n"),
            rmse(col("raw_residual")).alias("rmse_raw"),
            rmse(col("residual")).alias("rmse_reg"),
        )
    )


def _aggregate_to_rows(
    df: DataFrame, agg_exprs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute several sets of aggregates in one scan and return one row per set."""
    structs = (
        struct(*(expr.alias(name) for name, expr in row.items())) for row in agg_exprs
    )
    return df.agg(array(*structs).alias("results")).select(inline("results"))
