"""Summary tables for fitted models."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, sqrt

from halfstar.functions.numeric import double, snap_to_zero
from halfstar.models.additive import AdditiveModel, Term


def get_effect_table(model: AdditiveModel, term_name: str) -> DataFrame:
    """Return `(*keys, n, b_<term_name>)` for one term."""
    effect = model.effect(term_name)
    df = effect.table.rows.select(*effect.term.keys, "n", effect.term.column)
    return snap_to_zero(df, effect.term.column)


def get_coefficients(
    model: AdditiveModel, key_fn: Callable[[Term], Column], mean_key: Column
) -> DataFrame:
    """Return `(term, term_key, estimate, n, lam)` for the mean and for every key of every term.

    `key_fn` maps a term's key columns to `term_key`, which must have the same type for all terms.
    """
    tables = [
        effect.table.rows.select(
            lit(effect.term.name).alias("term"),
            key_fn(effect.term).alias("term_key"),
            col(effect.term.column).alias("estimate"),
            "n",
            double(effect.term.penalty).alias("lam"),
        )
        for effect in model.effects
    ]
    mean_row = (
        tables[0]
        .sparkSession.range(1, numPartitions=1)
        .select(lit("mean"), mean_key, double(model.mean), lit(model.n_rows), double(0))
    )
    return snap_to_zero(reduce(DataFrame.union, [*tables, mean_row]), "estimate")


def compare_shrinkage(
    raw: AdditiveModel, penalised: AdditiveModel, term_name: str
) -> DataFrame:
    """Compare one term's effects between unpenalised and penalised fits of the same data.

    Returns `(*keys, lam, b_raw, b_reg, n, sqrt_n)`.
    """
    term = penalised.effect(term_name).term
    raw_effects = (
        get_effect_table(raw, term_name)
        .withColumnRenamed(term.column, "b_raw")
        .drop("n")
    )
    penalised_effects = get_effect_table(penalised, term_name).withColumnRenamed(
        term.column, "b_reg"
    )
    return raw_effects.join(penalised_effects, list(term.keys)).select(
        *term.keys,
        double(term.penalty).alias("lam"),
        "b_raw",
        "b_reg",
        "n",
        sqrt("n").alias("sqrt_n"),
    )
