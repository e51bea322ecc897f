"""Time effects fitted on the residuals of a model with movie and user effects."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayofweek, month

from halfstar.functions.numeric import snap_to_zero, standard_error
from halfstar.functions.periods import half_day_start, utc_date, with_periods
from halfstar.models.additive import AdditiveModel, Effect, Term, aggregate_by_key
from halfstar.operators.lookup import Lookup

COARSE_UNITS = ("week", "month", "year")


def fit_time_models(base: AdditiveModel, train: DataFrame) -> dict[str, AdditiveModel]:
    """Fit unpenalised time effects: 'day' on top of `base`, and each coarser unit on top of 'day'.

    A single scan sums the residuals per half day. All four effects are derived from that table,
    whose size depends only on the time span.
    """
    residuals = base.residuals(train).withColumn(
        "ts_epoch", half_day_start(col("ts_epoch"))
    )
    half_day_totals = Lookup.store(
        aggregate_by_key(residuals, ["ts_epoch"], "residual"), ["ts_epoch"]
    )

    def fit_period_effect(unit: str, totals: DataFrame) -> Effect:
        term = Term(unit, (unit,))
        effects = totals.groupBy(unit).agg(
            F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias(term.column)
        )
        # Weeks consist of whole days, so only rounding noise remains after removing day effects.
        effects = snap_to_zero(effects, term.column)
        # No unit has more periods than there are half days, so the measured size is an upper bound.
        return Effect(term, replace(half_day_totals, rows=effects, keys=term.keys))

    totals = with_periods(half_day_totals.rows)
    day_model = base.with_effect(fit_period_effect("day", totals))

    day_window = Window.partitionBy("day")
    day_effect = F.sum("total").over(day_window) / F.sum("n").over(day_window)
    residual_totals = totals.withColumn("total", col("total") - col("n") * day_effect)
    coarse_models = {
        unit: day_model.with_effect(fit_period_effect(unit, residual_totals))
        for unit in COARSE_UNITS
    }
    return {"day": day_model, **coarse_models}


def compute_seasonal_effects(base: AdditiveModel, train: DataFrame) -> DataFrame:
    """Compute the mean residual by UTC weekday and by calendar month.

    Returns `(unit, slot, n, effect, std_error)`. Weekdays run from 1 (Sunday) to 7 and months from
    1 to 12.
    """
    date = utc_date(col("ts_epoch"))
    return (
        base.residuals(train)
        .select(
            "residual", dayofweek(date).alias("weekday"), month(date).alias("month")
        )
        .unpivot("residual", ["weekday", "month"], "unit", "slot")
        .groupBy("unit", "slot")
        .agg(
            count("*").alias("n"),
            avg("residual").alias("effect"),
            standard_error(col("residual")).alias("std_error"),
        )
    )
