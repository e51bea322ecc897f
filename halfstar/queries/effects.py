"""Queries that fit effects and return them."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from halfstar.functions.numeric import double, snap_to_zero
from halfstar.functions.periods import epoch_seconds, with_day
from halfstar.models.additive import DAY, MOVIE, USER, Term, fit_effects, shrunk
from halfstar.models.joint import fit_joint_effects
from halfstar.models.summaries import get_coefficients, get_effect_table
from halfstar.models.time_effects import (
    COARSE_UNITS,
    fit_time_models,
    compute_seasonal_effects,
)
from halfstar.queries.definitions import (
    TIMESTAMP_EXPR,
    RAW_PENALTIES,
    TERM_KEYS,
    TRAIN_CTE,
    effect,
    fit_model_ctes,
    join_effects_sql,
    nearest,
    snap_to_zero_sql,
    build_query,
)
from halfstar.sources.site import read_ratings, read_table, drop_null_rows


def movie_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's mean deviation from the global mean rating."""
    model = fit_effects(read_ratings(spark, sf_dir), [MOVIE])
    mu = double(model.mean).alias("mu")
    return get_effect_table(model, "movie").select("movie_id", "n", mu, "b_movie")


MOVIE_EFFECTS_SQL = build_query(
    TRAIN_CTE,
    fit_model_ctes(RAW_PENALTIES),
    f"SELECT movie_id, n_movie AS n, mu, {snap_to_zero_sql('b_movie')} AS b_movie FROM fit_movie, fit_mean",
)


def user_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's rating bias after controlling for movie effects."""
    return get_effect_table(
        fit_effects(read_ratings(spark, sf_dir), [MOVIE, USER]), "user"
    )


USER_EFFECTS_SQL = build_query(
    TRAIN_CTE,
    fit_model_ctes(RAW_PENALTIES),
    f"SELECT user_id, n_user AS n, {snap_to_zero_sql('b_user')} AS b_user FROM fit_user",
)


def day_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each date's effect on ratings after controlling for movie and user effects."""
    train_df = with_day(read_ratings(spark, sf_dir))
    return get_effect_table(fit_effects(train_df, [MOVIE, USER, DAY]), "day")


DAY_EFFECTS_SQL = build_query(
    TRAIN_CTE,
    fit_model_ctes(RAW_PENALTIES),
    f"SELECT day, n_day AS n, {snap_to_zero_sql('b_day')} AS b_day FROM fit_day",
)


def week_month_year_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit week, month and year effects separately on top of the movie, user and day model."""
    train_df = read_ratings(spark, sf_dir)
    models = fit_time_models(fit_effects(train_df, [MOVIE, USER]), train_df)
    effect_dfs = (
        get_effect_table(models[unit], unit).select(lit(unit), "*")
        for unit in COARSE_UNITS
    )
    return reduce(DataFrame.union, effect_dfs).toDF("unit", "period", "n", "effect")


COARSE_EFFECTS_CTES = ", ".join(effect(unit, RAW_PENALTIES) for unit in COARSE_UNITS)

WEEK_MONTH_YEAR_EFFECTS_SQL = build_query(
    TRAIN_CTE,
    fit_model_ctes(RAW_PENALTIES),
    COARSE_EFFECTS_CTES,
    " UNION ALL ".join(f"""SELECT '{unit}' AS unit, {unit} AS period, n_{unit} AS n,
                   {snap_to_zero_sql(f"b_{unit}")} AS effect
            FROM fit_{unit}""" for unit in COARSE_UNITS),
)


def weekday_and_season_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return day-of-week and month-of-year effects with their standard errors."""
    train_df = read_ratings(spark, sf_dir)
    effects_df = compute_seasonal_effects(
        fit_effects(train_df, [MOVIE, USER]), train_df
    )
    return snap_to_zero(effects_df, "effect", "std_error")


WEEKDAY_AND_SEASON_EFFECTS_SQL = build_query(
    TRAIN_CTE,
    fit_model_ctes(RAW_PENALTIES),
    f"""residuals AS (
        SELECT rating - mu - b_movie - b_user AS residual, {TIMESTAMP_EXPR} AS instant
        FROM {join_effects_sql("train", ["movie", "user"])})""",
    """slots AS (
        SELECT 'weekday' AS unit, dayofweek(instant) + 1 AS slot, residual FROM residuals
        UNION ALL SELECT 'month', month(instant), residual FROM residuals)""",
    f"""SELECT unit, slot::INT AS slot, count(*) AS n, {snap_to_zero_sql("avg(residual)")} AS effect,
               {snap_to_zero_sql("stddev_samp(residual) / sqrt(count(*))")} AS std_error
        FROM slots GROUP BY unit, slot""",
)


def event_value_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the regularised additive model to event values by event type, user and day."""
    events_df = drop_null_rows(
        read_table(spark, sf_dir, "events"), ["event_type", "user_id", "ts"]
    )
    ts_epoch = floor(epoch_seconds(col("ts"))).cast("long")
    events_df = with_day(
        events_df.where(F.abs("value") < math.inf).withColumn("ts_epoch", ts_epoch)
    )
    model = fit_effects(
        events_df, shrunk(Term("event_type", ("event_type",)), USER, DAY), "value"
    )
    coefficients_df = get_coefficients(
        model, lambda term: col(*term.keys).cast("string"), lit("all")
    )
    return coefficients_df.drop("lam")


_EVENT_PENALTIES = {"event_type": "5", "user": "5", "day": "5"}

EVENT_VALUE_EFFECTS_SQL = build_query(
    f"""train AS (
        SELECT event_type, user_id, {nearest("day", "ts")} AS day, value AS rating FROM events
        WHERE isfinite(value)
            AND event_type IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL)""",
    fit_model_ctes(_EVENT_PENALTIES),
    f"SELECT 'mean' AS term, 'all' AS term_key, {snap_to_zero_sql('mu')} AS estimate, n_train AS n "
    + "FROM fit_mean"
    + "".join(
        f""" UNION ALL
        SELECT '{term}', {TERM_KEYS.get(term, term)}::VARCHAR, {snap_to_zero_sql(f"b_{term}")}, n_{term}
        FROM fit_{term}""" for term in _EVENT_PENALTIES
    ),
)


def joint_penalised_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit movie and user effects jointly by exact penalised least squares and add the global mean."""
    model = fit_joint_effects(read_ratings(spark, sf_dir))
    return (
        get_coefficients(model, lambda term: col(*term.keys), lit(0))
        .where("term != 'mean'")
        .withColumn("mu", double(model.mean))
        .selectExpr("term", "term_key", "n", "mu", "mu + estimate AS adjusted_mean")
    )
