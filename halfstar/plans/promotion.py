"""Retrain on newer ratings and promote the candidate only if it outperforms the current model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from halfstar.functions.numeric import double, rmse
from halfstar.functions.periods import with_day
from halfstar.models.additive import AdditiveModel
from halfstar.models.evaluation import RMSE_TARGET
from halfstar.models.grid import TIE_TOLERANCE
from halfstar.models.store import load_model, load_model_metadata, save_model
from halfstar.plans.training import Training
from halfstar.sources.site import load_ratings
from halfstar.storage.files import join_path
from halfstar.storage.scratch import materialise
from halfstar.storage.tables import Table


def retrain_and_promote(
    spark: SparkSession,
    current_model_path: str,
    train_path: str,
    test_path: str,
    validation_path: str,
    output: str,
) -> DataFrame:
    """Tune and fit a candidate, and compare it with the current model on the validation set.

    Writes `candidate/model`, the returned `comparison` table, and the serving model `in_service`.
    The serving model starts as the current model and is replaced atomically as the last step if the
    candidate has a lower RMSE and meets the target. It can be the next run's `current_model_path`.
    """
    serving_path = join_path(output, "in_service")
    current = load_model(spark, current_model_path)
    if not load_model_metadata(spark, serving_path):
        save_model(spark, current, serving_path, role="current")

    candidate = Training.from_paths(
        spark, train_path, test_path, join_path(output, "candidate")
    ).final_model
    models = {"current": current, "candidate": candidate}
    validation = load_ratings(spark, validation_path)
    metrics = materialise(
        DataFrame.union(
            *(_evaluate_model(*item, validation) for item in models.items())
        )
    )
    rmse_by_model = {row.model: row.rmse for row in metrics.collect()}
    should_promote = None not in rmse_by_model.values() and (
        rmse_by_model["candidate"]
        < min(RMSE_TARGET, rmse_by_model["current"] - TIE_TOLERANCE)
    )
    selected_role = "candidate" if should_promote else "current"

    comparison = Table(spark, join_path(output, "comparison"))
    comparison.replace(metrics.withColumn("in_service", col("model") == selected_role))
    save_model(spark, models[selected_role], serving_path, role=selected_role)
    return comparison.read()


def _evaluate_model(
    name: str, model: AdditiveModel, validation: DataFrame
) -> DataFrame:
    """Compute validation metrics. Unseen effects default to 0 so both models score the same rows."""
    ratings = with_day(validation)
    return (
        model.weighted_by(ratings)
        .predict(ratings, on_unseen="zero")
        .agg(
            lit(name).alias("model"),
            lit(model.n_rows).cast("bigint").alias("n_train"),
            *(double(term.penalty).alias(f"lam_{term.name}") for term in model.terms),
            count("*").alias("n_scored"),
            count_if(~model.knows()).alias("n_cold"),
            rmse(col("rating") - col("prediction")).alias("rmse"),
        )
    )
