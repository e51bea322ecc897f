"""Score and validate with a saved model, without refitting or reading the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.numeric import snap_to_zero
from halfstar.functions.periods import with_day
from halfstar.models.evaluation import validate
from halfstar.models.store import load_model
from halfstar.sources.site import REQUEST_SCHEMA, load
from halfstar.storage.stages import read_or_build_table


def score_requests(
    spark: SparkSession, requests_path: str, model_path: str, output: str
) -> DataFrame:
    """Write one scored row per request to the table at `output`, unless it is already up to date.

    Each row has `request_id`, the effects, `prediction` (null if any effect is unknown) and
    `fallback_prediction` (computed from the known effects).
    """

    def score() -> DataFrame:
        requests = with_day(load(spark, requests_path, REQUEST_SCHEMA))
        model = load_model(spark, model_path).weighted_by(requests, "request_id")
        scored = model.attach(requests).select(
            "request_id",
            *(term.column for term in model.terms),
            model.prediction().alias("prediction"),
            model.fallback_prediction().alias("fallback_prediction"),
        )
        return snap_to_zero(scored, *scored.columns[1:])

    return read_or_build_table(
        spark, output, [requests_path, model_path], score, job="score"
    )


def validate_saved_model(validation: DataFrame, model_path: str) -> DataFrame:
    """Return one row with the saved model's error on ratings not used for training or tuning."""
    return validate(
        load_model(validation.sparkSession, model_path), with_day(validation)
    )
