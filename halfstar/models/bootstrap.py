"""Bootstrap confidence interval for a model's held-out RMSE.

Uses the Poisson bootstrap: each resample assigns every row a Poisson(1) weight instead of sampling
row indices, so partitions are resampled independently and all resamples are computed in one pass.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from halfstar.functions.numeric import double
from halfstar.models.additive import AdditiveModel
from halfstar.operators.blocks import register_module_by_value
from halfstar.storage.scratch import materialise

register_module_by_value(__name__)

ROWS_PER_BUCKET = 20_000


def rmse_interval(
    model: AdditiveModel,
    test: DataFrame,
    n_resamples: int = 200,
    confidence: float = 0.95,
    seed: int = 1,
) -> DataFrame:
    """Return the RMSE and its confidence interval as a single row `(n, rmse, lo, hi)`.

    Only test rows that the model can predict are scored. Rows with the same keys and target have
    the same error, so they are deduplicated into one row with their combined weight. A row's bucket
    and sort position depend only on its values, so reruns and task retries draw the same weights.
    """
    key_cols = [
        *dict.fromkeys(key for term in model.terms for key in term.keys),
        model.target,
    ]
    deduplicated = test.groupBy(*key_cols).agg(count("*").alias("copies"))
    residuals = model.weighted_by(deduplicated).residuals(deduplicated)
    errors = materialise(
        residuals.select(
            xxhash64(*key_cols).alias("ticket"),
            "copies",
            F.pow("residual", 2).alias("square"),
        )
    )
    n_distinct, n, point_estimate = errors.selectExpr(
        "count(*)",
        "coalesce(sum(copies), 0)",
        "sqrt(sum(copies * square) / sum(copies))",
    ).collect()[0]

    n_buckets = max(1, math.ceil(n_distinct / ROWS_PER_BUCKET))
    tail_probability = (1 - confidence) / 2
    return (
        errors.withColumn("bucket", pmod("ticket", lit(n_buckets)))
        .groupBy("bucket")
        .applyInArrow(
            lambda table: _resample(table, n_resamples, seed),
            "resample BIGINT, n BIGINT, squares DOUBLE",
        )
        .groupBy("resample")
        .agg(sqrt(try_divide(F.sum("squares"), F.sum("n"))).alias("resampled"))
        .agg(
            lit(n).cast("bigint").alias("n"),
            double(point_estimate).alias("rmse"),
            percentile("resampled", tail_probability).alias("lo"),
            percentile("resampled", 1 - tail_probability).alias("hi"),
        )
    )


def _resample(table: pa.Table, n_resamples: int, seed: int) -> pa.Table:
    """Compute one bucket's row count and sum of squared errors for each resample."""
    table = table.sort_by([("ticket", "ascending"), ("square", "ascending")])
    rng = np.random.default_rng([seed, table["bucket"][0].as_py()])
    weights = rng.poisson(table["copies"].to_numpy(), (n_resamples, table.num_rows))
    return pa.table(
        {
            "resample": np.arange(n_resamples),
            "n": weights.sum(axis=1),
            "squares": weights @ table["square"].to_numpy(),
        }
    )
