from __future__ import annotations

import pyarrow.parquet as pq

from halfstar.models.additive import USER, fit_effects
from halfstar.session import temporary_settings
from halfstar.streaming.requests import start_scoring
from halfstar.streaming.runtime import await_queries, read_request_stream
from tests.scale.ratings import make_skewed_ratings, count_shuffled_rows


def score(spark, model, n_requests: int, folder) -> None:
    """Score one micro-batch in which half the requests come from a single unseen user."""
    user_expr = "if(id % 2 = 0, -1, id) AS user_id"
    requests = spark.range(n_requests, numPartitions=8).selectExpr(
        "id AS request_id", user_expr
    )
    requests.write.parquet(str(folder / "asked"))
    await_queries(
        start_scoring(read_request_stream(spark, folder / "asked"), model, str(folder))
    )


def test_micro_batch_shuffles_each_effect_once(spark, no_broadcast, tmp_path):
    model = fit_effects(make_skewed_ratings(spark, 20_000, 5000), [USER])
    assert count_shuffled_rows(spark, lambda: score(spark, model, 100, tmp_path)) < 5500


def test_unseen_hot_key_is_split_across_tasks_without_replicating_rows(
    spark, no_broadcast, tmp_path
):
    model = fit_effects(make_skewed_ratings(spark, 2000, 500), [USER])
    skew_join_settings = {
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_join_settings):
        score(spark, model, 64_000, tmp_path)
    # Each task of the file sink writes one file.
    task_outputs = [
        pq.read_table(file) for file in tmp_path.glob("predictions/*.parquet")
    ]
    hot_key_counts = [
        (table["request_id"].to_numpy() % 2 == 0).sum() for table in task_outputs
    ]
    assert sum(map(len, task_outputs)) == 64_000 and max(hot_key_counts) < 0.3 * 32_000
