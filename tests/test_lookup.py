from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from halfstar.operators.lookup import BROADCAST_SETTING, Lookup, count_keys
from halfstar.session import temporary_settings
from tests.support import NO_BROADCAST, create_df, sort_rows, get_executed_plan, rows_of

FACTS = [(1,)] * 40 + [(2,), (3,), (None,), (None,)]
LABELS = {1: "hot", 2: "rare", 4: "unused"}


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(key, FACTS.count((key,)), label) for key, label in LABELS.items()]
    return Lookup.store(
        create_df(spark, rows, "key BIGINT, n BIGINT, label STRING"), ["key"]
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(key, LABELS.get(key)) for (key,) in FACTS]),
        ("inner", [(key, LABELS[key]) for (key,) in FACTS if key in LABELS]),
        ("semi", [(key,) for (key,) in FACTS if key in LABELS]),
        ("anti", [(key,) for (key,) in FACTS if key not in LABELS]),
    ],
)
def test_broadcast_and_shuffle_lookups_match_plain_join(
    spark, labels, either_join, how, expected
):
    facts_df = create_df(spark, FACTS, "key BIGINT")
    assert rows_of(labels.join(facts_df, "label", how=how)) == sort_rows(expected)


def test_broadcast_threshold_accounts_for_value_size(spark):
    def get_join_plan(value_expr: str) -> str:
        lookup = Lookup.store(
            spark.range(10).selectExpr("id", f"{value_expr} AS value"), ["id"]
        )
        return get_executed_plan(lookup.join(spark.range(100), "value"))

    with temporary_settings(spark, NO_BROADCAST | {BROADCAST_SETTING: "5000"}):
        assert "Broadcast" in get_join_plan("'short'")
        for value_expr in (
            "repeat('x', 999)",
            "sequence(1, 99)",
            "array(struct(repeat('x', 999)))",
        ):
            assert "Broadcast" not in get_join_plan(value_expr)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, no_broadcast, hot_key):
    key_expr = f"if(id % 2 = 0, {hot_key}, id) AS key"
    facts_df = spark.range(64_000, numPartitions=32).selectExpr(key_expr)
    joined_df = count_keys(facts_df, ["key"])["key"].join(facts_df, "n")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = [
            n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 64_000
    assert max(partition_sizes) < 0.3 * 64_000


def test_aqe_skew_join_splits_hot_key_missing_from_lookup(spark, no_broadcast):
    lookup = count_keys(spark.range(1000).toDF("key"), ["key"])["key"]
    facts_df = spark.range(64_000, numPartitions=32).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "id"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, low_skew_thresholds):
        joined_df = lookup.join(facts_df, "n")
        assert joined_df.toArrow().num_rows == 64_000
    assert "skew=true" in get_executed_plan(joined_df)
