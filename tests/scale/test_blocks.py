from __future__ import annotations

from pyspark.sql.functions import spark_partition_id

from halfstar.operators import blocks
from halfstar.session import get_shuffle_partitions
from tests.scale.ratings import make_skewed_ratings


def test_one_partition_per_block_when_blocks_exceed_shuffle_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 100)
    n_blocks = 3 * max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    ratings = make_skewed_ratings(spark, 100 * n_blocks, 5000)
    packed = blocks.build_user_blocks(ratings, ["rating"], 100 * n_blocks).packed
    partition_sizes = packed.groupBy(spark_partition_id()).count().collect()
    assert [n for _, n in partition_sizes] == [1] * n_blocks
