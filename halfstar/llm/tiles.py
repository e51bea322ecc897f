"""Split each group's host-guest cross join into bounded-size tiles to mitigate skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from halfstar.operators.lookup import Lookup

TILE_KEYS = ("host_part", "guest_part")


def with_tiles(
    df: DataFrame, keys: Sequence[str], weight: Column, capacity: int
) -> DataFrame:
    """Add the `TILE_KEYS` columns to rows with `keys`, `is_host` and `node`. `df` is read twice.

    `is_host` marks a row's side of the join. Each side of an oversized group is hashed into buckets
    of roughly `capacity` total weight, and each row is replicated for every bucket on the other
    side, so every host-guest pair lands in exactly one tile. Other groups use a single tile.
    """
    side_conditions = dict(zip(TILE_KEYS, (col("is_host"), ~col("is_host"))))
    bucket_counts = [
        ceil(F.sum(when(on_side, weight)) / capacity).alias(name)
        for name, on_side in side_conditions.items()
    ]
    group_sizes_df = df.groupBy(*keys).agg(count("*").alias("n"), *bucket_counts)
    tiled_df = Lookup.store(group_sizes_df.where(greatest(*TILE_KEYS) > 1), keys).join(
        df, *TILE_KEYS
    )
    for name, on_side in side_conditions.items():
        n_buckets = coalesce(name, lit(1))
        hash_bucket = array(pmod(xxhash64("node"), n_buckets))
        all_buckets = sequence(lit(0), n_buckets - 1)
        tiled_df = tiled_df.withColumn(
            name, explode(when(on_side, hash_bucket).otherwise(all_buckets))
        )
    return tiled_df
