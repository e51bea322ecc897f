"""Exact-duplicate grouping and connected components."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from halfstar.operators.lookup import Lookup
from halfstar.storage.scratch import materialise

DIGEST_COLUMNS = ("digest", "second_digest")
EDGES_PER_BUCKET = 1_000_000


def compute_digest(col: str | Column) -> dict[str, Column]:
    """Return expressions for the two `DIGEST_COLUMNS`, which form a 128-bit hash of `col`."""
    return {name: xxhash64(lit(seed), col) for seed, name in enumerate(DIGEST_COLUMNS)}


def group_exact_duplicates(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per digest with its count `n`, minimum `id` and a surrogate key, `node`.

    Materialise the result before use, because `node` is nondeterministic. Downstream steps use it
    as the join key, since it is unique even when IDs are not.
    """
    return (
        df.where(F.col(DIGEST_COLUMNS[0]).isNotNull())
        .groupBy(*DIGEST_COLUMNS)
        .agg(count("*").alias("n"), F.min("id").alias("id"), *aggregates)
        .withColumn("node", monotonically_increasing_id())
    )


def assign_component_ids(
    members_df: DataFrame, groups_df: DataFrame, edges: DataFrame, *extra_cols: str
) -> DataFrame:
    """Add `component_id` and the duplicate group's `extra_cols` to `(id, *DIGEST_COLUMNS)` rows.

    `edges` connects the IDs of duplicate groups. A row without a digest forms its own component.
    """
    roots_df = connected_components(edges).toDF("id", "root")
    labelled_df = groups_df.join(roots_df, "id", "left").where(
        "n > 1 OR root IS NOT NULL"
    )
    lookup_df = labelled_df.select(
        *DIGEST_COLUMNS, "n", coalesce("root", "id").alias("root"), *extra_cols
    )
    joined_df = (
        Lookup.store(lookup_df, DIGEST_COLUMNS)
        .shuffled()
        .join(members_df, "root", *extra_cols)
    )
    return joined_df.withColumn("component_id", coalesce("root", "id")).drop(
        "root", *DIGEST_COLUMNS
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each node, where `root` is the smallest node in its component.

    Expects materialised, undirected edges. Each iteration contracts buckets of edges to stars in
    NumPy, then applies pointer jumping to replace each parent with its own parent. Edges are
    bucketed by their larger endpoint, which spreads a high-degree node's edges across all buckets.
    Long chains halve in length on each iteration.
    """
    edges = edges.toDF("a", "b").where("a != b")
    edges = edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    min_buckets = math.ceil(edges.count() / EDGES_PER_BUCKET)
    n_buckets = max(min_buckets, edges.sparkSession.sparkContext.defaultParallelism)
    bucket = pmod(xxhash64("node"), lit(n_buckets))
    schema = "node BIGINT, parent BIGINT"
    while True:
        # Contract map-side first, so a node has at most one parent per batch whatever its degree.
        contracted_df = edges.mapInArrow(
            lambda batches: map(_contract_to_stars, batches), schema
        )
        stars_df = materialise(
            contracted_df.groupBy(bucket).applyInArrow(_contract_bucket, schema)
        )
        parent_updates = Lookup.store(
            stars_df.selectExpr(
                "stack(2, node, parent, parent, NULL) AS (parent, next)"
            )
            .groupBy("parent")
            .agg(count("*").alias("n"), F.min("next").alias("next"))
            .where("n > 1 AND next IS NOT NULL"),
            ["parent"],
        )
        if not parent_updates.n_keys:
            roots_df = stars_df.selectExpr("parent AS node", "parent").distinct()
            return stars_df.union(roots_df).toDF("node", "root")
        joined_df = parent_updates.shuffled().join(stars_df, "next")
        edges = joined_df.selectExpr("node", "coalesce(next, parent) AS parent")


def min_component_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest ID in each ID's component. Edge endpoints are indices into `ids`."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    parents = np.arange(len(unique_ids))
    src = nodes[src]
    dst = nodes[dst]
    while (needs_merge := src != dst).any():
        src, dst = src[needs_merge], dst[needs_merge]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        src, dst = parents[src], parents[dst]
    return unique_ids[parents[nodes]]


def _contract_to_stars(edges: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
    """Rewrite edges so that each non-root node points to the smallest node in its component."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, endpoint_idx = np.unique(endpoints, return_inverse=True)
    roots = min_component_ids(nodes, *np.split(endpoint_idx, 2))
    return pa.record_batch({"node": nodes, "parent": roots}).filter(nodes != roots)


def _contract_bucket(edges: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_contract_to_stars(edges)])
